"""Readers for tables and streams, and writers for results."""
