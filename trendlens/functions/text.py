"""Tokenizers and hashtag/emoji expressions.

The product splits text in four deliberately different ways, and each result
table depends on which one is used:

================  =========================  ===========  ==================
path              splits on                  case         punctuation
================  =========================  ===========  ==================
words             space (U+0020) only        kept         kept
important words   ASCII white space          lower-cased  kept
stored hashtags   space only                 lower-cased  stripped afterwards
live hashtags     space, CR and LF           kept         kept
================  =========================  ===========  ==================

Everything here is a JVM-side built-in, so it stays inside whole-stage
code generation wherever Spark supports it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlens.functions.emoji import EMOJI_PATTERN

# A stored-form hashtag keeps only these characters.
NOT_HASHTAG_CHAR = "[^a-z0-9# ]"
# A raw hashtag: a space-separated token that starts with '#' plus one more char.
RAW_HASHTAG = "(?:^| )(#[^ ]+)"
# Noise tokens of the important-word path contain one of these characters.
NOISE_CHARS = "[#@&-]"
# A mention: a white-space-separated token opening with '@' and a handle.
MENTION = "(?:^|[ \\t\\n\\x0B\\f\\r])(@[A-Za-z0-9_]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_split(text: Column | str) -> Column:
    """Split on the space character only, keeping empty pieces."""
    return F.split(_col(text), " ", -1)


# ASCII white space other than the space itself, and as many spaces.
_OTHER_WHITESPACE = "\t\n\x0b\f\r"
_LINE_BREAKS = "\r\n"


def ascii_whitespace_split_lower(text: Column | str) -> Column:
    """Lower-case (Unicode rules), then split on ASCII white space.

    Tab, LF, VT, FF and CR are first mapped to spaces, so the split is on
    one literal character (no regular expression per row).
    """
    spaced = F.translate(F.lower(_col(text)), _OTHER_WHITESPACE, " " * len(_OTHER_WHITESPACE))
    return F.split(spaced, " ", -1)


def line_split(text: Column | str) -> Column:
    """Split a live-stream line on space, carriage return and line feed."""
    return F.split(F.translate(_col(text), _LINE_BREAKS, "  "), " ", -1)


def is_raw_hashtag(token: Column | str) -> Column:
    """True for a token that starts with '#' and has at least one more character."""
    t = _col(token)
    return t.startswith("#") & (F.length(t) > 1)


def raw_hashtags(text: Column | str) -> Column:
    """Every space-separated '#'-token of a text, in order, repeats kept.

    Line breaks and tabs do not split, so '#a\\n#b' is one token.  A NULL text
    gives an empty array.
    """
    return F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(RAW_HASHTAG), F.lit(1)),
        F.array().cast("array<string>"),
    )


def normalize_hashtag(tag: Column | str) -> Column:
    """Stored form of one tag: lower-cased, then only a-z, 0-9, '#' and space kept."""
    return F.regexp_replace(F.lower(_col(tag)), NOT_HASHTAG_CHAR, "")


def normalize_hashtag_array(tags: Column | str) -> Column:
    """Apply :func:`normalize_hashtag` to every element; NULL stays NULL."""
    return F.transform(_col(tags), normalize_hashtag)


def emojis(text: Column | str) -> Column:
    """Every emoji occurrence of a text, in order; NULL text gives an empty array."""
    return F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(EMOJI_PATTERN), F.lit(0)),
        F.array().cast("array<string>"),
    )


def is_noise_token(token: Column | str) -> Column:
    """True for a token holding '#', '@', '&' or '-' (tags, mentions, entities, hyphens)."""
    return _col(token).rlike(NOISE_CHARS)


def mentions(text: Column | str) -> Column:
    """Every @mention of a text, lower-cased, in order, repeats kept.

    A mention opens a white-space-separated token and runs over handle
    characters (letters, digits, underscore): '@Bob:' gives '@bob'; an
    address such as 'a@b.c' is not a mention.
    """
    found = F.regexp_extract_all(_col(text), F.lit(MENTION), F.lit(1))
    return F.transform(F.coalesce(found, F.array().cast("array<string>")), F.lower)
