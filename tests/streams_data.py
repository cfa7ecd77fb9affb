"""A feed that arrives file by file."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyarrow import parquet


def split_feed(spark, data_dir: str, folder: str, parts: int) -> Callable[[int], None]:
    """A function that lets the first so many of ``parts`` files, in order of arrival, land in ``folder``."""
    table = parquet.read_table(f"{data_dir}/feed_events.parquet").sort_by("received_at")
    size = -(-table.num_rows // parts)
    os.makedirs(folder)

    def land(upto: int) -> None:
        for part in range(upto):
            path = f"{folder}/part-{part:02d}.parquet"
            if not os.path.exists(path):
                parquet.write_table(table.slice(part * size, size), path)
                os.utime(path, (1_700_000_000 + part * 10,) * 2)

    return land
