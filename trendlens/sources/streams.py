"""Stream readers.

The default source is a folder of line files (Parquet with line_id,
received_at, value) read in file order.  ``fmt="socket"`` with ``host`` and
``port`` options reads a text socket instead; ``fmt="text"`` reads plain text
files, one line per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlens.schemas import LINES_SCHEMA


def read_line_stream(
    spark: SparkSession,
    source: str | None,
    fmt: str = "parquet",
    schema: StructType | None = LINES_SCHEMA,
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """An unbounded DataFrame of lines.

    File sources get an explicit schema; ``max_files_per_trigger`` bounds the
    size of each micro-batch.  Sources without a line id (text, socket) get
    ``value`` only.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt in ("text", "socket"):
        df = reader.load(source) if source else reader.load()
        return df.select(F.col("value"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(source)
