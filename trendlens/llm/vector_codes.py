"""Product codes of vectors by Lloyd's method, with members resident at their codebook entry.

Every vector is cut into parts, and each part belongs to one entry of its
position's codebook.  Parts lie with the owner of their entry, addressed by
(position, entry, salt): owners sum up their residents to move the entry, and
in the next round only the parts that found a nearer entry are shuffled to a
new owner.  All arithmetic is on whole numbers, so results don't depend on how
rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.workspace import new_run_dir

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
LIMIT = 2**15  # of a component's size; keeps squared distances within 64 bits
RESIDENTS = 100_000  # parts with one owner, about, even if one entry holds them all
KEPT = "row long, vec_id long, label int"
MEMBERS = f"{KEPT}, position int, entry int, salt int, values array<int>, distance long, moved boolean"


@dataclass
class VectorCodes:
    """``codes``: one row (vec_id, label, code, error) per vector; ``codebooks[position, entry]``."""

    codes: DataFrame
    codebooks: np.ndarray


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry with the least squared distance to each part, the first of equals, and that distance."""
    peak = max(np.abs(parts).max(initial=0), np.abs(codebook).max(initial=0))
    exact = np.float64 if int(peak) ** 2 * parts.shape[1] < 2**50 else np.int64  # floats are much faster
    inner = (parts.astype(exact) @ codebook.T.astype(exact)).astype(np.int64)
    distance = (codebook**2).sum(axis=1) - 2 * inner
    entry = distance.argmin(axis=1)
    return entry, distance[np.arange(len(parts)), entry] + (parts**2).sum(axis=1)


def _settled(members: pd.DataFrame, codebooks: np.ndarray, salts: int) -> pd.DataFrame:
    """Members with the entry that is now nearest, and whether that is a new one."""
    entry, distance = np.zeros((2, len(members)), np.int64)
    position = members["position"].to_numpy()
    for at in np.unique(position):
        own = position == at
        parts = np.stack(members["values"].to_numpy()[own]).astype(np.int64)
        entry[own], distance[own] = nearest(parts, codebooks[at])
    moved = entry != members["entry"].to_numpy()
    salt = members["row"].to_numpy() % salts
    return members.assign(entry=entry, salt=salt, distance=distance, moved=moved)


def _cut(vectors: pd.DataFrame, width: int) -> pd.DataFrame:
    """Four rows per vector, one for each part, not yet with an owner."""
    whole = np.zeros((len(vectors), PARTS * width), np.int64)
    if len(vectors):
        given = np.stack(vectors["vector"].to_numpy()).astype(np.float64)
        whole[:, : given.shape[1]] = np.floor(given * SCALE)
    out = vectors[["row", "vec_id", "label"]].loc[vectors.index.repeat(PARTS)].reset_index(drop=True)
    return out.assign(
        position=np.tile(np.arange(PARTS), len(vectors)), entry=-1, values=list(whole.reshape(-1, width))
    )


def encode_vectors(vectors: DataFrame, column: str = "embedding") -> VectorCodes:
    """Learn codebooks from all ``vectors`` (vec_id, label, ``column``) and code every one.

    Each component x counts as floor(1024 x).  The codebooks start as the
    parts of the 256 vectors with the least ids; four rounds assign each part
    to its nearest entry and move each entry to the mean of its parts, rounded
    down; entries without parts stay.  Then every part is assigned again.  A
    code holds two hex digits per part; its error is the squared distance of
    the vector to its entries.

    Vectors are left out if they are null, hold a null, non-finite or huge
    (2^15 or more) component, or differ in length from the first one.  A
    length that four doesn't divide is filled up with zeros.  Rows that repeat
    each count; null ids come last.  Without vectors there are no codes.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "vector-codes")
    sound = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("int"), F.col(column).alias("vector")
    ).where(F.forall("vector", lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False))))
    sound = sound.where("size(vector) > 0")
    order = [F.col("vec_id").asc_nulls_last(), "vector"]
    first = sound.orderBy(*order).limit(1).collect()
    length = len(first[0].vector) if first else PARTS
    width = -(-length // PARTS)
    sound = sound.where(F.size("vector") == length)
    seeds = sound.orderBy(*order).limit(ENTRIES).select(F.lit(0).cast("long").alias("row"), "*").toPandas()
    parts = _cut(seeds, width)["values"]
    codebooks = np.array(parts.tolist(), np.int64).reshape(-1, PARTS, width).swapaxes(0, 1)
    salts = 1 + sound.count() // RESIDENTS

    def assign(members: DataFrame, codebooks: np.ndarray, number: int, fresh: bool = False) -> DataFrame:
        """The members after one assignment, stored."""

        def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield _settled(_cut(batch, width) if fresh else batch, codebooks, salts)

        path = f"{folder}/{number}"
        members.mapInPandas(settle, MEMBERS).write.partitionBy("moved").parquet(path)
        return spark.read.schema(MEMBERS).parquet(path)

    members = assign(sound.withColumn("row", F.monotonically_increasing_id()), codebooks, 0, fresh=True)
    for number in range(1, ROUNDS + 1):
        codebooks = _moved_entries(members, codebooks)
        arrivals = members.where("moved").repartition("position", "entry", "salt")
        members = assign(members.where("not moved").union(arrivals), codebooks, number)
    digits = F.transform(
        F.array_sort(F.collect_list(F.struct("position", "entry"))),
        lambda part: F.lower(F.lpad(F.hex(part["entry"]), 2, "0")),
    )
    codes = members.groupBy("row", "vec_id", "label").agg(
        F.array_join(digits, "").alias("code"), F.sum("distance").alias("error")
    )
    return VectorCodes(codes.drop("row"), codebooks)


def _moved_entries(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its members, rounded down; owners send sums, not members."""
    sums = [F.sum(F.col("values")[at]).alias(f"s{at}") for at in range(codebooks.shape[2])]
    by_owner = members.groupBy("position", "entry", "salt").agg(F.count(F.lit(1)).alias("n"), *sums)
    names = ["n", *(f"s{at}" for at in range(codebooks.shape[2]))]
    rows = by_owner.groupBy("position", "entry").agg(*(F.sum(name).alias(name) for name in names)).toPandas()
    moved = codebooks.copy()
    totals = rows[names].to_numpy(np.int64)
    moved[rows["position"], rows["entry"]] = totals[:, 1:] // totals[:, :1]
    return moved
