"""Reproducible shuffles: every row gets a shard and a slot that can be computed both ways."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.llm.rows import free_name, number_rows

ROUNDS = 8


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of the SplitMix64 generator)."""
    x = x + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(values: np.ndarray, size: int, seed: int, inverse: bool = False) -> np.ndarray:
    """A seeded permutation of 0 .. size-1, applied to ``values``.

    A Feistel network permutes the smallest range of 2^k numbers that holds
    ``size``; a number that leaves 0 .. size-1 goes through it again until it
    is back (cycle walking), which takes two passes on average at most.
    """
    bits = max(2, (size - 1).bit_length())
    low = np.uint64(bits // 2)
    low_mask, high_mask = np.uint64((1 << bits // 2) - 1), np.uint64((1 << (bits - bits // 2)) - 1)
    keys = [(seed * 0x9E3779B97F4A7C15 + i * 0xD1B54A32D192ED03 + 1) % 2**64 for i in range(ROUNDS)]
    turns = list(enumerate(keys))[:: -1 if inverse else 1]

    def once(x: np.ndarray) -> np.ndarray:
        high, rest = x >> low, x & low_mask
        for i, key in turns:
            if i % 2:
                rest = rest ^ (_mix(high, key) & low_mask)
            else:
                high = high ^ (_mix(rest, key) & high_mask)
        return (high << low) | rest

    out = once(np.asarray(values).astype(np.uint64))
    while (outside := np.flatnonzero(out >= size)).size:
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def row_at(shard: int, slot: int, shards: int, rows: int, seed: int = 0) -> int:
    """The global number of the row that ``shard_rows`` put at ``slot`` of ``shard``."""
    return int(permute(np.array([slot * shards + shard]), rows, seed, inverse=True)[0])


def shard_rows(df: DataFrame, shards: int, seed: int = 0, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Shuffle all rows of ``df`` and deal them to ``shards`` shards.

    Adds ``shard`` (0 .. shards-1) and ``slot`` (0, 1, .. without gaps), and
    replaces columns of these names. Row counts of shards differ by one at most.
    The same rows give the same result in every run; equal rows may swap places.
    Nulls, empty texts and repeated rows count like any others; an empty table
    stays empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    df = df.drop(shard, slot)
    number = free_name(df, "_number")
    numbered, rows = number_rows(df, number)

    @F.pandas_udf("bigint")
    def shuffled(x: pd.Series) -> pd.Series:
        return pd.Series(permute(x.to_numpy(), rows, seed))

    place = F.col(number)
    return (
        numbered.withColumn(number, shuffled(place))
        .withColumn(shard, F.pmod(place, F.lit(shards)).cast("int"))
        .withColumn(slot, F.floor(place / shards).cast("bigint") if rows < 2**52 else F.expr(f"`{number}` div {shards}"))
        .drop(number)
    )


def write_shards(sharded: DataFrame, path: str, shard: str = "shard", slot: str = "slot") -> None:
    """Write one folder per shard, its files in the order of the slots, each by a task of bounded size."""
    tasks = int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = sharded.repartitionByRange(tasks, shard, slot).sortWithinPartitions(shard, slot)
    ordered.write.partitionBy(shard).parquet(path)
