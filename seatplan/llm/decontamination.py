"""Find benchmark passages in documents: a q-gram filter, then banded alignment."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.llm.rows import require
from seatplan.llm.words import parts

Q = 8
# Items are sought in overlapping windows, so that a part of an item is found as well:
# any verbatim passage of WINDOW + STEP - 1 characters holds a whole window.
WINDOW = 64
STEP = 16
# Edits that a window may have, as a share of its characters.
EDITS = 0.1
# Characters of benchmark items that are sought in one pass over the documents.
BLOCK_CHARS = 1_000_000
# Bytes of text that are searched at a time; each takes some 100 bytes of memory.
PART_BYTES = 200_000


class Index(NamedTuple):
    """Windows of items, and where each q-gram occurs in them."""

    items: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    places: np.ndarray
    present: np.ndarray


def _characters(text: str) -> np.ndarray:
    """Code points with Latin capitals as small letters and white space as spaces; as many as the text has."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    codes[((codes >= 65) & (codes <= 90)) | ((codes >= 0xC0) & (codes <= 0xDE) & (codes != 0xD7))] += 32
    codes[(codes >= 9) & (codes <= 13)] = 32
    return codes


def _grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q characters at each place, by doubling."""
    out, span = codes.astype(np.uint64) + np.uint64(1), 1
    while span < Q:
        out = (out[:-span] * np.uint64(0x9E3779B97F4A7C15)) ^ (out[span:] + (out[span:] >> np.uint64(17)))
        span *= 2
    return out * np.uint64(0xD6E8FEB86659FD93)


def _slots(grams: np.ndarray, present: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - (len(present).bit_length() - 1))).astype(np.int64)


def build_index(rows: list[tuple[int, str]]) -> Index:
    """Index the windows of (item, text). Texts under Q characters can't be sought and are left out."""
    items, offsets, texts, grams, windows, places = [], [], [], [], [], []
    for item, text in rows:
        codes = _characters(text)
        starts = sorted({*range(0, max(1, len(codes) - WINDOW + 1), STEP), max(0, len(codes) - WINDOW)})
        for start in starts if len(codes) >= Q else ():
            window = codes[start : start + WINDOW]
            g = _grams(window)
            grams.append(g)
            windows.append(np.full(len(g), len(items)))
            places.append(np.arange(len(g)))
            items.append(item)
            offsets.append(start)
            texts.append(window)
    joined = lambda x, kind: np.concatenate([*x, np.empty(0, kind)]).astype(kind)
    grams = joined(grams, np.uint64)
    order = np.argsort(grams, kind="stable")
    keys, first = np.unique(grams[order], return_index=True)
    present = np.zeros(1 << max(16, (16 * len(keys)).bit_length()), bool)
    present[_slots(keys, present)] = True
    padded = np.zeros((len(texts), WINDOW), np.uint32)
    for row, window in zip(padded, texts):
        row[: len(window)] = window
    return Index(
        np.array(items, np.int64), np.array(offsets, np.int64), np.array([len(t) for t in texts], np.int64), padded,
        keys, np.append(first, len(order)), joined(windows, np.int64)[order], joined(places, np.int64)[order], present,
    )


def _align(index: Index, windows: np.ndarray, text: np.ndarray, low: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits of each window against the text on the diagonals low .. low+width-1, and where it ends."""
    padded = np.concatenate([np.zeros(WINDOW * 2 + width, np.uint32), text, np.zeros(WINDOW * 2 + width, np.uint32)])
    low, band = low + WINDOW * 2 + width, np.arange(width)
    costs = np.zeros((len(windows), width), np.int32)
    done, ends = np.zeros(len(windows), np.int32), np.zeros(len(windows), np.int64)
    for i in range(int(index.lengths[windows].max())):
        letters = padded[np.clip(low[:, None] + band + i, 0, len(padded) - 1)]
        same = costs + (letters != index.texts[windows, i][:, None])
        left_out = np.pad(costs[:, 1:], ((0, 0), (0, 1)), constant_values=10**6) + 1
        costs = np.minimum(same, left_out)
        costs = np.minimum.accumulate(costs - band, axis=1) + band  # letters that only the text has
        last = index.lengths[windows] == i + 1
        done[last], ends[last] = costs[last].min(axis=1), low[last] + costs[last].argmin(axis=1) + i + 1
    return done, ends - WINDOW * 2 - width


def find_windows(index: Index, texts: pa.Array) -> pd.DataFrame:
    """Windows found in ``texts``: text number, item, start and end in the text, edits."""
    found = []
    for number, part in _numbered(texts):
        strings = [x or "" for x in part.to_pylist()]
        codes = _characters(("\0" * Q).join(strings))
        starts = np.cumsum([0] + [len(x) + Q for x in strings])
        if len(codes) < Q or not len(index.grams):
            continue
        grams = _grams(codes)
        at = np.flatnonzero(index.present[_slots(grams, index.present)])
        key = np.minimum(np.searchsorted(index.grams, grams[at]), len(index.grams) - 1)
        at, key = at[index.grams[key] == grams[at]], key[index.grams[key] == grams[at]]
        # Each shared q-gram, for every window that has it.
        n = index.first[key + 1] - index.first[key]
        entry = np.repeat(index.first[key] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        window, diagonal = index.windows[entry], np.repeat(at, n) - index.places[entry]
        # A match with k edits keeps its q-grams within k diagonals of each other:
        # they all lie in one of the overlapping bands of 2 (k + 1) diagonals.
        k = int(WINDOW * EDITS)
        band = (diagonal + 2 * WINDOW) // (k + 1)
        size = len(codes) + 4 * WINDOW
        keys = np.concatenate([window * size + band, window * size + band - 1])
        keys, shared = np.unique(keys, return_counts=True)
        window, band = keys // size, keys % size
        lengths = index.lengths[window]
        edits = (lengths * EDITS).astype(np.int64)
        # Every edit changes Q q-grams at most.
        enough = shared >= np.maximum(1, lengths + 1 - Q * (edits + 1))
        window, band, edits = window[enough], band[enough], edits[enough]
        for i in range(0, len(window), 2000):
            w, low = window[i : i + 2000], band[i : i + 2000] * (k + 1) - 2 * WINDOW - k
            cost, end = _align(index, w, codes, low, 4 * k + 2)
            good = cost <= edits[i : i + 2000]
            w, cost, end = w[good], cost[good], end[good]
            start = np.maximum(0, end - index.lengths[w])
            text = np.searchsorted(starts, (start + end) // 2, "right") - 1
            found.append(pd.DataFrame({"text": text + number, "item": index.items[w], "start": np.maximum(0, start - starts[text]), "end": end - starts[text], "edits": cost}))
    columns = {"text": "int64", "item": "int64", "start": "int64", "end": "int64", "edits": "int64"}
    return pd.concat(found).astype(columns).drop_duplicates() if found else pd.DataFrame({c: pd.Series(dtype=t) for c, t in columns.items()})


def _numbered(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    number = 0
    for part in parts(texts, PART_BYTES):
        yield number, part
        number += len(part)


def index_blocks(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> list[Index]:
    """Index the benchmark in blocks of bounded size; usually one. Each takes a pass over the documents."""
    require(benchmark, item, text)
    rows = benchmark.select(F.col(item).cast("bigint").alias("item"), F.col(text).alias("text")).dropna()
    blocks = 1 + int(rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // BLOCK_CHARS
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    return [build_index([tuple(r) for r in rows.where(block == i).distinct().sort("item", "text").toLocalIterator()]) for i in range(blocks)]


def find_leaks(df: DataFrame, indexes: list[Index], keep: list[str], text: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it holds, whole or in part.

    Returns the columns ``keep``, ``item_id``, the span (code points, end
    exclusive) from the first to the last window of the item in the text, the
    number of windows, and the edits of the closest one. Case and the kind of
    white space don't count. A window of 64 characters (a shorter item: the whole) may
    have one edit in ten. Verbatim passages are found from 79 characters on, wherever they start. Clean, NULL and empty documents give no row; repeated
    rows give one each.
    """
    require(df, text, *keep)
    names = [f"k{i}" for i in range(len(keep))]
    rows = df.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], F.col(text).alias("text"))
    kept = "".join(f"{n} {df.schema[c].dataType.simpleString()}, " for c, n in zip(keep, names))
    out = None
    for index in indexes:
        sent = df.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = find_windows(sent.value, batch.column("text")).groupby(["text", "item"])
                found = found.agg(start=("start", "min"), end=("end", "max"), windows=("edits", "size"), edits=("edits", "min")).reset_index()
                same = batch.take(pa.array(found.pop("text").to_numpy(np.int64)))
                columns = {n: same.column(n) for n in names}
                yield pa.record_batch(columns | {c: pa.array(found[c].to_numpy(np.int64)) for c in found})

        block = rows.mapInArrow(search, f"{kept}item bigint, start bigint, end bigint, windows bigint, edits bigint")
        out = block if out is None else out.unionByName(block)
    return out.select(*[F.col(n).alias(c) for c, n in zip(keep, names)], F.col("item").alias("item_id"), "start", "end", "windows", "edits")


def drop_leaks(df: DataFrame, indexes: list[Index], text: str = "text") -> DataFrame:
    """Rows of ``df`` that hold no passage of the benchmark, with their columns."""
    for index in indexes:
        df = df.where(_is_clean(df.sparkSession.sparkContext.broadcast(index))(F.col(text)))
    return df


def _is_clean(sent: Broadcast):
    def clean(texts: pa.Array) -> pa.Array:
        good = np.ones(len(texts), bool)
        good[find_windows(sent.value, texts)["text"].to_numpy()] = False
        return pa.array(good)

    return F.arrow_udf(clean, "boolean")
