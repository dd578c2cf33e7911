"""Spelling variants: words one letter apart, and the spelling that is most common.

Of two such words, a stretch of letters may differ and the rest is the same.
Words are therefore brought together by what is left of them without one
stretch, for each stretch in turn. What comes together is searched with a
bit-sliced index: for every position and letter, a bitset of the words that have
this letter there. One pass over the letters of a word keeps three bitsets: the
words equal so far, those with one letter replaced, and those that have one
letter more and go on a position later.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatplan.llm.rows import materialize
from seatplan.llm.words import parts, split_words

NOT_LETTERS = r"[^A-Za-z\x{C0}-\x{FF}]+"
# Letters of a stretch, and the most stretches that a word is cut into.
STRETCH, MOST_STRETCHES = 4, 8
# Words searched at a time, unless more of them belong together; and bits of a bitset matrix.
BLOCK = 1024
MATRIX_BITS = 1 << 26


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` for the runs of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are folded."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in parts(batch["text"]):
                words = split_words(pc.replace_substring_regex(texts, NOT_LETTERS, " "), lower=True)
                counts = np.bincount(words.codes, minlength=len(words.distinct))
                yield pa.RecordBatch.from_arrays([words.distinct, pa.array(counts)], ["word", "n"])

    texts = docs.select(F.coalesce(docs[text], F.lit("")).alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _stretches(length: Column) -> Column:
    return F.least(F.greatest(F.ceil(length / STRETCH), F.lit(2)), F.lit(MOST_STRETCHES)).cast("int")


def _keyed(words: DataFrame) -> DataFrame:
    """Each word under its rest without each stretch, as a word of its own length and as one that is a letter longer."""
    size = F.char_length("word")
    short = words.withColumn("short", F.explode(F.array(size - 1, size))).where("short > 0")
    cut = short.withColumn("count", _stretches(F.col("short"))).withColumn("stretch", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
    edge = lambda i: F.floor(i * F.col("short") / F.col("count")).cast("int")
    cut = cut.withColumn("low", edge(F.col("stretch"))).withColumn("high", edge(F.col("stretch") + 1))
    left = F.substring("word", F.lit(1), F.col("low"))
    right = F.substring("word", F.col("high") + 1 + size - F.col("short"), size)
    return cut.select("word", "n", "short", "low", "high", F.xxhash64("short", "stretch", left, right).alias("rest"))


def _letters(words: list[str], width: int) -> np.ndarray:
    """Code points of the words, one row each, padded with -1."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.full((len(words), width), -1, np.int32)
    letters[np.arange(width) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.int32)
    return letters


def near_pairs(words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of words that are one letter apart, where one of the two has ``size`` letters and the other no fewer.

    ``words`` have ``size`` letters or one more.
    """
    letters = _letters(words, size + 1)
    longer = letters[:, size] >= 0
    queries = np.flatnonzero(~longer)
    words_of_bits = -(-len(words) // 64)

    def bitsets(rows: np.ndarray) -> np.ndarray:
        packed = np.packbits(rows, axis=-1, bitorder="little")
        return np.pad(packed, [(0, 0)] * (rows.ndim - 1) + [(0, words_of_bits * 8 - packed.shape[-1])]).view(np.uint64)

    is_longer, is_word = bitsets(longer), bitsets(np.ones(len(words), bool))
    found = []
    step = max(1, MATRIX_BITS // (words_of_bits * 64))
    for start in range(0, len(queries), step):
        asked = letters[queries[start : start + step]]
        same = np.broadcast_to(is_word, (len(asked), words_of_bits))
        replaced = added = np.zeros((len(asked), words_of_bits), np.uint64)
        for i in range(size):
            kinds, kind = np.unique(asked[:, i], return_inverse=True)
            here = bitsets(letters[:, i] == kinds[:, None])[kind]
            next_one = bitsets(letters[:, i + 1] == kinds[:, None])[kind]
            replaced = (replaced & here) | (same & ~here)
            added = (added | same) & next_one
            same = same & here
        near = (replaced & ~is_longer) | ((added | same) & is_longer)
        query, word = np.nonzero(near)
        bits = np.unpackbits(near[query, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        which, bit = np.nonzero(bits)
        found.append((queries[start + query[which]], word[which] * 64 + bit))
    a, b = (np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in (0, 1))
    return a, b


def _search(rows: pa.Table) -> pa.RecordBatch:
    """For each word with near ones among those of the same rest, how many, and the most common of them."""
    words = rows["word"].to_pylist()
    n, short, low, high, rest = (rows[c].to_numpy() for c in ("n", "short", "low", "high", "rest"))
    size = int(short[0])
    a, b = near_pairs(words, size)
    together = rest[a] == rest[b]
    a, b = a[together], b[together]
    # Several stretches may bring two words together; the one with their first difference counts.
    letters = _letters(words, size + 1)
    first = np.argmax(letters[a] != letters[b], axis=1)
    counts = (low[a] <= first) & ((first < high[a]) | (high[a] == size))
    a, b = a[counts], b[counts]
    longer = letters[b, size] >= 0
    a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
    order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])), np.int64)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    best = np.full(len(words), len(words))
    np.minimum.at(best, a, place[b])
    with_near = np.flatnonzero(best < len(words))
    best = order[best[with_near]]
    spelled = lambda places: pa.array([words[i] for i in places], pa.string())
    n_near = np.bincount(a, minlength=len(words))[with_near]
    return pa.RecordBatch.from_arrays([spelled(with_near), pa.array(n_near), spelled(best), pa.array(n[best])], ["word", "n_near", "near", "near_n"])


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search rows that are sorted by ``short`` and ``rest``, a block of one ``short`` at a time. Equal ``rest`` stay together."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        last = batch is None
        held += [] if last else [batch]
        if not sum(map(len, held)):
            continue
        rows = pa.Table.from_batches(held).combine_chunks()
        short, rest = rows["short"].to_numpy(), rows["rest"].to_numpy()
        edges = np.flatnonzero((np.diff(short) != 0) | (np.diff(rest) != 0)) + 1
        start = end = 0
        # The last words may go on in the next batch.
        for edge in [*edges, len(rows)] if last else edges:
            if end > start and (edge - start > BLOCK or short[edge - 1] != short[start]):
                yield _search(rows.slice(start, end - start))
                start = end
            end = edge
        if end > start:
            yield _search(rows.slice(start, end - start))
        held = rows.slice(end).to_batches()


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the end of the chain of forms that starts at the word. Every step doubles the distance."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        joined = materialize(roots.join(further, "root", "left"))
        if joined.where(F.col("_further").isNotNull()).isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("_further", "root").alias("root"))


def group_spellings(counts: DataFrame, shortest: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """The common spelling of each word in ``counts``, a table of ``word`` and ``n``.

    Words of ``shortest`` letters and ``min_count`` occurrences take part.
    ``n_near`` of them differ from a word by one letter inserted, deleted or
    replaced. Its ``form`` is the most common of these (the first in code-point
    order among equals), if that is ``times`` as common as the word, else NULL.
    ``root`` follows the forms to the end. Rows for the same word add up; NULL
    and empty words are left out; an empty table gives no rows.
    """
    taking_part = counts.where(F.char_length("word") >= shortest).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = materialize(taking_part.where(F.col("n") >= min_count))
    keyed = _keyed(words).where(F.col("short") >= shortest)
    together = keyed.repartition("short", "rest").sortWithinPartitions("short", "rest")
    found = together.mapInArrow(_search_blocks, "word string, n_near long, near string, near_n long")
    nearest = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), nearest.alias("nearest"))
    has_form = -F.col("nearest.n") >= F.col("n") * times
    formed = materialize(
        words.join(near, "word", "left").select(
            "word",
            F.when(has_form, F.col("nearest.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(has_form, -F.col("nearest.n")).alias("form_n"),
        )
    )
    roots = _follow(formed.where(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
