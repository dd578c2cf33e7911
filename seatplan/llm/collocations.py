"""Collocations: phrases that occur far more often than their parts would lead one to expect.

Every word opens one window: itself and the words after it in its piece of
text, padded where the piece ends. Only these longest windows are counted. A
phrase is the beginning of windows, so Spark's ROLLUP gets the count of every
shorter phrase as a subtotal of theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatplan.llm.rows import materialize, number_rows
from seatplan.llm.words import hash_words, parts, split_words
from seatplan.operators.common import lookup

# Words that tasks know by a short number, the most frequent ones. Others go by their hash, which takes more room.
KNOWN_WORDS = 2_000_000
# Punctuation and line breaks end a piece.
BREAKS = r"[.,;:!?\n\x0B\f\r]+"
UNDETERMINED = "und"
# Bytes of text whose windows are counted at a time.
PART_BYTES = 3_000_000


class _Pieces(NamedTuple):
    """Words of several texts without the breaks. Neighbours belong together where ``piece`` is equal."""

    text: np.ndarray
    piece: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


class _KnownWords(NamedTuple):
    """Sorted hashes of frequent words and their numbers from 1. ``complete``: all other words are rare."""

    hashes: np.ndarray
    numbers: np.ndarray
    complete: bool

    def encode(self, words: pa.Array) -> np.ndarray:
        """A number for each word; rare ones get 0, the padding."""
        hashes = hash_words(words)
        others = np.zeros(len(hashes), np.int64) if self.complete else (hashes | np.uint64(1 << 63)).view(np.int64)
        if not len(self.hashes):
            return others
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, self.numbers[place], others)


def _split_pieces(texts: pa.Array) -> _Pieces:
    # A dot can't be part of a word, so it stands for any break.
    words = split_words(pc.replace_substring_regex(pc.ascii_lower(texts), BREAKS, " . "))
    stop = words.distinct.index(".").as_py()
    text, stops = words.texts(), words.codes == stop
    piece = text + np.cumsum(stops)
    return _Pieces(text[~stops], piece[~stops], words.codes[~stops], words.distinct)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words of each language in every part of a batch."""
    for batch in batches:
        start = 0
        for texts in parts(batch["text"], PART_BYTES):
            langs = batch["lang"].slice(start, len(texts)).dictionary_encode()
            start += len(texts)
            words = _split_pieces(texts)
            width = max(1, len(words.distinct))
            pairs, counts = np.unique(langs.indices.to_numpy()[words.text].astype(np.int64) * width + words.codes, return_counts=True)
            lang, word = np.divmod(pairs, width)
            hashes = hash_words(words.distinct)[word].view(np.int64)
            columns = [langs.dictionary.take(pa.array(lang)), words.distinct.take(pa.array(word)), pa.array(hashes), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "hash", "n"])


def _distinct_rows(columns: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row of several columns of numbers below ``width`` first stands, and how often it does."""
    key, size = columns[0], width
    for column in columns[1:]:
        if size * width >= 2**63:
            kinds, key = np.unique(key, return_inverse=True)
            size = len(kinds)
        key, size = key * width + column, size * width
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return first, counts


def _windows(known: Broadcast, longest: int):
    """Function for ``mapInArrow``: how often each window of ``longest`` words occurs in a part of a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in parts(batch["text"], PART_BYTES):
                langs = batch["lang"].slice(start, len(texts)).dictionary_encode()
                start += len(texts)
                words = _split_pieces(texts)
                # The padding is a word of its own, as are all rare words.
                numbers = np.append(known.value.encode(words.distinct), 0)
                padding = len(numbers) - 1
                window = [np.where(numbers[words.codes] == 0, padding, words.codes)]
                for ahead in range(1, longest):
                    lead = np.full(len(words.codes), padding)
                    joined = (words.piece[ahead:] == words.piece[:-ahead]) & (window[-1][:-ahead] != padding)
                    lead[:-ahead] = np.where(joined, window[0][ahead:], padding)
                    window.append(lead)
                lang = langs.indices.to_numpy()[words.text].astype(np.int64)
                first, counts = _distinct_rows([lang, *window], max(len(numbers), len(langs.dictionary)))
                columns = [langs.dictionary.take(pa.array(lang[first])), *(pa.array(numbers[w[first]]) for w in window), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", *(f"w{i}" for i in range(longest)), "n"])

    return run


def _know_words(texts: DataFrame, min_count: int, most: int) -> tuple[DataFrame, Broadcast]:
    """Words seen ``min_count`` times in a language, with their numbers, and the first ``most`` of them for tasks."""
    counted = texts.mapInArrow(_count_words, "lang long, word string, hash long, n long")
    frequent = (
        counted.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        .groupBy("word", "hash").agg(F.sum("n").alias("n"))
    )
    numbered, total = number_rows(frequent, "number", [F.desc("n"), F.asc("word")])
    first = numbered.where(F.col("number") < most).select("hash", "number").toPandas()
    hashes = first["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    known = _KnownWords(hashes[order], first["number"].to_numpy(np.int64)[order] + 1, total <= most)
    number = F.when(F.col("number") < most, F.col("number") + 1).otherwise(F.col("hash").bitwiseOR(F.lit(-(2**63))))
    return numbered.select(number.alias("number"), "word"), texts.sparkSession.sparkContext.broadcast(known)


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(15,0)")


def find_collocations(
    docs: DataFrame,
    longest: int = 3,
    min_count: int = 10,
    absorbed: int = 50,
    top: int = 2000,
    text: str = "text",
    lang: str = "lang",
    known_words: int = KNOWN_WORDS,
) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language.

    Words stand between spaces and tabs, with A-Z in lower case; phrases don't
    cross ``.,;:!?`` or line breaks. A phrase counts if it occurs ``min_count``
    times (``a``). Cut in two, its parts occur ``l`` and ``r`` times; ``score``
    is a million times a*a / (l*r), rounded down, at the cut where that is
    lowest (the first such). Phrases go if ``absorbed`` percent of their
    occurrences lie in one longer phrase. ``n`` counts the words of the language.

    Returns lang, rank, phrase, a, l, r, n and score, ranked by score, then a,
    then phrase. NULL and empty texts hold no words; a NULL language is
    ``und``; repeated rows count each time; an empty table gives no rows.
    """
    if longest < 2:
        raise ValueError("longest must be at least 2")
    name = F.coalesce(docs[lang].cast("string"), F.lit(UNDETERMINED))
    texts = docs.select(F.coalesce(docs[text], F.lit("")).alias("text"), F.xxhash64(name).alias("lang"))
    names = docs.select(F.xxhash64(name).alias("lang"), name.alias("name")).distinct()
    words, known = _know_words(texts, min_count, known_words)
    slots = [f"w{i}" for i in range(longest)]
    windows = texts.mapInArrow(_windows(known, longest), "lang long, " + ", ".join(f"{w} long" for w in [*slots, "n"]))

    # A subtotal has NULL for the words it sums over; a padded window is counted as the shorter phrase that it is.
    sums = windows.rollup("lang", *slots).agg(F.sum("n").alias("n"))
    filled = F.filter(F.array(*slots), lambda w: w.isNotNull())
    sums = sums.select("lang", filled.alias("phrase"), "n").where(F.col("lang").isNotNull() & ~F.array_contains("phrase", F.lit(0).cast("long")))
    counts = materialize(sums.where((F.size("phrase") == 0) | (F.col("n") >= min_count)))

    totals = counts.where(F.size("phrase") == 0).select("lang", F.col("n").alias("total")).join(names, "lang")
    phrases = counts.where(F.size("phrase") > 0)
    part = lambda side: phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(f"n_{side}"))
    length = F.size("phrase")
    cuts = phrases.where(length > 1).withColumn("cut", F.explode(F.sequence(F.lit(1), length - 1)))
    cuts = cuts.withColumn("first", F.slice("phrase", 1, F.col("cut"))).withColumn("rest", F.slice("phrase", F.col("cut") + 1, length))
    a, l, r = _exact("n"), _exact("n_first"), _exact("n_rest")
    cuts = cuts.join(part("first"), ["lang", "first"]).join(part("rest"), ["lang", "rest"])
    cuts = cuts.withColumn("a2", F.lit(1_000_000).cast("decimal(7,0)") * a * a).withColumn("lr", l * r)
    lowest = F.min(F.struct(F.expr("a2 div lr").alias("score"), "cut", F.col("n_first").alias("l"), F.col("n_rest").alias("r")))
    scored = cuts.groupBy("lang", "phrase").agg(F.max("n").alias("a"), lowest.alias("at")).select("lang", "phrase", "a", "at.*")

    # A phrase inside a much longer one also lies in one that is longer by a word and at least as frequent.
    inner = F.array(F.slice("phrase", 1, length - 1), F.slice("phrase", 2, length - 1))
    outer = phrases.where(length > 2).select("lang", F.explode(inner).alias("phrase"), "n")
    outer = outer.groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    kept = scored.join(outer, ["lang", "phrase"], "left").where(F.coalesce(F.col("most") * 100 < F.col("a") * absorbed, F.lit(True)))

    # Words are spelled out only for phrases that can still get a rank; ties at the end all stay until then.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    ahead = kept.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top).drop("rank")
    spelled = (
        ahead.select("*", F.posexplode("phrase").alias("place", "number"))
        .join(words, "number")
        .groupBy("lang", "phrase", "a", "l", "r", "score")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("spelled"))
        .select("lang", F.col("spelled").alias("phrase"), "a", "l", "r", "score")
    )
    ranked = spelled.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= top).join(lookup(totals), "lang").select(
        F.col("name").alias("lang"), "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )
