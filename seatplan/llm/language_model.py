"""Log-probabilities of texts under a smoothed n-gram model, held as a weighted automaton with failure arcs."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatplan.llm.rows import materialize, require
from seatplan.llm.words import hash_words, parts, split_words, sum_by_text

# Shares of all training tokens. As shares of a whole, they bound how many words
# and pairs can reach them: 3.4 million words, 1 million arcs.
COMMON_WORD = 3e-7
ARC = 1e-6
# Pairs seen less often say nothing of their own, whatever the size of the corpus.
MIN_PAIR = 2
DISCOUNT = 0.5
# Bits of a map of the pairs in the table, by the first bits of their keys; it saves lookups of pairs that aren't there.
MAP_BITS = 27
# The end of a text is a token; no word can be a space.
END = int(hash_words(pa.array([" "])).view(np.int64)[0])


class LanguageModel(NamedTuple):
    """The arrays are the automaton over common words and pairs; ``table`` has all words and pairs.

    Words are sorted by key. Word i leads to its state, whose arcs are the keys
    ``i * len(words) + j``. A word without an arc takes the state's failure arc
    (``fail``) to the root, which knows every word's own probability; an arc's
    gain is what it adds to that. ``table`` (key, known, base, gain) says the
    same of each word (known = 1) and pair (known = 0).
    """

    table: DataFrame
    tokens: int
    distinct: int
    words: np.ndarray
    word_counts: np.ndarray
    fail: np.ndarray
    arcs: np.ndarray
    arc_gains: np.ndarray
    pair_map: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in the sorted ``keys``; -1 where there is none."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _tokens(part: pa.Array, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and places in ``common`` of a part's tokens, ends of texts included, and where each text starts."""
    words = split_words(part, lower=True)
    keys = hash_words(words.distinct).view(np.int64)
    places = _find(common, np.append(keys, END))
    keys, codes = np.append(keys, END), np.insert(words.codes.astype(np.int64), words.starts[1:], len(keys))
    return keys[codes], places[codes], words.starts + np.arange(len(words.starts))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch.column(0)):
            words = split_words(part, lower=True)
            n = np.bincount(words.codes, minlength=len(words.distinct))
            keys = np.append(hash_words(words.distinct).view(np.int64), END)
            yield pa.record_batch({"key": keys, "n": np.append(n, len(part)).astype(np.int64)})


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch.column(0)):
            words = split_words(part, lower=True)
            keys = np.append(hash_words(words.distinct).view(np.int64), END)
            codes = np.insert(words.codes.astype(np.int64), words.starts[1:], len(keys) - 1)
            inner = codes[:-1] != len(keys) - 1  # no pair spans two texts
            found, n = np.unique(codes[:-1][inner] * len(keys) + codes[1:][inner], return_counts=True)
            yield pa.record_batch({"first": keys[found // len(keys)], "second": keys[found % len(keys)], "n": n.astype(np.int64)})


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One key for two words' keys; ``_pair_key`` gives the same for columns."""
    first = first.view(np.uint64)
    return ((first << np.uint64(21)) | (first >> np.uint64(43))).view(np.int64) ^ second


def _pair_key(first: str, second: str) -> Column:
    turned = F.shiftleft(first, 21).bitwiseOR(F.shiftrightunsigned(first, 43))
    return turned.bitwiseXOR(F.col(second))


def _map_pairs(pairs: DataFrame) -> np.ndarray:
    """The map of ``pairs``, eight bits a byte. It has a fixed size; the fuller it is, the fewer lookups it saves."""
    bit = F.shiftrightunsigned(_pair_key("first", "second"), 64 - MAP_BITS) + 1
    blocks = pairs.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("block"))
    out = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    for block, bits in blocks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit"))).collect():
        out[(block - 1) * len(bits) : block * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def fit_language_model(texts: DataFrame, text: str = "text") -> LanguageModel:
    """Count the words and word pairs of all ``texts`` (A-Z folded; NULL is empty) and build the model.

    Every word and every pair seen at least twice is in a distributed table. The
    automaton, which each task gets, only saves lookups: it holds words and pairs
    by their share of all tokens, so its size is bounded whatever the corpus.
    Pairs are smoothed by absolute discounting.
    """
    require(texts, text)
    texts = texts.select(text)
    counts = texts.mapInArrow(_word_counts, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    counts = materialize(counts)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    pairs = texts.mapInArrow(_pair_counts, "first bigint, second bigint, n bigint").groupBy("first", "second").agg(F.sum("n").alias("n"))
    pairs = materialize(pairs.where(F.col("n") >= MIN_PAIR))
    # What discounting and rare pairs leave of a word's count is free for words that don't follow it in the table.
    taken = pairs.groupBy(F.col("first").alias("key")).agg((F.sum("n") - DISCOUNT * F.count(F.lit(1))).alias("taken"))
    words = materialize(counts.join(taken, "key", "left").select("key", "n", (F.col("n") - F.coalesce("taken", F.lit(0.0))).alias("free")))
    is_common = F.col("n") >= tokens * COMMON_WORD

    def with_word(pairs: DataFrame, side: str, value: str) -> DataFrame:
        """Add a word's ``value``. Common words are sent to every task, so that no key of the shuffle is hot."""
        common, rare = (words.where(x).select(F.col("key").alias(side), F.col(value).alias(f"{side}_{value}")) for x in (is_common, ~is_common))
        common = F.broadcast(common)
        return pairs.join(common, side).unionByName(pairs.join(common, side, "left_anti").join(rare, side))

    own = (F.col("second_n") + 1) / F.lit(tokens + distinct + 1)
    gain = F.log10(1 + (F.col("n") - DISCOUNT) / F.col("first_free") / own)
    gains = lambda pairs: with_word(with_word(pairs, "first", "free"), "second", "n").select("first", "second", gain.alias("gain"))
    common = words.where(is_common).toPandas().sort_values("key")
    keys, n = common["key"].to_numpy(np.int64), common["n"].to_numpy(np.int64)
    arcs = gains(pairs.where(F.col("n") >= tokens * ARC)).toPandas()
    first, second = _find(keys, arcs["first"].to_numpy(np.int64)), _find(keys, arcs["second"].to_numpy(np.int64))
    held = (first >= 0) & (second >= 0)
    arc, arc_gains = (first * len(keys) + second)[held], arcs["gain"].to_numpy(float)[held]
    order = np.argsort(arc)
    table = words.where(~is_common).select(
        "key", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("base"), F.log10(F.col("free") / F.col("n")).alias("gain")
    )
    table = table.unionByName(gains(pairs).select(_pair_key("first", "second").alias("key"), F.lit(0).alias("known"), F.lit(0.0).alias("base"), "gain"))
    fail = np.log10(common["free"].to_numpy(float) / n)
    return LanguageModel(table, tokens, distinct, keys, n, fail, arc[order], arc_gains[order], _map_pairs(pairs))


def score_texts(df: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """Score each whole text; returns the columns ``keep`` and these:

    ``n_tokens`` (words and the end), ``n_known`` (those seen in training),
    ``base_score`` and ``score``: log10 probabilities with every token by itself,
    count plus one over all, and by the automaton. NULL and empty texts have the
    end alone; repeated rows are scored each for itself; an empty table gives
    an empty result.

    The automaton reads a text once from left to right. Its state is the last
    word; the arcs taken and failed add up. Words and pairs that are too rare for
    it are looked up in the table by a join, and add to the same sums. None of
    them can be frequent, so no key is hot.
    """
    require(df, text, *keep)
    names = [f"k{i}" for i in range(len(keep))]
    rows = df.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], F.col(text).alias("text")).withColumn("row", F.monotonically_increasing_id())
    sent = df.sparkSession.sparkContext.broadcast(model._replace(table=None))
    total = model.tokens + model.distinct + 1

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for batch in batches:
            start = 0
            for part in parts(batch.column("text")):
                keys, at, starts = _tokens(part, m.words)
                rare, inner = at < 0, np.ones(len(at), bool)
                inner[starts[:-1]] = False
                before = np.concatenate([[-1], at[:-1]])
                before[~inner] = -1
                own, failed = np.full(len(at), -np.log10(total)), np.zeros(len(at))
                own[~rare] += np.log10(m.word_counts[at[~rare]] + 1)
                failed[before >= 0] = m.fail[before[before >= 0]]
                arc = _find(m.arcs, np.where(rare | (before < 0), -1, before * len(m.words) + at))
                failed[arc >= 0] += m.arc_gains[arc[arc >= 0]]
                # What the automaton lacks: rare words, and pairs without an arc.
                pairs = _pair_keys(np.roll(keys, 1), keys)
                bit = pairs.view(np.uint64) >> np.uint64(64 - MAP_BITS)
                mapped = (m.pair_map[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                asked = np.column_stack([rare, inner & (arc < 0) & mapped])
                wanted = np.column_stack([keys, pairs])[asked]
                ends = np.concatenate([[0], np.cumsum(asked.sum(axis=1))])[starts]
                n = np.diff(starts)
                values = {
                    "n_tokens": n,
                    "n_common": sum_by_text(~rare, starts).astype(np.int64),
                    "base": sum_by_text(own, starts),
                    "gain": sum_by_text(failed, starts),
                    "asked": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(wanted)),
                }
                same = batch.slice(start, len(part))
                start += len(part)
                yield pa.record_batch({**{c: same.column(c) for c in [*names, "row"]}, **values})

    kept = ", ".join(f"{n} {df.schema[c].dataType.simpleString()}" for c, n in zip(keep, names))
    walked = rows.mapInArrow(walk, f"{kept}, row bigint, n_tokens bigint, n_common bigint, base double, gain double, asked array<bigint>")
    # One row for the text itself, under a key of its own, and one for each word and pair to look up.
    head = F.struct(*names, "n_tokens", "n_common", "base", "gain")
    keys = F.concat(F.array(F.lit(None).cast("bigint")), "asked")
    looked = (
        walked.select("row", head.alias("head"), F.posexplode(keys).alias("place", "key"))
        .withColumn("head", F.when(F.col("place") == 0, F.col("head")))
        .withColumn("key", F.coalesce("key", F.xxhash64("row")))
        .drop("place")
        .join(model.table, "key", "left")
        .where("head is not null or known is not null")
    )
    of_asked = lambda c: F.coalesce(F.sum(F.when(F.col("head").isNull(), F.col(c))), F.lit(0))
    return (
        looked.groupBy("row")
        .agg(F.max("head").alias("head"), *[of_asked(c).alias(c) for c in ("known", "base", "gain")])
        .select(
            *[F.col(f"head.{n}").alias(c) for c, n in zip(keep, names)],
            F.col("head.n_tokens").alias("n_tokens"),
            (F.col("head.n_common") + F.col("known")).alias("n_known"),
            (F.col("head.base") + F.col("base")).alias("base_score"),
            (F.col("head.base") + F.col("base") + F.col("head.gain") + F.col("gain")).alias("score"),
        )
    )
