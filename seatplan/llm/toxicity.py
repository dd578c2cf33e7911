"""Toxicity scores from class-conditional Kneser-Ney models of how words are spelled."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.llm.rows import free_name, require
from seatplan.llm.words import parts, split_words, sum_by_text

# Letters in a gram; marks before and after each word.
ORDER = 5
BEFORE, AFTER = "\x02", "\x03"
DISCOUNT = 0.75
# A word whose log-likelihood ratio exceeds this speaks for toxic text by itself.
STRONG = 2.5
FEATURES = 4
# Every text counts as this many words longer, so that a few words don't pass for a whole text.
PRIOR_WORDS = 20
# Most labelled documents that the model is fitted to, about; a seeded sample beyond.
MAX_LABELLED = 60_000
# Grams seen less often say nothing of their own; they take the shared counts.
MIN_COUNT = 3


class ToxicityModel(NamedTuple):
    """Log-likelihood ratios (toxic to ordinary) by gram and by context, and the calibration of a text's features."""

    grams: np.ndarray
    gram_ratios: np.ndarray
    contexts: np.ndarray
    context_ratios: np.ndarray
    calibration: np.ndarray


def _hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` characters that start at each place."""
    out = np.zeros(max(0, len(codes) - length + 1), np.uint64)
    for i in range(length):
        out = (out + codes[i : i + len(out)].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _codes(words: list[str]) -> np.ndarray:
    edge = BEFORE * (ORDER - 1)
    return np.frombuffer((edge + (AFTER + edge).join(words) + AFTER).encode("utf-32-le", "surrogatepass"), np.uint32)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of ``wanted`` in the sorted ``keys``; NaN where there is none."""
    if not len(keys):
        return np.full(len(wanted), np.nan)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], np.nan)


def word_ratios(model: ToxicityModel, words: list[str]) -> np.ndarray:
    """Log-likelihood of each word as toxic text writes it, less that as ordinary text does."""
    if not words:
        return np.empty(0)
    codes = _codes(words)
    ratios = _look_up(model.grams, model.gram_ratios, _hashes(codes, ORDER))
    unseen = np.isnan(ratios)
    known = _look_up(model.contexts, model.context_ratios, _hashes(codes[:-1], ORDER - 1)[unseen])
    ratios[unseen] = np.nan_to_num(known)
    last = codes[ORDER - 1 :]
    ratios[last == ord(BEFORE)] = 0
    ends = np.flatnonzero(last == ord(AFTER))
    if len(ends) != len(words):  # a text holds the mark itself
        return np.concatenate([word_ratios(model, [w.replace(BEFORE, " ").replace(AFTER, " ")]) for w in words])
    return sum_by_text(ratios, np.concatenate([[0], ends + 1]))


def text_features(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """How much likelier toxic text is to have each text's words than ordinary text: log-likelihoods compared.

    The first feature compares the whole text, normalised by its length in
    words. In a long text plain words would hide a single insult, so there are
    also the same comparison for the strongest word alone, that of the words over
    ``STRONG`` by the root of the length, and the length. Without words all are 0.
    """
    out = []
    for part in parts(texts):
        words = split_words(pc.utf8_lower(part))
        ratios = word_ratios(model, words.distinct.to_pylist())
        # Each word of a text counts once, as in the models.
        pairs = pd.unique(words.texts() * max(1, len(ratios)) + words.codes)
        text, count = pairs // max(1, len(ratios)), np.diff(words.starts)
        ratios = ratios[pairs % max(1, len(ratios))]
        most = np.zeros(len(count))
        np.maximum.at(most, text, ratios)
        strong = np.bincount(text, np.maximum(ratios - STRONG, 0), len(count)) / np.sqrt(count + PRIOR_WORDS)
        whole = np.bincount(text, ratios, len(count)) / (count + PRIOR_WORDS)
        out.append(np.column_stack([whole, most, strong, np.log1p(count)]))
    return np.concatenate(out) if out else np.zeros((0, FEATURES))


def _shared(grams: pd.Series) -> np.ndarray:
    """Probability of each gram's last letter after the letters between, from both classes' continuations."""
    ends = grams.str.slice(1)
    if not len(ends.iloc[0]):
        return np.full(len(grams), 1 / max(1, grams.nunique()))
    kinds = pd.DataFrame({"end": ends, "head": ends.str.slice(0, -1)})
    types = kinds.groupby("end", sort=False).agg(head=("head", "first"), n=("head", "size")).reset_index()
    by_head = types.groupby("head")["n"].agg(["sum", "size"])
    total, after = by_head["sum"].reindex(types["head"]).to_numpy(), by_head["size"].reindex(types["head"]).to_numpy()
    lower = _shared(types["end"]) if len(types["end"].iloc[0]) > 1 else np.full(len(types), 1 / len(types))
    p = np.maximum(types["n"].to_numpy() - DISCOUNT, 0) / total + DISCOUNT * after / total * lower
    return pd.Series(p, types["end"]).reindex(ends).to_numpy()


def _fit_ratios(counts: pd.DataFrame) -> ToxicityModel:
    """The two models from the gram counts (gram, toxic, ordinary), as ratios."""
    if counts.empty:
        none = np.empty(0)
        return ToxicityModel(none.astype(np.uint64), none, none.astype(np.uint64), none, np.zeros(FEATURES + 1))
    counts = counts.sort_values("gram", ignore_index=True)
    shared = _shared(counts["gram"])
    context = counts["gram"].str.slice(0, -1)
    likelihood, weight = {}, {}
    for kind in ("toxic", "ordinary"):
        n = counts[kind].to_numpy(float)
        by = pd.DataFrame({"n": n, "seen": n > 0}).groupby(context, sort=True).sum()
        weight[kind] = np.where(by["n"] > 0, DISCOUNT * by["seen"] / by["n"].clip(lower=1), 1.0)
        total = by["n"].reindex(context).to_numpy()
        back = pd.Series(weight[kind], by.index).reindex(context).to_numpy()
        likelihood[kind] = np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1) + back * shared
    codes = lambda texts: np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    grams = _hashes(codes(counts["gram"]), ORDER)[::ORDER]
    contexts = _hashes(codes(by.index), ORDER - 1)[:: ORDER - 1]
    keep = np.flatnonzero((counts["toxic"] + counts["ordinary"]).to_numpy() >= MIN_COUNT)
    keep = keep[np.argsort(grams[keep])]
    order = np.argsort(contexts)
    ratios = np.log(likelihood["toxic"]) - np.log(likelihood["ordinary"])
    back_ratios = np.log(np.maximum(weight["toxic"], 1e-9)) - np.log(np.maximum(weight["ordinary"], 1e-9))
    return ToxicityModel(grams[keep], ratios[keep], contexts[order], back_ratios[order], np.zeros(FEATURES + 1))


def _calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on standardised features, with a small ridge, by Newton's method."""
    if not len(y):
        return np.zeros(FEATURES + 1)
    scale = np.maximum(x.std(axis=0), 1e-6)
    rows, beta = np.column_stack([np.ones(len(x)), x / scale]), np.zeros(FEATURES + 1)
    ridge = np.diag([1e-6] + [0.05] * FEATURES)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge, rows.T @ (y - p) - ridge @ beta)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return np.array([beta[0], *(beta[1:] / scale)])


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit the models to labelled texts; rows with a NULL label or text don't count.

    Of each 4 rows, 3 give the counts of both classes and one the calibration.
    Letters are predicted from the 4 before them, within a word. What a class
    has rarely seen backs off to continuation counts that both classes share,
    so that rare spellings weigh the same on both sides. Without rows every
    score is 0.5.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic")).dropna()
    total = rows.count()
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    rows = rows.where(draw < int(1_000_000 * min(1.0, max_labelled / max(total, 1)))).withColumn("fold", F.pmod(draw, F.lit(4)))
    # A word counts once for each text, so that one text that repeats a word doesn't speak for its class.
    word = F.explode(F.array_distinct(F.split(F.lower("text"), "[\\x20\\x09-\\x0D]+")))
    words = (
        rows.where("fold > 0")
        .select(word.alias("word"), "toxic")
        .where("word <> ''")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    )
    padded = F.concat(F.lit(BEFORE * (ORDER - 1)), F.translate("word", BEFORE + AFTER, "  "), F.lit(AFTER))
    grams = (
        words.withColumn("word", padded)
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("word") - (ORDER - 1))))
        .groupBy(F.substring("word", F.col("at"), F.lit(ORDER)).alias("gram"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )
    model = _fit_ratios(grams.toPandas())
    feature = F.arrow_udf(lambda texts: pa.array(list(text_features(model, texts)), pa.list_(pa.float64())), "array<double>")
    held = rows.where("fold = 0").select(feature("text").alias("x"), "toxic").toPandas()
    x = np.array(held["x"].tolist()).reshape(-1, FEATURES)
    return model._replace(calibration=_calibrate(x, held["toxic"].to_numpy(float)))


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1 for each whole text; higher: likelier toxic.

    NULL, empty and blank texts score like texts whose words say nothing. Equal
    texts score alike. An existing column ``score`` is replaced.
    """
    require(df, text)
    sent = df.sparkSession.sparkContext.broadcast(model)

    def scores(texts: pa.Array) -> pa.Array:
        model = sent.value
        logit = model.calibration[0] + text_features(model, texts) @ model.calibration[1:]
        return pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))), pa.float64())

    return df.withColumn(score, F.arrow_udf(scores, "double")(F.col(text)))


def drop_toxic(df: DataFrame, model: ToxicityModel, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """Rows of ``df`` whose text scores under ``threshold``, with their columns."""
    score = free_name(df, "_toxicity")
    return score_toxicity(df, model, text, score).where(F.col(score) < threshold).drop(score)
