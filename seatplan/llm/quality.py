"""Quality rules: text statistics, and outliers among them for each language and source."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatplan.llm.rows import free_name, materialize, require
from seatplan.llm.words import parts, split_words, sum_by_text

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = "[#*$%&|<>]"
# Share of a group's rows that the covariance is computed from, and how often it is refined.
CORE_SHARE = 0.75
STEPS = 4
# Squared distance over which a text is an outlier: of texts whose four
# statistics follow a normal distribution, one in 20,000 exceeds it.
CUTOFF = 25.0
# Least spread of each statistic. Most groups hardly vary in some of them, and
# the first symbol or repeated line must not make a text an outlier.
LEAST_SPREADS = [0.45, 0.06, 0.15, 0.15]
MAX_BROADCAST_GROUPS = 100_000


def _repeats(keys: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Marks the entries whose key occurs in the same text more than once."""
    codes, distinct = pd.factorize(keys)
    codes, distinct = pd.factorize(texts.astype(np.int64) * max(1, len(distinct)) + codes)
    return np.bincount(codes, minlength=len(distinct))[codes] > 1 if len(codes) else np.zeros(0, bool)


def count_text(texts: pa.Array) -> pa.Array:
    """The statistics of each whole text; see ``text_statistics``."""
    out = []
    for part in parts(texts):
        part = pc.fill_null(part, "")
        words = split_words(part)
        of, codes = words.texts(), words.codes.astype(np.int64)
        lengths = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)
        covered = np.zeros(len(codes), bool)
        if len(codes) > 2:
            inside = np.flatnonzero(of[2:] == of[:-2])
            pairs = pd.factorize(codes[:-1] * len(lengths) + codes[1:])[0].astype(np.int64)
            windows = inside[_repeats(pairs[inside] * len(lengths) + codes[inside + 2], of[inside])]
            for i in range(3):
                covered[windows + i] = True
        lines = pc.split_pattern(part, "\n")
        line_of, flat = pc.list_parent_indices(lines).to_numpy(), lines.flatten()
        filled = pc.not_equal(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0).to_numpy(zero_copy_only=False)
        line_of, line = line_of[filled], flat.filter(pa.array(filled)).dictionary_encode()
        pairs = pd.unique(line_of.astype(np.int64) * max(1, len(line.dictionary)) + line.indices.to_numpy())
        distinct = np.bincount(pairs // max(1, len(line.dictionary)), minlength=len(part))
        out.append(
            [
                np.diff(words.starts),
                sum_by_text(lengths[codes] if len(codes) else codes, words.starts),
                pc.count_substring_regex(part, SYMBOLS).to_numpy(zero_copy_only=False),
                np.bincount(line_of, minlength=len(part)) - distinct,
                sum_by_text(covered, words.starts),
            ]
        )
    columns = [np.concatenate([x[i] for x in out] or [np.empty(0)]).astype(np.int64) for i in range(len(STATISTICS))]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], STATISTICS)


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text; zeros for NULL.

    ``n_words`` between white space; ``word_chars`` in them; ``n_symbols``;
    ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words in runs of three that the text holds twice or more.
    """
    return F.arrow_udf(count_text, "struct<" + ", ".join(f"{s}: bigint" for s in STATISTICS) + ">")(text)


def _vector() -> list[Column]:
    """Counts as shares, made even by logarithms and roots."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    # The added counts keep the shares of short texts from jumping.
    return [
        F.log1p(200 * F.col("n_symbols") / (chars + 200)),
        F.sqrt(F.col("n_dup_lines") / (words + 50)),
        F.sqrt(F.col("n_repeat_words") / (words + 50)),
        F.log((chars + 250) / (words + 50)),
    ]


def _distance(x: list[Column], centre: str, inverse: str) -> Column:
    """Squared Mahalanobis distance."""
    d = [v - F.element_at(centre, i + 1) for i, v in enumerate(x)]
    return sum(
        (d[i] * d[j] * F.element_at(inverse, i * len(x) + j + 1) for i in range(len(x)) for j in range(len(x))), F.lit(0.0)
    )


def _inverses(batches):
    """Centre and inverse covariance of each group from its sums."""
    for rows in batches:
        centres, inverses = [], []
        for n, s, ss in zip(rows["n"], rows["s"], rows["ss"]):
            p = len(LEAST_SPREADS)
            mean = np.array(s) / n
            spread = np.array(ss).reshape(p, p) - n * np.outer(mean, mean)
            # The core lacks the tails, so its spread is widened.
            cov = 1.6 * spread / n + np.diag(np.square(LEAST_SPREADS))
            centres.append(mean.tolist())
            inverses.append(np.linalg.inv(cov).ravel().tolist())
        yield rows[["group"]].assign(centre=centres, inverse=inverses)


def outlier_distances(df: DataFrame, groups: list[str], x: list[str], distance: str = "distance") -> DataFrame:
    """Add each row's squared Mahalanobis distance from its group's core.

    The core of a group is sought by minimum covariance determinant: start from
    medians, then repeatedly take the three quarters of rows that are nearest and
    compute centre and covariance from these. A step is two aggregates over
    ``df``, which should be materialised; groups of any size are summed in part
    by every task. NULL is a group like any other.
    """
    group = free_name(df, "_group")
    rows = df.withColumn(group, F.xxhash64(*[F.struct(F.col(g).isNull(), F.col(g)) for g in groups]))
    values = [F.col(c) for c in x]
    middle = rows.groupBy(F.col(group).alias("group")).agg(*[F.percentile_approx(c, 0.5, 1000).alias(c) for c in x])
    start = np.diag(1 / np.square(LEAST_SPREADS)).ravel().tolist()
    estimate = materialize(middle.select("group", F.array(*x).alias("centre"), F.lit(start).cast("array<double>").alias("inverse")))
    small = estimate.count() <= MAX_BROADCAST_GROUPS

    def near(estimate: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(estimate) if small else estimate, F.col(group) == F.col("group")).withColumn(
            distance, _distance(values, "centre", "inverse")
        )

    for _ in range(STEPS):
        measured = near(estimate)
        limit = measured.groupBy(F.col("group").alias("of")).agg(F.percentile_approx(distance, CORE_SHARE, 1000).alias("limit"))
        core = measured.join(F.broadcast(limit) if small else limit, F.col("group") == F.col("of")).where(F.col(distance) <= F.col("limit"))
        sums = core.groupBy("group").agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(a) for a in values]).alias("s"),
            F.array(*[F.sum(a * b) for a in values for b in values]).alias("ss"),
        )
        estimate = materialize(sums.mapInPandas(_inverses, "group bigint, centre array<double>, inverse array<double>"))
    return near(estimate).drop(group, "group", "centre", "inverse")


def judge_quality(df: DataFrame, keep: list[str], text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The columns ``keep`` and the statistics of each text, with ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of them in repeated runs of
    three. ``kept``: neither that nor an outlier among the texts of its groups.
    Short texts that pass, long ones, ties and repeated rows are judged alike;
    NULL and empty texts fail; an empty table gives an empty result.
    """
    require(df, text, *keep, *groups)
    names, by, x = [f"k{i}" for i in range(len(keep))], [f"g{i}" for i in range(len(groups))], [f"x{i}" for i in range(len(LEAST_SPREADS))]
    rows = df.select(
        *[F.col(c).alias(n) for c, n in zip(keep, names)],
        *[F.col(c).alias(n) for c, n in zip(groups, by)],
        text_statistics(F.col(text)).alias("statistics"),
    ).select(*names, *by, "statistics.*")
    rows = materialize(rows.withColumns(dict(zip(x, _vector()))))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return outlier_distances(rows, by, x).select(
        *[F.col(n).alias(c) for c, n in zip(keep, names)],
        *STATISTICS,
        failed.alias("base_failed"),
        (~failed & (F.col("distance") <= CUTOFF)).alias("kept"),
        "distance",
    )
