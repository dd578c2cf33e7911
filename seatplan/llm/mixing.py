"""Mix sources to target weights, repeating small sources up to a number of epochs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seatplan.llm.rows import free_name, materialize, require, row_hash

# Rows of a source that one bucket of its seeded order holds on average, and
# the most buckets of a source. Only one bucket per source is sorted.
BUCKET_ROWS = 1000
MAX_BUCKETS = 2**20
# Most row hashes and sources that are sent to every task; beyond, a shuffle joins them.
MAX_BROADCAST_VALUES = 2_000_000

WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: str):
    """Words between white space; none for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)).cast("bigint"), F.lit(0).cast("bigint"))


def fill_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target``: the share of ``budget`` of each row (size, weight), by capped water-filling.

    Sources whose share by weight exceeds ``max_epochs`` times their size are
    clamped there and the excess is shared anew by weight, until all fit. Each
    pass is one aggregate, whatever the number of sources.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    rate = 0.0
    while True:
        full = cap <= F.lit(rate) * F.col("weight")
        clamped, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        before, rate = rate, (budget - clamped) / weight if weight > 0 else float("inf")
        if rate <= before or rate == float("inf"):
            break
    return sources.withColumn("target", cap if rate == float("inf") else F.least(cap, F.lit(rate) * F.col("weight")))


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows of one bucket, in seeded order, that fit into what its source still lacks."""
    lack, taken, left = float(rows["lack"].iloc[0]), [], []
    for key, size in rows.sort_values("key")[["key", "size"]].itertuples(index=False):
        if size <= lack:
            taken.append(key)
            lack -= size
        else:
            left.append((size, key))
    if left and min(left)[0] - lack < lack:  # one more comes closer than none
        taken.append(min(left)[1])
    return pd.DataFrame({"source": rows["source"].iloc[:1], "chosen": [taken]})


def mix_sources(
    df: DataFrame,
    weights: DataFrame,
    size: str,
    source: str = "source",
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add how often the mix takes each row (``repeats``), with ``source_size`` and ``target``.

    ``weights`` (source, weight) has one row for each source; a source that it
    lacks gets nothing. The mix is ``share`` times the sum of ``size``; see
    ``fill_targets``. A source's whole epochs take every row; the fraction that
    is left takes rows in a seeded order, cut where the target is met. The cut
    looks at one bucket of about 1,000 rows for each source, so a source of any
    size is never sorted or gathered.

    NULL is a source of its own. Rows of size 0 or NULL count as 0 and come with
    whole epochs only. Rows that are equal in all columns are taken alike. An
    empty table gives an empty result. Existing columns of the added names are
    replaced.
    """
    require(df, size, source)
    df = df.drop(*[c for c in ("source_size", "target", "repeats") if c not in (size, source)])
    key, epochs, buckets, cut, chosen, other = (free_name(df, f"_{x}") for x in ("key", "epochs", "buckets", "cut", "chosen", "source_"))
    keyed = df.withColumn(key, row_hash(df, seed))
    amount = F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("bigint")
    rows = materialize(keyed.select(F.col(source).alias("source"), amount.alias("size"), F.col(key).alias("key")))
    sources = rows.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size"))
    weights = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double"))
    sources = materialize(
        sources.join(weights, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").fillna(0.0, ["weight"])
    )
    total = sources.agg(F.sum("size")).first()[0] or 0
    plan = (
        fill_targets(sources, share * total, max_epochs)
        .withColumn("epochs", F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size") + 1e-9)).otherwise(0).cast("int"))
        .withColumn("lack", F.greatest(F.col("target") - F.col("epochs") * F.col("size"), F.lit(0.0)))
        .withColumn("buckets", F.least(F.ceil(F.col("rows") / BUCKET_ROWS), F.lit(MAX_BUCKETS)))
    )
    plan = materialize(plan.select("source", F.col("size").alias("source_size"), "target", "epochs", "lack", "buckets"))
    small = plan.count() <= MAX_BROADCAST_VALUES // 10
    near = F.broadcast(plan) if small else plan
    near = near.where("lack > 0").withColumnRenamed("source", "_source")
    dealt = rows.join(near, F.col("source").eqNullSafe(F.col("_source"))).withColumn("bucket", F.pmod("key", "buckets"))
    running = Window.partitionBy("source").orderBy("bucket")
    cuts = (
        dealt.groupBy("source", "bucket", "lack")
        .agg(F.sum("size").alias("size"))
        .withColumn("upto", F.sum("size").over(running))
        .where("upto >= lack")
        .groupBy("source")
        .agg(F.min_by(F.struct("bucket", (F.col("lack") - F.col("upto") + F.col("size")).alias("lack")), "bucket").alias("cut"))
        .select(F.col("source").alias("_cut_source"), "cut")
    )
    edge = (
        dealt.drop("lack")
        .join(F.broadcast(cuts) if small else cuts, F.col("source").eqNullSafe(F.col("_cut_source")) & (F.col("bucket") == F.col("cut.bucket")))
        .groupBy("source", "key", F.col("cut.lack").alias("lack"))
        .agg(F.sum("size").cast("double").alias("size"))
    )
    kind = df.schema[source].dataType.simpleString()
    filled = edge.groupBy("source").applyInPandas(_fill, f"source {kind}, chosen array<bigint>")
    plan = materialize(
        plan.join(cuts, F.col("source").eqNullSafe(F.col("_cut_source")), "left")
        .join(filled.withColumnRenamed("source", "_filled"), F.col("source").eqNullSafe(F.col("_filled")), "left")
        .select(
            F.col("source").alias(other),
            "source_size",
            "target",
            F.col("epochs").alias(epochs),
            F.col("buckets").alias(buckets),
            F.coalesce("cut.bucket", F.when(F.col("lack") > 0, F.col("buckets")).otherwise(-1)).alias(cut),
            F.coalesce("chosen", F.array().cast("array<bigint>")).alias(chosen),
        )
    )
    values = plan.agg(F.sum(F.size(chosen) + 10)).first()[0] or 0
    bucket = F.pmod(F.col(key), F.col(buckets))
    extra = (bucket < F.col(cut)) | ((bucket == F.col(cut)) & F.array_contains(chosen, F.col(key)))
    return (
        keyed.join(F.broadcast(plan) if values <= MAX_BROADCAST_VALUES else plan, F.col(source).eqNullSafe(F.col(other)), "left")
        .withColumn("repeats", F.col(epochs) + F.when(extra, 1).otherwise(0))
        .drop(key, other, epochs, buckets, cut, chosen)
    )


def repeat_taken(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row as often as ``repeats`` says, without the added columns."""
    copy = free_name(mixed, "_copy")
    taken = mixed.where(F.col("repeats") > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("repeats"))))
    return taken.drop(copy, "repeats", "source_size", "target")


def mix_rows(df: DataFrame, weights: DataFrame, size: str, **options) -> DataFrame:
    """The rows of the mix with all the columns that ``df`` has, whatever their names; ``options`` as in ``mix_sources``."""
    hidden = {c: free_name(df, f"_own_{c}") for c in df.columns if c.lower() in ("source_size", "target", "repeats")}
    mixed = repeat_taken(mix_sources(df.withColumnsRenamed(hidden), weights, size, **options))
    return mixed.withColumnsRenamed({new: old for old, new in hidden.items()}).select(*[F.col(f"`{c}`") for c in df.columns])
