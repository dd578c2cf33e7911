"""How far chance can move the cohort forecast: a bootstrap over students."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.operators.cohorts import cohort_survival_forecast
from seatplan.operators.common import lookup
from seatplan.session import work_dir

# Resamples, drawn in chunks that are worked on apart.
RESAMPLES, CHUNK = 4000, 250
SHARE_OUTSIDE = 0.05


def _draw(students: int):
    """Function for ``mapInArrow``: how many students each class has in each resample of a chunk.

    Students of the same path are alike, so one draw says how often they are in
    a resample: of the places that are left, each goes to them with their share
    of the students that are left. Paths come sorted, chunk by chunk.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = defaultdict(lambda: np.zeros(CHUNK, np.int64))
        current = None
        for batch in batches:
            for path, count, chunk in zip(*(batch[c].to_pylist() for c in ("path", "students", "chunk"))):
                if chunk != current:
                    current, rng, places, left = chunk, np.random.default_rng(chunk), np.full(CHUNK, students), students
                drawn = rng.binomial(places, min(1.0, count / left))
                places, left = places - drawn, left - count
                for place in path:
                    sums[chunk, place["school"], place["grade"], place["slot"]] += drawn
        if sums:
            columns = [pa.array(c, t) for c, t in zip(zip(*sums), (pa.int64(), pa.string(), pa.int64(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(list(sums.values()), pa.list_(pa.int64()))], ["chunk", "school", "grade", "slot", "drawn"])

    return run


def _ranges(rows: pd.DataFrame) -> pd.DataFrame:
    """Ranges of the forecast for all grades of a school, a few dozen, from its classes in all resamples."""
    drawn: dict[tuple, np.ndarray] = {}
    for r in rows.itertuples():
        drawn.setdefault((r.grade, r.slot), np.zeros(RESAMPLES))[r.chunk * CHUNK : (r.chunk + 1) * CHUNK] = r.drawn
    size = lambda grade, slot: drawn.get((grade, slot), np.zeros(RESAMPLES))
    grades = {g + up for g, _ in drawn for up in (0, 1)}
    out = []
    for grade in sorted(grades):
        before = size(grade - 1, 0) + size(grade - 1, 1)
        moved_up = (size(grade, 1) + size(grade, 2)) * size(grade - 1, 2) / np.where(before > 0, before, np.nan)
        for lowest, forecast in ((True, size(grade, 2)), (False, moved_up)):
            known = np.sort(forecast[~np.isnan(forecast)])
            if len(known):
                cut = min(int(np.ceil(len(known) * SHARE_OUTSIDE)), (len(known) + 1) // 2)
                out.append((rows["school"].iloc[0], grade, lowest, known[cut - 1], known[len(known) - cut]))
    return pd.DataFrame(out, columns=["school", "grade", "lowest", "low", "high"])


def cohort_forecast_ranges(roster: DataFrame, schools: DataFrame, years: tuple[str, str, str] = ("24-25", "25-26", "26-27")) -> DataFrame:
    """The cohort forecast with the 5th and 95th percentile of it over resamples of the students.

    A student drawn k times counts k times wherever the forecast counts them.
    Students are first counted by the path they took through schools and grades,
    so the work grows with the number of paths. The draws are seeded and the
    paths sorted: the same rows give the same ranges, in whatever order.
    """
    names = lookup(schools.select(F.col("school").alias("_school")).distinct(), bounded_by=schools)
    slot = F.array_position(F.lit(list(years)), F.coalesce("year", F.lit(""))) - 1
    known = roster.join(names, F.col("school_name") == F.col("_school"), "left").withColumn("slot", slot.cast("int"))
    place = F.when(F.col("_school").isNotNull() & (F.col("slot") >= 0) & F.col("grade_level").isNotNull(), F.struct(F.col("_school").alias("school"), F.col("grade_level").alias("grade"), "slot"))
    paths = (
        known.where(F.col("student_number").isNotNull())
        .groupBy("student_number")
        .agg(F.array_sort(F.collect_set(place)).alias("path"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("students"))
    )
    chunks = RESAMPLES // CHUNK
    work_dir(roster.sparkSession)
    paths = paths.checkpoint()
    students = paths.agg(F.sum("students")).first()[0] or 0
    dealt = paths.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))).repartition(chunks, "chunk").sortWithinPartitions("chunk", "path")
    drawn = dealt.mapInArrow(_draw(students), "chunk long, school string, grade long, slot int, drawn array<bigint>")
    ranges = drawn.groupBy("school").applyInPandas(_ranges, "school string, grade long, lowest boolean, low double, high double")
    forecast = cohort_survival_forecast(roster, schools, years).join(lookup(schools.select("program_id", "grade_low"), bounded_by=schools), "program_id")
    forecast = forecast.withColumn("lowest", F.col("grade") == F.col("grade_low"))
    joined = forecast.join(ranges, ["school", "grade", "lowest"], "left")
    # Classes that nobody is in stay empty in every resample.
    bound = lambda c: F.when(F.col("forecast_students").isNotNull(), F.coalesce(c, F.lit(0.0))).alias(c)
    return joined.select("program_id", "school", "grade", "forecast_students", bound("low"), bound("high"))
