"""Year over year: who stayed, how classes grow as they move up, and how the survey forecast did.

The roster has several rows per student and year, so every job first reduces
it to distinct students. A school that holds a large share of the rows is then
counted from partial sums.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatplan.functions import SURVEY_GRADE_LABELS, safe_ratio, survey_grade
from seatplan.operators.audits import latest_intent_responses
from seatplan.operators.common import lookup
from seatplan.operators.forecast import LAST_GRADE, plans_to_return

SAME, KNOWN, UNCLEAR = "same", "known", "unclear"


def place_students(students: DataFrame, seen: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``place``: where the students of a school were seen otherwise.

    ``students`` has ``student`` and ``school``, ``seen`` has ``student`` and
    ``seen_at``, and ``known`` is a bounded table of names in its only column.
    ``place`` is ``same`` if the student was seen at ``school``, else ``known``
    if at a known school, else ``unclear`` if seen at all, else NULL. Names
    compare exactly; a NULL name equals nothing. Rows of ``students`` stay as they are.
    """
    names = known.toDF("_known").where(F.col("_known").isNotNull()).distinct()
    names = lookup(names, bounded_by=known)
    pairs = seen.where(F.col("student").isNotNull()).select(F.col("student").alias("_student"), "seen_at").distinct()
    anywhere = (
        pairs.join(names, pairs["seen_at"] == names["_known"], "left")
        .groupBy("_student")
        .agg(F.max(F.col("_known").isNotNull()).alias("_at_known"))
    )
    here = pairs.select(F.col("_student").alias("_here"), F.col("seen_at").alias("_school"))
    joined = students.join(anywhere, students["student"] == anywhere["_student"], "left")
    joined = joined.join(here, (joined["student"] == here["_here"]) & (joined["school"] == here["_school"]), "left")
    place = F.when(F.col("_here").isNotNull(), SAME).when(F.col("_at_known"), KNOWN).when(F.col("_student").isNotNull(), UNCLEAR)
    return joined.withColumn("place", place).drop("_student", "_at_known", "_here", "_school")


def student_retention(roster: DataFrame, schools: DataFrame, from_year: str = "25-26", to_year: str = "26-27") -> DataFrame:
    """How many students of each school and grade of ``from_year`` were there, elsewhere or gone in ``to_year``.

    A student of several groups counts in each. ``moved`` means another school
    of the network, ``unplaced`` a roster row without one.
    """
    groups = (
        roster.where(F.col("year") == F.lit(from_year))
        .select(F.col("student_number").alias("student"), F.col("school_name").alias("school"), "grade_level")
        .distinct()
    )
    later = roster.where(F.col("year") == F.lit(to_year)).select(F.col("student_number").alias("student"), F.col("school_name").alias("seen_at"))
    placed = place_students(groups, later, schools.select("school"))
    counted = placed.groupBy(F.col("school").alias("school_name"), "grade_level").agg(
        F.count("student").alias("students"),
        F.count_if(F.col("place") == SAME).alias("stayed"),
        F.count_if(F.col("place") == KNOWN).alias("moved"),
        F.count_if(F.col("place") == UNCLEAR).alias("unplaced"),
        F.count_if(F.col("student").isNotNull() & F.col("place").isNull()).alias("left_network"),
    )
    return counted.withColumn("retention", safe_ratio("stayed", "students"))


def cohort_survival_forecast(roster: DataFrame, schools: DataFrame, years: tuple[str, str, str] = ("24-25", "25-26", "26-27")) -> DataFrame:
    """Next year's students per school and grade, from how classes changed when they moved up.

    ``years`` are the last three school years, oldest first. ``survival`` is
    the size of a grade in the later two years over that of the grade below
    one year before; it is NULL where no class was there to move up. The
    lowest grade is forecast at its current size.
    """
    students = roster.where(F.col("year").isin(*years)).select("school_name", "grade_level", "year", "student_number").distinct()
    sizes = students.groupBy("school_name", "grade_level").agg(
        *[F.count(F.when(F.col("year") == year, F.col("student_number"))).alias(name) for name, year in zip(("_first", "_second", "_now"), years)]
    )
    served = schools.where(F.col("grade_low") <= F.col("grade_high")).select(
        "program_id", "school", F.explode(F.sequence(F.col("grade_low").cast("long"), F.col("grade_high").cast("long"))).alias("grade")
    )
    joined = served.join(sizes, (served["school"] == sizes["school_name"]) & (served["grade"] == sizes["grade_level"]), "left")
    filled = joined.fillna(0, ["_first", "_second", "_now"])
    # A school has a handful of grades, without gaps: the row before is the grade below.
    up = Window.partitionBy("program_id").orderBy("grade")
    below = {f"{name}_below": F.lag(name).over(up) for name in ("_first", "_second", "_now")}
    survival = safe_ratio(F.col("_second") + F.col("_now"), F.col("_first_below") + F.col("_second_below"))
    return filled.withColumns(below).select(
        "program_id",
        "school",
        "grade",
        F.col("_now").alias("current_students"),
        survival.alias("survival"),
        F.when(F.col("_now_below").isNull(), F.col("_now").cast("double")).otherwise(survival * F.col("_now_below")).alias("forecast_students"),
    )


def forecast_backtest(
    responses: DataFrame,
    roster: DataFrame,
    survey_year: str = "25-26",
    next_year: str = "26-27",
    vocabulary: Mapping[str, int] = SURVEY_GRADE_LABELS,
) -> DataFrame:
    """Per program and answer, how many students the survey forecast to return and how many came back.

    Each student on the roster of ``survey_year`` counts once, with the latest
    answer. ``correct`` counts those forecast who came back and those not
    forecast who didn't.
    """
    rostered = (
        roster.where(F.col("year").isin(survey_year, next_year))
        .groupBy("student_number")
        .agg(F.max(F.col("year") == survey_year).alias("_surveyed"), F.max(F.col("year") == next_year).alias("_back"))
        .where("_surveyed")
    )
    latest = latest_intent_responses(responses)
    returns = plans_to_return() & (survey_grade("grade", vocabulary) + F.lit(1) <= LAST_GRADE)
    judged = latest.join(rostered, latest["student_id"] == rostered["student_number"]).select(
        "program_id", "student_returning", F.coalesce(returns, F.lit(False)).alias("_forecast"), "_back"
    )
    return judged.groupBy("program_id", "student_returning").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if("_forecast").alias("forecast"),
        F.count_if("_back").alias("came_back"),
        F.count_if(F.col("_forecast") == F.col("_back")).alias("correct"),
    )
