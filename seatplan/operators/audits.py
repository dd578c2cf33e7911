"""Data-quality reports: where students vanish from the reports, and why.

Each report aggregates first and classifies afterwards, so label parsing and
lookups run once per distinct value rather than once per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.functions import SURVEY_GRADE_LABELS, has_value, survey_grade
from seatplan.operators.common import lookup
from seatplan.operators.forecast import LAST_GRADE, roster_rows_per_student


def intent_counts(roster: DataFrame, responses: DataFrame) -> DataFrame:
    """How survey answers split among rostered respondents, before any filtering.

    Each response counts once per roster row of its student (any year). The
    roster is reduced to rows per student and the survey to answers per
    student before the join, so the count is a sum of products of
    multiplicities instead of a pair explosion. Largest first.
    """
    per_student = roster_rows_per_student(roster)
    # Both sides are collapsed per student before the join, so neither a
    # student with many roster rows nor one with many submissions is a hot key.
    answered = (
        responses.where(F.col("student_returning").isNotNull() & F.col("student_id").isNotNull())
        .groupBy("student_id", "student_returning")
        .agg(F.count(F.lit(1)).alias("_answers"))
    )
    pairs = answered.join(per_student, answered["student_id"] == per_student["student_number"], "inner")
    return (
        pairs.groupBy("student_returning")
        .agg(F.sum(F.col("_answers") * F.col("_roster_rows")).alias("count"))
        .orderBy(F.desc("count"), F.asc("student_returning"))
    )


def survey_grade_audit(responses: DataFrame, vocabulary: Mapping[str, int] = SURVEY_GRADE_LABELS) -> DataFrame:
    """Every exact survey grade text with the grade it maps to and whether it survives promotion."""
    counted = responses.groupBy("grade").agg(F.count(F.lit(1)).alias("responses"))
    mapped = survey_grade("grade", vocabulary)
    nxt = mapped + F.lit(1)
    return counted.select(
        "grade",
        mapped.alias("survey_grade"),
        nxt.alias("next_grade"),
        F.coalesce(nxt <= LAST_GRADE, F.lit(False)).alias("kept"),
        "responses",
    )


def unmatched_registration_schools(registrations: DataFrame, schools: DataFrame) -> DataFrame:
    """Registration school names matching no program's full name (NULL included)."""
    names = lookup(schools.select(F.col("full_name").alias("_full_name")), bounded_by=schools)
    unmatched = registrations.join(names, registrations["school_name"] == names["_full_name"], "left_anti")
    return unmatched.groupBy("school_name").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_distinct("student_id").alias("students"),
    )


def roster_quality_by_year(roster: DataFrame, schools: DataFrame) -> DataFrame:
    """Per roster year: rows, students, NULL grades, NULL or unknown schools, exact repeats.

    Three aggregation levels, each partially aggregated before its shuffle:
    exact copies (grouped by every column, so a huge group of identical rows
    collapses map-side), then per year and student, then per year. Every
    figure is a sum over the level below, so no distinct-count expansion of
    the rows is needed.
    """
    known = lookup(schools.select(F.col("school").alias("_known")), bounded_by=schools)
    copies = roster.groupBy(*roster.columns).agg(F.count(F.lit(1)).alias("_copies"))
    flagged = copies.join(known, copies["school_name"] == known["_known"], "left")
    n = F.col("_copies")
    zero = F.lit(0).cast("long")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, n)), zero)

    per_student = flagged.groupBy("year", "student_number").agg(
        F.sum(n).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        rows_where(F.col("grade_level").isNull()).alias("null_grade"),
        rows_where(F.col("school_name").isNull()).alias("null_school"),
        rows_where(F.col("school_name").isNotNull() & F.col("_known").isNull()).alias("unknown_school"),
    )
    return per_student.groupBy("year").agg(
        F.sum("rows").alias("row_count"),
        F.count(F.lit(1)).alias("students"),
        F.sum("null_grade").alias("null_grade"),
        F.sum("null_school").alias("null_school"),
        F.sum("unknown_school").alias("unknown_school"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
    )


def grade_span_check(roster: DataFrame, budget: DataFrame, schools: DataFrame, year: str = "26-27") -> DataFrame:
    """Roster groups and budget rows of ``year`` whose grade lies outside the span the school serves.

    A school serves grades ``grade_low`` to ``grade_high`` of the school
    dimension. Roster rows are counted per school and grade first; budget
    rows are the year's grade-level rows. Rows of schools missing from the
    dimension, and NULL grades, are left to the other audits.
    """
    spans = lookup(schools.select("program_id", "school", "grade_low", "grade_high"), bounded_by=schools)
    outside = (F.col("grade") < F.col("grade_low")) | (F.col("grade") > F.col("grade_high"))
    roster_groups = (
        roster.where((F.col("year") == F.lit(year)) & F.col("grade_level").isNotNull())
        .groupBy("school_name", "grade_level")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    roster_side = roster_groups.join(spans, roster_groups["school_name"] == spans["school"], "inner").select(
        F.lit("roster").alias("source"),
        "school",
        "program_id",
        F.col("grade_level").alias("grade"),
        "grade_low",
        "grade_high",
        "rows",
        F.lit(None).cast("long").alias("seats"),
    )
    budget_side = (
        budget.where((F.col("year") == F.lit(year)) & has_value("grade"))
        .select(F.col("program_id").alias("_pid"), F.col("grade").cast("long").alias("grade"), "budgeted_enrollment")
        .groupBy("_pid", "grade")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("budgeted_enrollment").alias("seats"))
    )
    budget_side = budget_side.join(spans, budget_side["_pid"] == spans["program_id"], "inner").select(
        F.lit("budget").alias("source"), "school", "program_id", "grade", "grade_low", "grade_high", "rows", "seats"
    )
    return roster_side.unionByName(budget_side).where(outside)


def repeat_registrations(registrations: DataFrame) -> DataFrame:
    """Students with more than one completed registration id.

    Each registration becomes a new-student row, so these students are
    counted more than once in the forecast. Exact copies of one registration
    count in ``rows`` but not in ``registrations``.
    """
    return (
        registrations.where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(
            F.count_distinct("registration_id").alias("registrations"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("school_name").alias("schools"),
            F.min("registered_at").alias("first_registered_at"),
            F.max("registered_at").alias("last_registered_at"),
        )
        .where(F.col("registrations") > 1)
    )


def latest_intent_responses(responses: DataFrame) -> DataFrame:
    """Each student's most recent survey answer (latest submission, then highest response id).

    A per-student ``max_by`` aggregate, partially aggregated before the
    shuffle, so a student who answers very often does not pile up in one task.
    """
    cols = responses.columns
    order = F.struct("submitted_at", "response_id")
    return (
        responses.where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(F.max_by(F.struct(*cols), order).alias("_latest"))
        .select("_latest.*")
    )
