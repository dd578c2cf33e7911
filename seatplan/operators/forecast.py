"""Next year's incoming students: returning survey respondents and new registrations.

Returning students come from the return-intent survey joined to the roster.
The roster is large and a response must repeat once per matching roster row,
so the roster is first reduced to one row per student with its row count
(partial aggregation, no skew on the student key); each surviving response is
then repeated that many times, in bounded chunks spread over tasks. This gives
the row-per-pair result without shuffling the raw roster into the join.

All school lookups are joins against the broadcast school dimension.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatplan.functions import (
    REGISTRATION_GRADE_LABELS,
    SURVEY_GRADE_LABELS,
    full_name,
    has_value,
    registration_grade,
    round_ratio,
    safe_ratio,
    survey_grade,
)
from seatplan.operators.common import destinations, lookup, repeat_rows, school_names

RETURNING_COLUMNS = [
    "response_id",
    "student_id",
    "student_name",
    "grade",
    "program_id",
    "school",
    "new_or_returning",
    "submitted_at",
]
NEW_COLUMNS = ["student_id", "student_name", "school", "grade", "new_or_returning", "program_id"]
INCOMING_COLUMNS = NEW_COLUMNS + ["response_id", "submitted_at"]
# Registering-school codes that mark a student moving on to a network middle or high school.
TRANSITION_CODES = (506, 953, 543)
# Highest grade; promoted students above it have graduated.
LAST_GRADE = 12


def roster_rows_per_student(roster: DataFrame, year: str | None = None) -> DataFrame:
    """student_number -> number of roster rows (of ``year``, or of all years)."""
    rows = roster if year is None else roster.where(F.col("year") == F.lit(year))
    return (
        rows.where(F.col("student_number").isNotNull())
        .groupBy("student_number")
        .agg(F.count(F.lit(1)).alias("_roster_rows"))
    )


def plans_to_return(answer: str = "student_returning", destination: str = "school_attending") -> Column:
    """``Yes``, or ``Maybe`` with a destination that is neither NULL nor ``TBD``."""
    a, d = F.col(answer), F.col(destination)
    return (a == "Yes") | ((a == "Maybe") & d.isNotNull() & (d != "TBD"))


def resolve_destination_school(responses: DataFrame, schools: DataFrame) -> DataFrame:
    """Add the program and school a respondent will attend.

    A ``school_attending`` equal to a destination label overrides the
    program; otherwise the response's own program and its acronym stand.
    Every input row is kept; ``school`` is NULL for an unknown program.
    """
    names = school_names(schools)
    dest = destinations(schools)
    with_school = responses.join(names, responses["program_id"] == names["program_id"], "left").drop(names["program_id"])
    resolved = with_school.join(dest, with_school["school_attending"] == dest["_destination"], "left")
    return resolved.withColumns(
        {
            "program_id": F.coalesce(F.col("_dest_program_id"), F.col("program_id")),
            "school": F.coalesce(F.col("_dest_school"), F.col("_school")),
        }
    ).drop("_school", "_destination", "_dest_program_id", "_dest_school")


def _returning(matched: DataFrame, schools: DataFrame, vocabulary: Mapping[str, int]) -> DataFrame:
    promoted = (
        matched.where(plans_to_return())
        .withColumn("grade", survey_grade("grade", vocabulary) + F.lit(1))
        .where(F.col("grade") <= LAST_GRADE)
    )
    return (
        resolve_destination_school(promoted, schools)
        .withColumn("new_or_returning", F.lit("returning"))
    )


def returning_students(
    roster: DataFrame,
    responses: DataFrame,
    schools: DataFrame,
    vocabulary: Mapping[str, int] = SURVEY_GRADE_LABELS,
) -> DataFrame:
    """Rostered respondents who plan to return, promoted one grade and placed at their next school.

    A response repeats once per roster row of its student in any year. Unknown
    or NULL grade labels, and students leaving grade 12, drop out.
    """
    counted = count_returning_students(roster, responses, schools, vocabulary)
    return repeat_rows(counted, "row_count").select(*RETURNING_COLUMNS)


def count_returning_students(
    roster: DataFrame,
    responses: DataFrame,
    schools: DataFrame,
    vocabulary: Mapping[str, int] = SURVEY_GRADE_LABELS,
) -> DataFrame:
    """As :func:`returning_students`, but each response once, with the times it counts as ``row_count``."""
    per_student = roster_rows_per_student(roster).withColumnRenamed("_roster_rows", "row_count")
    matched = responses.join(per_student, responses["student_id"] == per_student["student_number"], "inner")
    return _returning(matched, schools, vocabulary).select(*RETURNING_COLUMNS, "row_count")


def returning_students_by_year(
    roster: DataFrame,
    responses: DataFrame,
    schools: DataFrame,
    year: str = "25-26",
    vocabulary: Mapping[str, int] = SURVEY_GRADE_LABELS,
) -> DataFrame:
    """As :func:`returning_students`, but a response is kept once when its student
    is on the roster of ``year`` (a semi join), however many rows match."""
    students = roster.where((F.col("year") == F.lit(year)) & F.col("student_number").isNotNull()).select(
        F.col("student_number").alias("_sn")
    ).distinct()
    matched = responses.join(students, responses["student_id"] == students["_sn"], "left_semi")
    return _returning(matched, schools, vocabulary).select(*RETURNING_COLUMNS)


def new_students(
    registrations: DataFrame,
    schools: DataFrame,
    vocabulary: Mapping[str, str] = REGISTRATION_GRADE_LABELS,
) -> DataFrame:
    """Completed registrations as next year's new students.

    ``last, first`` as the name (NULL if either is NULL); only exact ``TK`` and
    ``K`` grades are rewritten; program and school come from an exact match of
    the registration's school name to a program's full name.
    """
    programs = lookup(
        schools.select(F.col("full_name").alias("_full_name"), F.col("program_id").alias("_pid"), F.col("school").alias("_acronym")),
        bounded_by=schools,
    )
    joined = registrations.join(programs, registrations["school_name"] == programs["_full_name"], "left")
    return joined.select(
        "student_id",
        full_name("lname", "fname").alias("student_name"),
        F.col("_acronym").alias("school"),
        registration_grade("grade", vocabulary).alias("grade"),
        F.lit("new").alias("new_or_returning"),
        F.col("_pid").alias("program_id"),
    )


def incoming_students(new: DataFrame, returning: DataFrame) -> DataFrame:
    """New and returning students stacked by column name, duplicates kept.

    Grades become text on both sides (a returning grade as a plain integer).
    """
    returning = returning.withColumn("grade", F.col("grade").cast("string"))
    new = new.withColumn("grade", F.col("grade").cast("string"))
    return new.unionByName(returning, allowMissingColumns=True).select(*INCOMING_COLUMNS)


def count_incoming_students(new: DataFrame, returning: DataFrame) -> DataFrame:
    """New students and counted returning ones (see :func:`count_returning_students`) as input of the forecast."""
    counted = new.withColumn("row_count", F.lit(1).cast("long")).unionByName(
        returning.withColumn("grade", F.col("grade").cast("string")), allowMissingColumns=True
    )
    return counted.select("program_id", "grade", "new_or_returning", "row_count")


def forecast_detail(incoming: DataFrame, schools: DataFrame, budget: DataFrame, year: str = "26-27") -> DataFrame:
    """New and returning counts per program and grade, beside the budgeted seats.

    Counting uses conditional sums in one aggregation (no pivot pass). A row
    counts once, or as often as its ``row_count`` says if there is one. The
    budget side is the year's grade-level rows summed per program and grade,
    with the grade written as integer text to meet the text grades.
    """
    times = F.col("row_count") if "row_count" in incoming.columns else F.lit(1)
    counts = incoming.groupBy("program_id", "grade").agg(
        *[
            F.sum(F.when(F.col("new_or_returning") == cohort, times).otherwise(0)).cast("long").alias(cohort)
            for cohort in ("new", "returning")
        ]
    )
    seats = (
        budget.where((F.col("year") == F.lit(year)) & has_value("grade"))
        .groupBy(F.col("program_id").alias("_b_pid"), F.col("grade").cast("long").cast("string").alias("_b_grade"))
        .agg(F.sum("budgeted_enrollment").alias("budgeted_enrollment"))
    )
    names = school_names(schools)
    out = counts.join(seats, (counts["program_id"] == seats["_b_pid"]) & (counts["grade"] == seats["_b_grade"]), "left")
    out = out.join(names, out["program_id"] == names["program_id"], "left").drop(names["program_id"])
    return out.select(
        "program_id",
        F.col("_school").alias("school"),
        "grade",
        "new",
        "returning",
        (F.col("new") + F.col("returning")).alias("total_enrollment"),
        "budgeted_enrollment",
    )


def forecast_seat_gap(detail: DataFrame) -> DataFrame:
    """Forecast rows with the seats still open and the fill ratio of the budget.

    ``seats_open`` = budgeted seats - forecast total (negative when the
    forecast exceeds the budget, NULL without a budget); ``percent_of_seats_filled``
    is rounded like the capacity report and NULL for a zero or missing budget.
    """
    return detail.select(
        "*",
        (F.col("budgeted_enrollment") - F.col("total_enrollment")).alias("seats_open"),
        round_ratio(safe_ratio("total_enrollment", "budgeted_enrollment")).alias("percent_of_seats_filled"),
    )


def _as_text(c: str) -> Column:
    """Sort key: the value as text, NULL written ``nan``."""
    return F.coalesce(F.col(c).cast("string"), F.lit("nan"))


def program_totals(detail: DataFrame, measures: Iterable[str] = ("new", "returning", "total_enrollment", "budgeted_enrollment")) -> DataFrame:
    """Append one ``grade = 'total'`` row per non-NULL program, summing ``measures``.

    NULLs count as 0 in the sums; the total's school is the smallest non-NULL
    school of the program. Detail rows are kept as they are (a NULL program
    keeps its rows but gets no total; there is no grand total). Ordered by
    program_id and grade as text, NULL written ``nan``, so ``total`` comes last
    within each program.

    The totals are window sums over the detail, and each program's first
    detail row also emits the total row, so the detail (and everything it was
    computed from) is evaluated once rather than once per union branch.
    """
    measures = list(measures)
    cols = detail.columns
    per_program = Window.partitionBy("program_id")
    zero = F.lit(0).cast("long")
    windowed = detail.select(
        "*",
        F.min("school").over(per_program).alias("_t_school"),
        *[F.coalesce(F.sum(m).over(per_program), zero).alias(f"_t_{m}") for m in measures],
        (F.row_number().over(per_program.orderBy(F.asc_nulls_first("grade"))) == 1).alias("_first"),
    )
    totals = {c: F.lit(None) for c in cols}
    totals.update({"program_id": F.col("program_id"), "school": F.col("_t_school"), "grade": F.lit("total")})
    totals.update({m: F.col(f"_t_{m}") for m in measures})
    detail_row = F.struct(*[F.col(c) for c in cols])
    total_row = F.when(
        F.col("_first") & F.col("program_id").isNotNull(),
        F.struct(*[totals[c].cast(detail.schema[c].dataType).alias(c) for c in cols]),
    )
    out = (
        windowed.select(F.explode(F.array(detail_row, total_row)).alias("_row"))
        .where(F.col("_row").isNotNull())
        .select("_row.*")
    )
    return out.orderBy(_as_text("program_id"), _as_text("grade"))


def flag_transitioning(
    registrations: DataFrame,
    codes: Iterable[int] = TRANSITION_CODES,
    code_column: str = "school_code_registering",
    flag_column: str = "transitioning_to_network_school",
) -> DataFrame:
    """Add ``Yes``/``No``: does the registering school code mark a move to a network school?

    NULL codes give ``No``.
    """
    flag = F.when(F.col(code_column).isin(list(codes)), F.lit("Yes")).otherwise(F.lit("No"))
    return registrations.withColumn(flag_column, flag)
