"""Admissions: from applications to registrations, and offers from the waitlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatplan.functions import has_value, map_label
from seatplan.operators.capacity import roster_counts
from seatplan.operators.cohorts import KNOWN, SAME, UNCLEAR, place_students
from seatplan.operators.common import lookup, number_rows

# Grades as applications write them.
APPLICATION_GRADES = {"TK": -1, "K": 0} | {str(grade): grade for grade in range(1, 13)}


def admissions_funnel(applications: DataFrame, registrations: DataFrame, schools: DataFrame) -> DataFrame:
    """Applicants per school and cohort: accepted, completed, and where they registered.

    Students are counted, not applications. Someone who registered at the
    school applied to and at another counts at the former. Registrations carry
    no cohort, so one counts for every cohort the student applied in.
    """
    applicants = applications.groupBy(F.col("student_id").alias("student"), F.col("applied_school").alias("school"), "cohort_r_").agg(
        F.max(F.coalesce(F.col("status") == "Accepted", F.lit(False))).alias("_accepted"),
        F.max(F.coalesce(F.col("r_status") == "Completed", F.lit(False))).alias("_completed"),
    )
    registered = registrations.select(F.col("student_id").alias("student"), F.col("school_name").alias("seen_at"))
    placed = place_students(applicants, registered, schools.select("full_name"))
    return placed.groupBy(F.col("school").alias("applied_school"), "cohort_r_").agg(
        F.count("student").alias("applicants"),
        F.count_if("_accepted").alias("accepted"),
        F.count_if("_completed").alias("completed"),
        F.count_if(F.col("place") == SAME).alias("registered_here"),
        F.count_if(F.col("place") == KNOWN).alias("registered_elsewhere"),
        F.count_if(F.col("place") == UNCLEAR).alias("registered_unclear"),
    )


def open_seats(budget: DataFrame, roster: DataFrame, schools: DataFrame, year: str = "26-27") -> DataFrame:
    """Budgeted seats less roster rows per program and grade of ``year``, at least 0."""
    seats = (
        budget.where((F.col("year") == F.lit(year)) & has_value("grade"))
        .groupBy("program_id", F.col("grade").cast("long").alias("grade"))
        .agg(F.sum("budgeted_enrollment").alias("_seats"))
    )
    taken = roster_counts(roster, year)
    named = seats.join(lookup(schools.select("program_id", "school"), bounded_by=schools), "program_id")
    joined = named.join(taken, (named["school"] == taken["school_name"]) & (named["grade"] == taken["grade_level"]), "left")
    left = F.coalesce("_seats", F.lit(0)) - F.coalesce("student_count", F.lit(0))
    return joined.select("program_id", "grade", F.greatest(left, F.lit(0)).cast("long").alias("open_seats"))


def place_candidates(waiting: DataFrame, schools: DataFrame, budget: DataFrame, roster: DataFrame, year: str) -> DataFrame:
    """The applications of ``waiting`` in line for each program and grade, with the seats that are open there.

    Lottery ranks go first, lowest ahead, then unranked applications; earlier
    applications go ahead among equals. A student stands once in a line.
    Applications with an unknown school or grade are left out.
    """
    names = lookup(schools.select("full_name", "program_id", "school"), bounded_by=schools)
    waiting = waiting.withColumn("grade", map_label("applying_grade", APPLICATION_GRADES).cast("long"))
    order = ["_unranked", "R_lottery_rank", "submitted_at", "application_id"]
    first = F.min(F.struct(F.col("R_lottery_rank").isNull().alias("_unranked"), *order[1:]))
    candidates = (
        waiting.where(F.col("grade").isNotNull())
        .join(names, waiting["applied_school"] == names["full_name"])
        .groupBy("program_id", "school", "grade", "student_id")
        .agg(first.alias("_first"))
        .select("program_id", "school", "grade", "student_id", "_first.*")
    )
    placed = number_rows(candidates, ["program_id", "grade"], order, "position")
    seats = open_seats(budget, roster, schools, year)
    joined = placed.join(seats, ["program_id", "grade"], "left")
    return joined.withColumn("open_seats", F.coalesce("open_seats", F.lit(0).cast("long")))


def waitlist_offers(applications: DataFrame, schools: DataFrame, budget: DataFrame, roster: DataFrame, year: str = "26-27") -> DataFrame:
    """The waitlist of ``year`` per program and grade, and who gets one of the open seats."""
    waiting = applications.where((F.col("status") == "Waitlisted") & (F.col("cohort_r_") == F.lit(year)))
    return place_candidates(waiting, schools, budget, roster, year).select(
        "application_id", "student_id", "program_id", "school", "grade", "position", "open_seats", (F.col("position") <= F.col("open_seats")).alias("offered")
    )


# Positions are counted in steps of this many, so that no task sorts a whole line.
POSITION_STEP = 4096


def _last_served(choices: DataFrame) -> DataFrame:
    """The position that gets the last seat of each program and grade, where more students ask for one than there are."""
    line = ["program_id", "grade"]
    asking = choices.withColumn("_step", F.floor(F.col("position") / POSITION_STEP))
    steps = asking.groupBy(*line, "open_seats", "_step").agg(F.count(F.lit(1)).alias("_n"))
    ahead = F.coalesce(F.sum("_n").over(Window.partitionBy(*line).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = steps.withColumn("_ahead", ahead).where((F.col("_ahead") < F.col("open_seats")) & (F.col("_ahead") + F.col("_n") > F.col("open_seats")))
    full = steps.withColumn("_ahead", ahead).where(F.col("_ahead") == F.col("open_seats"))
    place = F.row_number().over(Window.partitionBy(*line).orderBy("position"))
    within = asking.join(last.select(*line, "_step", "_ahead"), [*line, "_step"]).withColumn("_place", place + F.col("_ahead"))
    served = within.where(F.col("_place") == F.col("open_seats")).select(*line, F.col("position").alias("_last"))
    # The seats may also end just where a step does.
    return served.unionByName(full.select(*line, (F.col("_step") * POSITION_STEP - 1).alias("_last")))


def admission_lottery(applications: DataFrame, schools: DataFrame, budget: DataFrame, roster: DataFrame, year: str = "26-27") -> DataFrame:
    """Assign the open seats of ``year`` over all schools at once; each student gets one at most.

    Everyone asks for the seat they applied for first. Whoever stands behind
    enough others who ask for the same seat can't get it any more and asks for
    the next, until nobody has to. No student and seat would then rather have
    each other, and every student has the best seat possible under that rule.
    Applications that were declined or withdrawn are left out.
    """
    active = ~F.coalesce(F.col("status").isin("Declined", "Withdrawn"), F.lit(False))
    candidates = place_candidates(applications.where(active & (F.col("cohort_r_") == F.lit(year))), schools, budget, roster, year).checkpoint()
    left = candidates.where(F.col("open_seats") > 0).select("student_id", "submitted_at", "application_id", "program_id", "grade", "position", "open_seats")
    remaining = left.count()
    while True:
        best = F.min(F.struct("submitted_at", "application_id", "program_id", "grade", "position", "open_seats"))
        choices = left.groupBy("student_id").agg(best.alias("_best")).select("student_id", "_best.*")
        served = left.join(_last_served(choices), ["program_id", "grade"], "left")
        left = served.where(F.col("_last").isNull() | (F.col("position") <= F.col("_last"))).drop("_last").checkpoint()
        before, remaining = remaining, left.count()
        if remaining == before:
            break
    assigned = choices.select("application_id", F.lit(True).alias("_assigned"))
    return candidates.join(assigned, "application_id", "left").select(
        "application_id", "student_id", "program_id", "school", "grade", "position", "open_seats", F.coalesce("_assigned", F.lit(False)).alias("assigned")
    )
