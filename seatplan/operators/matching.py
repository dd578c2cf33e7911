"""Matching records that name the same thing differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatplan.functions import budget_grade, is_blank, strip_text
from seatplan.operators.common import lookup

# Programs compared with a name at a time.
PROGRAMS_AT_A_TIME = 1000


def plain_name(name: Column | str) -> Column:
    """``name`` in lower case, without white space around it and with single spaces inside."""
    return F.lower(strip_text(F.regexp_replace(name, r"(?U)\s+", " ")))


def nearest_programs(names: DataFrame, schools: DataFrame) -> DataFrame:
    """Add ``nearest`` to distinct rows of ``name`` and ``label``: the most similarly named program that serves the grade.

    ``nearest`` holds distance, program_id and school. The fewest letters to
    insert, delete or replace decide, then the lowest program_id. If the label
    gives no grade, or no program serves it, all programs are eligible. Programs
    are sent to the names in blocks of ``PROGRAMS_AT_A_TIME``, each of which
    leaves one row a name.
    """
    program = F.struct("program_id", "school", plain_name("full_name").alias("name"), "grade_low", "grade_high")
    blocks = schools.groupBy(F.pmod(F.hash("program_id"), F.greatest(F.lit(1), F.ceil(F.lit(schools.count() / PROGRAMS_AT_A_TIME)))).alias("_block")).agg(
        F.collect_list(program).alias("_programs")
    )
    numbers = [r["_block"] for r in blocks.select("_block").collect()]
    asked = names.withColumn("_plain", plain_name("name")).withColumn("_grade", budget_grade("label"))
    asked = asked.withColumn("_block", F.explode(F.lit(numbers).cast("array<bigint>")))
    serves = lambda p: F.coalesce(F.col("_grade").between(p["grade_low"], p["grade_high"]), F.lit(False))
    judged = lambda p: F.struct((~serves(p)).alias("elsewhere"), F.levenshtein(F.col("_plain"), p["name"]).alias("distance"), p["program_id"].alias("program_id"), p["school"].alias("school"))
    compared = asked.join(lookup(blocks, bounded_by=schools), "_block").withColumn("_best", F.array_min(F.transform("_programs", judged)))
    return compared.groupBy("name", "label").agg(F.min("_best").alias("nearest"))


def registration_school_repair(registrations: DataFrame, schools: DataFrame) -> DataFrame:
    """Registrations whose school name equals no program's, with the most similarly named program that serves their grade.

    How far the names are apart is for the reader to judge. A blank name gives
    no program. Each distinct pair of name and grade is compared once.
    """
    known = lookup(schools.select(F.col("full_name").alias("school_name")), bounded_by=schools)
    lost = registrations.join(known, "school_name", "left_anti").select("registration_id", "school_name", "grade").dropDuplicates(["registration_id"])
    named = lost.where(~is_blank("school_name")).select(F.col("school_name").alias("name"), F.col("grade").alias("label")).distinct()
    nearest = nearest_programs(named, schools)
    same = (lost["school_name"] == nearest["name"]) & lost["grade"].eqNullSafe(nearest["label"])
    return lost.join(nearest, same, "left").select(
        "registration_id", "school_name", "grade", "nearest.program_id", "nearest.school", F.col("nearest.distance").cast("long").alias("distance")
    )
