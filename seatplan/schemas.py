"""Declared schemas of the stored tables and the required input columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Stored budget table: one row per school and grade per year; a NULL grade is
# the school total.
BUDGET_SCHEMA = T.StructType(
    [
        T.StructField("grade", T.DoubleType()),
        T.StructField("budgeted_enrollment", T.LongType()),
        T.StructField("school", T.StringType()),
        T.StructField("program_id", T.LongType()),
        T.StructField("year", T.StringType()),
    ]
)

# Published capacity table, in the declared column order.
CAPACITY_SCHEMA = T.StructType(
    [
        T.StructField("school_name", T.StringType()),
        T.StructField("grade_level", T.LongType()),
        T.StructField("student_count", T.LongType()),
        T.StructField("budgeted_enrollment", T.LongType()),
        T.StructField("seats_remaining", T.LongType()),
        T.StructField("percent_of_seats_filled", T.DoubleType()),
        T.StructField("year", T.StringType()),
        T.StructField("program_id", T.LongType()),
    ]
)

# Shape of the new-student cohort, shared by the batch job and the stream sink.
NEW_STUDENTS_SCHEMA = T.StructType(
    [
        T.StructField("student_id", T.LongType()),
        T.StructField("student_name", T.StringType()),
        T.StructField("school", T.StringType()),
        T.StructField("grade", T.StringType()),
        T.StructField("new_or_returning", T.StringType()),
        T.StructField("program_id", T.LongType()),
    ]
)

# Cell grid of one spreadsheet tab: one row per sheet row.
GRID_SCHEMA = T.StructType(
    [
        T.StructField("workbook", T.StringType()),
        T.StructField("tab", T.StringType()),
        T.StructField("row_idx", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

# Columns each job needs from its inputs; other columns pass through.
REQUIRED_COLUMNS = {
    "school_programs": ("program_id", "school", "full_name", "tab", "destination_label"),
    "budget_rows": ("grade", "budgeted_enrollment", "school", "program_id"),
    "roster_rows": ("student_number", "school_name", "grade_level", "year"),
    "intent_responses": (
        "response_id",
        "student_id",
        "student_name",
        "grade",
        "program_id",
        "student_returning",
        "school_attending",
        "submitted_at",
    ),
    "registration_records": ("student_id", "fname", "lname", "school_name", "grade"),
    "application_records": (),
    "sheet_cells": ("workbook", "tab", "row_idx", "cells"),
}


def require_columns(df: DataFrame, columns, table: str) -> DataFrame:
    """Fail early, with the table name, when ``df`` lacks a needed column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required column(s): {', '.join(missing)}")
    return df
