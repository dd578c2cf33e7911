"""One entry point per query: ``fn(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the stored tables as ``<name>.parquet`` (see
``seatplan.sources.tables``). Year-bound queries take keyword-only ``year``
(and, for budget loads, ``prior_year``) parameters whose defaults are the
years the jobs run with today.

Queries that publish or stream write under the session's shared work folder
(``spark.checkpoint.dir``), in a folder fixed by the job, ``tables_dir`` and
the years, and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatplan.operators import admissions, audits, budget, cohorts, forecast, history, matching, resampling, reshape
from seatplan.plans import jobs
from seatplan.schemas import CAPACITY_SCHEMA, NEW_STUDENTS_SCHEMA
from seatplan.session import scoped_path
from seatplan.sources.grid import tab_rows
from seatplan.sources.tables import read_table, table_path
from seatplan.streaming import (
    INTENT_COUNTS_SCHEMA,
    file_stream,
    read_latest,
    read_pairs,
    start_application_registrations_stream,
    start_capacity_stream,
    start_intent_counts_stream,
    start_new_students_stream,
)

CURRENT_YEAR = "26-27"
PRIOR_YEAR = "25-26"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _files(spark: SparkSession, path: str) -> tuple[bool, list]:
    """Whether the table at ``path`` is a folder, and the status of its files."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory(), list(fs.listStatus(hpath))


def _stamps(spark: SparkSession, tables_dir: str, arriving: str, *fixed: str) -> list[str]:
    """What must stay the same for a stream to go on from its state.

    A single-file table that is replaced is another input, and so is a changed
    table that the stream only looks up. New parts of an ``arriving`` folder
    are what the stream is there for.
    """
    out = []
    for name in (arriving, *fixed):
        folder, files = _files(spark, table_path(tables_dir, name))
        if name != arriving or not folder:
            files = sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files)
            out.append(f"{name}: {files}")
    return out


def _table_stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """The stored table ``name`` read as a stream of arriving Parquet files.

    A table stored as a folder of part files is watched as that folder; a
    single-file table is watched in ``tables_dir`` under its own file name.
    """
    path = table_path(tables_dir, name)
    if _files(spark, path)[0]:
        return file_stream(spark, path, schema)
    return file_stream(spark, tables_dir, schema, pattern=os.path.basename(path))


# --- capacity -----------------------------------------------------------------


def _refresh(spark: SparkSession, tables_dir: str, year: str, with_audit: bool):
    out = scoped_path(spark, "capacity_refresh", tables_dir, year)
    result = jobs.refresh_capacity(
        _t(spark, tables_dir, "roster_rows"),
        _t(spark, tables_dir, "budget_rows"),
        snapshot_path=os.path.join(out, "snapshot_csv"),
        table_path=os.path.join(out, "budgeted_enrollment_capacity"),
        year=year,
        audit_path=os.path.join(out, "upload_audit") if with_audit else None,
    )
    return out, result


def capacity_refresh(spark: SparkSession, tables_dir: str, *, year: str = CURRENT_YEAR) -> DataFrame:
    """Hourly job: publish the capacity report of ``year``; returns the written table."""
    _, result = _refresh(spark, tables_dir, year, with_audit=False)
    return spark.read.schema(CAPACITY_SCHEMA).parquet(result.table_path)


def capacity_upload_audit(spark: SparkSession, tables_dir: str, *, year: str = CURRENT_YEAR) -> DataFrame:
    """Publish the capacity report of ``year`` with an audit record; returns the audit records."""
    out, _ = _refresh(spark, tables_dir, year, with_audit=True)
    return spark.read.parquet(os.path.join(out, "upload_audit"))


def capacity_report_stream(spark: SparkSession, tables_dir: str, *, year: str = CURRENT_YEAR) -> DataFrame:
    """Capacity report of ``year`` kept current from the roster read as a stream; returns the published report."""
    roster = _t(spark, tables_dir, "roster_rows")
    out = scoped_path(spark, "capacity_report_stream", tables_dir, year, *_stamps(spark, tables_dir, "roster_rows", "budget_rows"))
    stream = _table_stream(spark, tables_dir, "roster_rows", roster.schema)
    query = start_capacity_stream(
        stream,
        _t(spark, tables_dir, "budget_rows"),
        output_path=os.path.join(out, "report"),
        checkpoint_path=os.path.join(out, "checkpoint"),
        year=year,
    )
    query.awaitTermination()
    return read_latest(spark, os.path.join(out, "report"), CAPACITY_SCHEMA).orderBy(
        F.asc_nulls_last("school_name"), F.asc_nulls_last("grade_level")
    )


# --- budget ---------------------------------------------------------------------


def _grid(spark: SparkSession, tables_dir: str):
    return _t(spark, tables_dir, "sheet_cells"), _t(spark, tables_dir, "school_programs")


def extract_budget_grid(spark: SparkSession, tables_dir: str, *, year: str = CURRENT_YEAR) -> DataFrame:
    """Tidy budget rows from all exported workbooks, tagged ``year``, by program and grade."""
    grid, schools = _grid(spark, tables_dir)
    return budget.sort_budget(budget.extract_budget_grid(grid, schools, year))


def budget_summary(spark: SparkSession, tables_dir: str, *, year: str = CURRENT_YEAR) -> DataFrame:
    """Rows, grade-level seats and school-total seats of the extract."""
    grid, schools = _grid(spark, tables_dir)
    return budget.budget_summary(budget.extract_budget_grid(grid, schools, year))


def budget_tab_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook and listed tab: present, header row, kept rows."""
    grid, schools = _grid(spark, tables_dir)
    return budget.budget_tab_check(grid, schools)


def budget_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School-total rows reconciled with the sum of grade rows, per tab."""
    grid, schools = _grid(spark, tables_dir)
    return budget.budget_total_check(grid, schools)


def grade_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label below the headers with the grade it normalizes to."""
    grid, schools = _grid(spark, tables_dir)
    return budget.grade_label_audit(grid, schools)


def budget_load_diff(spark: SparkSession, tables_dir: str, *, year: str = CURRENT_YEAR) -> DataFrame:
    """Dry run of the budget load of ``year``: changed seats per program and grade."""
    grid, schools = _grid(spark, tables_dir)
    extract = budget.extract_budget_grid(grid, schools, year)
    return budget.budget_load_diff(_t(spark, tables_dir, "budget_rows"), extract, year)


def budget_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and grade-level seats per year of the stored budget."""
    return budget.budget_by_year(_t(spark, tables_dir, "budget_rows"))


def backfill_budget_years(spark: SparkSession, tables_dir: str, *, prior_year: str = PRIOR_YEAR) -> DataFrame:
    """Migrate a copy of the stored budget: untagged rows get ``prior_year``."""
    out = scoped_path(spark, "backfill_budget_years", tables_dir, prior_year)
    return jobs.migrate_budget_table(_t(spark, tables_dir, "budget_rows"), os.path.join(out, "budgeted_enrollment"), prior_year)


def annual_budget_load(
    spark: SparkSession, tables_dir: str, *, year: str = CURRENT_YEAR, prior_year: str = PRIOR_YEAR
) -> DataFrame:
    """Load the workbooks as ``year`` into a copy of the stored budget; returns the whole new table."""
    grid, schools = _grid(spark, tables_dir)
    table_path = os.path.join(scoped_path(spark, "annual_budget_load", tables_dir, year, prior_year), "budgeted_enrollment")
    jobs.load_budget_year(grid, schools, table_path, year, prior_year, stored=_t(spark, tables_dir, "budget_rows"))
    return jobs.read_budget_table(spark, table_path)


def tab_export_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloaded tabs, one CSV text each, as ordered cell grid rows; a tab downloaded twice counts once."""
    return tab_rows(_t(spark, tables_dir, "tab_exports").select("workbook", "tab", "content").distinct())


def school_year_rollover(
    spark: SparkSession, tables_dir: str, *, year: str = CURRENT_YEAR, prior_year: str = PRIOR_YEAR
) -> DataFrame:
    """Load the newest downloaded workbook as ``year``, keep the prior year's report, publish the new one; returns both."""
    return jobs.roll_over_year(
        _t(spark, tables_dir, "tab_exports"),
        _t(spark, tables_dir, "school_programs"),
        _t(spark, tables_dir, "budget_rows"),
        _t(spark, tables_dir, "roster_rows"),
        scoped_path(spark, "school_year_rollover", tables_dir, year, prior_year),
        year,
        prior_year,
    )


# --- forecast -------------------------------------------------------------------


def _returning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.returning_students(
        _t(spark, tables_dir, "roster_rows"), _t(spark, tables_dir, "intent_responses"), _t(spark, tables_dir, "school_programs")
    )


def _new(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.new_students(_t(spark, tables_dir, "registration_records"), _t(spark, tables_dir, "school_programs"))


def returning_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rostered respondents returning next year, promoted and placed."""
    return _returning(spark, tables_dir)


def returning_students_by_year(spark: SparkSession, tables_dir: str, *, year: str = PRIOR_YEAR) -> DataFrame:
    """Returning respondents matched against the roster of ``year`` only, once each."""
    return forecast.returning_students_by_year(
        _t(spark, tables_dir, "roster_rows"),
        _t(spark, tables_dir, "intent_responses"),
        _t(spark, tables_dir, "school_programs"),
        year,
    )


def resolve_destination_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Program and school each respondent will attend."""
    resolved = forecast.resolve_destination_school(_t(spark, tables_dir, "intent_responses"), _t(spark, tables_dir, "school_programs"))
    return resolved.select("response_id", "student_id", "program_id", "school")


def new_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed registrations as next year's new students."""
    return _new(spark, tables_dir)


def incoming_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and returning students in one list."""
    return forecast.incoming_students(_new(spark, tables_dir), _returning(spark, tables_dir))


def forecast_detail(spark: SparkSession, tables_dir: str, *, year: str = CURRENT_YEAR) -> DataFrame:
    """New and returning counts per program and grade beside the budgeted seats of ``year``."""
    returning = forecast.count_returning_students(
        _t(spark, tables_dir, "roster_rows"), _t(spark, tables_dir, "intent_responses"), _t(spark, tables_dir, "school_programs")
    )
    incoming = forecast.count_incoming_students(_new(spark, tables_dir), returning)
    return forecast.forecast_detail(incoming, _t(spark, tables_dir, "school_programs"), _t(spark, tables_dir, "budget_rows"), year)


def forecast_seat_gap(spark: SparkSession, tables_dir: str, *, year: str = CURRENT_YEAR) -> DataFrame:
    """Forecast per program and grade with the budgeted seats still open."""
    return forecast.forecast_seat_gap(forecast_detail(spark, tables_dir, year=year))


def enrollment_forecast(spark: SparkSession, tables_dir: str, *, year: str = CURRENT_YEAR) -> DataFrame:
    """The forecast with a total row per program."""
    return forecast.program_totals(forecast_detail(spark, tables_dir, year=year))


def flag_transitioning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations flagged when they move on to a network middle or high school."""
    return forecast.flag_transitioning(_t(spark, tables_dir, "registration_records"))


def new_students_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New students appended from the registration stream; returns the sink's rows."""
    regs = _t(spark, tables_dir, "registration_records")
    out = scoped_path(spark, "new_students_stream", tables_dir, *_stamps(spark, tables_dir, "registration_records", "school_programs"))
    sink = os.path.join(out, "new_students")
    stream = _table_stream(spark, tables_dir, "registration_records", regs.schema)
    query = start_new_students_stream(stream, _t(spark, tables_dir, "school_programs"), sink, os.path.join(out, "checkpoint"))
    query.awaitTermination()
    return spark.read.schema(NEW_STUDENTS_SCHEMA).parquet(sink)


# --- cohorts and admissions -------------------------------------------------------


def student_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many students of each school and grade stayed, moved or left a year later."""
    return cohorts.student_retention(_t(spark, tables_dir, "roster_rows"), _t(spark, tables_dir, "school_programs"))


def cohort_survival_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next year's students per school and grade, from how classes changed when they moved up."""
    return cohorts.cohort_survival_forecast(_t(spark, tables_dir, "roster_rows"), _t(spark, tables_dir, "school_programs"))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survey's forecast against who came back, per program and answer."""
    return cohorts.forecast_backtest(_t(spark, tables_dir, "intent_responses"), _t(spark, tables_dir, "roster_rows"))


def admissions_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicants per school and cohort, through to where they registered."""
    return admissions.admissions_funnel(
        _t(spark, tables_dir, "application_records"), _t(spark, tables_dir, "registration_records"), _t(spark, tables_dir, "school_programs")
    )


def waitlist_offers(spark: SparkSession, tables_dir: str, *, year: str = CURRENT_YEAR) -> DataFrame:
    """The waitlist of ``year`` in order, with the offers that the open seats allow."""
    return admissions.waitlist_offers(
        _t(spark, tables_dir, "application_records"),
        _t(spark, tables_dir, "school_programs"),
        _t(spark, tables_dir, "budget_rows"),
        _t(spark, tables_dir, "roster_rows"),
        year,
    )


# --- reshaping --------------------------------------------------------------------


def split_registration_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration half of the application export, prefix removed."""
    return reshape.split_registration_columns(_t(spark, tables_dir, "application_records"))


def split_registration_columns_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration half carrying the application id."""
    return reshape.split_registration_columns(_t(spark, tables_dir, "application_records"), key="application_id")


def split_application_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application half of the application export."""
    return reshape.split_application_columns(_t(spark, tables_dir, "application_records"))


# --- audits -------------------------------------------------------------------------


def intent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer split among rostered respondents, largest first."""
    return audits.intent_counts(_t(spark, tables_dir, "roster_rows"), _t(spark, tables_dir, "intent_responses"))


def intent_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer split kept current from the survey read as a stream."""
    responses = _t(spark, tables_dir, "intent_responses")
    out = scoped_path(spark, "intent_counts_stream", tables_dir, *_stamps(spark, tables_dir, "intent_responses", "roster_rows"))
    stream = _table_stream(spark, tables_dir, "intent_responses", responses.schema)
    query = start_intent_counts_stream(
        stream, _t(spark, tables_dir, "roster_rows"), os.path.join(out, "counts"), os.path.join(out, "checkpoint")
    )
    query.awaitTermination()
    return read_latest(spark, os.path.join(out, "counts"), INTENT_COUNTS_SCHEMA).orderBy(F.desc("count"), F.asc("student_returning"))


def survey_grade_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey grade labels with the grade they map to."""
    return audits.survey_grade_audit(_t(spark, tables_dir, "intent_responses"))


def unmatched_registration_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration school names matching no program."""
    return audits.unmatched_registration_schools(_t(spark, tables_dir, "registration_records"), _t(spark, tables_dir, "school_programs"))


def roster_quality_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per roster year, the row problems behind missing or failing reports."""
    return audits.roster_quality_by_year(_t(spark, tables_dir, "roster_rows"), _t(spark, tables_dir, "school_programs"))


def grade_span_check(spark: SparkSession, tables_dir: str, *, year: str = CURRENT_YEAR) -> DataFrame:
    """Roster groups and budget rows of ``year`` outside the grades their school serves."""
    return audits.grade_span_check(
        _t(spark, tables_dir, "roster_rows"),
        _t(spark, tables_dir, "budget_rows"),
        _t(spark, tables_dir, "school_programs"),
        year,
    )


def repeat_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students registered more than once (counted more than once as new students)."""
    return audits.repeat_registrations(_t(spark, tables_dir, "registration_records"))


def latest_intent_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's most recent survey answer."""
    return audits.latest_intent_responses(_t(spark, tables_dir, "intent_responses"))


# --- students, schools and names over time ------------------------------------------------


def survey_school_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The school each student attended when they answered the survey, beside the school the answer names."""
    return history.survey_school_on_day(_t(spark, tables_dir, "intent_responses"), _t(spark, tables_dir, "roster_rows"), _t(spark, tables_dir, "school_programs"))


def admission_lottery(spark: SparkSession, tables_dir: str, *, year: str = CURRENT_YEAR) -> DataFrame:
    """All applications of ``year`` in line for their seats, and the seat that each student gets."""
    names = ("application_records", "school_programs", "budget_rows", "roster_rows")
    return admissions.admission_lottery(*(_t(spark, tables_dir, n) for n in names), year)


def registration_school_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations with an unknown school name, placed at the most similarly named program."""
    return matching.registration_school_repair(_t(spark, tables_dir, "registration_records"), _t(spark, tables_dir, "school_programs"))


def cohort_forecast_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next year's students per school and grade, with how far chance in who enrolls can move them."""
    return resampling.cohort_forecast_ranges(_t(spark, tables_dir, "roster_rows"), _t(spark, tables_dir, "school_programs"))


def application_registrations_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each application with the student's registration within 60 days, from both tables read as streams."""
    names = ("application_records", "registration_records")
    stamps = [stamp for name in names for stamp in _stamps(spark, tables_dir, name)]
    out = scoped_path(spark, "application_registrations_stream", tables_dir, *stamps)
    streams = [_table_stream(spark, tables_dir, name, _t(spark, tables_dir, name).schema) for name in names]
    query = start_application_registrations_stream(*streams, os.path.join(out, "pairs"), os.path.join(out, "checkpoint"))
    query.awaitTermination()
    return read_pairs(spark, os.path.join(out, "pairs"))
