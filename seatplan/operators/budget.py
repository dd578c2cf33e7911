"""Budget: from spreadsheet cell grids to the tidy budget table, and its checks.

A budget workbook has one tab per school. Somewhere near the top of a tab sits
a header row holding ``Grade`` and a cell containing ``Budgeted Enrollment``;
below it, column 0 is a grade label and column 1 the seats. A blank label
with seats is the school-total row; unparsable seats or labels are junk.

Grids arrive as ``workbook, tab, row_idx, cells`` rows (see
``seatplan.sources.grid``). The header of each tab is found with one
aggregate (lowest qualifying ``row_idx`` per workbook and tab, one row per
tab) and broadcast back after a size check, so the grid is never sorted or
shuffled as a whole and a huge tab does not land in one task. The school
dimension is broadcast the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatplan.functions import budget_grade, has_value, is_blank, parse_number, strip_text
from seatplan.operators.common import lookup
from seatplan.session import work_dir

# Listed tabs that one list of the tab check holds, about.
TABS_PER_LIST = 1000
BUDGET_COLUMNS = ["grade", "budgeted_enrollment", "school", "program_id", "year"]
# A tab's header row: among its first five trimmed cells, one is exactly "Grade" and
# one contains "Budgeted Enrollment".
HEADER_GRADE = "Grade"
HEADER_SEATS = "Budgeted Enrollment"
HEADER_WIDTH = 5


def is_header_row(cells: Column | str = "cells") -> Column:
    """True when the first five cells, trimmed (NULL as empty), include exactly
    ``Grade`` and a cell containing ``Budgeted Enrollment``."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    first = F.transform(F.slice(cells, 1, HEADER_WIDTH), lambda v: strip_text(F.coalesce(v, F.lit(""))))
    return F.array_contains(first, HEADER_GRADE) & F.exists(first, lambda v: v.contains(HEADER_SEATS))


def _listed(grid: DataFrame, schools: DataFrame) -> DataFrame:
    """Grid rows of the tabs named in the school dimension, tagged with the school."""
    tabs = lookup(schools.select(F.col("tab").alias("_tab"), "school", "program_id"), bounded_by=schools)
    return grid.join(tabs, grid["tab"] == tabs["_tab"], "inner").drop("_tab")


def tab_headers(grid: DataFrame, schools: DataFrame) -> DataFrame:
    """Per workbook and listed tab present in the grid: the header's row_idx (NULL if none)."""
    return _listed(grid, schools).groupBy("workbook", "tab").agg(
        F.min(F.when(is_header_row("cells"), F.col("row_idx"))).alias("header_row")
    )


def computed_headers(grid: DataFrame, schools: DataFrame) -> DataFrame:
    """:func:`tab_headers`, computed once and checkpointed, so that its users don't search the grid again."""
    work_dir(grid.sparkSession)
    return tab_headers(grid, schools).checkpoint(eager=True)


def candidate_rows(grid: DataFrame, schools: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Rows of listed tabs below their header, with label and seats text split out.

    ``headers`` (from :func:`tab_headers` or :func:`checked_headers`) is
    computed here when not given.
    """
    rows = _listed(grid, schools)
    if headers is None:
        headers = computed_headers(grid, schools)
    # One row per tab: checked for size, then broadcast, so the grid itself is
    # never shuffled to meet its header.
    headers = lookup(
        headers.where(F.col("header_row").isNotNull()).select(
            F.col("workbook").alias("_h_workbook"), F.col("tab").alias("_h_tab"), "header_row"
        )
    )
    cond = (rows["workbook"] == headers["_h_workbook"]) & (rows["tab"] == headers["_h_tab"]) & (
        rows["row_idx"] > headers["header_row"]
    )
    return rows.join(headers, cond, "inner").select(
        "workbook",
        "tab",
        "row_idx",
        "school",
        "program_id",
        F.get("cells", 0).alias("label"),
        F.get("cells", 1).alias("seats_text"),
    )


def kept_rows(grid: DataFrame, schools: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Candidate rows that the extraction keeps, with grade and seats parsed.

    Seats must be a plain number (truncated toward zero). A blank label is a
    school total (grade NULL); another label must give a grade, else the row
    is dropped.
    """
    rows = candidate_rows(grid, schools, headers).select(
        "*",
        parse_number("seats_text").alias("budgeted_enrollment"),
        is_blank("label").alias("_blank"),
        budget_grade("label").alias("_grade"),
    )
    return rows.where(F.col("budgeted_enrollment").isNotNull() & (F.col("_blank") | F.col("_grade").isNotNull())).select(
        "workbook",
        "tab",
        "row_idx",
        "school",
        "program_id",
        F.when(~F.col("_blank"), F.col("_grade")).cast("double").alias("grade"),
        "budgeted_enrollment",
    )


def budget_tab_check(
    grid: DataFrame, schools: DataFrame, with_counts: bool = True, headers: DataFrame | None = None
) -> DataFrame:
    """For every workbook in the grid and every listed school tab: is the tab there,
    where is its header, and how many rows the extraction keeps from it.

    The pairs are the workbooks times the listed tabs, so a missing tab shows
    up as a row. The tabs are dealt to numbered lists of bounded length; each
    workbook gets one row per list, joins it on the number and expands it.
    """
    workbooks = grid.select("workbook").distinct()
    lists = schools.count() // TABS_PER_LIST + 1
    tabs = (
        schools.groupBy(F.pmod(F.xxhash64("tab"), F.lit(lists)).alias("_list"))
        .agg(F.collect_list(F.struct("tab", "school")).alias("_tabs"))
    )
    numbered = workbooks.withColumn("_list", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lists - 1).cast("long"))))
    pairs = numbered.join(tabs, "_list").select("workbook", F.inline("_tabs"))
    if headers is None:
        headers = computed_headers(grid, schools)
    present = headers.withColumn("_present", F.lit(True))
    out = pairs.join(present, ["workbook", "tab"], "left")
    if with_counts:
        kept = kept_rows(grid, schools, headers).groupBy("workbook", "tab").agg(F.count(F.lit(1)).alias("kept_rows"))
        out = out.join(kept, ["workbook", "tab"], "left")
    else:
        out = out.withColumn("kept_rows", F.lit(None).cast("long"))
    is_present = F.coalesce(F.col("_present"), F.lit(False))
    return out.select(
        "workbook",
        "tab",
        "school",
        is_present.alias("present"),
        "header_row",
        F.coalesce(F.col("kept_rows"), F.lit(0).cast("long")).alias("kept_rows"),
        (is_present & F.col("header_row").isNotNull()).alias("ok"),
    )


def checked_headers(grid: DataFrame, schools: DataFrame, max_reported: int = 20) -> DataFrame:
    """The per-tab header table, after checking that every workbook has every
    listed tab and every tab its header; raises otherwise.

    A workbook is complete when it has as many tabs with a header as there are
    listed tabs. Tabs are only named for up to ``max_reported`` workbooks that
    fall short, and as many of them reach the driver.
    """
    headers = computed_headers(grid, schools)
    found = headers.where(F.col("header_row").isNotNull()).groupBy("workbook").agg(F.count(F.lit(1)).alias("_found"))
    listed = schools.select("tab").distinct().count()
    short = (
        grid.select("workbook")
        .distinct()
        .join(found, "workbook", "left")
        .where(F.coalesce("_found", F.lit(0)) < listed)
        .limit(max_reported)
        .select("workbook")
        .collect()
    )
    if short:
        names = [r["workbook"] for r in short]
        bad = (
            budget_tab_check(grid.where(F.col("workbook").isin(names)), schools, with_counts=False, headers=headers)
            .where(~F.col("ok"))
            .select("workbook", "tab", "present")
            .limit(max_reported)
            .collect()
        )
        detail = "; ".join(f"{r.workbook} / {r.tab}: {'no header' if r.present else 'tab missing'}" for r in bad)
        raise ValueError(f"budget workbook check failed: {detail}")
    return headers


def validate_grid(grid: DataFrame, schools: DataFrame, max_reported: int = 20) -> None:
    """Raise if any workbook lacks a listed tab or a tab lacks its header."""
    checked_headers(grid, schools, max_reported)


def extract_budget_grid(grid: DataFrame, schools: DataFrame, year: str = "26-27", validate: bool = True) -> DataFrame:
    """Tidy budget rows (grade, budgeted_enrollment, school, program_id, year) from cell grids.

    Every workbook in ``grid`` contributes; grid rows repeated in the export
    repeat in the result. With ``validate`` (the default) a missing listed tab
    or header raises before anything is returned.
    """
    headers = checked_headers(grid, schools) if validate else None
    return kept_rows(grid, schools, headers).select(
        "grade", "budgeted_enrollment", "school", "program_id", F.lit(year).alias("year")
    )


def sort_budget(budget_rows: DataFrame) -> DataFrame:
    """Order budget rows by program, then grade, with each school's total row first."""
    return budget_rows.orderBy(F.asc_nulls_last("program_id"), F.asc_nulls_first("grade"))


def budget_summary(extract: DataFrame) -> DataFrame:
    """One row: extracted rows, grade-level seats and school-total seats, side by side."""
    zero = F.lit(0).cast("long")
    graded = F.col("grade").isNotNull()
    return extract.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(F.when(graded, F.col("budgeted_enrollment"))), zero).alias("grade_seats"),
        F.coalesce(F.sum(F.when(~graded, F.col("budgeted_enrollment"))), zero).alias("total_seats"),
    )


def budget_total_check(grid: DataFrame, schools: DataFrame) -> DataFrame:
    """Per workbook and tab: school-total row seats against the sum of grade seats."""
    graded = F.col("grade").isNotNull()
    per_tab = kept_rows(grid, schools).groupBy("workbook", "tab", "school").agg(
        F.coalesce(F.sum(F.when(graded, F.col("budgeted_enrollment"))), F.lit(0).cast("long")).alias("grade_seats"),
        F.count(F.when(~graded, F.lit(1))).alias("total_rows"),
        F.sum(F.when(~graded, F.col("budgeted_enrollment"))).alias("total_seats"),
    )
    return per_tab.select(
        "workbook",
        "tab",
        "school",
        "grade_seats",
        "total_rows",
        "total_seats",
        F.coalesce(F.col("total_seats") == F.col("grade_seats"), F.lit(False)).alias("matches"),
    )


def grade_label_audit(grid: DataFrame, schools: DataFrame) -> DataFrame:
    """Every distinct raw label below the headers with the grade it gives, so junk can be spotted.

    Labels are counted first and parsed afterwards, once per distinct label.
    """
    counted = candidate_rows(grid, schools).groupBy("label").agg(F.count(F.lit(1)).alias("row_count"))
    blank = is_blank("label")
    grade = F.when(~blank, budget_grade("label"))
    return counted.select(
        "label",
        grade.alias("grade"),
        blank.alias("blank"),
        (~blank & grade.isNull()).alias("dropped"),
        "row_count",
    )


def _seats_by_key(df: DataFrame, prefix: str) -> DataFrame:
    return (
        df.select("program_id", F.nanvl("grade", F.lit(None).cast("double")).alias("grade"), "school", "budgeted_enrollment")
        .groupBy("program_id", "grade")
        .agg(F.sum("budgeted_enrollment").alias(f"{prefix}_seats"), F.min("school").alias(f"_{prefix}_school"))
        .withColumnsRenamed({"program_id": f"_{prefix}_pid", "grade": f"_{prefix}_grade"})
    )


def budget_load_diff(budget: DataFrame, extract: DataFrame, year: str = "26-27") -> DataFrame:
    """Per program and grade, how freshly extracted seats differ from the stored seats of ``year``.

    NULL and NaN grades both mean the school total. Keys whose seats are
    unchanged are left out; a key on one side only shows a NULL change.
    """
    stored = _seats_by_key(budget.where(F.col("year") == F.lit(year)), "stored")
    loaded = _seats_by_key(extract, "loaded")
    cond = stored["_stored_pid"].eqNullSafe(loaded["_loaded_pid"]) & stored["_stored_grade"].eqNullSafe(loaded["_loaded_grade"])
    change = F.col("loaded_seats") - F.col("stored_seats")
    return (
        stored.join(loaded, cond, "full_outer")
        .select(
            F.coalesce("_stored_pid", "_loaded_pid").alias("program_id"),
            F.coalesce("_stored_grade", "_loaded_grade").alias("grade"),
            F.coalesce("_stored_school", "_loaded_school").alias("school"),
            "stored_seats",
            "loaded_seats",
            change.alias("change"),
        )
        .where(F.col("change").isNull() | (F.col("change") != 0))
    )


def budget_by_year(budget: DataFrame) -> DataFrame:
    """Per stored year (NULL as its own row): all rows, and seats of grade-level rows."""
    return (
        budget.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum(F.when(has_value("grade"), F.col("budgeted_enrollment"))), F.lit(0).cast("long")).alias(
                "grade_budget"
            ),
        )
        .orderBy(F.asc_nulls_first("year"))
    )


def backfill_budget_years(budget: DataFrame, prior_year: str = "25-26") -> DataFrame:
    """Tag untagged (NULL-year) rows with ``prior_year`` and turn NaN grades into NULL.

    A table without a year column first gets one. Running it on its own output
    changes nothing.
    """
    if "year" not in budget.columns:
        budget = budget.withColumn("year", F.lit(None).cast("string"))
    return budget.select(
        F.nanvl("grade", F.lit(None).cast("double")).alias("grade"),
        "budgeted_enrollment",
        "school",
        "program_id",
        F.coalesce(F.col("year"), F.lit(prior_year)).alias("year"),
    )


def replace_year(budget: DataFrame, extract: DataFrame, load_year: str, prior_year: str) -> DataFrame:
    """The budget table after a load: older rows backfilled, ``load_year`` replaced by ``extract``."""
    kept = backfill_budget_years(budget, prior_year).where(F.col("year") != F.lit(load_year))
    return kept.unionByName(extract.select(*BUDGET_COLUMNS))
