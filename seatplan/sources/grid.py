"""Reading spreadsheet tabs exported as headerless CSV files.

Two layouts are read, one tab per file or folder:

* ``layout="files"``: ``<root>/<workbook>/<tab>.csv``, as a spreadsheet's
  "download as CSV" saves it; workbook and tab come from the path.
* ``layout="partitioned"``: ``<root>/workbook=<workbook>/tab=<tab>/*.csv``,
  as Spark's ``partitionBy("workbook", "tab")`` writes it (names escaped by
  Spark); a tab folder usually holds one file.

Each CSV line becomes a ``workbook, tab, row_idx, cells`` row in the shape of
the ``sheet_cells`` table, ready for ``seatplan.operators.budget``.

A file is read whole, because a quoted cell may hold line breaks; a tab of a
spreadsheet is small. Rows keep their place in the file as a 0-based row_idx.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A field, quoted (quotes in it doubled) or plain, and a record of such fields.
# The group is atomic: what starts as a quoted field is never read as a plain one.
FIELD = r'(?>"(?:[^"]|"")*+"[^,\r\n]*+|[^,\r\n]*+)'
RECORD = rf"(?:{FIELD},)*+{FIELD}(?:\r\n|\n|\r)"
LAYOUTS = ("files", "partitioned")


def _path_segment(path: Column, from_end: int) -> Column:
    """The ``from_end``-th segment of a file URI counted from the end (1 = file name), decoded.

    File URIs percent-encode names; ``+`` is a literal plus in a path, so it is
    protected before decoding.
    """
    raw = F.element_at(F.split(path, "/"), -from_end)
    return F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def _cell(field: Column) -> Column:
    """The value of a field that ends in a comma; NULL if it is empty and not quoted."""
    text = F.left(field, F.length(field) - 1)
    quoted = F.regexp_extract(text, r'(?s)^"((?:[^"]|"")*+)"(.*)$', 1)
    rest = F.regexp_extract(text, r'(?s)^"((?:[^"]|"")*+)"(.*)$', 2)
    return F.when(text.rlike(r'^"(?:[^"]|"")*+"'), F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest)).when(text != "", text)


def parse_tab(content: Column, width: int | None = None) -> Column:
    """The records of one CSV file as arrays of cells; trailing missing cells are cut.

    An empty field is missing, a quoted empty one is empty text. A blank line
    is a record without cells. A byte-order mark is skipped. With ``width``, a
    record with more fields is an error.
    """
    text = F.regexp_replace(content, "^\ufeff", "")
    text = F.when(text.rlike(r"[^\r\n]\z"), F.concat(text, F.lit("\n"))).otherwise(text)

    def cells(record: Column) -> Column:
        fields = F.regexp_extract_all(F.concat(F.regexp_replace(record, r"(?:\r\n|\n|\r)\z", ""), F.lit(",")), F.lit(f"{FIELD},"), F.lit(0))
        values = F.transform(fields, _cell)
        filled = F.array_max(F.transform(values, lambda v, i: F.when(v.isNotNull(), i + 1)))
        cut = F.slice(values, 1, F.coalesce(filled, F.lit(0)))
        if width is None:
            return cut
        message = F.concat(F.lit("a record has "), F.size(fields), F.lit(f" fields, over the width of {width}"))
        return F.when(F.size(fields) > width, F.raise_error(message).cast("array<string>")).otherwise(cut)

    return F.transform(F.regexp_extract_all(text, F.lit(RECORD), F.lit(0)), cells)


def tab_rows(exports: DataFrame, content: str = "content", width: int | None = None) -> DataFrame:
    """Cell grid rows of CSV exports given as one text per tab (``workbook``, ``tab``, ``content``).

    Repeated exports repeat their rows.
    """
    rows = exports.select("workbook", "tab", F.posexplode(parse_tab(F.col(content), width)).alias("row_idx", "cells"))
    return rows.withColumn("row_idx", F.col("row_idx").cast("long"))


def grid_scan(
    spark: SparkSession,
    root: str,
    width: int | None = None,
    encoding: str = "UTF-8",
    pattern: str = "*.csv",
    layout: str = "partitioned",
) -> DataFrame:
    """Read every per-tab CSV export below ``root`` into cell grid rows.

    Rows are as wide as the files have them; a caller who knows the ``width``
    can have wider rows refused. See :func:`parse_tab` for empty fields.
    ``pattern`` selects the export files by name; ``layout`` is one of
    ``"files"`` or ``"partitioned"`` (see the module notes).
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .load(root)
        .select(F.decode("content", encoding).alias("content"), F.col("_metadata.file_path").alias("_file"))
    )
    if layout == "files":
        stem = F.regexp_replace(_path_segment(F.col("_file"), 1), r"\.[^.]*$", "")
        return tab_rows(files.select("content", _path_segment(F.col("_file"), 2).alias("workbook"), stem.alias("tab")), width=width)

    def key(from_end: int) -> Column:
        # Folder names are escaped once more than file URIs.
        value = F.replace(F.substring_index(_path_segment(F.col("_file"), from_end), "=", -1), F.lit("+"), F.lit("%2B"))
        return F.when(value != "__HIVE_DEFAULT_PARTITION__", F.url_decode(value))

    # A tab's folder may hold several files: their rows follow each other by file name.
    tabs = files.select(key(3).alias("workbook"), key(2).alias("tab"), "_file", parse_tab(F.col("content"), width).alias("rows"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("_file", "rows"))), lambda f: f["rows"])
    joined = tabs.groupBy("workbook", "tab").agg(F.flatten(in_order).alias("rows"))
    rows = joined.select("workbook", "tab", F.posexplode("rows").alias("row_idx", "cells"))
    return rows.withColumn("row_idx", F.col("row_idx").cast("long"))
