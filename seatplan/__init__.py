"""seatplan: school seat planning on Spark.

The package turns spreadsheet budget exports, student rosters, return-intent
surveys and registrations into capacity reports and next-year forecasts.

Layout:

* ``functions`` - column expressions (text cleanup, number and grade parsing,
  ratios, fail-fast checks). Pure ``Column -> Column`` helpers.
* ``sources``   - readers for the stored tables and for per-tab CSV exports,
  plus the CSV / Parquet writers used to publish results.
* ``operators`` - ``DataFrame -> DataFrame`` transformations: capacity,
  budget extraction, forecast, reshaping and data-quality audits.
* ``plans``     - end-to-end jobs with I/O at the edges (hourly capacity
  refresh, yearly budget load, budget-year migration) and one entry point per
  query taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the capacity report, the
  answer split of the intent survey and the new-student feed.

``python -m seatplan <query> --tables <folder>`` runs any query from the
command line (see ``seatplan.__main__``).
"""

__version__ = "0.2.0"
