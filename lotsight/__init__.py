"""lotsight: Spark-native sales forecasting and player-risk analytics.

The library is a set of plain functions, DataFrame in and DataFrame out:

* ``lotsight.functions`` - column expressions (white-space trimming, draw numbers,
  ISO weeks, money rounding, deterministic ids, model numbers).
* ``lotsight.sources`` - table readers with explicit schemas, ingest jobs that
  validate and quarantine raw feeds, and a versioned table store.
* ``lotsight.operators`` - panel operators on many series at once (fills, lags,
  differences, diagnostics, AR and ARIMA models).
* ``lotsight.plans`` - the business jobs: draw totals, histories, forecasts and
  backtests; risk labelling, training, scoring, streaks and reports.
* ``lotsight.streaming`` - Structured Streaming forms of the incremental jobs.
* ``lotsight.jobs`` - every job bound to a folder of input tables, as
  ``job(spark, tables_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
