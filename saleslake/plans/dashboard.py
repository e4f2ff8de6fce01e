"""Dashboard jobs: read the gold export back and compute what the dashboard shows.

Each job takes the export line by line; :func:`export_lines` reads it from a folder and
the ``summary_exports`` table holds the same lines for a table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators import dashboard
from saleslake.sources import tables
from saleslake.sources.summary_json import read_export_lines


def export_lines(spark: SparkSession, export_folder: str) -> DataFrame:
    return read_export_lines(spark, export_folder)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.summary_exports(spark, tables_dir)


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.dashboard_totals(_lines(spark, tables_dir))


def dashboard_totals_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.dashboard_totals_by_currency(_lines(spark, tables_dir))


def dashboard_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.dashboard_rows(_lines(spark, tables_dir))


def coerce_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.coerce_metrics(_lines(spark, tables_dir))


def scan_summary_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.scan_summary(_lines(spark, tables_dir))
