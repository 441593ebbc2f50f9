"""Jobs that list, compare and restore earlier versions of a table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count_if

from wattloom.operators.changes import CHANGE_TYPES, changed_rows
from wattloom.plans.output import JobOutput


def list_versions(output: str, table_name: str) -> JobOutput:
    """Report the ``versions`` of a table that reruns have replaced, oldest first."""
    out = JobOutput(output)
    out.report["versions"] = out.place(table_name).versions()
    return out


def compare_versions(
    output: str,
    table_name: str,
    keys: str = "site_id,obs_date",
    version: str | None = None,
) -> JobOutput:
    """Diff a Parquet table against an earlier version and write the result to ``<table>_changes``.

    ``version`` defaults to the most recently replaced version. ``keys`` is a comma-separated list of key columns.
    """
    spark = SparkSession.active()
    out = JobOutput(output)
    location = out.place(table_name)
    previous_df, current_df = map(
        spark.read.parquet, (location.version_path(version), location.path)
    )
    metrics = {
        f"{change_type}_rows": count_if(col("change") == change_type)
        for change_type in CHANGE_TYPES
    }
    out.write(
        f"{table_name}_changes",
        changed_rows(previous_df, current_df, keys.split(",")),
        **metrics,
    )
    out.warn_if("repeated_key_rows", "%d keys are repeated and were not compared")
    return out


def restore_version(
    output: str, table_name: str, version: str | None = None
) -> JobOutput:
    """Restore an earlier version of a table to the table's path.

    ``version`` defaults to the most recently replaced version. The current table becomes the newest entry in
    ``versions``, so a restore can be rolled back the same way. No rows are read or copied.
    """
    JobOutput(output).place(table_name).restore(version)
    return list_versions(output, table_name)
