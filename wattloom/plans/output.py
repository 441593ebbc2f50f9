"""Batch job output: the tables written to the job's output folder and their metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wattloom.functions.projection import alias_columns
from wattloom.runtime import run_concurrently
from wattloom.sources.files import find_unused_path
from wattloom.sources.table_place import TableLocation

log = logging.getLogger(__name__)


class JobOutput:
    """Writes each table to a subfolder named after it. Reruns overwrite it unless it contains any job ``inputs``."""

    def __init__(self, folder: str, *inputs: DataFrame | None) -> None:
        self.folder = folder.rstrip("/")
        self.tables: dict[str, DataFrame] = {}
        self.report: dict[str, object] = {}
        self._inputs = [df for df in inputs if df is not None]
        self._spark = (
            self._inputs[0].sparkSession if self._inputs else SparkSession.active()
        )
        self._places: dict[str, TableLocation] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def path(self, name: str) -> str:
        """Return a table's output path."""
        return self._places[name].path

    def place(self, name: str) -> TableLocation:
        """Return a table's output location, raising ``ValueError`` if it contains one of the job's inputs."""
        if name not in self._places:
            location = TableLocation(self._spark, self.folder, name)
            if location.is_taken() and any(
                location.holds_any(df.inputFiles()) for df in self._inputs
            ):
                raise ValueError(
                    f"{location.path} holds an input of this job; give another output folder."
                )
            self._places[name] = location
        return self._places[name]

    def claim(self, *names: str) -> None:
        """Validate several output locations up front, so a multi-stage job fails before running its first stage."""
        for name in names:
            self.place(name)

    def keep_versions(self, name: str) -> None:
        """Version a table's output path (``<name>.2``, ``<name>.3``, ...) to preserve earlier versions."""
        versioned_name = find_unused_path(
            self._spark, f"{self.folder}/{name}"
        ).rpartition("/")[2]
        self._places[name] = TableLocation(self._spark, self.folder, versioned_name)

    def write(
        self,
        name: str,
        rows: DataFrame,
        /,
        partition_by: str | None = None,
        options: dict[str, object] | None = None,
        **metrics: Column,
    ) -> DataFrame:
        """Write a table as Parquet and read it back, so downstream steps don't recompute it.

        ``metrics`` are aggregates for the report. They are observed during the write, without an extra pass.
        """
        observation = Observation()
        location = self.place(name)
        observed = (
            rows.observe(observation, *alias_columns(metrics)) if metrics else rows
        )
        with location.replacing() as staging_path:
            observed.write.options(**options or {}).parquet(
                staging_path, partitionBy=partition_by
            )
        metric_values = observation.get if metrics else {}
        log.info("Wrote %s %s", location.path, metric_values or "")
        self.report.update(metric_values)
        self.tables[name] = (
            rows.sparkSession.read.schema(rows.schema)
            .parquet(location.path)
            .select(rows.columns)
        )
        return self.tables[name]

    @contextmanager
    def side_by_side(self) -> Iterator[Callable[..., None]]:
        """Yield a function that queues :meth:`write` calls, then run them concurrently when the block exits."""
        pending_writes = []
        yield lambda *args, **kwargs: pending_writes.append(
            partial(self.write, *args, **kwargs)
        )
        run_concurrently(self._spark, pending_writes)

    def include(self, stage: JobOutput) -> JobOutput:
        """Merge in the tables and report of a job that ran as a stage of this one."""
        self.tables |= stage.tables
        self.report |= stage.report
        self._places |= stage._places
        return self

    def warn_if(self, metric_name: str, message: str) -> None:
        """Log a warning if a reported count is nonzero. ``message`` must contain one ``%d`` for the count."""
        if self.report.get(metric_name):
            log.warning(message, self.report[metric_name])
