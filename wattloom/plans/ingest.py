"""Jobs that ingest raw exports, listener tables and registry documents into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from wattloom.operators import feed
from wattloom.plans.output import JobOutput
from wattloom.runtime import SMALL_FILE_WRITE_OPTIONS, checkpoint
from wattloom.sources import property_tables
from wattloom.sources import registries as documents
from wattloom.sources import series_files as exports
from wattloom.sources.property_tables import PROPERTY_FOLDER, with_property_folder


def ingest_exports(
    series_catalog: DataFrame, series_files: DataFrame, output: str
) -> JobOutput:
    """Load all catalogued CSV exports into ``events``, partitioned by property, and list the ``missing_files``."""
    out = JobOutput(output, series_catalog, series_files)
    missing = series_catalog.join(series_files, exports.FILE_KEY, "left_anti").select(
        "series_id", *exports.FILE_KEY
    )
    with out.side_by_side() as write:
        write(
            "events",
            with_property_folder(
                exports.events(exports.parse_lines(series_catalog, series_files))
            ),
            partition_by=PROPERTY_FOLDER,
            options=SMALL_FILE_WRITE_OPTIONS,
            events=count("*"),
            first_at=F.min("observed_at").cast("string"),
            last_at=F.max("observed_at").cast("string"),
        )
        write("missing_files", missing, missing_files=count("*"))
    out.warn_if("missing_files", "%d catalogued files are missing")
    return out


def quarantine_export_lines(
    series_catalog: DataFrame, series_files: DataFrame, output: str
) -> JobOutput:
    """Write every export line skipped during ingestion to ``quarantine``, with the reason."""
    out = JobOutput(output, series_catalog, series_files)
    skipped = exports.skipped_lines(exports.parse_lines(series_catalog, series_files))
    out.write("quarantine", skipped, skipped_lines=count("*"))
    return out


def validate_property_tables(property_rows: DataFrame, output: str) -> JobOutput:
    """Split the listener's tables into ``valid_rows`` and ``quarantine``, and report each table's ``health``.

    Raw text is parsed once into ``rows``, partitioned by row class. Valid rows are in ``row_class=valid_row``.
    """
    out = JobOutput(output, property_rows)
    parsed = property_tables.nullify_redundant_text(
        property_tables.classify_rows(property_rows)
    )
    valid_count = count_if(col("row_class") == "valid_row")
    classified = out.write(
        "rows", parsed, partition_by="row_class", valid_rows=valid_count
    )
    out.tables["valid_rows"] = property_tables.valid_rows(classified)
    with out.side_by_side() as write:
        write(
            "quarantine",
            property_tables.filter_malformed_rows(classified),
            quarantined_rows=count("*"),
        )
        write(
            "health",
            property_tables.summarize_table_quality(classified),
            refused_tables=count_if(~col("strict_ok")),
        )
    return out


def sequence_readings(readings: DataFrame, output: str) -> JobOutput:
    """Write all updates to ``events``, numbered in time order. Sorting the files by name preserves that order."""
    out = JobOutput(output, readings)
    out.write("events", feed.replay_sequence(readings), events=count("*"))
    return out


def load_registries(registries: DataFrame, output: str) -> JobOutput:
    """Flatten registry documents into five tables, and write unreadable documents to ``quarantine``."""
    out = JobOutput(output, registries)
    parsed = checkpoint(documents.parse_registries(registries))
    unreadable = registries.join(
        parsed.filter(~col("readable")), "registry_id", "left_semi"
    )
    with out.side_by_side() as write:
        write("models", documents.build_model_table(parsed), models=count("*"))
        write("inputs", documents.build_input_table(parsed))
        write("outputs", documents.build_output_table(parsed))
        write("dependencies", documents.build_dependency_table(parsed))
        write(
            "applications",
            documents.build_application_table(parsed),
            applications=count("*"),
        )
        write("quarantine", unreadable, unreadable_registries=count("*"))
    out.warn_if("unreadable_registries", "%d registries are unreadable")
    return out
