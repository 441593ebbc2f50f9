"""Streaming jobs that consume raw change notifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, size, struct, when

from wattloom.functions.projection import with_columns_once
from wattloom.functions.text import parse_time
from wattloom.operators.feed import SERIES_KEY
from wattloom.sources.batch_tables import (
    AppendTable,
    UpsertTable,
    append_partitioned_batch,
    partition_by_day,
)
from wattloom.sources.notifications import (
    body_entities,
    explode_properties,
    has_observation_time,
    parse_bodies,
)
from wattloom.sources.property_tables import PROPERTY_FOLDER, with_property_folder
from wattloom.streaming.job import StreamJob, build_foreach_batch_job, build_upsert_job
from wattloom.streaming.progress import (
    ACCEPTED,
    FAILED,
    OutcomeCounts,
    checkpoint_with_counts,
    observe_outcomes,
)
from wattloom.vocabulary import DEVICE, SENSOR


def export_properties(notifications: DataFrame, output: str) -> StreamJob:
    """Append each timestamped property to its partition of ``properties``, and malformed bodies to ``quarantine``."""
    spark = notifications.sparkSession
    quarantine_table = AppendTable(spark, f"{output}/quarantine")
    properties_path = f"{output}/properties"

    def extract_timestamped_properties(bodies_df: DataFrame) -> DataFrame:
        return (
            explode_properties(bodies_df)
            .filter(has_observation_time())
            .drop("entity_type")
        )

    def export_batch(batch_df: DataFrame, batch_id: int) -> OutcomeCounts:
        bodies_df, counts = checkpoint_with_counts(
            parse_bodies(batch_df), _body_outcome()
        )
        append_partitioned_batch(
            with_property_folder(extract_timestamped_properties(bodies_df)),
            properties_path,
            PROPERTY_FOLDER,
            batch_id,
        )
        quarantine_table.write(
            bodies_df.filter(~col("readable")).select(batch_df.columns), batch_id
        )
        return counts

    def read_properties() -> DataFrame:
        schema = extract_timestamped_properties(parse_bodies(notifications)).schema
        return spark.read.schema(schema).parquet(properties_path).select(schema.names)

    return build_foreach_batch_job(notifications, output, export_batch, read_properties)


def distinct_readings(notifications: DataFrame, output: str) -> StreamJob:
    """Deduplicate observations into ``readings``, keeping the last value received and the occurrence count."""
    keys = [*SERIES_KEY, "observed_at"]
    readings_table = UpsertTable(
        notifications.sparkSession,
        f"{output}/readings",
        keys,
        partition_by_day("observed_at"),
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        latest = F.max(struct("arrival", "reading", "unit_code")).alias("last")
        return (
            df.groupBy(keys)
            .agg(latest, F.sum("copies").alias("copies"))
            .select(*keys, "last.*", "copies")
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> OutcomeCounts:
        bodies_df, counts = checkpoint_with_counts(
            parse_bodies(batch_df).drop("json_text"), _body_outcome()
        )
        observations_df = with_columns_once(
            explode_properties(bodies_df).dropna(subset="reading"),
            observed_at=parse_time(col("observed_text")),
            arrival=struct("notification_id", "entity_pos"),
            copies=lit(1),
        )
        readings_table.merge(
            observations_df.dropna(subset="observed_at"), batch_id, deduplicate
        )
        return counts

    return build_foreach_batch_job(
        notifications,
        output,
        merge_batch,
        lambda: readings_table.read().drop("arrival"),
    )


def counters(notifications: DataFrame, output: str) -> StreamJob:
    """Maintain running ``counters`` per site. Malformed bodies and entities without properties count as errors."""
    is_error = ~col("readable") | (size("properties") == 0)
    counts_df = (
        body_entities(observe_outcomes(parse_bodies(notifications), _body_outcome()))
        .groupBy("site_id")
        .agg(
            count_if(coalesce("entity_pos", lit(0)) == 0).alias("total_notifications"),
            count_if(col("entity_type") == DEVICE).alias("energy_device_updates"),
            count_if(col("entity_type") == SENSOR).alias("sensor_updates"),
            count_if(is_error).alias("errors"),
        )
    )
    return build_upsert_job(counts_df, ["site_id"], output, "counters")


def _body_outcome() -> Column:
    return when(col("readable"), ACCEPTED).otherwise(FAILED)
