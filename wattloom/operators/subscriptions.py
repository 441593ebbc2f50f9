"""Subscriptions: a change to a watched property sends the entity's full state, including unchanged properties."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    least,
    lit,
    min_by,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wattloom.operators.feed import (
    ENTITY_KEY,
    SERIES_KEY,
    deduplicate_updates,
    get_latest_per_key,
)
from wattloom.operators.lookup import USES, LookupTable
from wattloom.operators.ordering import (
    SLICE,
    SORTED_ROWS_PER_TASK,
    forward_fill,
    slice_groups,
)
from wattloom.operators.twin_state import STATE_FIELDS
from wattloom.operators.twin_structure import ATTR_FIELDS
from wattloom.runtime import (
    prepare_lookup_table,
    get_max_group_rows,
    estimate_task_count,
)


def catalog_subscriptions(catalog: DataFrame) -> DataFrame:
    """Build one subscription per site and entity type, watching all catalogued properties. Ids are deterministic."""
    subscription_id = shiftrightunsigned(xxhash64("site_id", "entity_type"), 1).alias(
        "subscription_id"
    )
    watched = sort_array(collect_set("property_name")).alias("watched")
    return (
        catalog.groupBy("site_id", "entity_type")
        .agg(watched)
        .select(subscription_id, "*")
    )


def join_subscriptions(
    changes: DataFrame, subscriptions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join changes to the ``subscription_id`` of each subscription that watches them.

    A subscription covers one entity type at one site. A null ``watched`` list matches all properties.
    """
    renamed = subscriptions.withColumnsRenamed(
        {"site_id": "watched_site", "entity_type": "watched_type"}
    )
    join_condition = (
        (col("site_id") == col("watched_site"))
        & (col("entity_type") == col("watched_type"))
        & (col("watched").isNull() | array_contains("watched", col("property_name")))
    )
    return changes.join(renamed, join_condition, how).drop(
        "watched_site", "watched_type", "watched"
    )


def match_counts(readings: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count the matching updates and entities per subscription, with the first and last observation times."""
    series_key = [*SERIES_KEY, "entity_type"]
    series_stats = (
        deduplicate_updates(readings, *series_key, "observed_at")
        .groupBy(series_key)
        .agg(
            count("*").alias("updates"),
            F.min("observed_at").alias("first"),
            F.max("observed_at").alias("last"),
        )
    )
    matched = (
        join_subscriptions(series_stats, subscriptions)
        .groupBy("subscription_id")
        .agg(
            F.sum("updates").alias("matches"),
            count_distinct("entity_id").alias("entities"),
            F.min("first").alias("first_at"),
            F.max("last").alias("last_at"),
        )
    )
    all_subscriptions = subscriptions.select("subscription_id", "site_id")
    return all_subscriptions.join(matched, "subscription_id", "left").fillna(
        0, ["matches", "entities"]
    )


def notified_values(
    initial_state: DataFrame, changes: DataFrame, order: list[str]
) -> DataFrame:
    """Return one row per value delivered to a subscriber when ``changes`` are applied to ``initial_state``.

    Changes flagged ``is_watched`` are always sent. Any other value is sent only if its entity has a watched change
    before it is overwritten. ``position`` holds a change's ``order`` columns and is null for initial values.
    """
    columns = [*SERIES_KEY, *STATE_FIELDS, struct(*order).alias("position")]
    watched = changes.filter("is_watched").select(columns)
    unwatched = changes.filter("NOT is_watched").select(columns)

    # Between two notifications for an entity, only the latest value of each unwatched property can be sent.
    triggers = watched.join(
        prepare_lookup_table(unwatched.select(ENTITY_KEY).distinct()),
        ENTITY_KEY,
        "left_semi",
    )
    timeline = triggers.selectExpr(*ENTITY_KEY, "position").unionByName(
        unwatched, allowMissingColumns=True
    )
    is_trigger = col("property_name").isNull()
    last_trigger = {"notified_at": when(is_trigger, col("position"))}
    pending = forward_fill(
        slice_groups(timeline, ENTITY_KEY, ["position"]),
        ENTITY_KEY,
        ["position"],
        last_trigger,
    )
    pending = pending.filter(~is_trigger).unionByName(
        initial_state, allowMissingColumns=True
    )
    latest_pending = get_latest_per_key(
        pending, [*SERIES_KEY, "notified_at"], ["position"], *STATE_FIELDS
    )

    notifications = watched.groupBy(ENTITY_KEY).agg(
        min_by("property_name", "position").alias("first_cause"),
        F.max("position").alias("last_position"),
    )
    # An initial value is never sent if overwriting it triggers the entity's first notification.
    is_sent = coalesce(
        col("position") < col("last_position"),
        col("property_name") != col("first_cause"),
    )
    return watched.unionByName(
        latest_pending.join(notifications, ENTITY_KEY)
        .filter(is_sent)
        .select(watched.columns)
    )


def watched_updates_with_state(
    updates: DataFrame, subscriptions: DataFrame, prior_updates: DataFrame | None = None
) -> DataFrame:
    """Return each watched update with the ``subscription_ids`` it triggers and the resulting entity state as ``attrs``.

    Updates must be deduplicated. They are applied in id order after ``prior_updates``, which holds the last previous
    update of each series. Each watched update is exploded into one row per property of its entity, so a wide entity
    adds no cost for other entities. These rows are exploded, forward-filled and aggregated within their entity's
    partition, unless an entity has too many rows for one task.
    """
    series_key = [*SERIES_KEY, "entity_type"]
    order = ["is_new", "update_id"]
    history = updates.withColumn("is_new", lit(True))
    if prior_updates is not None:
        history = history.unionByName(prior_updates.withColumn("is_new", lit(False)))
    series_lookup = LookupTable(
        join_subscriptions(
            history.groupBy(series_key).agg(count("*").alias(USES)),
            subscriptions,
            "left",
        )
        .groupBy(*series_key, USES)
        .agg(collect_list("subscription_id").alias("subscription_ids"))
        .withColumn(
            "properties",
            collect_set("property_name").over(Window.partitionBy(ENTITY_KEY)),
        ),
        *series_key,
    )
    sizes = series_lookup.table.groupBy(ENTITY_KEY).agg(
        F.sum(USES).alias("count"), count("*").alias("width")
    )
    sliced = slice_groups(
        series_lookup.attach_to(history), ENTITY_KEY, order, sizes=sizes
    )

    spark = updates.sparkSession
    num_updates = col("count")
    num_properties = col("width")
    total_rows, max_rows = sizes.agg(
        F.sum(num_updates * num_properties),
        F.max(least(num_updates, lit(get_max_group_rows(spark))) * num_properties),
    ).first()
    if total_rows and max_rows <= SORTED_ROWS_PER_TASK:
        # Constant folding removes a literal slice from downstream keys, which would no longer match this partitioning.
        partition_key = [*ENTITY_KEY, SLICE] if sliced.any_cut else ENTITY_KEY
        sliced = replace(
            sliced,
            rows=sliced.rows.repartition(
                estimate_task_count(spark, total_rows, SORTED_ROWS_PER_TASK),
                *partition_key,
            ),
        )

    is_trigger = col("is_new") & (size("subscription_ids") > 0)
    target_property = explode(
        when(is_trigger, col("properties")).otherwise(array("property_name"))
    )
    fill_columns = {
        "attr": when(col("asked") == col("property_name"), struct(*ATTR_FIELDS))
    }
    exploded = replace(sliced, rows=sliced.rows.withColumn("asked", target_property))
    return (
        forward_fill(exploded, [*ENTITY_KEY, "asked"], order, fill_columns)
        .filter(is_trigger)
        .groupBy(
            *ENTITY_KEY,
            SLICE,
            "update_id",
            "property_name",
            "entity_type",
            "subscription_ids",
        )
        .agg(sort_array(collect_list("attr")).alias("attrs"))
        .select("update_id", *series_key, "subscription_ids", "attrs")
    )
