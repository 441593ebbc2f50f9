"""Daily tables with site-specific columns, one for each of a site's device names and rooms.

These tables are sparse: each row has the site, date, calendar columns, ``total_power`` and an ``own_columns`` map with
only that site's columns. The schema is therefore the same for any set of sites, and table size scales with the number
of cells rather than the number of distinct column names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    format_string,
    initcap,
    last,
    lit,
    lower,
    map_from_entries,
    md5,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    translate,
    trim,
    when,
)

from wattloom.functions.dates import calendar_columns
from wattloom.functions.lookups import look_up
from wattloom.functions.projection import alias_columns, with_columns_once
from wattloom.operators.daily import DAY_KEY, STANDARD_LAYOUT, missing_as_null
from wattloom.operators.features import with_calendar_features
from wattloom.vocabulary import (
    CLIMATE_MEASURES,
    MEASURES,
    MISSING_SENTINEL,
    CUSTOM_COLUMNS,
    VALUE_COLUMNS,
)

_RESERVED_COLUMNS = [
    *VALUE_COLUMNS,
    *(f"predicted_{measure}" for measure in CLIMATE_MEASURES),
]
_DIGEST_CHARS = 10


def column_name(measure: Column, subject: Column) -> Column:
    """Derive the column name for a device or room. Names are independent, so adding one never renames another.

    Standard names and capitalised words, such as ``Heater`` or ``Server_Room``, are lower-cased. Any other
    spelling, or a name that would collide with a reserved column, also gets an MD5 digest.
    """
    standard = {
        f"{kind}/{name}": column
        for kind, names in STANDARD_LAYOUT.items()
        for name, column in names.items()
    }
    words = trim(regexp_replace(lower(subject), r"[^\p{L}\p{M}\p{N}]+", " "))
    stem, canonical_spelling = (
        translate(text, " ", "_") for text in (words, initcap(words))
    )
    candidate = concat_ws("_", stem, measure)
    return coalesce(
        look_up(standard, concat_ws("/", measure, subject)),
        when(
            (subject == canonical_spelling)
            & (subject != "")
            & ~candidate.isin(_RESERVED_COLUMNS),
            candidate,
        ),
        format_string(
            "%s__%s_%s", stem, substring(md5(subject), 1, _DIGEST_CHARS), measure
        ),
    )


def column_names(totals: DataFrame) -> DataFrame:
    """Return the ``column_name`` for each distinct ``measure`` and ``subject`` in the subject totals."""
    return (
        totals.select("measure", "subject")
        .distinct()
        .withColumn("column_name", _subject_column())
    )


def build_sparse_days(totals: DataFrame, *, all_sites: bool = False) -> DataFrame:
    """Build the sparse daily table for sites with power data, or for every site if ``all_sites`` is set.

    Each site has one column per subject, an average for each climate measure it reports, and ``total_power``.
    Missing values are filled with -1, except ``total_power``, which is 0 on days without power data.
    """
    mean = col("total") / col("entities")
    is_power = col("measure") == "power"
    summaries = totals.groupBy(*DAY_KEY, "measure").agg(
        when(is_power, "total_power")
        .otherwise(concat(lit("avg_"), "measure"))
        .alias("column_name"),
        when(is_power, F.sum(mean))
        .otherwise(F.sum("total") / F.sum("entities"))
        .alias("cell_value"),
    )
    observed = summaries.drop("measure").union(
        totals.select(*DAY_KEY, _subject_column(), mean)
    )
    site_columns = observed.groupBy("site_id").agg(
        collect_set("column_name").alias("names")
    )
    if all_sites:
        site_columns = site_columns.withColumn(
            "names", array_union("names", lit(["total_power"]))
        )

    def make_default_cell(name: Column) -> Column:
        value = when(name == "total_power", 0.0).otherwise(MISSING_SENTINEL)
        return struct(name.alias("column_name"), value.alias("cell_value"))

    days = _collect_cells_by_day(observed).join(
        site_columns.filter(array_contains("names", "total_power")), "site_id"
    )
    default_cells = transform(
        array_except("names", "cells.column_name"), make_default_cell
    )
    return _to_sparse_table(days.withColumn("cells", concat("cells", default_cells)))


def is_sparse(days: DataFrame) -> bool:
    """Return whether a daily table has the map of site-specific columns."""
    return CUSTOM_COLUMNS in days.columns


def sparse_to_long(days: DataFrame) -> DataFrame:
    """Convert a sparse table to long format: ``site_id, obs_date, column_name, cell_value``."""
    return days.select(
        *DAY_KEY, explode(CUSTOM_COLUMNS).alias("column_name", "cell_value")
    )


def long_to_sparse(cells: DataFrame) -> DataFrame:
    """Convert a long-format table to a sparse table. Inverse of :func:`sparse_to_long`."""
    return _to_sparse_table(_collect_cells_by_day(cells))


def latest_values(days: DataFrame) -> DataFrame:
    """Forward-fill the site-specific columns and return them as a ``latest_values`` map per site and day."""
    window = (
        Window.partitionBy("site_id", "column_name")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = last(
        nullif(col("cell_value"), lit(MISSING_SENTINEL)), ignorenulls=True
    ).over(window)
    filled = sparse_to_long(days.repartition("site_id")).withColumn(
        "cell_value", latest
    )
    return long_to_sparse(filled).select(
        *DAY_KEY, col(CUSTOM_COLUMNS).alias("latest_values")
    )


def sparse_to_wide(days: DataFrame, site_ids: list[int]) -> DataFrame:
    """Convert the given sites of a sparse table to wide format. A column is null for sites that don't have it."""
    site_days = days.filter(col("site_id").isin(site_ids))
    present_names = {
        name
        for (name,) in sparse_to_long(site_days)
        .select("column_name")
        .distinct()
        .collect()
    }

    def sort_key(name: str) -> tuple:
        stem, _, suffix = name.rpartition("_")
        return [suffix != measure for measure in MEASURES.values()], stem == "avg", name

    names = sorted(present_names - {"total_power"}, key=sort_key)
    calendar = alias_columns(calendar_columns(col("obs_date")))
    return _expand_map_columns(site_days, names).select(
        *DAY_KEY, *names, *calendar, "total_power"
    )


def with_declared_columns(
    features: DataFrame, parsed_registries: DataFrame
) -> DataFrame:
    """Promote the map entries referenced by a small set of shared registries to top-level feature columns."""
    if not is_sparse(features):
        return features
    referenced_names = concat(
        flatten("models.inputs")["input_name"], flatten("models.outputs")["name"]
    )
    declared = parsed_registries.select(explode(referenced_names).alias("column_name"))
    names = {
        name
        for (name,) in declared.intersect(
            sparse_to_long(features).select("column_name").distinct()
        ).collect()
    }
    return _expand_map_columns(features, sorted(names - set(features.columns)))


def build_sparse_features(days: DataFrame) -> DataFrame:
    """Build a training table of calendar features and the site-specific column map, with -1 replaced by null."""
    return with_calendar_features(
        missing_as_null(days).select(*DAY_KEY, CUSTOM_COLUMNS)
    ).drop("day_name")


def build_room_model_registries(days: DataFrame, min_values: int) -> DataFrame:
    """Build one registry per site with a temperature model for each room. The registry id is the site id.

    Only columns with at least ``min_values`` non-missing values are used. Each model's inputs are the site's device
    power columns and the room's humidity and occupancy.
    """
    eligible_columns = (
        sparse_to_long(days)
        .filter(col("cell_value") != MISSING_SENTINEL)
        .groupBy("site_id", "column_name")
        .count()
        .filter(
            (col("count") >= min_values)
            & ~col("column_name").isin("total_power", "avg_temperature")
        )
        .groupBy("site_id")
        .agg(sort_array(collect_list("column_name")).alias("names"))
    )

    def build_model_node(target: Column) -> Column:
        climate = [
            regexp_replace(target, r"temperature\z", measure)
            for measure in ("humidity", "occupancy")
        ]
        inputs = F.filter(
            "names", lambda name: name.endswith("_power") | name.isin(*climate)
        )
        attrs = {
            "name": target,
            "modelPath": concat(target, lit(".forest")),
            "inputs": transform(
                inputs,
                lambda name: struct(name.alias("name"), lit("daily").alias("source")),
            ),
            "outputs": array(struct(target.alias("name"), lit("CEL").alias("unit"))),
        }
        node = {"id": concat(lit("urn:ml:MLModel:"), target), "type": lit("MLModel")}
        node |= {
            key: struct(lit("Property").alias("type"), value.alias("value"))
            for key, value in attrs.items()
        }
        return struct(*alias_columns(node))

    graph = transform(
        F.filter("names", lambda name: name.endswith("_temperature")), build_model_node
    )
    return eligible_columns.select(
        col("site_id").alias("registry_id"),
        "site_id",
        lit("room_temperatures").alias("registry_name"),
        to_json(struct(graph.alias("@graph"))).alias("json_text"),
    )


def _subject_column() -> Column:
    return column_name(col("measure"), col("subject"))


def _collect_cells_by_day(cells: DataFrame) -> DataFrame:
    return cells.groupBy(DAY_KEY).agg(
        collect_list(struct("column_name", "cell_value")).alias("cells")
    )


def _to_sparse_table(days: DataFrame) -> DataFrame:
    return days.withColumn(
        CUSTOM_COLUMNS, map_from_entries(sort_array("cells"))
    ).select(
        *DAY_KEY,
        CUSTOM_COLUMNS,
        *alias_columns(calendar_columns(col("obs_date"))),
        col(CUSTOM_COLUMNS)["total_power"].alias("total_power"),
    )


def _expand_map_columns(days: DataFrame, names: list[str]) -> DataFrame:
    values = transform(
        lit(names).cast("array<string>"), lambda name: col(CUSTOM_COLUMNS)[name]
    )
    wide_columns = {name: col("cells")[position] for position, name in enumerate(names)}
    return with_columns_once(days, cells=values).select(
        *days.columns, *alias_columns(wide_columns)
    )
