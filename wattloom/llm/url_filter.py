"""URL classification by explicit rules, falling back to the labels of pages with the same host and path template.

Uses only built-in Spark functions. Each host's path tree is stored as a table with one row per
segment, so there is no limit on pages per host or path depth.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    expr,
    format_string,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    translate,
    try_divide,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from wattloom.llm.columns import or_empty, restore_columns, stash_columns
from wattloom.operators.lookup import USES, LookupTable
from wattloom.runtime import checkpoint

ALLOW, BLOCK = "allow", "block"
WILDCARD, MERGED = "*", "~"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# UUIDs, long hexadecimal digests and numbers.
_IDENTIFIER_PATTERN = (
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}|\d+"
)


@dataclass(frozen=True)
class UrlRule:
    """A rule that applies ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and blocking path templates.

    A segment is variable if fewer than ``min_pages`` pages on its host have it at that depth. Sibling nodes are
    merged unless their unwanted rates differ by more than ``distinct_at`` standard errors. A template's purity is
    its unwanted rate, smoothed with ``prior_labels`` pseudo-counts at rate ``prior_purity``. Templates with a
    purity of at least ``block_purity`` are blocked.
    """

    min_pages: int = 5
    distinct_at: float = 2.58
    prior_labels: float = 5.0
    prior_purity: float = 0.1
    block_purity: float = 0.6


DEFAULT_SETTINGS = TreeSettings()


def classify_urls(
    pages: DataFrame,
    is_unwanted: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Classify pages by ``url``, adding or replacing the columns ``host, path, rule, verdict, template, purity``.

    ``is_unwanted`` is the page's boolean label, or null if unlabelled. The longest matching rule applies, with ties
    broken by rule order. If no rule matches, the template's purity determines the verdict. In a template,
    ``*`` is a wildcard and ``~90`` denotes merged branches in which 90% of labelled pages are unwanted.

    Null URLs and URLs without ``://`` get an empty host and path and are classified together. Duplicate rows are all
    counted, templates without labels get the prior purity, and empty input returns an empty result.
    """
    host, path = (
        regexp_extract(or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = stash_columns(pages, host=host, path=path, unwanted=is_unwanted)
    parsed = parsed.withColumn("path_key", _hash_key(concat("host", "path")))

    paths = parsed.groupBy(
        "path_key", _hash_key(col("host")).alias("host_key"), "path"
    ).agg(
        count("*").alias("pages"),
        count("unwanted").alias("labelled"),
        count_if("unwanted").alias("unwanted"),
    )
    tree = _generalise_segments(checkpoint(paths), settings)
    templates = _with_purity(
        _build_templates(_merge_similar_branches(tree, settings)), settings
    )

    fallback_verdict = when(col("purity") >= settings.block_purity, BLOCK).otherwise(
        ALLOW
    )
    classified = (
        LookupTable(templates, "path_key")
        .attach_to(parsed)
        .withColumn("fit", _longest_matching_rule(rules))
        .withColumns(
            {
                "rule": col("fit.rule"),
                "verdict": coalesce("fit.verdict", fallback_verdict),
            }
        )
    )
    return restore_columns(
        classified, pages, "host", "path", "rule", "verdict", "template", "purity"
    )


def _hash_key(text: Column) -> Column:
    """Hash a string to a 16-byte key to avoid repeating the full string on every segment row."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def _label_count_aggregates(prefix: str = "") -> list[Column]:
    return [
        count("*").alias(USES),
        *(F.sum(name).alias(prefix + name) for name in ("labelled", "unwanted")),
    ]


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule string, verdict string>"))


def _generalise_segments(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Explode paths into one row per generalised segment, with its tree ``node`` and ``parent`` ids.

    A variable segment uses its masked form, such as ``*.html``, if that form is frequent, and ``*`` otherwise.
    A node id is the XOR of the hashes of all generalised segments from the root to that node.
    """
    segments = paths.select(
        "*", posexplode(split("path", "/")).alias("depth", "literal")
    ).drop("path")
    segments = segments.withColumn(
        "masked", regexp_replace("literal", _IDENTIFIER_PATTERN, WILDCARD)
    )
    variants = segments.withColumn(
        "segment", explode(array_distinct(array("literal", "masked")))
    )
    support = variants.groupBy("host_key", "depth", "segment").agg(
        count("*").alias(USES), F.sum("pages").alias("seen")
    )
    frequent = LookupTable(
        support.filter(col("seen") >= settings.min_pages),
        "host_key",
        "depth",
        "segment",
    )

    segments = segments.withColumn("segment", col("literal"))
    for fallback in (col("masked"), lit(WILDCARD)):
        should_keep = col("seen").isNotNull() | (col("segment") == "")
        segments = frequent.attach_to(segments).withColumn(
            "segment", when(should_keep, col("segment")).otherwise(fallback)
        )
        segments = segments.drop("seen")
    segment_hash = xxhash64("depth", "segment")
    segments = segments.withColumn(
        "node",
        bit_xor(segment_hash).over(Window.partitionBy("path_key").orderBy("depth")),
    )
    return checkpoint(
        segments.withColumn("parent", col("node").bitwiseXOR(segment_hash)).drop(
            "literal", "masked"
        )
    )


def _merge_similar_branches(tree: DataFrame, settings: TreeSettings) -> DataFrame:
    """Assign a shared segment name to labelled siblings that don't differ significantly in a two-proportion z-test.

    Siblings are bucketed by integer percentage of unwanted pages, so each parent has at most 101 buckets. In
    ascending order, each bucket is either merged into the previous group or starts a new one.
    """
    parent_keys = ["host_key", "parent"]
    unwanted_pct = expr("100 * unwanted div labelled")
    branches = checkpoint(
        tree.groupBy(*parent_keys, "node")
        .agg(*_label_count_aggregates())
        .filter("labelled > 0")
    )
    buckets = branches.groupBy(*parent_keys, unwanted_pct.alias("lowest")).agg(
        *_label_count_aggregates()
    )
    count_cols = [USES, "labelled", "unwanted"]

    def merge_or_append(groups: Column, bucket: Column) -> Column:
        last = try_element_at(groups, lit(-1))
        combined = struct(
            last["lowest"].alias("lowest"),
            *((last[name] + bucket[name]).alias(name) for name in count_cols),
        )
        pooled_rate, last_rate, bucket_rate = (
            counts["unwanted"] / counts["labelled"]
            for counts in (combined, last, bucket)
        )
        standard_error = sqrt(
            pooled_rate
            * (1 - pooled_rate)
            * (1 / last["labelled"] + 1 / bucket["labelled"])
        )
        is_similar = bucket_rate - last_rate <= settings.distinct_at * standard_error
        merged_groups = array_append(F.slice(groups, 1, size(groups) - 1), combined)
        return when(is_similar, merged_groups).otherwise(array_append(groups, bucket))

    initial_groups = array().cast(
        f"array<struct<lowest long, {USES} long, labelled long, unwanted long>>"
    )
    groups = aggregate(
        sort_array(collect_list(struct("lowest", *count_cols))),
        initial_groups,
        merge_or_append,
    )
    groups_by_parent = LookupTable(
        buckets.groupBy(parent_keys).agg(
            F.sum(USES).alias(USES), groups.alias("groups")
        ),
        *parent_keys,
    )

    branch_group = element_at(
        F.filter("groups", lambda group: group["lowest"] <= unwanted_pct), -1
    )
    merged_name = format_string(
        f"{MERGED}%d", expr("100 * own.unwanted div own.labelled")
    ).alias("merged")
    similar = (
        groups_by_parent.attach_to(branches)
        .withColumn("own", branch_group)
        .filter(col("own")[USES] > 1)
    )
    merged = LookupTable(
        similar.select("host_key", "node", USES, merged_name), "host_key", "node"
    )
    return merged.attach_to(tree).withColumn("segment", coalesce("merged", "segment"))


def _build_templates(tree: DataFrame) -> DataFrame:
    segments = sort_array(collect_list(struct("depth", "segment")))["segment"]
    paths = tree.groupBy("path_key", "host_key", "pages", "labelled", "unwanted")
    return checkpoint(paths.agg(array_join(segments, "/").alias("template")))


def _with_purity(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    pseudo_count = settings.prior_labels
    purity = try_divide(
        col("unwanted") + pseudo_count * settings.prior_purity,
        col("labelled") + pseudo_count,
    )
    templates = paths.groupBy("host_key", "template").agg(*_label_count_aggregates())
    purities = LookupTable(
        templates.select("host_key", "template", USES, purity.alias("purity")),
        "host_key",
        "template",
    )
    return purities.attach_to(paths).select(
        "path_key", col("pages").alias(USES), "template", "purity"
    )
