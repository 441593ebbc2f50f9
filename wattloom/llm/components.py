"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from wattloom.operators.lookup import USES, LookupTable
from wattloom.runtime import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Edges must satisfy ``high > low``.

    The number of iterations is logarithmic in the component size. Neighbourhoods are only ever aggregated
    to their minimum, so there is no limit on node degree.
    """
    while True:
        edges = checkpoint(edges.distinct())
        endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
        nodes = LookupTable(
            endpoints.groupBy("node").agg(
                F.min("low").alias("root"), count("*").alias(USES)
            ),
            "node",
        )
        if nodes.table.filter((col("root") < col("node")) & (col(USES) > 1)).isEmpty():
            return nodes.table.select("node", "root")
        edges = _small_star(
            nodes.attach_to(edges.select("high", col("low").alias("node"))).select(
                "high", "root"
            )
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every ``high`` node, and each ``root`` it points to, to the smallest of those roots."""
    min_roots = LookupTable(
        edges.groupBy("high").agg(F.min("root").alias("low"), count("*").alias(USES)),
        "high",
    )
    new_high = when(col("root") == col("low"), col("high")).otherwise(col("root"))
    return min_roots.attach_to(edges).select(new_high.alias("high"), "low")
