"""Check business key uniqueness: regions reuse tower ids, so an id alone isn't unique."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.operators.components import connected_components
from towerlake.runtime import materialise


def find_id_collisions(silver: DataFrame) -> DataFrame:
    """Find ids used in multiple regions, and count the readings a key without region would drop."""
    shared_ids = (
        silver.groupBy("tower_id", "region")
        .count()
        .groupBy("tower_id")
        .agg(
            F.count("*").alias("region_count"),
            F.array_join(F.sort_array(F.collect_list("region")), "|").alias("regions"),
            F.sum("count").alias("readings"),
        )
        .filter("region_count > 1")
    )
    collisions = (
        silver.groupBy("tower_id", "event_timestamp_utc")
        .count()
        .filter("count > 1")
        .groupBy("tower_id")
        .agg(
            F.expr("count(*) AS colliding_instants"),
            F.expr("sum(count - 1) AS readings_lost"),
        )
    )
    return shared_ids.join(collisions, "tower_id", "left").fillna(0)


def group_regions_by_shared_ids(silver: DataFrame) -> DataFrame:
    """Group regions into connected components linked by shared tower ids.

    Each region gets an edge to the first region of each of its ids, which yields the same
    components as adding an edge for every pair.
    """
    towers = materialise(silver.select("region", "tower_id").distinct(), "towers")
    shared_ids = (
        towers.groupBy("tower_id")
        .agg(F.min("region").alias("first_region"), F.count("*").alias("regions"))
        .filter("regions > 1")
    )
    edges = towers.join(shared_ids, "tower_id").selectExpr(
        "region AS source", "first_region AS target"
    )
    components = connected_components(edges.distinct()).withColumnRenamed(
        "vertex", "region"
    )
    members = (
        towers.selectExpr("region", "0 AS ids")
        .union(shared_ids.selectExpr("first_region", "1"))
        .groupBy("region")
        .agg(F.sum("ids").alias("ids"))
        .join(components, "region", "left")
        .withColumn("component", F.coalesce("component", "region"))
    )
    groups = members.groupBy("component").agg(
        F.min("region").alias("group_name"),
        F.count("*").alias("group_regions"),
        F.sum("ids").alias("shared_ids"),
    )
    return members.join(groups, "component").drop("component", "ids")
