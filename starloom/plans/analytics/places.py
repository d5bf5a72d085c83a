"""Location analytics: opening hours, competitors, districts and duplicate listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, isnotnull, when

from starloom.functions.opening_hours import open_minutes
from starloom.functions.reviews import main_category
from starloom.functions.text import plain_name
from starloom.operators.components import connected_components, build_star_edges
from starloom.operators.joins import lookup_join
from starloom.operators.proximity import SiteIndex, has_valid_coordinates
from starloom.plans.warehouse.records import current_businesses
from starloom.sources.scratch import materialize
from starloom.sources.tables import read_table


def compute_opening_minutes(business_records: DataFrame) -> DataFrame:
    """Explode each business's current opening hours into one row per entry, with minutes open."""
    return (
        current_businesses(business_records, "hours")
        .selectExpr("gmap_id", "posexplode(hours) AS (nth, entry)")
        .selectExpr(
            "gmap_id",
            "nth + 1 AS entry_no",
            "get(entry, 0) AS day_name",
            "get(entry, 1) AS span",
        )
        .withColumn("open_minutes", open_minutes(col("span")))
    )


def find_competitors(
    business_records: DataFrame, radius_metres: float = 1000
) -> DataFrame:
    """Count each geolocated business's competitors and find the nearest one.

    Competitors are other businesses with the same main category within ``radius_metres``.
    """
    businesses = current_businesses(
        business_records,
        "latitude",
        "longitude",
        main_category().alias("main_category"),
    ).filter(has_valid_coordinates() & isnotnull("main_category"))
    index = SiteIndex(businesses, "gmap_id", radius_metres, keys=["main_category"])
    neighbour_stats = (
        index.within_reach(index.sites, find_nearest=True)
        .groupBy("site")
        .agg(
            F.sum("other_weight").alias("places"),
            expr(
                "min(struct(metres, nearest)) FILTER (WHERE metres < double('inf')) AS best"
            ),
        )
    )
    # Co-located businesses take the smallest ID as their nearest neighbour. The business with that
    # ID takes the second smallest.
    site_members = index.places_by_site()
    second_ids = (
        site_members.filter("gmap_id <> site")
        .groupBy("site")
        .agg(F.min("gmap_id").alias("second"))
    )
    per_site = materialize(neighbour_stats.join(second_ids, "site", "left"))
    return lookup_join(site_members, per_site, ["site"]).selectExpr(
        "gmap_id",
        "main_category",
        "places - 1 AS competitor_count",
        "if(gmap_id = site, coalesce(second, best.nearest), site) AS nearest_gmap_id",
        "if(second IS NULL, best.metres, 0D) AS nearest_metres",
    )


def find_districts(
    business_records: DataFrame, radius_metres: float = 200, min_neighbours: int = 5
) -> DataFrame:
    """Cluster geolocated businesses into districts with DBSCAN.

    Core sites in the same patch are all mutual neighbours, so districts are the connected
    components of a graph of patches. That graph has few edges per patch, regardless of density.
    """
    businesses = current_businesses(business_records, "latitude", "longitude").filter(
        has_valid_coordinates()
    )
    index = SiteIndex(businesses, "gmap_id", radius_metres)
    neighbour_counts = index.within_reach(index.sites).groupBy("site")
    neighbour_counts = neighbour_counts.agg(
        F.sum("other_weight").alias("neighbour_count")
    )
    sites = materialize(index.sites.join(neighbour_counts, "site"))
    is_core = col("neighbour_count") >= min_neighbours
    core_sites = sites.filter(is_core)

    nearby_patches = index.within_reach(core_sites).selectExpr(
        "site", "other_patch AS node"
    )
    nearby_patches = materialize(nearby_patches.distinct())
    core_patches = core_sites.selectExpr("site", "to_json(patch) AS node")
    edges = (
        core_patches.withColumnRenamed("node", "own")
        .join(nearby_patches, "site")
        .drop("site")
    )
    labels = connected_components(edges.distinct())
    min_core_sites = core_patches.groupBy("node").agg(F.min("site").alias("site"))
    districts = labels.join(min_core_sites, "node").groupBy("label")
    districts = materialize(districts.agg(F.min("site").alias("district_id")))

    candidates = lookup_join(
        lookup_join(nearby_patches, labels, ["node"]), districts, ["label"]
    )
    assignments = candidates.groupBy("site").agg(
        F.min("district_id").alias("district_id")
    )
    kind = (
        when(is_core, "core")
        .when(isnotnull("district_id"), "border")
        .otherwise("isolated")
    )
    per_site = sites.join(assignments, "site", "left")
    per_site = per_site.select(
        "site", "neighbour_count", kind.alias("kind"), "district_id"
    )
    site_members = index.places_by_site().select("gmap_id", "site")
    return lookup_join(site_members, materialize(per_site), ["site"]).drop("site")


def cluster_duplicate_listings(business_records: DataFrame) -> DataFrame:
    """Transitively cluster listings that match on normalized name plus address or coordinates."""
    listings = current_businesses(
        business_records,
        plain_name("name").alias("name"),
        "address",
        "latitude",
        "longitude",
    )
    # A match key with a null address compares coordinates only, and vice versa.
    address_key = expr("struct(address, NULL AS latitude, NULL AS longitude)")
    coords_key = expr("struct(NULL AS address, latitude, longitude)")
    match_keys = array(
        when(col("address") != "", address_key),
        when(has_valid_coordinates(), coords_key),
    )
    candidates = listings.filter("name <> ''").select(
        "gmap_id", "name", explode(match_keys).alias("at")
    )
    edges = build_star_edges(
        candidates.filter("at IS NOT NULL"), "gmap_id", ["name", "at"]
    ).toDF("a", "b")
    labels = connected_components(edges.filter("a <> b")).toDF("gmap_id", "label")
    clusters = labels.groupBy("label").agg(
        F.min("gmap_id").alias("first"), count("*").alias("size")
    )
    return listings.join(
        lookup_join(labels, clusters, ["label"]), "gmap_id", "left"
    ).selectExpr(
        "gmap_id",
        "coalesce(first, gmap_id) AS canonical_gmap_id",
        "coalesce(size, 1) AS listing_count",
    )


def weekly_opening_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten each business's nested opening hours into minutes open per weekday."""
    return compute_opening_minutes(read_table(spark, tables_dir, "business_records"))


def nearby_competitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each business's main-category competitor count within 1 km, and the nearest one."""
    return find_competitors(read_table(spark, tables_dir, "business_records"))


def business_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify commercial districts as dense, connected spatial clusters of businesses."""
    return find_districts(read_table(spark, tables_dir, "business_records"))


def duplicate_listing_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster duplicate listings of the same business and assign each cluster a canonical ID."""
    return cluster_duplicate_listings(read_table(spark, tables_dir, "business_records"))
