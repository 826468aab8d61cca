"""Detection of related jams: nearby pairs, congestion clusters and queue spillback."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from jamflow.functions.geometry import to_ecef, haversine_metres
from jamflow.functions.times import epoch_micros
from jamflow.functions.values import all_of, is_finite
from jamflow.operators.graphs import connected_components, find_roots
from jamflow.operators.intervals import (
    min_over_covering_spans,
    build_overlap_edges,
    join_starts_within_spans,
)
from jamflow.operators.joins import key_counts, salted_lookup
from jamflow.plans import sql
from jamflow.schemas import ENDPOINTS, TIME_BOUNDS
from jamflow.scratch import materialize
from jamflow.sources.tables import load_table

_GRID_CELL_COLUMNS = ("cube_0", "cube_1", "cube_2")

# With 3D grid cells four radii wide, a point's search area overlaps about three cells.
_RADII_PER_CELL = 4

# Linked jams usually fall in the same one-degree cell and are close in time.
_PROXIMITY_KEY_EXPR = "struct(floor(x), floor(y), at) AS near"


def find_nearby_pairs(lifetimes: DataFrame, radius_metres: float = 300) -> DataFrame:
    """Find pairs of jams that overlap in time and whose heads are at most ``radius_metres`` apart.

    In any such pair, one jam starts while the other is active. Each jam's start is therefore joined
    only to the jams covering its 3D grid cell at that time, which avoids an all-pairs comparison.
    """
    has_valid_coords = col("x2").between(-180, 180) & col("y2").between(-90, 90)
    jams = _with_time_bounds(
        lifetimes.filter(has_valid_coords & (col("tiempo_min") <= col("tiempo_max")))
    )
    padded_radius = radius_metres + 0.001
    cell_size = _RADII_PER_CELL * padded_radius
    spans = starts = jams.select("uuid", "x2", "y2", "first", "last")
    for cell_col, coord in zip(_GRID_CELL_COLUMNS, to_ecef("x2", "y2"), strict=True):
        cell_range = sequence(
            floor((coord - padded_radius) / cell_size),
            floor((coord + padded_radius) / cell_size),
        )
        spans = spans.withColumn(cell_col, explode(cell_range))
        starts = starts.withColumn(cell_col, floor(coord / cell_size))
    starts = starts.selectExpr(
        *_GRID_CELL_COLUMNS, "first AS at", "struct(uuid, x2, y2, last) AS later"
    )

    distance_metres = haversine_metres(*map(col, ("x2", "y2", "later.x2", "later.y2")))
    return (
        join_starts_within_spans(spans, starts, _GRID_CELL_COLUMNS)
        .filter("first < at OR uuid < later.uuid")
        .select(
            least("uuid", "later.uuid").alias("uuid_a"),
            greatest("uuid", "later.uuid").alias("uuid_b"),
            distance_metres.alias("metres"),
            ((least("last", "later.last") - col("at")) / 1e6).alias("overlap_seconds"),
        )
        .filter(col("metres") <= radius_metres)
    )


def nearby_jam_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of jams that are likely the same incident reported under different IDs."""
    return find_nearby_pairs(load_table(spark, data_dir, "stored_lifetimes"))


def find_clusters(lifetimes: DataFrame) -> DataFrame:
    """Assign each jam to a cluster using connected components.

    Two jams are linked if they share an endpoint and overlap in time.
    """
    jams = lifetimes.filter(
        _has_finite_endpoints() & (col("tiempo_min") <= col("tiempo_max"))
    )
    endpoints_expr = expr("stack(2, x1, y1, x2, y2) AS (x, y)")
    endpoints = _with_time_bounds(jams).select("uuid", "first", "last", endpoints_expr)
    edges = build_overlap_edges(endpoints, ["x", "y"], "uuid")
    components = connected_components(edges.selectExpr("a", "b", _PROXIMITY_KEY_EXPR))
    members = jams.select("uuid", *TIME_BOUNDS).join(
        components.withColumnRenamed("node", "uuid"), "uuid", "left"
    )
    members = materialize(members, "members")
    linked_jams = members.filter(col("component").isNotNull())
    clusters = linked_jams.groupBy("component").agg(
        count("*").alias("n"),
        F.min("uuid").alias("cluster_uuid"),
        count("*").alias("cluster_size"),
        F.min("tiempo_min").alias("cluster_start"),
        F.max("tiempo_max").alias("cluster_end"),
    )
    clustered_jams = salted_lookup(
        linked_jams.select("uuid", "component"), clusters, ["component"], clusters
    )
    isolated_jams = members.filter(col("component").isNull())
    singleton_clusters = isolated_jams.select("uuid", "uuid", lit(1), *TIME_BOUNDS)
    return clustered_jams.drop("component").union(singleton_clusters)


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group jams connected in space and time, directly or transitively, into congestion events."""
    return find_clusters(load_table(spark, data_dir, "stored_lifetimes"))


def trace_spillback(lifetimes: DataFrame) -> DataFrame:
    """Return each jam's parent, root and depth, and the size of its spillback tree.

    A jam's parent has its tail at the jam's head, started earlier and was still active when the jam
    started. Among multiple candidates, the latest start is chosen, then the smallest uuid.
    """
    jams = _with_time_bounds(
        lifetimes.dropna(subset=list(TIME_BOUNDS)).filter(_has_finite_endpoints())
    )
    heads = jams.selectExpr("uuid", "x2 AS x", "y2 AS y", "first AS at")
    tails = jams.filter("first < last").selectExpr(
        "x1 AS x",
        "y1 AS y",
        "first + 1 AS first",
        "last",
        "struct(-first, uuid) AS candidate",
    )
    parent_edges = min_over_covering_spans(
        heads, tails, ["x", "y"], "candidate"
    ).selectExpr("uuid AS node", "candidate.uuid AS parent", _PROXIMITY_KEY_EXPR)
    parent_edges = materialize(parent_edges, "parents")
    descendants = find_roots(parent_edges.filter(col("parent").isNotNull()))
    trees = key_counts(descendants, ["root"]).withColumn("others", col("n"))
    parentless_nodes = parent_edges.filter(col("parent").isNull())
    roots = parentless_nodes.selectExpr("node", "parent", "node AS root", "0L AS depth")
    return salted_lookup(
        descendants.unionByName(roots), trees, ["root"], counts=trees
    ).selectExpr(
        "node AS uuid",
        "parent AS parent_uuid",
        "root AS root_uuid",
        "depth",
        "coalesce(others, 0) + 1 AS tree_size",
    )


def spillback_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each jam's spillback chain to its root jam."""
    return trace_spillback(load_table(spark, data_dir, "stored_lifetimes"))


def _has_finite_endpoints() -> Column:
    return all_of(map(is_finite, ENDPOINTS))


def _with_time_bounds(lifetimes: DataFrame) -> DataFrame:
    start_micros, end_micros = map(epoch_micros, TIME_BOUNDS)
    return lifetimes.withColumns({"first": start_micros, "last": end_micros})


_FINITE_ENDPOINTS_SQL = sql.expand_template("isfinite(@)", ENDPOINTS, " AND ")

NEARBY_JAM_PAIRS_SQL = f"""
WITH jams AS (
    SELECT * FROM stored_lifetimes
    WHERE tiempo_min <= tiempo_max AND x2 BETWEEN -180 AND 180 AND y2 BETWEEN -90 AND 90)
SELECT a.uuid AS uuid_a, b.uuid AS uuid_b,
       2 * 6371000 * asin(sqrt(least(1, sin(radians(b.y2 - a.y2) / 2) ** 2
           + cos(radians(a.y2)) * cos(radians(b.y2)) * sin(radians(b.x2 - a.x2) / 2) ** 2)))
           AS metres,
       {sql.seconds_between("greatest(a.tiempo_min, b.tiempo_min)", "least(a.tiempo_max, b.tiempo_max)")}
           AS overlap_seconds
FROM jams a JOIN jams b ON a.tiempo_min <= b.tiempo_max AND b.tiempo_min <= a.tiempo_max
WHERE a.uuid < b.uuid AND metres <= 300
"""

CONGESTION_CLUSTERS_SQL = f"""
WITH RECURSIVE jams AS (
    SELECT * FROM stored_lifetimes WHERE tiempo_min <= tiempo_max AND {_FINITE_ENDPOINTS_SQL}),
ends AS (SELECT *, unnest([x1, x2]) AS x, unnest([y1, y2]) AS y FROM jams),
links AS MATERIALIZED (
    SELECT DISTINCT a.uuid, b.uuid AS other FROM ends a JOIN ends b USING (x, y)
    WHERE a.tiempo_min <= b.tiempo_max AND b.tiempo_min <= a.tiempo_max),
reached AS (
    SELECT uuid, uuid AS origin FROM links GROUP BY uuid HAVING uuid = min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (uuid) WHERE origin < other)
SELECT uuid, cluster_uuid, count(*) OVER whole AS cluster_size,
       min(tiempo_min) OVER whole AS cluster_start, max(tiempo_max) OVER whole AS cluster_end
FROM jams JOIN (SELECT uuid, min(origin) AS cluster_uuid FROM reached GROUP BY uuid) USING (uuid)
WINDOW whole AS (PARTITION BY cluster_uuid)
"""

SPILLBACK_ROOTS_SQL = f"""
WITH RECURSIVE jams AS (
    SELECT * FROM stored_lifetimes
    WHERE tiempo_min IS NOT NULL AND tiempo_max IS NOT NULL AND {_FINITE_ENDPOINTS_SQL}),
parents AS MATERIALIZED (
    SELECT b.uuid, first(a.uuid ORDER BY a.tiempo_min DESC, a.uuid) AS parent_uuid
    FROM jams b LEFT JOIN jams a ON a.x1 = b.x2 AND a.y1 = b.y2
         AND a.tiempo_min < b.tiempo_min AND b.tiempo_min <= a.tiempo_max
    GROUP BY b.uuid),
trees AS (
    SELECT *, uuid AS root_uuid, 0::BIGINT AS depth FROM parents WHERE parent_uuid IS NULL
    UNION ALL
    SELECT p.*, root_uuid, depth + 1 FROM trees t JOIN parents p ON p.parent_uuid = t.uuid)
SELECT *, count(*) OVER (PARTITION BY root_uuid) AS tree_size FROM trees
"""
