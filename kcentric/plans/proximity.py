"""Scoring jobs: a point dataset against a stored center set.

The defaults score ``grid2d`` against ``grid2d_near``; every job takes the
dataset and center set as parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kcentric.operators import balls, proximity as px
from kcentric.operators.reports import outlier_flags
from kcentric.sources.tables import cluster_centers, point_sets

DATASET = "grid2d"
CENTER_SET = "grid2d_near"


def _inputs(spark: SparkSession, tables_dir: str, dataset: str, center_set: str):
    points = point_sets(spark, tables_dir, dataset)
    centers = px.center_list(cluster_centers(spark, tables_dir, center_set))
    return points, centers


def point_distances_job(
    spark: SparkSession, tables_dir: str, dataset: str = DATASET, center_set: str = CENTER_SET
) -> DataFrame:
    """Distance from every point of a dataset to every center of a set."""
    return px.point_distances(*_inputs(spark, tables_dir, dataset, center_set))


def nearest_center_job(
    spark: SparkSession, tables_dir: str, dataset: str = DATASET, center_set: str = CENTER_SET
) -> DataFrame:
    """Each point's closest center and the distance to it."""
    return px.nearest_center(*_inputs(spark, tables_dir, dataset, center_set))


def kcenter_assignments_for_centers_job(
    spark: SparkSession, tables_dir: str, dataset: str = DATASET, center_set: str = CENTER_SET, z: int = 200
) -> DataFrame:
    """Each point's closest center of a stored set, and whether it is one of the
    ``z`` outliers; no centers are fitted."""
    nearest = px.nearest_center(*_inputs(spark, tables_dir, dataset, center_set))
    return outlier_flags(nearest, z).select("point_id", "center_idx", "dist", "is_outlier")


def center_weights_job(
    spark: SparkSession, tables_dir: str, dataset: str = DATASET, center_set: str = CENTER_SET
) -> DataFrame:
    """Points nearest to each center (by squared distance), 0 for empty centers."""
    return px.center_weights(*_inputs(spark, tables_dir, dataset, center_set))


def cluster_profile_job(
    spark: SparkSession, tables_dir: str, dataset: str = DATASET, center_set: str = CENTER_SET
) -> DataFrame:
    """Per center: points, weight, largest and mean distance."""
    return px.cluster_profile(*_inputs(spark, tables_dir, dataset, center_set))


def farthest_points_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    center_set: str = CENTER_SET,
    z: int = 200,
) -> DataFrame:
    """The ``z+1`` points farthest from their nearest center."""
    points, centers = _inputs(spark, tables_dir, dataset, center_set)
    return px.farthest_points(points, centers, z)


def kcenter_objective_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    center_set: str = CENTER_SET,
    z: int = 200,
) -> DataFrame:
    """The ``(z+1)``-th largest nearest-center distance."""
    points, centers = _inputs(spark, tables_dir, dataset, center_set)
    return px.kcenter_objective(points, centers, z)


def objective_by_outlier_budget_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    center_set: str = CENTER_SET,
    max_z: int = 300,
) -> DataFrame:
    """The objective for every outlier budget ``0..max_z``."""
    points, centers = _inputs(spark, tables_dir, dataset, center_set)
    return px.objective_by_outlier_budget(points, centers, max_z)


def weighted_kcenter_objective_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    center_set: str = CENTER_SET,
    z: int = 200,
) -> DataFrame:
    """Smallest radius leaving at most ``z`` weight outside the centers' balls."""
    points, centers = _inputs(spark, tables_dir, dataset, center_set)
    return px.weighted_kcenter_objective(points, centers, z)


def uncovered_points_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    center_set: str = CENTER_SET,
    radius: float = 9.0,
    boundary: str = px.INCLUSIVE,
) -> DataFrame:
    """Points outside every center's ball."""
    points, centers = _inputs(spark, tables_dir, dataset, center_set)
    return px.uncovered_points(points, centers, radius, boundary)


def uncovered_weight_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    center_set: str = CENTER_SET,
    radius: float = 9.0,
    boundary: str = px.INCLUSIVE,
) -> DataFrame:
    """Count and weight of the points outside every center's ball."""
    points, centers = _inputs(spark, tables_dir, dataset, center_set)
    return px.uncovered_weight(points, centers, radius, boundary)


def center_ball_weights_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    center_set: str = CENTER_SET,
    radius: float = 9.0,
) -> DataFrame:
    """Points and weight within ``radius`` of each center."""
    points, centers = _inputs(spark, tables_dir, dataset, center_set)
    return px.center_ball_weights(points, centers, radius)


def approx_distance_quantiles_job(
    spark: SparkSession, tables_dir: str, dataset: str = DATASET, center_set: str = CENTER_SET
) -> DataFrame:
    """Estimated quantiles of the nearest-center distances."""
    points, centers = _inputs(spark, tables_dir, dataset, center_set)
    return px.approx_distance_quantiles(points, centers)


def approx_kcenter_objective_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = "collider7d",
    center_set: str = "collider7d_ten",
    z: int = 150,
) -> DataFrame:
    """Estimated objective from one quantile sketch."""
    points, centers = _inputs(spark, tables_dir, dataset, center_set)
    return px.approx_kcenter_objective(points, centers, z)


def initial_radius_job(
    spark: SparkSession, tables_dir: str, dataset: str = DATASET, k: int = 9, z: int = 200
) -> DataFrame:
    """First radius guess of the greedy cover."""
    return px.initial_radius(point_sets(spark, tables_dir, dataset), k, z)


def ball_weights_job(
    spark: SparkSession, tables_dir: str, dataset: str = DATASET, radius: float = 3.0
) -> DataFrame:
    """Weight of the dataset's points within ``radius`` of every point."""
    return balls.ball_weights(point_sets(spark, tables_dir, dataset), radius)


def densest_ball_job(
    spark: SparkSession, tables_dir: str, dataset: str = DATASET, radius: float = 3.0
) -> DataFrame:
    """The point whose ball holds the most weight."""
    return balls.densest_ball(point_sets(spark, tables_dir, dataset), radius)


def coincident_points_job(spark: SparkSession, tables_dir: str, dataset: str = "collider7d") -> DataFrame:
    """Groups of points with exactly equal coordinates."""
    return px.coincident_points(point_sets(spark, tables_dir, dataset))


def point_dimension_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, dimensions, weight and unusable points per dataset."""
    return px.point_dimension_profile(point_sets(spark, tables_dir))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return with their default parameters: grid2d against
# grid2d_near, two coordinates, squares added in coordinate order.


def _sq(a: str, b: str) -> str:
    return (
        f"({a}.coords[1] - {b}.coords[1]) * ({a}.coords[1] - {b}.coords[1]) + "
        f"({a}.coords[2] - {b}.coords[2]) * ({a}.coords[2] - {b}.coords[2])"
    )


_GRID_DISTANCES = f"""
WITH p AS (SELECT point_id, coords, weight FROM point_sets WHERE dataset = 'grid2d'),
c AS (SELECT center_idx, coords FROM cluster_centers WHERE center_set = 'grid2d_near'),
dd AS (
  SELECT p.point_id, p.weight, c.center_idx, {_sq('p', 'c')} AS sq_dist,
         sqrt({_sq('p', 'c')}) AS dist
  FROM p CROSS JOIN c
),
nearest AS (
  SELECT point_id, weight, center_idx, dist FROM dd
  QUALIFY ROW_NUMBER() OVER (PARTITION BY point_id ORDER BY dist, center_idx) = 1
)
"""

POINT_DISTANCES_SQL = _GRID_DISTANCES + "SELECT point_id, center_idx, sq_dist, dist FROM dd"

NEAREST_CENTER_SQL = _GRID_DISTANCES + "SELECT point_id, center_idx, dist FROM nearest"

KCENTER_ASSIGNMENTS_FOR_CENTERS_SQL = _GRID_DISTANCES + """
SELECT point_id, center_idx, dist, ROW_NUMBER() OVER (ORDER BY dist DESC, point_id) <= 200 AS is_outlier
FROM nearest
"""

CENTER_WEIGHTS_SQL = _GRID_DISTANCES + """
SELECT c.center_idx, COUNT(n.point_id) AS weight
FROM c LEFT JOIN (
  SELECT point_id, center_idx FROM dd
  QUALIFY ROW_NUMBER() OVER (PARTITION BY point_id ORDER BY sq_dist, center_idx) = 1
) n ON c.center_idx = n.center_idx
GROUP BY c.center_idx
"""

CLUSTER_PROFILE_SQL = _GRID_DISTANCES + """
SELECT c.center_idx, COUNT(n.point_id) AS num_points, COALESCE(SUM(n.weight), 0) AS total_weight,
       MAX(n.dist) AS max_dist, AVG(n.dist) AS mean_dist
FROM c LEFT JOIN nearest n ON c.center_idx = n.center_idx
GROUP BY c.center_idx
"""

FARTHEST_POINTS_SQL = _GRID_DISTANCES + """
SELECT CAST(rk AS INTEGER) AS rank, point_id, center_idx, dist FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY dist DESC, point_id) AS rk FROM nearest
) WHERE rk <= 201
"""

KCENTER_OBJECTIVE_SQL = (
    _GRID_DISTANCES + "SELECT dist AS objective FROM nearest ORDER BY dist DESC LIMIT 1 OFFSET 200"
)

OBJECTIVE_BY_OUTLIER_BUDGET_SQL = _GRID_DISTANCES + """
SELECT CAST(rk - 1 AS INTEGER) AS z, dist AS objective FROM (
  SELECT dist, ROW_NUMBER() OVER (ORDER BY dist DESC) AS rk FROM nearest
) WHERE rk <= 301
"""

WEIGHTED_KCENTER_OBJECTIVE_SQL = _GRID_DISTANCES + """
SELECT MIN(v.dist) AS objective FROM (SELECT DISTINCT dist FROM nearest) v
WHERE (SELECT COALESCE(SUM(n.weight), 0) FROM nearest n WHERE n.dist > v.dist) <= 200
"""

UNCOVERED_POINTS_SQL = _GRID_DISTANCES + """
SELECT point_id, weight FROM p
WHERE point_id NOT IN (SELECT point_id FROM dd WHERE dist <= 9)
"""

UNCOVERED_WEIGHT_SQL = _GRID_DISTANCES + """
SELECT COUNT(*) AS num_points, COALESCE(SUM(weight), 0) AS total_weight FROM p
WHERE point_id NOT IN (SELECT point_id FROM dd WHERE dist <= 9)
"""

CENTER_BALL_WEIGHTS_SQL = _GRID_DISTANCES + """
SELECT c.center_idx, COUNT(dd.point_id) AS num_points, COALESCE(SUM(dd.weight), 0) AS ball_weight
FROM c LEFT JOIN dd ON c.center_idx = dd.center_idx AND dd.dist <= 9
GROUP BY c.center_idx
"""

INITIAL_RADIUS_SQL = f"""
WITH pre AS (
  SELECT point_id, coords FROM point_sets WHERE dataset = 'grid2d' ORDER BY point_id LIMIT 210
)
SELECT COALESCE(MIN(sqrt({_sq('a', 'b')})), 0) / 2 AS radius
FROM pre a JOIN pre b ON a.point_id < b.point_id
"""

BALL_WEIGHTS_SQL = f"""
WITH p AS (SELECT point_id, coords, weight FROM point_sets WHERE dataset = 'grid2d')
SELECT a.point_id, SUM(b.weight) AS ball_weight
FROM p a JOIN p b ON sqrt({_sq('a', 'b')}) <= 3
GROUP BY a.point_id
"""

DENSEST_BALL_SQL = f"""
WITH p AS (SELECT point_id, coords, weight FROM point_sets WHERE dataset = 'grid2d'),
bw AS (
  SELECT a.point_id, SUM(b.weight) AS ball_weight
  FROM p a JOIN p b ON sqrt({_sq('a', 'b')}) <= 3
  GROUP BY a.point_id
)
SELECT bw.point_id, p.coords, bw.ball_weight
FROM bw JOIN p ON bw.point_id = p.point_id
WHERE bw.ball_weight > 0
ORDER BY bw.ball_weight DESC, bw.point_id LIMIT 1
"""

COINCIDENT_POINTS_SQL = """
SELECT MIN(point_id) AS first_point_id, arg_min(coords, point_id) AS coords,
       COUNT(*) AS num_points, SUM(weight) AS total_weight
FROM point_sets WHERE dataset = 'collider7d'
GROUP BY coords HAVING COUNT(*) >= 2
"""

POINT_DIMENSION_PROFILE_SQL = """
WITH bad AS (
  SELECT DISTINCT point_id FROM (SELECT point_id, unnest(coords) AS x FROM point_sets)
  WHERE x IS NULL OR isnan(x) OR isinf(x)
)
SELECT dataset, COUNT(*) AS num_points,
       CAST(MIN(len(coords)) AS INTEGER) AS min_dim, CAST(MAX(len(coords)) AS INTEGER) AS max_dim,
       SUM(weight) AS total_weight,
       COUNT(*) FILTER (WHERE coords IS NULL OR point_id IN (SELECT point_id FROM bad)) AS bad_points
FROM point_sets GROUP BY dataset
"""
