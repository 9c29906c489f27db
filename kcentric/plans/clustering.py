"""Clustering jobs over a folder of tables: coresets, solvers and reports.

Defaults follow the configured runs: ``grid2d`` with ``k = 9`` and
``z = 200``, ``collider7d`` with ``k = 10`` and ``z = 150``. Every job takes
its dataset and parameters as arguments.

Jobs that must keep a table (assignments, a fitted model) write it under a
fresh folder in the shared ``spark.checkpoint.dir`` and return what they
read back from it. Timings go to the ``kcentric`` logger and, when a
``timings`` dict is passed, into it.
"""

from __future__ import annotations

import logging
import math
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcentric.operators import coreset as cs
from kcentric.operators import cover as cv
from kcentric.operators import reports as rp
from kcentric.operators.means import refine_centers_to_means
from kcentric.operators.proximity import (
    assign_nearest,
    center_list,
    cluster_profile,
    kcenter_objective,
    uniform_dimension,
    weighted_kcenter_objective,
)
from kcentric.operators.refresh import objective_lower_bounds, refresh_centers
from kcentric.operators.restarts import kcenter_random_restarts
from kcentric.session import new_work_dir, shared_dir
from kcentric.sources.feeds import quarantine_point_feed, quarantine_weighted_point_feed
from kcentric.sources.ingest import first_arrivals, ingest_point_feed, with_arrival_number
from kcentric.sources.tables import clustering_runs, invoice_lines, point_feed, point_sets, read_table

log = logging.getLogger("kcentric")

DATASET = "grid2d"
K = 9
Z = 200
SHARDS = 4


def _record(timings: dict | None, name: str, values: dict[str, float]) -> None:
    log.info("%s timings: %s", name, {k: round(v, 4) for k, v in values.items()})
    if timings is not None:
        timings.update(values)


def farthest_first_job(
    spark: SparkSession, tables_dir: str, dataset: str = DATASET, m: int = 20, num_shards: int = SHARDS
) -> DataFrame:
    """Up to ``m`` farthest-first representatives per shard."""
    return cs.farthest_first(point_sets(spark, tables_dir, dataset), m, num_shards)


def weighted_coreset_job(
    spark: SparkSession, tables_dir: str, dataset: str = DATASET, m: int = 20, num_shards: int = SHARDS
) -> DataFrame:
    """Farthest-first representatives per shard with their nearest-point counts."""
    return cs.weighted_coreset(point_sets(spark, tables_dir, dataset), m, num_shards)


def coreset_of_coresets(points: DataFrame, m: int, num_shards: int, groups: int) -> DataFrame:
    """A second-level coreset: shard coresets merged ``shard mod groups`` and
    reduced again by weighted farthest-first traversal.

    The first level holds at most ``num_shards * m`` rows.
    """
    if groups is None or groups < 1 or groups > num_shards:
        raise ValueError("groups must lie in 1..num_shards")
    level1 = cs.weighted_coreset(points, m, num_shards)
    merged = level1.select(
        F.pmod(F.col("shard"), F.lit(groups)).cast("int").alias("shard_group"),
        "point_id",
        "coords",
        "weight",
    )
    level2 = cs.weighted_coreset(
        merged, m, groups, shard=F.col("shard_group"), weight="weight"
    )
    return level2.withColumnRenamed("shard", "shard_group")


def coreset_of_coresets_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    m: int = 20,
    num_shards: int = 8,
    groups: int = 2,
) -> DataFrame:
    """Shard coresets merged into a smaller second-level weighted coreset."""
    return coreset_of_coresets(point_sets(spark, tables_dir, dataset), m, num_shards, groups)


def farthest_first_global(points: DataFrame, k: int) -> DataFrame:
    """``center_idx, point_id, coords, radius``: plain k-center by farthest-first
    traversal over one shard holding every point, with its covering radius.

    The points stay spread over all partitions; a task only gets a bounded
    number of the farthest ones.
    """
    picks = cs.farthest_first(points, k, 1, shard=F.lit(0), force_distributed=True)
    cl = center_list(picks.select("center_idx", "coords"))
    radius = assign_nearest(points.select("point_id", "coords"), cl).agg(F.max("dist")).first()[0]
    return picks.select(
        "center_idx", "point_id", "coords", F.lit(radius).cast("double").alias("radius")
    )


def farthest_first_global_job(
    spark: SparkSession, tables_dir: str, dataset: str = DATASET, k: int = K
) -> DataFrame:
    """Plain k-center without outliers and its covering radius."""
    return farthest_first_global(point_sets(spark, tables_dir, dataset), k)


def weighted_kcenter_outliers_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    k: int = K,
    z: int = Z,
    alpha: float = 0.0,
    weighted: bool = False,
    boundary: str = "inclusive",
) -> DataFrame:
    """Greedy weighted k-center with ``z`` outliers over a whole dataset."""
    result = cv.weighted_kcenter_outliers(
        point_sets(spark, tables_dir, dataset),
        k,
        z,
        alpha=alpha,
        weight="weight" if weighted else None,
        boundary=boundary,
    )
    log.info("radius guesses: %s", result.guesses)
    return result.centers


def kcenter_outliers_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    k: int = K,
    z: int = Z,
    num_shards: int = SHARDS,
) -> DataFrame:
    """Two-round k-center with ``z`` outliers."""
    result = cv.kcenter_outliers(point_sets(spark, tables_dir, dataset), k, z, num_shards)
    log.info("radius guesses: %s; coreset rows: %s", result.guesses, result.coreset_rows)
    return result.centers


def kcenter_random_restarts_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    k: int = K,
    z: int = Z,
    num_shards: int = SHARDS,
    restarts: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Two-round k-center with ``z`` outliers from several random starts, scored."""
    return kcenter_random_restarts(point_sets(spark, tables_dir, dataset), k, z, num_shards, restarts, seed)


def kcenter_refresh_with_arrivals_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    k: int = K,
    z: int = Z,
    num_shards: int = SHARDS,
    store_dir: str | None = None,
) -> DataFrame:
    """Centers over a dataset and its newly arrived points.

    The coreset of the dataset is kept in ``store_dir`` (by default a folder of the
    session's shared storage), where later runs find it.
    """
    feed = read_table(spark, tables_dir, "point_feed")
    arrivals = ingest_point_feed(spark, feed, new_work_dir(spark, "refresh-arrivals"))
    store = store_dir or os.path.join(shared_dir(spark), "kcentric-coresets", dataset)
    history = point_sets(spark, tables_dir, dataset)
    return refresh_centers(history, arrivals.where(F.col("dataset") == F.lit(dataset)), k, z, num_shards, store)


def kcenter_optimality_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each configured run's objective can be from the best possible one:
    ``run_id, objective, lower_bound, gap``.

    Runs on one dataset share the traversal behind their lower bounds.
    """
    sizes: dict[str, set[int]] = {}
    for run in clustering_runs(spark, tables_dir).select("dataset", "k", "z").distinct().collect():
        sizes.setdefault(run["dataset"], set()).add(run["k"] + run["z"] + 1)
    bounds = {name: objective_lower_bounds(point_sets(spark, tables_dir, name), sorted(wanted)) for name, wanted in sizes.items()}
    rows = []
    for run in kcenter_scaling_experiment_job(spark, tables_dir).collect():
        bound = bounds[run["dataset"]][run["k"] + run["z"] + 1]
        rows.append((run["run_id"], run["objective"], bound, run["objective"] / bound if bound else None))
    return spark.createDataFrame(rows, "run_id bigint, objective double, lower_bound double, gap double")


def weighted_feed_kcenter(points: DataFrame, k: int, z: int, num_shards: int) -> DataFrame:
    """Two-round k-center over weighted feed lines (``point_id, file_name, line_no,
    coords, weight``), with outliers of at most the weight ``z`` in all."""
    result = cv.kcenter_outliers(points, k, z, num_shards, weight="weight")
    centers = center_list(result.centers)
    objective = weighted_kcenter_objective(points, centers, z).first()["objective"]
    weights = cluster_profile(points, centers).select("center_idx", F.col("total_weight").alias("cluster_weight"))
    lines = points.select("point_id", "file_name", "line_no")
    named = lines.join(F.broadcast(result.centers), "point_id")  # k rows
    return named.join(F.broadcast(weights), "center_idx").select(
        "center_idx", "file_name", "line_no", "coords", "cluster_weight", F.lit(objective).alias("objective")
    )


def weighted_feed_kcenter_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    k: int = K,
    z: int = Z,
    num_shards: int = SHARDS,
) -> DataFrame:
    """Load the weighted point files of measuring sites and cluster one dataset's points.

    Valid points are written to one table and bad lines, with their text and the
    reason, to another.
    """
    feed = first_arrivals(read_table(spark, tables_dir, "weighted_point_feed"))
    checked = quarantine_weighted_point_feed(feed)
    target = new_work_dir(spark, "weighted-feed")
    bad = checked.where(F.col("reason").isNotNull()).drop("coords", "weight")
    bad.write.parquet(os.path.join(target, "quarantine"))
    valid = with_arrival_number(checked.where(F.col("reason").isNull())).withColumnRenamed("number", "point_id")
    valid.drop("value", "reason").write.partitionBy("dataset").parquet(os.path.join(target, "points"))
    points = spark.read.parquet(os.path.join(target, "points")).where(F.col("dataset") == F.lit(dataset))
    return weighted_feed_kcenter(points, k, z, num_shards)


def kcenter_report_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    k: int = K,
    z: int = Z,
    num_shards: int | None = SHARDS,
) -> DataFrame:
    """One-row summary of a run: two-round when ``num_shards`` is given,
    otherwise the single-pass solver with unit weights."""
    points = point_sets(spark, tables_dir, dataset)
    if num_shards is None:
        result = cv.weighted_kcenter_outliers(points, k, z)
    else:
        result = cv.kcenter_outliers(points, k, z, num_shards)
    return rp.kcenter_report(points, result)


def two_round_report(
    points: DataFrame, k: int, z: int, num_shards: int, timings: dict | None = None
) -> DataFrame:
    """The whole two-round job as one report row, with ``coreset_rows``.

    Load (scan and count), round 1, round 2 and the objective are timed
    separately; the objective is computed eagerly so that its time is real.
    """
    t0 = time.perf_counter()
    pts = points.select("point_id", "coords")
    n = pts.count()
    t1 = time.perf_counter()
    result = cv.kcenter_outliers(pts, k, z, num_shards)
    t2 = time.perf_counter()
    report = rp.kcenter_report(pts, result, n=n)
    row = report.collect()[0]
    t3 = time.perf_counter()
    _record(
        timings,
        "two-round",
        {
            "load": t1 - t0,
            "round1": result.timings["round1"],
            "round2": result.timings["round2"],
            "objective": t3 - t2,
        },
    )
    spark = points.sparkSession
    return spark.createDataFrame(
        [
            (
                row["n"],
                row["k"],
                row["z"],
                row["num_shards"],
                result.coreset_rows,
                row["initial_guess"],
                row["final_guess"],
                row["num_guesses"],
                row["num_centers"],
                row["objective"],
            )
        ],
        "n bigint, k int, z int, num_shards int, coreset_rows bigint, initial_guess double, "
        "final_guess double, num_guesses int, num_centers int, objective double",
    )


def kcenter_two_round_report_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    k: int = K,
    z: int = Z,
    num_shards: int = SHARDS,
    timings: dict | None = None,
) -> DataFrame:
    """Whole two-round clustering job on one dataset, one report row."""
    return two_round_report(point_sets(spark, tables_dir, dataset), k, z, num_shards, timings)


def direct_report(points: DataFrame, k: int, z: int, timings: dict | None = None) -> DataFrame:
    """Greedy cover on all points with unit weights, ``alpha = 0``, inclusive
    covering; one report row. The solver is timed apart from load and
    objective."""
    t0 = time.perf_counter()
    pts = points.select("point_id", "coords")
    uniform_dimension(pts)
    n = pts.count()
    t1 = time.perf_counter()
    result = cv.weighted_kcenter_outliers(pts, k, z, bounded_rows=n)
    t2 = time.perf_counter()
    row = rp.kcenter_report(pts, result, n=n).collect()[0]
    t3 = time.perf_counter()
    _record(timings, "direct", {"load": t1 - t0, "solver": t2 - t1, "objective": t3 - t2})
    return points.sparkSession.createDataFrame(
        [
            (
                row["n"],
                row["k"],
                row["z"],
                row["initial_guess"],
                row["final_guess"],
                row["num_guesses"],
                row["num_centers"],
                row["objective"],
            )
        ],
        "n bigint, k int, z int, initial_guess double, final_guess double, num_guesses int, "
        "num_centers int, objective double",
    )


def kcenter_direct_report_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    k: int = K,
    z: int = Z,
    timings: dict | None = None,
) -> DataFrame:
    """Whole single-pass clustering job on one dataset, one report row."""
    return direct_report(point_sets(spark, tables_dir, dataset), k, z, timings)


def kcenter_scaling_experiment_job(
    spark: SparkSession, tables_dir: str, timings: dict | None = None
) -> DataFrame:
    """The two-round report for every configured run, tabulated.

    The run table is a small settings table; each run is its own set of
    Spark jobs over the whole dataset.
    """
    runs = clustering_runs(spark, tables_dir).orderBy("run_id").collect()
    rows = []
    for run in runs:
        run_times: dict[str, float] = {}
        rep = two_round_report(
            point_sets(spark, tables_dir, run["dataset"]),
            run["k"],
            run["z"],
            run["num_shards"],
            run_times,
        ).collect()[0]
        if timings is not None:
            timings[run["run_id"]] = run_times
        rows.append(
            (
                run["run_id"],
                run["dataset"],
                run["k"],
                run["z"],
                run["num_shards"],
                rep["n"],
                rep["coreset_rows"],
                rep["num_guesses"],
                rep["final_guess"],
                rep["num_centers"],
                rep["objective"],
            )
        )
    return spark.createDataFrame(
        rows,
        "run_id bigint, dataset string, k int, z int, num_shards int, n bigint, "
        "coreset_rows bigint, num_guesses int, final_guess double, num_centers int, "
        "objective double",
    )


def kcenter_per_dataset_job(
    spark: SparkSession, tables_dir: str, k: int = 10, z: int = 150, num_shards: int = SHARDS
) -> DataFrame:
    """Two-round k-center with outliers for every dataset, with its objective."""
    names = [
        r["dataset"]
        for r in point_sets(spark, tables_dir).select("dataset").distinct().orderBy("dataset").collect()
    ]
    out = None
    for name in names:
        points = point_sets(spark, tables_dir, name)
        result = cv.kcenter_outliers(points, k, z, num_shards)
        objective = kcenter_objective(points, center_list(result.centers), z).first()[0]
        part = result.centers.select(
            F.lit(name).alias("dataset"),
            "center_idx",
            "point_id",
            "coords",
            F.lit(objective).cast("double").alias("objective"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def kcenter_k_sweep_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    z: int = Z,
    num_shards: int = SHARDS,
    max_k: int = 6,
) -> DataFrame:
    """Two-round objective for each ``k = 1..max_k``."""
    points = point_sets(spark, tables_dir, dataset).select("point_id", "coords")
    rows = []
    for k in range(1, max_k + 1):
        result = cv.kcenter_outliers(points, k, z, num_shards)
        obj = kcenter_objective(points, center_list(result.centers), z).collect()[0]["objective"]
        rows.append((k, result.num_centers, result.guesses[-1], obj))
    return spark.createDataFrame(
        rows, "k int, num_centers int, final_guess double, objective double"
    )


def cluster_assignments_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    k: int = K,
    z: int = Z,
    num_shards: int = SHARDS,
) -> DataFrame:
    """Every point's cluster, distance and outlier flag, written as a table."""
    points = point_sets(spark, tables_dir, dataset)
    result = cv.kcenter_outliers(points, k, z, num_shards)
    target = os.path.join(new_work_dir(spark, "cluster-assignments"), "assignments")
    rp.cluster_assignments(points, result).write.parquet(target)
    return spark.read.parquet(target)


def refine_centers_to_means_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    k: int = K,
    z: int = Z,
    num_shards: int = SHARDS,
    rounds: int = 5,
) -> DataFrame:
    """The two-round method's centers, moved to means that the ``z`` farthest points don't distort."""
    points = point_sets(spark, tables_dir, dataset)
    return refine_centers_to_means(points, cv.kcenter_outliers(points, k, z, num_shards).centers, z, rounds)


def kcenter_outlier_points_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    k: int = K,
    z: int = Z,
    num_shards: int = SHARDS,
) -> DataFrame:
    """The ``z`` points declared outliers by the two-round method."""
    points = point_sets(spark, tables_dir, dataset)
    return rp.outlier_points(points, cv.kcenter_outliers(points, k, z, num_shards))


def fit_anomaly_model(points: DataFrame, k: int, z: int, num_shards: int, model_dir: str) -> DataFrame:
    """Fit centers with the two-round method and the threshold (the objective
    with ``z``), and store them as a model table in ``model_dir``."""
    result = cv.kcenter_outliers(points, k, z, num_shards)
    threshold = kcenter_objective(points, center_list(result.centers), z).first()[0]
    model = result.centers.select(
        "center_idx", "point_id", "coords", F.lit(threshold).cast("double").alias("threshold")
    )
    model.write.parquet(model_dir)
    return points.sparkSession.read.parquet(model_dir)


def score_points(lines: DataFrame, model: DataFrame) -> DataFrame:
    """``center_idx, dist, score, is_anomaly`` for parsed points against a model."""
    rows = model.orderBy("center_idx").collect()
    threshold = float(rows[0]["threshold"])
    cl = center_list([(r["center_idx"], r["coords"]) for r in rows])
    scored = assign_nearest(lines, cl)
    score = F.when(F.lit(threshold) != F.lit(0.0), F.col("dist") / F.lit(threshold))
    return scored.withColumn("score", score).withColumn(
        "is_anomaly", F.col("dist") > F.lit(threshold)
    )


def kcenter_anomaly_scoring_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DATASET,
    k: int = K,
    z: int = Z,
    num_shards: int = SHARDS,
) -> DataFrame:
    """Fit a k-center model on a dataset and score its newly arrived points."""
    model_dir = os.path.join(new_work_dir(spark, "anomaly-model"), "model")
    model = fit_anomaly_model(point_sets(spark, tables_dir, dataset), k, z, num_shards, model_dir)
    fresh = quarantine_point_feed(point_feed(spark, tables_dir)).where(
        F.col("reason").isNull() & (F.col("dataset") == F.lit(dataset))
    )
    return score_points(fresh.select("file_name", "line_no", "coords"), model).select(
        "file_name", "line_no", "center_idx", "dist", "score", "is_anomaly"
    )


def customer_points(tx: DataFrame) -> DataFrame:
    """One point per customer: ``ln(1 + invoices)``, ``ln(1 + units)`` and
    ``ln(1 + distinct products)`` over purchases, ``point_id = customer_id``."""
    kept = tx.where((F.col("quantity") > 0) & F.col("customer_id").isNotNull())
    per = kept.groupBy("customer_id").agg(
        F.count_distinct("transaction_id").alias("invoices"),
        F.sum("quantity").alias("units"),
        F.count_distinct("product_id").alias("products"),
    )
    one = F.lit(1.0)
    return per.select(
        F.col("customer_id").alias("point_id"),
        F.array(
            F.log(one + F.col("invoices").cast("double")),
            F.log(one + F.col("units").cast("double")),
            F.log(one + F.col("products").cast("double")),
        ).alias("coords"),
    )


def customer_kcenter_segments_job(
    spark: SparkSession, tables_dir: str, k: int = 5, z: int = 20, num_shards: int = SHARDS
) -> DataFrame:
    """Customers clustered on purchase measures, with outlying customers flagged."""
    points = customer_points(invoice_lines(spark, tables_dir)).cache()
    result = cv.kcenter_outliers(points, k, z, num_shards)
    return rp.cluster_assignments(points, result).select(
        F.col("point_id").alias("customer_id"), "center_idx", "dist", "is_outlier"
    )


def sampled_kcenter_outliers(
    points: DataFrame, k: int, z: int, fraction: float, seed: int = 7
) -> DataFrame:
    """Greedy k-center with outliers on a Bernoulli sample of the points, the
    budget scaled to ``ceil(z * fraction)``; the centers are then scored on
    all points with the full budget ``z``."""
    if not (0.0 < fraction <= 1.0):
        raise ValueError("fraction must lie in (0, 1]")
    sample = points.sample(withReplacement=False, fraction=fraction, seed=seed).cache()
    sample_rows = sample.count()
    sample_z = int(math.ceil(z * fraction))
    result = cv.weighted_kcenter_outliers(sample, k, sample_z, bounded_rows=sample_rows)
    objective = kcenter_objective(points, center_list(result.centers), z).first()[0]
    return result.centers.select(
        "center_idx",
        "point_id",
        "coords",
        F.lit(sample_rows).cast("long").alias("sample_rows"),
        F.lit(sample_z).cast("int").alias("sample_z"),
        F.lit(objective).cast("double").alias("objective"),
    )


def sampled_kcenter_outliers_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = "collider7d",
    k: int = 10,
    z: int = 150,
    fraction: float = 0.2,
) -> DataFrame:
    """Greedy k-center with outliers on a random sample of a dataset."""
    return sampled_kcenter_outliers(point_sets(spark, tables_dir, dataset), k, z, fraction)
