"""Climate zones: k-means clustering of each cell's annual rainfall cycle.

Spark ML's k-means samples its initial centroids per partition, so its clusters depend on how the data is
partitioned. Zones are used in pricing and must be reproducible, so sampling here is driven by a hash of the
profile. Every sampling round and iteration uses all profiles, and only centroids are collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.analytics.cells import LOCATION_KEYS
from isohyet.sources.workspace import ScratchFolder

MONTHS = 12
# Each initial centroid is the best of this many sampled candidates.
SEED_DRAWS = 12
# K-means has converged when at most this fraction of cells is reassigned in an iteration.
CONVERGENCE_TOLERANCE = 1e-3
MAX_ITERATIONS = 500


def yearly_profiles(rain: DataFrame) -> DataFrame:
    """Compute a ``profile`` of twelve monthly means, January first, for each cell with data in every calendar month."""
    monthly_means = ", ".join(
        f"avg(val) FILTER (WHERE month_no = {month})" for month in range(1, MONTHS + 1)
    )
    profiles = (
        rain.withColumn("month_no", F.month("obs_date"))
        .groupBy(*LOCATION_KEYS)
        .agg(F.expr(f"array({monthly_means}) AS profile"))
    )
    return profiles.where(f"size(array_compact(profile)) = {MONTHS}")


def cluster_zones(
    profiles: DataFrame, n_zones: int = 4, max_steps: int = MAX_ITERATIONS
) -> tuple[DataFrame, DataFrame]:
    """Return the profiles with their ``zone_no`` and ``distance`` from the zone mean, and each zone's mean profile.

    There are fewer than ``n_zones`` zones only if there are fewer distinct profiles. Raises ``RuntimeError`` if
    k-means does not converge within ``max_steps`` iterations.
    """
    with ScratchFolder(profiles.sparkSession) as scratch:
        points = scratch.keep(
            profiles.groupBy("profile").agg(F.count("*").alias("n_cells"))
        )
        if points.isEmpty():
            empty_result = profiles.selectExpr("*", "0 AS zone_no", "0D AS distance")
            return empty_result, empty_result.select("zone_no", "profile")
        centroids, means = _run_kmeans(points, _seed(points, n_zones), max_steps)

    assignments = profiles.withColumn("zone_no", _nearest_centre(centroids))
    zone_profiles = profiles.sparkSession.range(1).select(
        F.posexplode(_centres_literal(means)).alias("zone_no", "profile")
    )
    return (
        assignments.withColumn(
            "distance", F.sqrt(_squared_distances(means)[F.col("zone_no")])
        ),
        zone_profiles,
    )


def _centres_literal(centroids: np.ndarray) -> Column:
    rows = (
        f"array({', '.join(f'{mean!r}D' for mean in centroid)})"
        for centroid in centroids.tolist()
    )
    return F.expr(f"array({', '.join(rows)})")


def _squared_distances(centroids: np.ndarray) -> Column:
    def squared_distance_to(centroid: Column) -> Column:
        diffs = F.zip_with("profile", centroid, lambda value, mean: value - mean)
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    return F.transform(_centres_literal(centroids), squared_distance_to)


def _nearest_centre(centroids: np.ndarray) -> Column:
    return F.array_min(
        F.transform(
            _squared_distances(centroids),
            lambda sq_dist, zone: F.struct(sq_dist, zone.alias("no")),
        )
    ).no


def _seed(points: DataFrame, n_zones: int) -> np.ndarray:
    """Choose initial centroids with greedy k-means++ and return them sorted from driest to wettest.

    Each round samples candidates weighted by squared distance to the nearest centroid and keeps the lowest-cost one.
    """
    centroids = np.empty((0, MONTHS))
    while len(centroids) < n_zones:
        min_sq_dist = (
            F.array_min(_squared_distances(centroids))
            if len(centroids)
            else F.lit(None).cast("double")
        )
        eligible_points = points.withColumn("gap", min_sq_dist).where(
            "gap IS NULL OR gap > 0"
        )
        samples = eligible_points.agg(
            *(_sample_weighted_profile(len(centroids), i) for i in range(SEED_DRAWS))
        ).first()
        if samples[0] is None:
            break
        candidates = np.unique(samples, axis=0)
        cost_exprs = (
            F.expr(f"sum(n_cells * least(gap, gaps[{i}]))")
            for i in range(len(candidates))
        )
        costs = (
            eligible_points.withColumn("gaps", _squared_distances(candidates))
            .agg(*cost_exprs)
            .first()
        )
        # Compare in single precision to mask rounding differences caused by partition summation order.
        centroids = np.vstack([centroids, candidates[np.argmin(np.float32(costs))]])
    return centroids[np.argsort(centroids.sum(axis=1), kind="stable")]


def _sample_weighted_profile(centroid_index: int, sample_index: int) -> Column:
    """Build an aggregate that samples a profile in proportion to its weight by taking the minimum exponential variate."""
    uniform = f"(shiftrightunsigned(xxhash64(profile, {centroid_index}, {sample_index}), 12) + 0.5D) / pow(2, 52)"
    return F.min_by("profile", F.expr(f"-ln({uniform}) / (n_cells * coalesce(gap, 1))"))


def _run_kmeans(
    points: DataFrame, centroids: np.ndarray, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm with one aggregation per iteration.

    Returns the centroids used for the final assignment, and the means of the resulting zones.
    """
    prev_centroids = None
    weighted_mean = F.array(
        *(
            F.expr(f"sum(n_cells * profile[{month}]) / sum(n_cells)")
            for month in range(MONTHS)
        )
    )
    for _ in range(max_steps):
        is_reassigned = (
            F.lit(True)
            if prev_centroids is None
            else _nearest_centre(prev_centroids) != F.col("zone_no")
        )
        assignments = points.withColumn(
            "zone_no", _nearest_centre(centroids)
        ).withColumn("moved", is_reassigned)
        count_exprs = F.sum("n_cells").alias("n_cells"), F.expr(
            "sum(n_cells * int(moved)) AS n_moved"
        )
        zones = (
            assignments.groupBy("zone_no")
            .agg(weighted_mean.alias("profile"), *count_exprs)
            .collect()
        )
        means = {zone.zone_no: zone.profile for zone in zones}
        # Reseed empty zones with the profiles farthest from their nearest centroid.
        if empty_zones := [zone for zone in range(len(centroids)) if zone not in means]:
            farthest_points = points.orderBy(
                F.array_min(_squared_distances(centroids)).desc(), "profile"
            ).take(len(empty_zones))
            means.update(zip(empty_zones, (point.profile for point in farthest_points)))
        prev_centroids, centroids = centroids, np.array(
            [means[zone] for zone in range(len(centroids))]
        )
        if not empty_zones and sum(
            zone.n_moved for zone in zones
        ) <= CONVERGENCE_TOLERANCE * sum(zone.n_cells for zone in zones):
            return prev_centroids, centroids
    raise RuntimeError(f"the zones have not settled after {max_steps} steps")
