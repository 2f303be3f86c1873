"""K-means clustering of geographic points."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    lit,
)

from kerbline.functions.numbers import squared_length
from kerbline.functions.projections import (
    METRES_PER_DEGREE_LATITUDE,
    METRES_PER_DEGREE_LONGITUDE,
)
from kerbline.operators.sampling import SEED
from kerbline.sources.scratch import materialize_with_metrics

# Clustering has converged once no centre would move farther than this in an iteration.
CONVERGENCE_TOLERANCE_METRES = 25.0
MAX_ITERATIONS = 300

_POSITIONS_PER_PARTITION = 250_000

Center = tuple[float, float]


def with_centers(points: DataFrame, k: int = 20, seed: int = SEED) -> DataFrame:
    """Add each point's 1-based ``center_no`` and the coordinates of its cluster centre. Scans the input twice."""
    positions, metrics = materialize_with_metrics(
        points.groupBy("longitude", "latitude").agg(count("*").alias("weight")),
        positions=count("*"),
        west=coalesce(F.min("longitude"), lit(0.0)),
        south=coalesce(F.min("latitude"), lit(0.0)),
    )
    # Use the bounding box's south-west corner as the origin to preserve precision in MLlib's distance calculations.
    x = (col("longitude") - metrics["west"]) * METRES_PER_DEGREE_LONGITUDE
    y = (col("latitude") - metrics["south"]) * METRES_PER_DEGREE_LATITUDE
    centers = [(0.0, 0.0)]
    if metrics["positions"]:
        projected = positions.select(x.alias("x"), y.alias("y"), "weight")
        centers = _refine_centers(
            projected, _fit_kmeans(projected, metrics["positions"], k, seed)
        )
    center = lit([list(center) for center in centers])[col("center_no") - 1]
    return points.withColumn(
        "center_no", _nearest_center_index(centers, x, y) + 1
    ).withColumns(
        {
            "center_latitude": center[1] / METRES_PER_DEGREE_LATITUDE
            + metrics["south"],
            "center_longitude": center[0] / METRES_PER_DEGREE_LONGITUDE
            + metrics["west"],
        }
    )


def _fit_kmeans(
    projected: DataFrame, num_positions: int, k: int, seed: int
) -> list[Center]:
    if num_positions <= k:
        return sorted((x, y) for x, y, _ in projected.collect())
    num_partitions = math.ceil(num_positions / _POSITIONS_PER_PARTITION)
    ordered = projected.repartition(num_partitions, "x", "y").sortWithinPartitions(
        "x", "y"
    )
    vectors = ordered.select(
        array_to_vector(array("x", "y")).alias("features"), "weight"
    )
    model = KMeans(
        k=k,
        weightCol="weight",
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE_METRES,
        seed=seed,
    ).fit(vectors)
    return sorted(tuple(center.tolist()) for center in model.clusterCenters())


def _refine_centers(projected: DataFrame, centers: Sequence[Center]) -> list[Center]:
    """Drop empty clusters and run Lloyd iterations until the centres converge, which usually takes one pass."""
    weighted_means = [
        (F.sum(col(axis) * col("weight")) / F.sum("weight")) for axis in ("x", "y")
    ]
    for _ in range(MAX_ITERATIONS):
        clusters = sorted(
            projected.groupBy(_nearest_center_index(centers, col("x"), col("y")))
            .agg(*weighted_means)
            .collect()
        )
        if all(
            math.dist(centers[index], mean) <= CONVERGENCE_TOLERANCE_METRES
            for index, *mean in clusters
        ):
            return [centers[index] for index, *_ in clusters]
        centers = [(x, y) for _, x, y in clusters]
    raise RuntimeError(f"The centres did not settle in {MAX_ITERATIONS} passes")


def _nearest_center_index(centers: Sequence[Center], x: Column, y: Column) -> Column:
    squared_distances = array(
        *(squared_length(x - center_x, y - center_y) for center_x, center_y in centers)
    )
    return (array_position(squared_distances, array_min(squared_distances)) - 1).cast(
        "int"
    )
