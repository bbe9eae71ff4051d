"""Segments of products that are alike in revenue, volume, price and stock."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    when,
)

from martloom.functions.numbers import is_positive_finite, round_scaled
from martloom.storage.concurrency import run_concurrently
from martloom.storage.scratch import materialize

FEATURES = (
    "total_net_revenue",
    "total_units_sold",
    "avg_unit_price",
    "total_stock_on_hand",
)

_PRODUCTS_PER_TASK = 500_000
_MIN_TASKS = 8

# Now and then a start settles on poor segments, so the best of several is taken.
_NUM_INITIALIZATIONS = 3


def product_segments(
    products: DataFrame, segments: int = 6, seed: int = 99
) -> DataFrame:
    """Cluster the sold products by k-means on the standardized logarithms of `FEATURES`.

    Segment 1 has the highest revenue. `distance` is from the product to its segment's mean.
    """
    logs = [
        when(is_positive_finite(col(name)), log1p(name)).otherwise(0.0).alias(name)
        for name in FEATURES
    ]
    points = materialize(products.filter("has_sales").select("product_code", *logs))
    # Nine digits shed the noise that the order of summation leaves.
    count, means, deviations = points.agg(
        F.count("*"),
        *(
            array(*(round_scaled(of(n), 9) for n in FEATURES))
            for of in (avg, stddev_pop)
        ),
    ).first()
    if not any(deviations):
        return points.select(
            "product_code",
            lit(1).cast("long").alias("segment"),
            lit(0.0).alias("distance"),
        )

    scores = {
        name: (col(name) - mean) / deviation if deviation else lit(0.0)
        for name, mean, deviation in zip(FEATURES, means, deviations)
    }
    points = points.withColumns(scores).withColumn(
        "features", array_to_vector(array(*FEATURES))
    )
    model = _fit_best_kmeans(points, count, segments, seed)
    revenues = [centre[0] for centre in model.clusterCenters()]
    richest_first = sorted(range(len(revenues)), key=revenues.__getitem__, reverse=True)
    members = model.transform(points).withColumn(
        "segment", array_position(lit(richest_first), col("prediction"))
    )
    centres = members.groupBy("segment").agg(
        *(avg(n).alias(f"mean_{n}") for n in FEATURES)
    )
    distance = sqrt(sum((col(n) - col(f"mean_{n}")) ** 2 for n in FEATURES))
    return members.join(broadcast(centres), "segment").select(
        "product_code", "segment", distance.alias("distance")
    )


def _fit_best_kmeans(
    points: DataFrame, count: int, segments: int, seed: int
) -> KMeansModel:
    # The starting centres are drawn by position. A layout that follows from the rows alone makes
    # the segments independent of how the input was stored and of the size of the cluster.
    tasks = max(_MIN_TASKS, math.ceil(count / _PRODUCTS_PER_TASK))
    laid_out = points.repartition(tasks, "product_code").sortWithinPartitions(
        "product_code"
    )
    # The block solver fails if there are fewer distinct points than segments.
    starts = {
        f"start {n}": KMeans(
            k=segments, seed=seed + n, maxIter=30, tol=0.01, solver="row"
        )
        for n in range(_NUM_INITIALIZATIONS)
    }
    models = run_concurrently(
        points.sparkSession, starts, lambda _, learner: learner.fit(laid_out)
    )
    return min(
        models.values(), key=lambda model: round(model.summary.trainingCost / count, 9)
    )
