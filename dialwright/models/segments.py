"""Cluster accounts into segments by engagement, lifetime value and fit."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    count,
    sort_array,
)

from dialwright.plans.scores import COMPONENT_SCORES
from dialwright.sources.workspace import materialize, materialize_with_metrics


def assign_segments(scored_df: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Add a 1-based ``segment`` column by running k-means on the three unscaled scores.

    Rows with identical scores are aggregated into one weighted point. Scores have two decimal
    places, so this greatly reduces large inputs. With at most ``k`` distinct points, each point
    gets its own segment.
    """
    scored_df = materialize(scored_df, "scores")
    point = array(*COMPONENT_SCORES)
    features = array_to_vector(point).alias("features")
    weighted = scored_df.groupBy(*COMPONENT_SCORES).agg(count("*").alias("weight"))
    points, (n_points,) = materialize_with_metrics(weighted, "points", count("*"))
    if n_points <= k:
        sorted_points = points.agg(sort_array(collect_list(point))).scalar()
        return scored_df.withColumn(
            "segment", array_position(sorted_points, point).cast("int")
        )
    kmeans = KMeans(
        k=k, weightCol="weight", initSteps=k, maxIter=60, tol=0.01, seed=seed
    )
    model = kmeans.fit(points.select(features, "weight"))
    predictions = model.transform(scored_df.select("*", features))
    return predictions.select(
        *scored_df.columns, (col("prediction") + 1).alias("segment")
    )
