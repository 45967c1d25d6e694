"""The ridge-penalised generalized linear model shared by all forecasts.

It is fitted by iteratively reweighted least squares, which takes under ten passes over the
training data, each of which sends only a small matrix per task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    log1p,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Categorical values are entered by hand and have unbounded cardinality, so use feature hashing.
# Each value gets two buckets, so values that collide in one can still be distinguished.
_TRAIT_BUCKETS, _BUCKETS_PER_TRAIT = 256, 2
_RIDGE_PENALTY = 20.0
# Feature vectors are much larger than the stored rows, so the scan's partitions would be too big.
EXAMPLES_PER_TASK = 250_000


def traits(*categorical_cols: str | tuple[str, ...]) -> Column:
    """Hash categorical columns, or feature crosses of them, into the ``traits`` array column."""
    crosses = [(spec,) if isinstance(spec, str) else spec for spec in categorical_cols]
    hashes = (
        xxhash64(lit(f"{seed}:{','.join(columns)}"), *columns)
        for columns in crosses
        for seed in range(_BUCKETS_PER_TRAIT)
    )
    buckets = (
        pmod(hash_col, lit(_TRAIT_BUCKETS)).cast("string") for hash_col in hashes
    )
    return array(*buckets).alias("traits")


def log_features(name: str) -> dict[str, Column]:
    """Build a log1p feature and an indicator for null or non-positive values of a column."""
    logarithm = when(col(name) > 0, log1p(name))
    return {
        f"log_{name}": coalesce(logarithm, lit(0.0)),
        f"no_{name}": logarithm.isNull().cast("double"),
    }


def fit_model(
    training_df: DataFrame,
    numeric_cols: Sequence[str],
    label: Column,
    family: str = "binomial",
) -> PipelineModel:
    """Fit a model of ``label`` on non-null numeric columns and ``traits``; it adds ``prediction``.

    Two positive and two negative pseudo-observations act as a prior, as in Laplace smoothing. This
    lets the fit succeed even if the training data is empty, has one class or a constant feature.
    """
    buckets = [str(bucket) for bucket in range(_TRAIT_BUCKETS)]
    all_traits = sequence(lit(0), lit(_TRAIT_BUCKETS - 1)).cast("array<string>")
    prior = training_df.sparkSession.range(4, numPartitions=1).select(
        *((col("id") < 2).cast("double").alias(name) for name in numeric_cols),
        when(col("id") < 2, all_traits).otherwise(array()).alias("traits"),
        (col("id") % 2).cast("double").alias("label"),
    )
    labelled = training_df.select(
        *numeric_cols, "traits", label.cast("double").alias("label")
    )
    augmented = labelled.unionByName(prior)
    n_rows = augmented.count()
    encoders = [
        CountVectorizerModel.from_vocabulary(buckets, "traits", "trait_flags"),
        VectorAssembler(inputCols=[*numeric_cols, "trait_flags"], outputCol="features"),
    ]
    encoded = PipelineModel(encoders).transform(_repartition_evenly(augmented, n_rows))
    vectors = encoded.select("features", "label").persist()
    try:
        penalty = _RIDGE_PENALTY / n_rows
        model = GeneralizedLinearRegression(
            family=family, regParam=penalty, tol=1e-3
        ).fit(vectors)
    finally:
        vectors.unpersist()
    return PipelineModel([*encoders, model])


def _repartition_evenly(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition large inputs evenly to stay within ``EXAMPLES_PER_TASK`` rows per partition.

    The partition count is a multiple of the core count. Round-robin partitioning also spreads
    duplicate rows across partitions.
    """
    if n_rows <= EXAMPLES_PER_TASK:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(n_rows / (cores * EXAMPLES_PER_TASK)))
