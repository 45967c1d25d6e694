"""Tests that training bounds the examples per partition without changing predictions."""

import pytest
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import spark_partition_id

from dialwright.models import training
from dialwright.queries import models
from tests.tables import values


@pytest.fixture
def check_shares(spark, awkward_dir, monkeypatch):
    """Return a function that compares a forecast at default and reduced partition size limits."""
    partition_sizes = []
    original_fit = GeneralizedLinearRegression.fit

    def spy_fit(estimator, training_df):
        partition_sizes.append(
            values(training_df.groupBy(spark_partition_id()).count(), "count")
        )
        return original_fit(estimator, training_df)

    def check_forecast(forecast, prediction_col):
        expected = dict(
            values(forecast(spark, awkward_dir), "account_id", prediction_col)
        )
        size_limit = max(partition_sizes[0]) // 3
        monkeypatch.setattr(training, "EXAMPLES_PER_TASK", size_limit, raising=False)
        actual = dict(
            values(forecast(spark, awkward_dir), "account_id", prediction_col)
        )
        assert max(partition_sizes[1]) <= size_limit
        assert sum(partition_sizes[1]) == sum(partition_sizes[0])
        assert actual == pytest.approx(expected, rel=1e-9)

    monkeypatch.setattr(GeneralizedLinearRegression, "fit", spy_fit)
    return check_forecast


def test_value_forecast_trains_on_bounded_partitions(check_shares):
    check_shares(models.account_value_forecast, "predicted_revenue")


def test_conversion_model_trains_on_bounded_partitions(check_shares):
    check_shares(models.conversion_likelihood, "likelihood")
