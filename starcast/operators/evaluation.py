"""Evaluate predictions against actual ratings.

Unlabelled rows are excluded and duplicates are counted each time. Reports with a fixed set of rows
are computed in one aggregation and then exploded, so they keep all their rows even for empty input.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, least, lit

from starcast.functions.numeric import round_to_nine_decimals
from starcast.operators.ratings import filter_labelled

# Error buckets are one star wide. The last bucket has no upper bound.
N_ERROR_BUCKETS = 5

SUPPORT_SLICES = {
    "below_20": "support < 20",
    "from_30": "support >= 30",
    "from_40": "support >= 40",
    "from_50": "support >= 50",
}


def rmse_sql(prediction: str, condition: str = "true") -> str:
    """Return the SQL aggregate for a column's root mean squared error, null if no rows match."""
    return f"sqrt(avg(pow({prediction} - stars, 2)) FILTER (WHERE {condition}))"


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Aggregate ``df`` once into several rows, each specified as a mapping of column name to SQL."""
    structs = (
        "struct(" + ", ".join(f"{sql} AS {name}" for name, sql in spec.items()) + ")"
        for spec in row_specs
    )
    return df.selectExpr(f"array({', '.join(structs)}) AS rows").selectExpr(
        "inline(rows)"
    )


def rmse(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Return one row with the number of labelled rows and the prediction's RMSE over them."""
    return filter_labelled(scored).selectExpr(
        "count(*) AS n", f"{rmse_sql(prediction)} AS rmse"
    )


def _prediction_error(prediction: str) -> Column:
    return round_to_nine_decimals(expr(f"{prediction} - stars"))


def _error_bucket(error: Column) -> Column:
    """Return an error's bucket index, which is negative for an under-prediction."""
    return least(floor(error), lit(N_ERROR_BUCKETS - 1))


def error_histogram(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Count signed and absolute errors per bucket. The signed counts exclude under-predictions."""
    error = _prediction_error(prediction)
    buckets = filter_labelled(scored).select(
        _error_bucket(error).alias("signed"), _error_bucket(F.abs(error)).alias("size")
    )
    return aggregate_to_rows(
        buckets,
        (
            {
                "band": str(bucket),
                "n_signed": f"count_if(signed = {bucket})",
                "n_absolute": f"count_if(size = {bucket})",
            }
            for bucket in range(N_ERROR_BUCKETS)
        ),
    )


def compare_predictors(scored: DataFrame, predictors: Mapping[str, str]) -> DataFrame:
    """Compute RMSE, MAE and signed error bucket counts for each named prediction column."""
    bucket_columns = {
        f"{column}_band": _error_bucket(_prediction_error(column))
        for column in predictors.values()
    }
    return aggregate_to_rows(
        filter_labelled(scored).withColumns(bucket_columns),
        (
            {
                "predictor": f"'{name}'",
                "n": "count(*)",
                "rmse": rmse_sql(column),
                "mae": f"avg(abs({column} - stars))",
                **{
                    f"over_{bucket}": f"count_if({column}_band = {bucket})"
                    for bucket in range(N_ERROR_BUCKETS)
                },
                "n_under": f"count_if({column}_band < 0)",
            }
            for name, column in predictors.items()
        ),
    )


def rmse_by_support(
    scored: DataFrame, slices: Mapping[str, str] = SUPPORT_SLICES
) -> DataFrame:
    """Compute the RMSE of ``cf`` and ``model`` for each named SQL condition. Slices may overlap."""
    return aggregate_to_rows(
        filter_labelled(scored),
        (
            {
                "band": f"'{name}'",
                "n": f"count_if({condition})",
                "cf_rmse": rmse_sql("cf", condition),
                "model_rmse": rmse_sql("model", condition),
            }
            for name, condition in slices.items()
        ),
    )


def blend_weight_sweep(scored: DataFrame, steps: int = 50) -> DataFrame:
    """Compute the RMSE of blending ``cf`` with ``model`` at evenly spaced weights from 0 to 1.

    The mean squared error is quadratic in the weight, so three means determine it for all weights.
    """
    means = filter_labelled(scored).selectExpr(
        "count(*) AS n",
        "avg(pow(cf - stars, 2)) AS cf_squared",
        "avg(pow(model - stars, 2)) AS model_squared",
        "avg((cf - stars) * (model - stars)) AS product",
    )
    squared_error = """
        pow(weight, 2) * cf_squared
        + 2 * weight * (1 - weight) * product
        + pow(1 - weight, 2) * model_squared
    """
    return (
        means.selectExpr(f"explode(sequence(0, {steps - 1})) AS step", "*")
        .withColumn("weight", col("step") / (steps - 1))
        .selectExpr("step", "weight", "n", f"sqrt(abs({squared_error})) AS rmse")
    )


def error_by_segment(scored: DataFrame, dimensions: Iterable[str]) -> DataFrame:
    """Compute mean stars, mean ``cf`` and RMSE per value of each string column in ``dimensions``."""
    return (
        filter_labelled(scored)
        .unpivot(["stars", "cf"], list(dimensions), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            count("*").alias("n"),
            avg("stars").alias("mean_stars"),
            avg("cf").alias("mean_cf"),
            expr(rmse_sql("cf")).alias("rmse"),
        )
    )
