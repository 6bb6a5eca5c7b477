"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.operators.trees import TreeSettings
from starcast.session import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    LONG_HISTORY,
    SMALL_INPUT_BYTES,
)
from starcast.sources.tables import SCHEMAS

# Thresholds low enough that even tiny tables take the hot-key and long-history code paths.
FORCE_SKEW_CONF = {
    BROADCAST_ROWS: "0",
    HOT_KEY_ROWS: "8",
    LONG_HISTORY: "8",
    SMALL_INPUT_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# For testing the pipeline around the tree model. The default settings have their own accuracy tests.
SMALL_TREE_SETTINGS = TreeSettings(n_trees=2)

_captured_plans: ContextVar[list[str] | None] = ContextVar("written", default=None)


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _to_arrow(rows: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "train_ratings"
) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(_to_arrow(rows, schema))


def add_file(data_dir: Path, table: str, rows: Sequence[tuple]) -> None:
    """Append rows to an input table under ``data_dir`` as a new Parquet part file."""
    path = data_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow(rows, table), path / f"part-{len(list(path.iterdir()))}.parquet"
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def rmse(scored: pd.DataFrame, prediction_col: str) -> float:
    """Compute the root mean squared error of ``prediction_col`` over the labeled rows."""
    return ((scored[prediction_col] - scored.stars) ** 2).mean() ** 0.5


def rmse_gain_over_baseline(
    scored: pd.DataFrame, prediction_col: str, data_dir: str
) -> float:
    """Return the relative RMSE improvement over always predicting the training mean."""
    assert scored[prediction_col].notna().all()
    train_mean = run_sql("SELECT avg(stars) FROM train_ratings", data_dir)[0][0].as_py()
    return 1 - rmse(scored, prediction_col) / rmse(
        scored.assign(mean=train_mean), "mean"
    )


def _sort_rows(df: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    if isinstance(df, DataFrame):
        df = df.toArrow()
    if isinstance(df, pa.Table):
        nested_cols = [
            field.name for field in df.schema if pa.types.is_nested(field.type)
        ]
        df = df.to_pandas().assign(
            **{c: list(map(repr, df[c].to_pylist())) for c in nested_cols}
        )
    # Round float columns and sort by them last so floating-point error can't change the row order.
    sort_cols = sorted(df.columns, key=lambda name: df[name].dtype.kind == "f")
    return df.loc[df.round(7).sort_values(sort_cols).index].reset_index(drop=True)


def assert_same_rows(
    actual: DataFrame | pa.Table | pd.DataFrame,
    expected: DataFrame | pa.Table | pd.DataFrame,
) -> None:
    """Assert that columns and rows match, ignoring row order, with a float tolerance of 1e-9."""
    pd.testing.assert_frame_equal(
        _sort_rows(actual),
        _sort_rows(expected),
        check_dtype=False,
        rtol=1e-9,
        atol=1e-9,
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _metric_total(df: DataFrame, node_prefix: str, metric: str) -> int:
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().startswith(node_prefix):
            total += node.metrics().apply(metric).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    return _metric_total(df, "Exchange", "shuffleRecordsWritten")


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows read by its Parquet scans."""
    return _metric_total(df, "Scan parquet", "numOutputRows")


def record_written_plan(df: DataFrame) -> None:
    """Record the physical plan of ``df`` in the active ``written_plans`` context, if any."""
    if (plans := _captured_plans.get()) is not None:
        plans.append(get_physical_plan(df))


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every scratch or output write inside the block."""
    plans: list[str] = []
    token = _captured_plans.set(plans)
    try:
        yield plans
    finally:
        _captured_plans.reset(token)


def assert_scalable_plan(plan: str) -> None:
    """Assert the plan has no broadcast, cross join or Python UDF. Assumes auto-broadcast is off."""
    assert not re.search("Broadcast|CartesianProduct|InPandas|EvalPython", plan)
