"""Tests that jobs with high fan-out per rating shuffle little more data than their input."""

from __future__ import annotations

import random
import time
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace

import pytest

from starcast.operators import cores, factors, graph
from starcast.operators.collaborative import ItemCF, predict_item_cf
from starcast.operators.similarity import item_similarity
from starcast.operators.trees import TreeModel
from starcast.plans import collaborative, features
from starcast.session import BROADCAST_ROWS
from starcast.sources import buckets
from starcast.sources.scratch import materialize
from starcast.sources.tables import read_train_and_val
from tests.support import (
    add_file,
    make_df,
    get_physical_plan,
    count_shuffled_rows,
    settings,
    written_plans,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
N_USERS, HISTORY, ID_BYTES = 60, 40, 1000
N_CO_RATINGS = N_USERS * HISTORY * (HISTORY - 1) // 2
RATINGS_BYTES = N_USERS * HISTORY * 2 * ID_BYTES


@pytest.fixture(scope="module")
def long_ids_dir(spark, tmp_path_factory):
    """Create synthetic tables with IDs so long that shuffle size shows how often they are copied."""
    data_dir = tmp_path_factory.mktemp("long_ids")
    rng = random.Random(0)
    users, rated, unrated = (
        [rng.randbytes(ID_BYTES // 2).hex() for _ in range(n)]
        for n in (N_USERS, 200, 100)
    )
    for table, n in (("train_ratings", HISTORY), ("val_ratings", 5)):
        rows = [
            (u, b, float(rng.randint(1, 5)))
            for u in users
            for b in rng.sample(rated, n)
        ]
        add_file(data_dir, table, rows)
    add_file(data_dir, "user_profiles", [(u, 9, 1, rng.uniform(1, 5)) for u in users])
    add_file(
        data_dir,
        "businesses",
        [(b, 9, 4.0, "AZ", 1, 33.0, -112.0, []) for b in rated + unrated],
    )
    words = [f"word{i}" for i in range(5000)]
    add_file(data_dir, "tips", [(b, " ".join(rng.sample(words, 200))) for b in rated])
    add_file(data_dir, "photos", [])
    add_file(data_dir, "checkins", [])
    return str(data_dir)


def shuffle_file_sizes(spark) -> dict[Path, int]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_manager.localDirsString():
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def measure_shuffle_bytes(spark, job: Callable, *args, **kwargs) -> int:
    existing_files = shuffle_file_sizes(spark)
    conf = {BROADCAST_ROWS: "0", "spark.starcast.releaseAfterSeconds": "3600"}
    with settings(spark, NO_AUTO_BROADCAST_CONF | conf):
        materialize(job(*args, **kwargs))
    return sum(
        size
        for path, size in shuffle_file_sizes(spark).items()
        if path not in existing_files
    )


def test_prediction_does_not_shuffle_row_per_business_pair(spark, long_ids_dir):
    scored = predict_item_cf(*read_train_and_val(spark, long_ids_dir))
    assert count_shuffled_rows(scored) < N_CO_RATINGS / 8


def test_shuffle_files_are_cleaned_up_after_materialize(spark):
    existing_files = shuffle_file_sizes(spark)
    with settings(spark, {"spark.starcast.releaseAfterSeconds": "0"}):
        materialize(spark.range(1000).repartition(3))
        materialize(spark.range(1))
    deadline = time.monotonic() + 20
    while (
        remaining := shuffle_file_sizes(spark).keys() - existing_files.keys()
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not remaining


def test_out_of_fold_cf_does_not_shuffle_ids_per_co_rating(spark, long_ids_dir):
    job = collaborative.cf_out_of_fold
    assert measure_shuffle_bytes(spark, job, spark, long_ids_dir) < 3 * RATINGS_BYTES


def test_item_similarity_does_not_shuffle_row_per_business_pair(spark, long_ids_dir):
    train, _ = read_train_and_val(spark, long_ids_dir)
    assert count_shuffled_rows(item_similarity(train)) < N_CO_RATINGS / 8


def test_saved_similarities_use_under_8_bytes_per_pair(spark, long_ids_dir, tmp_path):
    ItemCF.fit(read_train_and_val(spark, long_ids_dir)[0]).save(str(tmp_path))
    total_bytes = sum(
        path.stat().st_size for path in tmp_path.glob("business_pairs/*.parquet")
    )
    assert total_bytes < 8 * ItemCF.load(spark, str(tmp_path)).business_pairs.count()


def max_concurrent_fits(spark, monkeypatch, n_rows: int, compare: Callable) -> int:
    active_fits, concurrency_samples = [], []

    def fake_fit(*_):
        active_fits.append(None)
        time.sleep(0.3)
        concurrency_samples.append(len(active_fits))
        active_fits.pop()

    monkeypatch.setattr(TreeModel, "fit", fake_fit)
    report = make_df(spark, [], "max_depth int, rate_pct int, rmse double")
    training = SimpleNamespace(n_rows=n_rows, only=lambda _: None)
    compare(
        SimpleNamespace(training=training, held_out=report, errors=lambda *_: report)
    )
    return max(concurrency_samples)


def test_als_iterations_do_not_shuffle_string_ids(spark, long_ids_dir):
    train, _ = read_train_and_val(spark, long_ids_dir)
    with written_plans() as plans:
        factors.FactorModel.fit(train, factors.FactorSettings(rank=2, iterations=1))
    solver_plans = [plan for plan in plans if "ArrowEvalPython" in plan]
    assert len(solver_plans) == 2 and not any(
        "_id:string" in plan for plan in solver_plans
    )


def test_k_core_iterations_do_not_shuffle_string_ids(spark):
    with written_plans() as plans:
        cores.find_k_core(make_df(spark, [("u", "a", 3.0), ("u", "b", 3.0)]), 2)
    iteration_plans = [plan for plan in plans if "n_core" in plan]
    assert len(iteration_plans) == 3 and not any(
        "_id:string" in plan for plan in iteration_plans
    )


def test_pagerank_does_not_broadcast_scores(spark):
    schema = "business_id string, place int, similar_id string, similarity double"
    edges = make_df(spark, [("a", 1, "b", 1.0), ("b", 1, "a", 1.0)], schema)
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        assert "Broadcast" not in get_physical_plan(
            graph.weighted_pagerank(edges, steps=2)
        )


def test_learned_sentiment_does_not_shuffle_ids_per_word_and_fold(spark, long_ids_dir):
    job = features.learned_sentiment_job
    assert measure_shuffle_bytes(spark, job, spark, long_ids_dir) < 2.5 * RATINGS_BYTES


def test_bias_baseline_iterations_do_not_shuffle_ratings(spark, long_ids_dir):
    train, _ = read_train_and_val(spark, long_ids_dir)
    with settings(spark, NO_AUTO_BROADCAST_CONF | {BROADCAST_ROWS: "0"}):
        assert (
            count_shuffled_rows(factors.bias_baseline(train, iterations=1))
            < N_USERS * HISTORY
        )
