"""Test that expensive work runs once and small increments or batches scan little stored data."""

from __future__ import annotations

import re

import pytest
from starcast.operators.collaborative import ItemCF, predict_item_cf
from starcast.operators.features import OPTIONAL_FEATURES, FeatureTables
from starcast.session import BROADCAST_ROWS
from starcast.sources.buckets import KeyLookup, bucketed, lookup_batch_rows
from starcast.sources.scratch import materialize
from starcast.sources.tables import SideTables, read_train_and_val
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    count_scanned_rows,
    count_shuffled_rows,
    settings,
    collect_tuples,
    written_plans,
)

# Scale Parquet pages down so the page-to-table size ratio matches the defaults on large tables.
SMALL_PAGES_CONF = {"parquet.page.row.count.limit": "100"}
SMALL_ROW_GROUPS_CONF = {"parquet.block.row.count.limit": "400"}
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_prediction_scans_ratings_once(spark, small_dir):
    with written_plans() as plans:
        result = predict_item_cf(*read_train_and_val(spark, small_dir))
    assert "".join([*plans, get_physical_plan(result)]).count("train_ratings") == 1


def test_captions_are_scored_only_when_feature_is_requested(spark, small_dir):
    tables = FeatureTables.build(SideTables.read(spark, small_dir))
    with written_plans() as plans:
        tables.materialized()
        tables.materialized(OPTIONAL_FEATURES)
    assert ["caption" in plan for plan in plans] == [False, True]


def test_concurrent_prepare_matches_build_features_and_means(spark, awkward_dir):
    side_tables, (_, val_df) = SideTables.read(spark, awkward_dir), read_train_and_val(
        spark, awkward_dir
    )
    prepared = FeatureTables.prepare(side_tables)
    built = FeatureTables.build(side_tables)
    assert prepared.means == pytest.approx(built.means)
    assert_same_rows(prepared.attach(val_df), built.attach(val_df))


def test_small_batch_scans_fraction_of_saved_model(spark, medium_dir, tmp_path):
    train_df, val_df = read_train_and_val(spark, medium_dir)
    with settings(spark, SMALL_PAGES_CONF):
        ItemCF.fit(train_df).save(str(tmp_path))
    typical_users_df = train_df.groupBy("user_id").count().where("count = 8")
    pairs_df = make_df(
        spark, collect_tuples(val_df.join(typical_users_df, "user_id", "left_semi"))[:3]
    )
    full_model = ItemCF.load(spark, str(tmp_path))
    pruned_model = ItemCF.load(spark, str(tmp_path), pairs_df)
    for table in ("cells", "user_means", "business_pairs"):
        assert (
            0
            < count_scanned_rows(getattr(pruned_model, table))
            < getattr(full_model, table).count() / 10
        )
    assert_same_rows(pruned_model.predict(pairs_df), full_model.predict(pairs_df))


def test_large_batch_lookup_does_not_shuffle_stored_table(spark):
    users_df = spark.range(100_000).selectExpr(
        "string(id) AS user_id", "md5(string(id)) AS fact"
    )
    stored_df = materialize(bucketed(users_df, "user_id"))
    batch_df = materialize(users_df.where("user_id % 100 = 0").select("user_id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        joined_df = batch_df.join(
            lookup_batch_rows(stored_df, batch_df, "user_id"), "user_id", "left"
        )
        assert count_shuffled_rows(joined_df) <= 3 * batch_df.count()
    assert_same_rows(joined_df, batch_df.join(users_df, "user_id"))


def test_lookup_with_hundreds_of_keys_prunes_row_groups(spark):
    source_df = spark.range(1_000_000).selectExpr(
        "string(id DIV 100) AS user_id", "id AS fact"
    )
    with settings(spark, SMALL_ROW_GROUPS_CONF):
        stored_df = materialize(bucketed(source_df, "user_id"))
    expected_df = source_df.where("user_id % 25 = 0")
    result_df = KeyLookup.of(expected_df, "user_id").rows(stored_df)
    assert count_scanned_rows(result_df) < stored_df.count() / 4
    assert_same_rows(result_df, expected_df)


@pytest.mark.parametrize(
    ("n_keys", "n_found"), [(0, 0), (20_000, 20_000), (20_001, 30_000)]
)
def test_keys_are_only_broadcast_up_to_the_limit(spark, n_keys, n_found):
    users_df = spark.range(30_000).selectExpr("string(id) AS user_id")
    with settings(spark, {BROADCAST_ROWS: "20000"}):
        lookup = KeyLookup.of(users_df.where(f"user_id < {n_keys}"), "user_id")
    result_df = lookup.rows(materialize(bucketed(users_df, "user_id")))
    assert (result_df.count(), count_shuffled_rows(result_df)) == (n_found, 0)


def test_large_batch_shuffles_only_required_similarities(spark, medium_dir, tmp_path):
    train_df, val_df = read_train_and_val(spark, medium_dir)
    ItemCF.fit(train_df).save(str(tmp_path))
    pairs_df = make_df(spark, collect_tuples(val_df)[::8])
    assert pairs_df.select("user_id").distinct().count() > 256
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        full_predictions_df = ItemCF.load(spark, str(tmp_path)).predict(pairs_df)
        pruned_predictions_df = ItemCF.load(spark, str(tmp_path), pairs_df).predict(
            pairs_df
        )
        assert (
            count_shuffled_rows(pruned_predictions_df)
            < count_shuffled_rows(full_predictions_df) / 2
        )
    assert_same_rows(pruned_predictions_df, full_predictions_df)
