"""Test that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import shutil
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx
from starcast.plans import ingest_sql, ratings_sql, similarity_sql
from starcast.sources.store import Store
from starcast.streaming import deliveries, results_sql, scoring, totals
from tests.support import assert_same_rows, run_sql, settings, collect_tuples

STREAMS = [
    (totals.stream_mean_ratings, ["train_ratings"], ratings_sql.MEAN_RATINGS),
    (
        totals.stream_business_activity,
        ["tips", "photos"],
        results_sql.BUSINESS_ACTIVITY,
    ),
    (totals.stream_monthly_tip_sentiment, ["tips"], results_sql.MONTHLY_TIP_SENTIMENT),
    (deliveries.stream_ingest_ratings, ["csv_lines"], results_sql.FILE_RECEIPTS),
    (
        deliveries.stream_checkin_upsert,
        ["json_lines"],
        results_sql.MERGED_CHECKIN_TOTALS,
    ),
    (
        deliveries.stream_item_similarity,
        ["train_ratings"],
        similarity_sql.ITEM_SIMILARITY,
    ),
    (scoring.stream_cf_error_monitor, ["val_ratings"], results_sql.ERRORS_BY_BUSINESS),
]


@contextmanager
def stopped(when: str):
    """Inject a stream failure just "before" or just "after" a micro-batch commit."""
    original_commit = Store.commit

    @contextmanager
    def failing_commit(store, batch_id=None):
        with original_commit(store, batch_id) as commit:
            yield commit
            if batch_id is not None and when == "before":
                raise OSError("stopped on purpose")
        if batch_id is not None:
            raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="on purpose"):
            yield


def run_with_restarts(
    run_job, source_dir: str, streamed_tables: list[str], input_dir: Path
):
    """Run the job after adding each of a streamed table's three files, failing the first two runs."""
    table_dirs = [f"{table}.parquet" for table in streamed_tables]
    shutil.copytree(source_dir, input_dir, ignore=shutil.ignore_patterns(*table_dirs))

    def copy_part_files(part_index: int) -> None:
        for table_dir in table_dirs:
            (input_dir / table_dir).mkdir(exist_ok=True)
            shutil.copy(
                sorted(Path(source_dir, table_dir).iterdir())[part_index],
                input_dir / table_dir,
            )

    copy_part_files(0)
    with stopped("after"):
        run_job(str(input_dir))
    copy_part_files(1)
    with stopped("before"):
        run_job(str(input_dir))
    copy_part_files(2)
    return run_job(str(input_dir))


@pytest.mark.parametrize(
    ("job", "streamed", "sql"), STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_stream_matches_batch_result_after_restarts(
    spark, awkward_dir, tmp_path, job, streamed, sql
):
    def run_job(input_dir):
        return job(spark, input_dir, f"{tmp_path}/out")

    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        result_df = run_with_restarts(
            run_job, awkward_dir, streamed, tmp_path / "inbox"
        )
    assert_same_rows(result_df, run_sql(sql, awkward_dir))


def test_receipt_counts_match_ratings_and_quarantine_tables(
    spark, awkward_dir, tmp_path
):
    receipts_df = deliveries.stream_ingest_ratings(spark, awkward_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    ratings_df = store.read("ratings").drop("file_name")
    assert_same_rows(ratings_df, run_sql(ingest_sql.ACCEPTED_RATINGS, awkward_dir))
    for table, count_column in (
        ("ratings", "n_accepted"),
        ("quarantine", "n_rejected"),
    ):
        counts_df = store.read(table).groupBy("file_name").count()
        assert collect_tuples(counts_df) == collect_tuples(
            receipts_df.select("file_name", count_column)
        )


def test_stream_without_input_files_publishes_empty_tables(spark, tmp_path):
    (tmp_path / "train_ratings.parquet").mkdir()
    assert collect_tuples(totals.stream_mean_ratings(spark, str(tmp_path))) == []
