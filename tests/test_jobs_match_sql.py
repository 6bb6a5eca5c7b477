"""Test that every job with an exact result returns the same rows as its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from starcast.plans import (
    collaborative,
    collaborative_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    ratings,
    ratings_sql,
    reports,
    reports_sql,
    similarity,
    similarity_sql,
)
from starcast.streaming import deliveries, results_sql, scoring, totals
from tests.support import (
    FORCE_SKEW_CONF,
    assert_same_rows,
    assert_scalable_plan,
    get_physical_plan,
    run_sql,
    written_plans,
)

JOBS_AND_SQL = [
    (collaborative.item_cf_job, collaborative_sql.PREDICTIONS),
    (collaborative.score_pairs_file_job, collaborative_sql.DELIVERED_PAIR_PREDICTIONS),
    (collaborative.cf_top_ten_neighbours, collaborative_sql.TOP_TEN_PREDICTIONS),
    (collaborative.cf_global_centring, collaborative_sql.GLOBAL_CENTRING_PREDICTIONS),
    (collaborative.cf_strict_neighbours, collaborative_sql.STRICT_PREDICTIONS),
    (collaborative.cf_out_of_fold, collaborative_sql.OUT_OF_FOLD_PREDICTIONS),
    (collaborative.cold_start_pairs, collaborative_sql.COLD_START_PAIRS),
    (collaborative.ranked_neighbours, collaborative_sql.RANKED_NEIGHBOURS),
    (collaborative.cf_parameter_sweep, collaborative_sql.PARAMETER_SWEEP),
    (collaborative.cf_error_histogram, collaborative_sql.ERROR_HISTOGRAM),
    (collaborative.cf_prediction_terms, collaborative_sql.PREDICTION_TERMS),
    (collaborative.baseline_rmse, collaborative_sql.BASELINE_ERRORS),
    (collaborative.cf_error_by_segment, collaborative_sql.ERRORS_BY_SEGMENT),
    (collaborative.cf_ranking_quality, collaborative_sql.RANKING_QUALITY),
    (similarity.item_similarity, similarity_sql.ITEM_SIMILARITY),
    (similarity.item_similarity_global, similarity_sql.ITEM_SIMILARITY_GLOBAL),
    (similarity.similar_businesses, similarity_sql.SIMILAR_BUSINESSES),
    (similarity.business_walk_rank, similarity_sql.BUSINESS_WALK_RANK),
    (similarity.approx_shared_audiences, similarity_sql.SHARED_AUDIENCES),
    (ratings.dedupe_ratings, ratings_sql.DEDUPE_RATINGS),
    (ratings.mean_ratings, ratings_sql.MEAN_RATINGS),
    (ratings.user_rating_lists, ratings_sql.USER_RATING_LISTS),
    (ratings.business_rating_lists, ratings_sql.BUSINESS_RATING_LISTS),
    (ratings.export_rating_matrix_job, ratings_sql.MATRIX_ENTRIES),
    (ratings.rating_matrix_profile, ratings_sql.RATING_MATRIX_PROFILE),
    (ratings.bias_baseline, ratings_sql.BIAS_BASELINE),
    (features.user_features, features_sql.USER_FEATURES),
    (features.business_profile, features_sql.BUSINESS_PROFILE),
    (features.business_state_codes, features_sql.BUSINESS_STATE_CODES),
    (features.tip_scores, features_sql.TIP_SCORES),
    (features.tip_sentiment, features_sql.TIP_SENTIMENT),
    (features.photo_sentiment, features_sql.PHOTO_SENTIMENT),
    (features.learned_sentiment_job, features_sql.LEARNED_SENTIMENT),
    (features.checkin_totals, features_sql.CHECKIN_TOTALS),
    (features.top_checkin_businesses, features_sql.TOP_CHECKIN_BUSINESSES),
    (features.imputation_means, features_sql.IMPUTATION_MEANS),
    (features.optional_business_features, features_sql.OPTIONAL_BUSINESS_FEATURES),
    (features.feature_matrix_job, features_sql.FEATURE_MATRIX),
    (features.standardized_features, features_sql.STANDARDIZED_FEATURES),
    (reports.profiling_job, reports_sql.PROFILE_REPORT),
    (reports.exploration_activity_job, reports_sql.ACTIVITY_REPORT),
    (reports.input_integrity_audit, reports_sql.INTEGRITY_AUDIT),
    (reports.attribute_value_profile, reports_sql.ATTRIBUTE_VALUES),
    (reports.lexicon_word_report, reports_sql.WORD_REPORT),
    (reports.feature_screening, reports_sql.FEATURE_SCREENING),
    (ingest.ingest_ratings_csv, ingest_sql.ACCEPTED_RATINGS),
    (ingest.quarantine_json_lines, ingest_sql.REJECTED_JSON_LINES),
    (ingest.ingest_businesses_json, ingest_sql.INGESTED_BUSINESSES),
    (ingest.ingest_tips_photos_json, ingest_sql.INGESTED_TIPS_AND_PHOTOS),
    (totals.stream_mean_ratings, ratings_sql.MEAN_RATINGS),
    (totals.stream_business_activity, results_sql.BUSINESS_ACTIVITY),
    (totals.stream_monthly_tip_sentiment, results_sql.MONTHLY_TIP_SENTIMENT),
    (deliveries.stream_ingest_ratings, results_sql.FILE_RECEIPTS),
    (deliveries.stream_checkin_upsert, results_sql.MERGED_CHECKIN_TOTALS),
    (deliveries.stream_item_similarity, similarity_sql.ITEM_SIMILARITY),
    (scoring.stream_cf_error_monitor, results_sql.ERRORS_BY_BUSINESS),
]


@pytest.fixture(scope="module")
def results(request, spark, small_dir, awkward_dir):
    """Yield a future per selected test. These small jobs mostly wait, so they run concurrently.

    The edge-case tables are read in a session that treats even tiny groups as hot keys.
    """
    skewed_spark = spark.newSession()
    for name, value in FORCE_SKEW_CONF.items():
        skewed_spark.conf.set(name, value)

    def run_job_and_sql(tables, job, sql):
        if tables == "sample":
            return job(spark, small_dir).toArrow(), run_sql(sql, small_dir)
        with written_plans() as plans:
            result_df = job(skewed_spark, awkward_dir)
        for plan in [*plans, get_physical_plan(result_df)]:
            assert_scalable_plan(plan)
        return result_df.toArrow(), run_sql(sql, awkward_dir)

    tests = [test for test in request.session.items if test.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {test: pool.submit(run_job_and_sql, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize(
    ("job", "sql"), JOBS_AND_SQL, ids=[j.__name__ for j, _ in JOBS_AND_SQL]
)
def test_job_matches_reference_sql(request, results, tables, job, sql):
    assert_same_rows(*results[request.node].result())
