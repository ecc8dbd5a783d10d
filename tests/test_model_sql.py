import os

import pytest

from cardwise.operators import features_sql, model_sql
from cardwise.plans import jobs, model_jobs, training_jobs
from conftest import duck
from helpers import assert_same_rows

QUERIES = [
    ("score_cards", model_jobs.score_cards_job, model_sql.SCORE_CARDS_SQL),
    ("classify_cards", model_jobs.classify_cards_job, model_sql.CLASSIFY_CARDS_SQL),
    ("confusion_matrix", model_jobs.confusion_matrix_job, model_sql.CONFUSION_MATRIX_SQL),
    ("model_auc", model_jobs.model_auc_job, model_sql.MODEL_AUC_SQL),
    ("pr_curve", model_jobs.pr_curve_job, model_sql.PR_CURVE_SQL),
    ("best_f1_threshold", model_jobs.best_f1_threshold_job, model_sql.BEST_F1_THRESHOLD_SQL),
    ("staged_auc", model_jobs.staged_auc_job, model_sql.STAGED_AUC_SQL),
    ("early_stopping_round", model_jobs.early_stopping_round_job, model_sql.EARLY_STOPPING_ROUND_SQL),
    ("feature_auc", model_jobs.feature_auc_job, model_sql.FEATURE_AUC_SQL),
    ("split_importance", model_jobs.split_importance_job, model_sql.SPLIT_IMPORTANCE_SQL),
    ("top_features", model_jobs.top_features_job, model_sql.TOP_FEATURES_SQL),
    ("model_roundtrip", model_jobs.model_roundtrip_job, model_sql.MODEL_ROUNDTRIP_SQL),
    ("root_split_search", training_jobs.root_split_search_job, model_sql.ROOT_SPLIT_SEARCH_SQL),
    ("design_matrix", model_jobs.design_matrix_job, features_sql.DESIGN_MATRIX_SQL),
    ("source_schema_check", jobs.source_schema_check_job, features_sql.SOURCE_SCHEMA_CHECK_SQL),
]


@pytest.mark.parametrize("name,job,sql", QUERIES, ids=[q[0] for q in QUERIES])
def test_matches_duckdb_statement(spark, data_root, name, job, sql):
    folder = os.path.join(data_root, "sf0.001")
    got = job(spark, folder).toPandas()
    expected = duck(folder).execute(sql).df()
    assert_same_rows(got, expected)
