import datetime as dt
import os

import pytest
from cardwise.operators.features import card_features
from cardwise.operators.inspection import sample_profiles
from cardwise.operators.scoring import score_cards
from cardwise.plans import jobs, model_jobs
from cardwise.plans.tables import read_labeled
from cardwise.sources.storage import input_version, publish, published
from tests.helpers import assert_same_rows


def test_sampled_profiles_equal_those_of_all_cards(spark, data_root):
    tx = read_labeled(spark, os.path.join(data_root, "sf0.001"))
    sample = sample_profiles(tx, 10_000).toPandas()      # every card, the null card too
    assert_same_rows(sample, card_features(tx).toPandas())
    assert sample_profiles(tx, 7).count() == 7


def test_earlier_versions_of_a_stage_stay_readable(spark, tmp_path):
    source = str(tmp_path / "cards")
    assert published(spark, "table", source) is None
    publish(spark, "table", source, "/first", "v1")
    publish(spark, "table", source, "/second", "v2")
    assert published(spark, "table", source) == "/second"
    assert published(spark, "table", source, "v1") == "/first"
    assert published(spark, "table", source, "v3") is None


def test_input_version_follows_the_files(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(5).write.parquet(path)
    before = input_version(spark, path)
    assert before == input_version(spark, path)
    spark.range(5).write.mode("append").parquet(path)
    assert before != input_version(spark, path)


def test_stored_features_survive_a_run_on_other_data(spark, data_root):
    a = jobs.card_features_job(spark, os.path.join(data_root, "sf0.001"))
    again = jobs.card_features_job(spark, os.path.join(data_root, "sf0.001"))
    jobs.card_features_job(spark, os.path.join(data_root, "sf0.01"))
    assert a.count() == again.count() > 0
    stored = jobs.stored_features(spark, os.path.join(data_root, "sf0.001"))
    assert stored.inputFiles()[0].rsplit("/", 1)[0] == again.inputFiles()[0].rsplit("/", 1)[0]


def test_summary_of_every_card_is_stored_and_read_back(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = model_jobs.attribution_summary_sample_job(spark, folder).toPandas()
    assert_same_rows(got, model_jobs.attribution_summary_job(spark, folder).toPandas())
