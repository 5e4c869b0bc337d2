"""Churn scores rank December leavers well; clusters and rule segments cover every kept user once."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from cohortlens.operators.churn import not_back_label
from cohortlens.plans import jobs as J
from cohortlens.plans.inputs import Inputs


def test_churn_scores_auc(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scores = J.churn_propensity(spark, folder)
    kept = Inputs.load(spark, folder).kept
    labelled = not_back_label(kept, scores, dt.date(2022, 12, 1), None)
    assert labelled.where("user_id = 0").count() == 0
    assert labelled.where("score < 0 OR score > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(labelled)
    assert auc >= 0.8


def test_clusters_and_rules_cover_users(spark, data_dir):
    folder = f"{data_dir}/odd"
    i = Inputs.load(spark, folder)
    users = i.kept.select("user_id").unionByName(i.tables.app_users.select("user_id")).distinct()
    clusters = J.behaviour_clusters(spark, folder)
    assert clusters.count() == clusters.select("user_id").distinct().count()
    assert {r.user_id for r in clusters.collect()} == {r.user_id for r in i.actions.where("user_id != 0").select("user_id").distinct().collect()}
    sizes = [r["count"] for r in clusters.groupBy("cluster").count().collect()]
    assert len(sizes) == 7 and min(sizes) > 1
    rules = J.rule_segments(spark, folder)
    assert rules.count() == users.count() == rules.select("user_id").distinct().count()
    segment = {r.user_id for r in Inputs.load(spark, folder).segment.collect()}
    labelled = {r.user_id for r in rules.where("segment = 'failed_attempt'").collect()}
    assert labelled == segment
