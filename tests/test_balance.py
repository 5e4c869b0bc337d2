"""Work stays spread over tasks when one user has most rows, and the log is shuffled before it is folded."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import actions as A
from cohortlens.operators import sessions as SS
from cohortlens.plans import ingested
from cohortlens.plans.inputs import Inputs

PLAIN_JOINS = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plain_joins(spark):
    before = {k: spark.conf.get(k) for k in PLAIN_JOINS}
    for k, v in PLAIN_JOINS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("session", ["concat('s', id % 500)", "cast(null as string)"])
def test_rows_of_one_user_are_dealt_to_many_tasks(spark, plain_joins, session):
    rows = spark.range(8000).selectExpr("if(id % 10 = 0, id, 0L) AS user_id", f"{session} AS session_id", "id AS action_id")
    segment = spark.createDataFrame([(0,), (10,), (10,)], "user_id bigint")
    found = SS.segment_rows(rows, segment)
    assert found.columns == rows.columns
    assert found.count() == 7202
    per_task = found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert per_task < 7202 / 2


def test_log_is_shuffled_once_before_it_is_folded(spark, data_dir, monkeypatch):
    written = []
    monkeypatch.setattr(ingested, "write_table", lambda df, path: written.append(df) or df)
    ingested.write_typed_actions(spark, f"{data_dir}/sf0.001")
    plan = written[0]._jdf.queryExecution().sparkPlan().toString()
    steps = [line for line in plan.splitlines() if "Aggregate" in line or "Exchange" in line]
    assert "Exchange" in steps[-1]


def _log(spark, rows: str):
    """A made-up log of 8000 rows, with the columns that ``rows`` sets and plain values in the others."""
    plain = "'2.7.1' AS app_version, 'Feed' AS screen_name, 'Tap' AS interaction, cast(null as string) AS details"
    at = "timestamp_ntz'2022-08-01 00:00:00' + make_dt_interval(0, id % 2400)"
    log = spark.range(8000).selectExpr(*rows.split("; "), *plain.split(", "), f"{at} AS received_at", f"cast({at} AS string) AS created_at")
    return log.repartition(4, "received_at")


def test_typed_table_keeps_a_session_in_one_file(spark, plain_joins, tmp_path):
    log = _log(spark, "id AS action_id; id % 400 AS user_id; concat('s', id % 400) AS session_id")
    log = log.withColumn("created_at", F.lit("2022-08-01 10:00:00"))
    log.write.parquet(f"{tmp_path}/user_actions.parquet")
    typed = spark.read.parquet(ingested.write_typed_actions(spark, str(tmp_path)))
    places = typed.select("session_id", F.input_file_name().alias("file")).distinct()
    assert typed.count() == 8000
    assert places.count() == 400
    assert places.select("file").distinct().count() > 1


def test_log_is_not_sorted_to_find_rows_of_the_segment(spark, plain_joins):
    log = _log(spark, "id AS action_id; id % 100 AS user_id; concat('s', id) AS session_id")
    pressed = F.when(F.col("user_id") < 10, "Send Invitation").otherwise("Tap")
    log = log.withColumn("interaction", pressed).withColumn("screen_name", F.lit("New Invitation"))
    staff = spark.createDataFrame([], "user_id bigint, kind string")
    owned = spark.createDataFrame([(3,)], "owner_id bigint")
    inputs = Inputs(SimpleNamespace(staff_accounts=staff, owned_events=owned), ingested=A.type_actions(log))
    found = SS.segment_rows(inputs.kept, inputs.segment)
    assert found.count() == 720
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in next(line for line in plan.splitlines() if "Join" in line)


@pytest.mark.parametrize("session", ["'same'", "cast(null as string)"])
def test_one_session_id_for_all_is_dealt_to_many_tasks(spark, plain_joins, session):
    log = _log(spark, f"id AS action_id; 0L AS user_id; {session} AS session_id")
    dealt = A.sessions_together(A.type_actions(log)).groupBy(F.spark_partition_id()).count()
    assert dealt.agg(F.max("count")).first()[0] < 8000 / 2


def test_copies_that_name_several_sessions_are_one_action(spark, tmp_path):
    log = _log(spark, "id % 5000 AS action_id; id % 7 AS user_id; concat('s', id % 90) AS session_id")
    log.write.parquet(f"{tmp_path}/user_actions.parquet")
    typed = spark.read.parquet(ingested.write_typed_actions(spark, str(tmp_path)))
    assert typed.count() == 5000
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, A.fold_copies(A.type_actions(log)).collect()))


def test_more_ids_are_counted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(A, "IDS_A_TASK", 1000, raising=False)
    for rows in (8000, 40000):
        ids = spark.range(rows).selectExpr(f"id % {rows - 5} AS action_id")
        found = A.actions_in_parts(ids)
        assert sorted(r.action_id for r in found.collect()) == [0, 1, 2, 3, 4]
        assert found.rdd.getNumPartitions() == rows // 1000 + 1
