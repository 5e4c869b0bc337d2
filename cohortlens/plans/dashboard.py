"""The tables behind the usage dashboard, rebuilt together in one scheduled run."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import exact_ratio
from cohortlens.operators import activity as M
from cohortlens.plans.inputs import Inputs
from cohortlens.plans.storage import checkpoint_root, run_folder, write_table

TABLES = (
    "daily_active_users", "weekly_active_users", "monthly_active_users", "weekly_retention", "monthly_retention",
    "weekly_churn", "monthly_churn", "conversion", "daily_interactivity", "headline",
)


def _runs(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/cohortlens/dashboard_runs"


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Write all TABLES anew, make them the dashboard's, and return the monthly headline figures.

    Days of users are gathered from the log once and give all tables of active users, retention and churn. A run takes
    in every row there is by then, however late, so it gives what a first run would. The dashboard goes on reading the
    previous run's tables until all new ones are complete; ``current_tables`` tells which to read.
    """
    out = run_folder(spark, "dashboard")
    i = Inputs.load(spark, folder).by_action()
    # One row a user and day, with a time in that day, is all that the period metrics look at.
    days = i.kept.where(F.col("ts").isNotNull()).groupBy("user_id", F.col("ts").cast("date").alias("day")).agg(F.min("ts").alias("ts"))
    days = write_table(days.select("user_id", "ts"), f"{out}/user_days")
    tables = {}
    for name, grain in (("daily", "day"), ("weekly", "week"), ("monthly", "month")):
        tables[f"{name}_active_users"] = M.active_users(days, grain)
        if grain != "day":
            tables[f"{name}_retention"] = M.retention(days, grain)
            tables[f"{name}_churn"] = M.churn(days, grain)
    tables["conversion"] = M.conversion_by_period(i.kept, i.tables.owned_events, i.spec)
    tables["daily_interactivity"] = M.daily_interactivity(i.kept)
    tables = {name: write_table(table, f"{out}/{name}") for name, table in tables.items()}
    headline = write_table(monthly_headline(tables), f"{out}/headline")
    done = spark.createDataFrame([(time.time_ns(), folder, out)], "finished_at bigint, folder string, path string")
    done.coalesce(1).write.mode("append").parquet(_runs(spark))
    return headline


def monthly_headline(tables: dict[str, DataFrame]) -> DataFrame:
    """One row a month from the dashboard's tables: its users, new ones, and rates of retention, churn, conversion and use.

    Retention and churn look at the next month, so the latest month has none.
    """
    new = tables["monthly_retention"].where("period_index = 0").select(F.col("cohort_period").alias("month"), F.col("n_users").alias("n_new"))
    stayed = tables["monthly_retention"].where("period_index = 1").select(F.col("cohort_period").alias("month"), "rate")
    churn = tables["monthly_churn"].select(F.col("period").alias("month"), F.col("rate").alias("churn_rate"))
    conversion = tables["conversion"].where("grain = 'month'").select(F.col("period").alias("month"), "conversion_rate")
    uses = tables["daily_interactivity"].groupBy(F.trunc("day", "month").alias("month")).agg(F.sum("n_interactions").alias("uses"))
    months = tables["monthly_active_users"].withColumnRenamed("period", "month")
    for part in (new, stayed, churn, conversion, uses):
        months = months.join(part, "month", "left")
    closed = F.col("churn_rate").isNotNull() & F.col("n_new").isNotNull()
    return months.select(
        "month",
        "n_users",
        F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"),
        F.when(closed, F.coalesce("rate", F.lit(0.0))).alias("retention_rate"),
        "churn_rate",
        "conversion_rate",
        exact_ratio(F.coalesce("uses", F.lit(0)), "n_users", 4).alias("interactions_per_user"),
    )


def current_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The dashboard's tables from the latest complete run over ``folder``, by name."""
    runs = spark.read.schema("finished_at bigint, folder string, path string").parquet(_runs(spark))
    path = runs.where(F.col("folder") == folder).agg(F.max_by("path", "finished_at")).first()[0]
    return {name: spark.read.parquet(f"{path}/{name}") for name in TABLES}
