"""Declared schemas of the app's tables and a loader for a folder of Parquet tables.

Reading with a declared schema, rather than inferring one, keeps every job's
input types fixed even when a file is written by another client, and lets a
streaming source start on an empty folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("action_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("interaction", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("details", T.StringType()),
    ]
)

OWNED_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

APP_USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("signed_up_at", T.TimestampNTZType()),
        T.StructField("platform", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("invited_by", T.LongType()),
    ]
)

STAFF_ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

APP_RELEASES_SCHEMA = T.StructType(
    [
        T.StructField("app_version", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("released_at", T.TimestampNTZType()),
        T.StructField("notes", T.StringType()),
    ]
)

SCHEMAS = {
    "user_actions": USER_ACTIONS_SCHEMA,
    "owned_events": OWNED_EVENTS_SCHEMA,
    "app_users": APP_USERS_SCHEMA,
    "staff_accounts": STAFF_ACCOUNTS_SCHEMA,
    "app_releases": APP_RELEASES_SCHEMA,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table from ``path`` (a Parquet file or folder) with the declared schema of ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass
class Tables:
    """The app's tables in one folder, as ``<folder>/<name>.parquet``, read lazily."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name in SCHEMAS:
                self._cache[name] = read_table(self.spark, self.path(name), name)
            else:
                self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    @property
    def user_actions(self) -> DataFrame:
        return self.table("user_actions")

    @property
    def owned_events(self) -> DataFrame:
        return self.table("owned_events")

    @property
    def app_users(self) -> DataFrame:
        return self.table("app_users")

    @property
    def staff_accounts(self) -> DataFrame:
        return self.table("staff_accounts")

    @property
    def app_releases(self) -> DataFrame:
        return self.table("app_releases")
