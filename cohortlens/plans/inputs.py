"""The shared first steps of every job: typed, kept rows, owners and the segment, from one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import actions as A
from cohortlens.operators import segments as S
from cohortlens.operators import screens as SC
from cohortlens.plans.ingested import typed_actions
from cohortlens.sources import Tables
from cohortlens.spec import DEFAULT_SPEC, SegmentSpec


@dataclass
class Inputs:
    """Lazy building blocks over the tables in ``folder``, for one ``spec``."""

    tables: Tables
    spec: SegmentSpec = DEFAULT_SPEC
    ingested: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str, spec: SegmentSpec = DEFAULT_SPEC) -> "Inputs":
        return cls(Tables(spark, folder), spec)

    @classmethod
    def from_ingested(
        cls, spark: SparkSession, folder: str, actions_path: str, spec: SegmentSpec = DEFAULT_SPEC
    ) -> "Inputs":
        """Inputs whose action rows come from a typed table written by ``ingest_user_actions``.

        The typed table holds one row per action, already parsed, so reports
        read it instead of parsing and folding the raw log again. While copies of
        an action agree, every report gives the same answer either way.
        """
        typed = spark.read.parquet(actions_path).select(*A.TYPED_COLUMNS)
        return cls(Tables(spark, folder), spec, typed)

    def with_spec(self, spec: SegmentSpec) -> "Inputs":
        return Inputs(self.tables, spec, self.ingested)

    @property
    def typed(self) -> DataFrame:
        """Every stored row, typed (copies included), or the ingested table's rows when given."""
        if self.ingested is not None:
            return self.ingested
        return A.type_actions(self.tables.user_actions)

    @property
    def kept(self) -> DataFrame:
        """Typed rows of non-internal users."""
        return A.exclude_internal(self.typed, self.tables.staff_accounts, self.spec)

    def by_action(self) -> "Inputs":
        """The same inputs with every action once, so that all that is built from them counts actions, not deliveries.

        They read the typed table of the folder, which the first report to ask for it writes.
        """
        if self.ingested is not None:
            return self
        spark, folder = self.tables.spark, self.tables.folder
        return Inputs.from_ingested(spark, folder, typed_actions(spark, folder), self.spec)

    def without_internal(self, rows: DataFrame) -> DataFrame:
        """``rows`` without the accounts that ``spec`` leaves out."""
        return A.exclude_internal(rows, self.tables.staff_accounts, self.spec)

    @property
    def actions(self) -> DataFrame:
        """Typed rows of non-internal users, one per action: its earliest delivery."""
        return self.by_action().kept

    @property
    def folded(self) -> DataFrame:
        """Every action once, typed."""
        return self.by_action().typed

    @property
    def owners(self) -> DataFrame:
        return A.event_owners(self.tables.owned_events)

    @property
    def segment(self) -> DataFrame:
        """The failed-attempt segment: ``user_id``.

        Joins look its users up in a hash table. A merge join would sort the log, whose rows are so small in a shuffle
        that one task gathers millions of them. Once saved, a small segment is sent to every task instead.
        """
        return S.failed_attempt_segment(self.kept, self.owners, self.spec).hint("shuffle_hash")

    def segment_actions(self, segment: DataFrame | None = None) -> DataFrame:
        """Segment users' in-version rows, one per action."""
        return SC.in_version_actions(self.kept, self.segment if segment is None else segment, self.spec)
