"""The constants that define the failed-attempt segment, and their column predicates."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SegmentSpec:
    """What counts as a returning user, an attempt and the version under study.

    ``drop_catch_all`` also removes the anonymous catch-all account (kind
    ``catch_all`` in the staff list) from the kept rows; two of the session-time
    reports use that variant.
    """

    version_prefix: str = "2.7"
    screen: str = "New Invitation"
    interaction: str = "Send Invitation"
    min_sessions: int = 2
    drop_catch_all: bool = False

    def without_catch_all(self) -> "SegmentSpec":
        return replace(self, drop_catch_all=True)

    def in_version(self) -> Column:
        """``app_version`` starts with the prefix, compared as text (so ``2.70`` matches ``2.7``)."""
        return F.col("app_version").startswith(self.version_prefix)

    def is_press(self) -> Column:
        """The interaction is exactly the attempt interaction, on any screen."""
        return F.col("interaction") == F.lit(self.interaction)

    def is_attempt(self) -> Column:
        """One row that is the attempt interaction on the attempt screen in version."""
        return self.in_version() & (F.col("screen_name") == F.lit(self.screen)) & self.is_press()


DEFAULT_SPEC = SegmentSpec()
