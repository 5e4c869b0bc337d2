"""Usage analytics for an event-organising app, built from Spark DataFrame operators.

The library turns a raw log of user actions and a table of owned events into
behavioural segments (such as returning users who pressed "Send Invitation" yet
own no event), session and screen analyses, and active-user, retention, churn,
conversion and interactivity metrics. Every operator takes and returns lazy
DataFrames; nothing is collected to the driver.
"""

from cohortlens.spec import SegmentSpec

__all__ = ["SegmentSpec"]
