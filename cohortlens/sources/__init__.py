"""Readers for the app's tables, each with a declared schema."""

from cohortlens.sources.tables import (
    APP_RELEASES_SCHEMA,
    APP_USERS_SCHEMA,
    OWNED_EVENTS_SCHEMA,
    STAFF_ACCOUNTS_SCHEMA,
    USER_ACTIONS_SCHEMA,
    Tables,
    read_table,
)

__all__ = [
    "APP_RELEASES_SCHEMA",
    "APP_USERS_SCHEMA",
    "OWNED_EVENTS_SCHEMA",
    "STAFF_ACCOUNTS_SCHEMA",
    "USER_ACTIONS_SCHEMA",
    "Tables",
    "read_table",
]
