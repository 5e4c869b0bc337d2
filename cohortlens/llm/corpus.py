"""Reading the corpus tables and small helpers that several operators share."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; every executor has ``folder`` (by default the one in ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def whole_text(column: str) -> Column:
    """The text of a column, null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """True for the rows whose id falls into the fold kept for testing, by CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))


_kept: dict[str, Any] = {}


def remembered(name: str, make: Callable[[], Any] = object) -> Any:
    """What a Python worker keeps for its next task under ``name``, made once.

    Workers outlive a stage, so what one operator remembers is dropped as soon as another one's task asks for its own.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]
