"""Order-dependent operators that stay balanced when one group holds a large share of rows.

``rows_at_extreme`` keeps the top rows per group with ties. It filters on
``rank() = 1``, which the planner turns into a partial group limit before the
shuffle, so a hot group sends only its tied top rows per map task.

``with_next`` attaches the next row's values within a group (a ``lead``) without
sorting a whole group in one task. Rows are split into time buckets; ``lead`` runs
per (group, bucket), and each bucket's last row takes the first row of the
group's next non-empty bucket, found from one aggregated row per bucket. Only
bucket-level rows (bounded by the time span, not the data) are windowed per
group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import epoch_seconds

NULL_BUCKET = -(2**62)


def rows_at_extreme(
    df: DataFrame, group_cols: Sequence[str], order_col: str, *, largest: bool, nulls_win: bool = False
) -> DataFrame:
    """Rows holding the least (or greatest) ``order_col`` of their group, all ties kept.

    NULLs rank after every value unless ``nulls_win``, so a group whose values
    are all NULL keeps all its rows.
    """
    c = F.col(order_col)
    if largest:
        order = c.desc_nulls_first() if nulls_win else c.desc_nulls_last()
    else:
        order = c.asc_nulls_first() if nulls_win else c.asc_nulls_last()
    w = Window.partitionBy(*group_cols).orderBy(order)
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Bucket number of a time, ``seconds`` wide; NULL times fall in a bucket before all others."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.floor(epoch_seconds(t) / F.lit(seconds)).cast("long"), F.lit(NULL_BUCKET))


def _sort_key(name: str, nulls_first: bool) -> list[Column]:
    c = F.col(name)
    return [c] if nulls_first else [c.isNull(), c]


def with_next(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[tuple[str, bool]],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``<prefix><c>`` (the following row's ``c``) and ``_is_last`` within each group.

    ``order`` lists ``(column, nulls_first)`` pairs, ascending; rows that tie on
    all of them and on ``carry`` are interchangeable. ``bucket`` must not
    decrease along the order. ``_group_rows`` gives the group's row count.
    """
    group_cols = list(group_cols)
    order_names = [c for c, _ in order]
    keys = [k for c, nf in order for k in _sort_key(c, nf)] + [
        k for c in carry if c not in order_names for k in _sort_key(c, True)
    ]
    payload = list(dict.fromkeys([*order_names, *carry]))

    rows = df.withColumn("_bucket", bucket)
    key_struct = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(keys)])
    heads = rows.groupBy(*group_cols, "_bucket").agg(
        F.min(F.struct(key_struct.alias("key"), F.struct(*payload).alias("row"))).alias("_head"),
        F.count(F.lit(1)).alias("_bucket_rows"),
    )
    by_bucket = Window.partitionBy(*group_cols).orderBy("_bucket")
    whole_group = Window.partitionBy(*group_cols)
    sentinels = heads.select(
        *group_cols,
        "_bucket",
        F.lit(1).alias("_sentinel"),
        F.lead(F.col("_head.row")).over(by_bucket).alias("_row"),
        F.sum("_bucket_rows").over(whole_group).alias("_group_rows"),
    )
    sentinels = sentinels.select(
        *group_cols,
        "_bucket",
        "_sentinel",
        *[F.col(f"_row.{c}").alias(c) for c in payload],
        F.col("_row").isNotNull().alias("_exists"),
        "_group_rows",
    )
    extra = [c for c in df.columns if c not in payload and c not in group_cols]
    real = rows.select(
        *group_cols,
        "_bucket",
        F.lit(0).alias("_sentinel"),
        *payload,
        F.lit(True).alias("_exists"),
        F.lit(None).cast("long").alias("_group_rows"),
        *extra,
    )
    padded = sentinels.select(*sentinels.columns, *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in extra])
    both = real.unionByName(padded)

    in_bucket = Window.partitionBy(*group_cols, "_bucket").orderBy(
        "_sentinel", *[o for c, nf in order for o in [F.col(c).asc_nulls_first() if nf else F.col(c).asc_nulls_last()]],
        *[F.col(c).asc_nulls_first() for c in carry if c not in order_names],
    )
    whole_bucket = Window.partitionBy(*group_cols, "_bucket")
    out = both.select(
        *both.columns,
        *[F.lead(c).over(in_bucket).alias(f"{prefix}{c}") for c in carry],
        (~F.lead("_exists").over(in_bucket)).alias("_is_last"),
        F.max("_group_rows").over(whole_bucket).alias("_rows_in_group"),
    )
    out = out.where(F.col("_sentinel") == 0)
    nxt = [F.when(~F.col("_is_last"), F.col(f"{prefix}{c}")).alias(f"{prefix}{c}") for c in carry]
    return out.select(
        *group_cols, *payload, *extra, *nxt, "_is_last", F.col("_rows_in_group").alias("_group_rows")
    )
