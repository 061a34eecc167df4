"""User profiles: snapshots from the three roles of each post, and the
latest profile per user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.time import post_time
from tidings.schemas import USERS_COLUMNS

ROLE_AUTHOR, ROLE_RETWEETED, ROLE_QUOTED = 0, 1, 2
_ROLE_PATHS = ((ROLE_AUTHOR, "user"), (ROLE_RETWEETED, "retweeted_status.user"), (ROLE_QUOTED, "quoted_status.user"))
PROFILE_FIELDS = [path for path in USERS_COLUMNS.values()]


def profile_snapshots(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (record, role) whose profile has a non-null id.

    Columns: the seven ``Users`` columns, ``role`` (0 author, 1 retweeted,
    2 quoted), ``post_id``, ``post_ts`` (parsed ``created_at``) and ``keep``.
    The three roles are read in a single pass over ``raw``.
    """
    offers = F.array(
        *[F.struct(F.lit(role).alias("role"), F.col(path).alias("p")) for role, path in _ROLE_PATHS]
    )
    exploded = raw.select(
        F.col("id").alias("post_id"),
        post_time("created_at").alias("post_ts"),
        *[F.col(c) for c in keep],
        F.explode(offers).alias("o"),
    )
    return exploded.where(F.col("o.p.id").isNotNull()).select(
        *[F.col(f"o.p.{field}").alias(name) for name, field in USERS_COLUMNS.items()],
        F.col("o.role").alias("role"),
        "post_id",
        "post_ts",
        *keep,
    )


def profile_order(extra: list[Column] = ()) -> list[Column]:
    """Sort key, greatest wins: latest post time (null last), larger post id,
    then ``extra`` (such as a source rank), then author before retweeted before
    quoted, then the greatest profile columns (null smallest)."""
    return [
        F.col("post_ts").isNotNull().alias("_has_ts"),
        F.col("post_ts").alias("_ts"),
        F.col("post_id").alias("_post_id"),
        *extra,
        (F.lit(2) - F.col("role")).alias("_role_pref"),
        *[F.col(c) for c in list(USERS_COLUMNS)[1:]],
    ]


def latest_profiles(snapshots: DataFrame, extra_order: list[Column] = (), keep_order: bool = False, least: str | None = None) -> DataFrame:
    """One row per ``user_id`` holding the winning snapshot (see :func:`profile_order`).

    A single aggregate of the maximum sort key: partial aggregation runs before
    the shuffle, so an account seen in millions of posts sends one row per task.
    With ``keep_order`` the winning key (post time, post id, role, ...) is kept
    as ``_order`` so later merges can compare against it.  ``least`` adds the smallest
    value of that column among all snapshots of the user.
    """
    key = F.struct(*profile_order(list(extra_order)), F.col("role"))
    lowest = [] if least is None else [F.min(least).alias(least)]
    best = snapshots.groupBy("user_id").agg(F.max(key).alias("_order"), *lowest)
    cols = [F.col("user_id")] + [F.col(f"_order.{c}").alias(c) for c in list(USERS_COLUMNS)[1:]]
    if keep_order:
        cols.append(F.col("_order"))
    return best.select(*cols, *([] if least is None else [least]))


def dedup_by_key(df: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """Keep one whole row per key: the first in ``order``, or any row without one.

    Without an order this is ``dropDuplicates``; with one it is a ranked window
    whose per-partition limit runs before the shuffle.  A null key forms its
    own group.
    """
    if not order:
        return df.dropDuplicates(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
