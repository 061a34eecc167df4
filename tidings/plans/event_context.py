"""Posts in the light of the decisions and speeches before them."""

from __future__ import annotations

from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.asof import DAY_MICROS, latest_before
from tidings.plans.calendar import event_calendar
from tidings.plans.publish import clean_posts
from tidings.plans.timeline import grouped_series
from tidings.schemas import DECISION_TYPE, SPEECH_TYPE
from tidings.sources.tables import read_raw_posts, read_table

REPETITIONS = 20_000
SEED = 20210121


def latest_event_per_post(posts: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(tweet_id, posted_at, last_event, event_type, hours_since)`` for every
    clean post with a time.  An event begins at 00:00 UTC of its date; a day with
    a decision and speeches counts as a decision day.  Posts before the first
    event have nulls."""
    decided = F.max(F.col("type") == DECISION_TYPE)
    days = calendar.where(F.col("date").isNotNull()).groupBy("date").agg(F.when(decided, DECISION_TYPE).otherwise(SPEECH_TYPE).alias("type"))
    timed = posts.where(F.col("posted_at").isNotNull()).select("tweet_id", "posted_at")
    begins = F.unix_date("date").cast("long") * DAY_MICROS
    found = latest_before(timed, F.unix_micros("posted_at"), days, begins)
    since = F.unix_micros("posted_at") - F.unix_date("event.date").cast("long") * DAY_MICROS
    return found.select(
        "tweet_id",
        "posted_at",
        F.col("event.date").alias("last_event"),
        F.col("event.type").alias("event_type"),
        (since / F.lit(3.6e9)).alias("hours_since"),
    )


def poisson_draw(*key: Column) -> Column:
    """A number drawn from the Poisson distribution with mean 1, the same for the same key."""
    uniform = F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))
    chances = accumulate(exp(-1) / factorial(k) for k in range(17))
    return sum((F.when(uniform >= c, 1).otherwise(0) for c in chances), F.lit(0))


def decision_uplift_range(series: DataFrame, repetitions: int = REPETITIONS, seed: int = SEED) -> DataFrame:
    """``(day_group, uplift, low, high)`` for the groups 'decision' and 'day_after'
    of a daily series ``(day, n_posts, day_group)``.

    The 95% range comes from a bootstrap: in every repetition each day counts as
    often as a Poisson draw from day, repetition and seed says, so reruns agree.
    With 20,000 repetitions both ends are within half a percentage point of
    their place.  Posts are counted once; only the days are drawn again."""
    draws = series.select("*", F.explode(F.sequence(F.lit(1), F.lit(repetitions))).alias("_turn")).withColumn(
        "_k", poisson_draw(F.unix_date("day"), F.col("_turn"), F.lit(seed))
    )
    once = series.select("*", F.lit(0).alias("_turn"), F.lit(1).alias("_k"))

    def mean(group: str) -> Column:
        k = F.when(F.col("day_group") == group, F.col("_k"))
        return F.try_divide(F.sum(k * F.col("n_posts")), F.sum(k)).alias(group)

    means = draws.unionByName(once).groupBy("_turn").agg(mean("decision"), mean("day_after"), mean("other"))
    groups = F.explode(F.create_map(*[x for g in ("decision", "day_after") for x in (F.lit(g), F.try_divide(g, "other"))]))
    uplifts = means.select("_turn", groups.alias("day_group", "uplift"))
    drawn = F.when(F.col("_turn") > 0, F.col("uplift"))
    present = series.select("day_group").distinct()
    found = uplifts.groupBy("day_group").agg(F.max(F.when(F.col("_turn") == 0, F.col("uplift"))).alias("uplift"), F.percentile(drawn, [0.025, 0.975]).alias("_ends"))
    return found.join(present, "day_group", "left_semi").select(
        "day_group",
        "uplift",
        F.when(F.col("uplift").isNotNull(), F.col("_ends")[0]).alias("low"),
        F.when(F.col("uplift").isNotNull(), F.col("_ends")[1]).alias("high"),
    )


# -- jobs ---------------------------------------------------------------------


def latest_event_per_post_job(spark: SparkSession, root: str) -> DataFrame:
    calendar = event_calendar(read_table(spark, root, "decision_pages"), read_table(spark, root, "speeches"))
    return latest_event_per_post(clean_posts(read_raw_posts(spark, root)), calendar)


def decision_uplift_range_job(spark: SparkSession, root: str) -> DataFrame:
    return decision_uplift_range(grouped_series(read_raw_posts(spark, root), read_table(spark, root, "decision_pages")))
