"""The event calendar: decision dates from saved pages and the speeches list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.html import element_texts
from tidings.functions.time import DECISION_DATE_FORMAT, parse_event_date
from tidings.schemas import DECISION_TYPE, SPEECH_TYPE
from tidings.sources.tables import read_table


def decision_dates(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Distinct decision dates ``(date)`` over all pages: texts of ``div``
    elements of class ``date`` read as 'd MMMM yyyy'; text that does not
    parse (such as 'to be announced') is dropped."""
    texts = pages.select(F.explode(element_texts(html_col, "div", "date")).alias("text"))
    dates = texts.select(F.try_to_date("text", DECISION_DATE_FORMAT).alias("date"))
    return dates.where(F.col("date").isNotNull()).distinct()


def decision_calendar(pages: DataFrame) -> DataFrame:
    """``(date, type)`` with one row per distinct decision date."""
    return decision_dates(pages).select("date", F.lit(DECISION_TYPE).alias("type"))


def speech_events(speeches: DataFrame) -> DataFrame:
    """One ``(date, type, speakers)`` row per speeches row, repeats kept; an
    unreadable date gives null and the row stays."""
    return speeches.select(
        parse_event_date("date").alias("date"), F.lit(SPEECH_TYPE).alias("type"), F.col("speakers")
    )


def event_calendar(pages: DataFrame, speeches: DataFrame) -> DataFrame:
    """Decisions (speakers null) plus speeches; no sorting, no deduplication."""
    decisions = decision_calendar(pages).withColumn("speakers", F.lit(None).cast("string"))
    return decisions.unionByName(speech_events(speeches))


def speaker_names(speakers: Column | str) -> Column:
    """Names in a speakers field split at ',', trimmed, empties dropped."""
    c = F.col(speakers) if isinstance(speakers, str) else speakers
    names = F.transform(F.split(c, ","), lambda n: F.trim(n))
    return F.coalesce(F.filter(names, lambda n: n != F.lit("")), F.array().cast("array<string>"))


def speaker_credits(speeches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (speeches row, distinct speaker): ``speaker_key`` (lower
    case), ``spelling`` (as written), ``n_named`` (different speakers on that row) and
    ``keep``.  A row id tells repeated rows apart."""
    rows = speeches.select(*keep, speaker_names("speakers").alias("names")).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    exploded = rows.select("_row", *keep, F.size(F.array_distinct(F.transform("names", lambda n: F.lower(n)))).alias("n_named"), F.explode("names").alias("spelling"))
    return exploded.withColumn("speaker_key", F.lower("spelling"))


def canonical_spellings(credits: DataFrame) -> DataFrame:
    """``(speaker_key, speaker)``: the most frequent spelling of each name,
    the smallest string on a tie.  Partial counts run before the shuffle."""
    counts = credits.groupBy("speaker_key", "spelling").agg(F.count(F.lit(1)).alias("_n"))
    # one row per (name, spelling) after the aggregate, so the window is small
    w = Window.partitionBy("speaker_key").orderBy(F.col("_n").desc(), F.col("spelling").asc())
    ranked = counts.withColumn("_rk", F.row_number().over(w))
    return ranked.where(F.col("_rk") == 1).select("speaker_key", F.col("spelling").alias("speaker"))


def events_per_month(pages: DataFrame, speeches: DataFrame) -> DataFrame:
    """``(month, n_decisions, n_speeches)`` for months with at least one dated event."""
    calendar = event_calendar(pages, speeches).where(F.col("date").isNotNull())
    month = F.trunc("date", "month").alias("month")
    return calendar.groupBy(month).agg(
        F.count_if(F.col("type") == DECISION_TYPE).alias("n_decisions"),
        F.count_if(F.col("type") == SPEECH_TYPE).alias("n_speeches"),
    )


def speeches_per_speaker(speeches: DataFrame) -> DataFrame:
    """``(speaker, year, n_speeches, n_joint)``; joint speeches count for every
    speaker named; names compare case-insensitively."""
    dated = speeches.withColumn("year", F.year(parse_event_date("date")))
    credits = speaker_credits(dated, keep=("year",)).dropDuplicates(["_row", "speaker_key"])
    counts = credits.groupBy("speaker_key", "year").agg(
        F.count(F.lit(1)).alias("n_speeches"), F.count_if(F.col("n_named") > 1).alias("n_joint")
    )
    # names are counted per speeches row, so the spelling vote uses every credit
    names = canonical_spellings(speaker_credits(dated))
    return counts.join(names, "speaker_key").select("speaker", "year", "n_speeches", "n_joint")


# -- jobs ---------------------------------------------------------------------


def decision_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    return decision_calendar(read_table(spark, root, "decision_pages"))


def event_calendar_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The calendar, also saved as CSV with a header (replacing old output)."""
    from tidings.config import fresh_output_dir
    from tidings.sources.files import sink_csv

    calendar = event_calendar(read_table(spark, root, "decision_pages"), read_table(spark, root, "speeches"))
    out_dir = out_dir or fresh_output_dir(spark, "event_calendar")
    path = sink_csv(calendar, f"{out_dir}/calendar_csv")
    return (
        spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
        .select(F.col("date").cast("date").alias("date"), "type", "speakers")
    )


def events_per_month_job(spark: SparkSession, root: str) -> DataFrame:
    return events_per_month(read_table(spark, root, "decision_pages"), read_table(spark, root, "speeches"))


def speeches_per_speaker_job(spark: SparkSession, root: str) -> DataFrame:
    return speeches_per_speaker(read_table(spark, root, "speeches"))
