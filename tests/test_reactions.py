import datetime as dt

from tests.helpers import posted, raw_posts
from tidings.streaming.jobs import read_post_stream
from tidings.streaming.reactions import quick_reactions, run_quick_reactions

DAY = dt.date(2021, 1, 4)


def at(minutes, day=DAY):
    moment = dt.datetime.combine(day, dt.time(12), dt.timezone.utc) + dt.timedelta(minutes=minutes)
    return moment.strftime("%a %b %d %H:%M:%S +0000 %Y")


def week(n):
    return f"drop/{DAY + dt.timedelta(weeks=n)}/a.json"


def test_pairs_across_weeks_and_a_stop(spark, tmp_out):
    ann, bob = {"id": 1}, {"id": 2}
    message = {"user": ann, "text": "rates stay"}
    batches = [
        [
            {"id": 10, "created_at": at(0), "source_file": week(0), **message},
            {"id": 11, "created_at": at(60), "source_file": week(0), "user": bob, "text": "RT", "retweeted_status": message},
            {"id": 12, "created_at": at(61), "source_file": week(0), "user": bob, "quoted_status": message},
            # its post comes six weeks later
            {"id": 13, "created_at": at(5), "source_file": week(0), "user": bob, "quoted_status": {"user": bob, "text": "late"}},
            # a time far in the future
            {"id": 14, "created_at": posted(dt.date(2031, 1, 1)), "source_file": week(0), **message},
            {"created_at": at(1), "source_file": week(0), "user": bob, "retweeted_status": message},
        ],
        [{"id": 15, "created_at": at(0, DAY + dt.timedelta(21)), "source_file": week(3), "user": bob, "text": "nothing"}],
        [
            {"id": 16, "created_at": at(-1), "source_file": week(6), "user": bob, "retweeted_status": message},
            {"id": 17, "created_at": at(0), "source_file": week(6), "user": bob, "retweeted_status": message, "quoted_status": message},
            {"id": 18, "created_at": at(4), "source_file": week(6), "user": bob, "text": "late"},
            {"id": 11, "created_at": at(60), "source_file": week(6), "user": bob, "text": "RT", "retweeted_status": message},
            {"id": 10, "created_at": at(0), "source_file": week(6), **message},
            {"id": 19, "created_at": at(7), "source_file": week(6), "user": bob, "retweeted_status": {"user": ann, "text": "Rates stay"}},
        ],
    ]
    for i, rows in enumerate(batches):
        raw_posts(spark, rows).coalesce(1).write.parquet(f"{tmp_out}/landing/week={i}")
        # every run starts where the last one stopped
        streams = [read_post_stream(spark, f"{tmp_out}/landing/*") for _ in range(2)]
        query = run_quick_reactions(*streams, f"{tmp_out}/out", f"{tmp_out}/checkpoint")
    assert {tuple(r) for r in quick_reactions(spark, f"{tmp_out}/out").collect()} == {(10, 11, 60.0), (10, 17, 0.0), (18, 13, 1.0)}
    # long after, all that waited is forgotten
    late = [{"id": 90, "created_at": at(0), "source_file": week(30), "user": bob, "text": "later", "quoted_status": message}]
    for i in (30, 31):
        raw_posts(spark, late).coalesce(1).write.parquet(f"{tmp_out}/landing/week={i}")
        streams = [read_post_stream(spark, f"{tmp_out}/landing/*") for _ in range(2)]
        query = run_quick_reactions(*streams, f"{tmp_out}/out", f"{tmp_out}/checkpoint")
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 6


def test_waiting_records_are_kept_on_disk(spark, tmp_out):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    raw_posts(spark, [{"id": 1, "created_at": at(0), "source_file": week(0), "user": {"id": 1}, "text": "rates"}]).write.parquet(f"{tmp_out}/landing/week=0")
    streams = [read_post_stream(spark, f"{tmp_out}/landing/*", max_files_per_trigger=None) for _ in range(2)]
    query = run_quick_reactions(*streams, f"{tmp_out}/out", f"{tmp_out}/checkpoint")
    state = query.lastProgress["stateOperators"][0]
    assert state["numRowsTotal"] == 1 and state["customMetrics"]["rocksdbPutCount"] > 0
    # other queries of the session keep their own kind of store
    assert spark.conf.get(provider) == before
