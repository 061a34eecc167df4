import datetime as dt

from tests.helpers import posted, raw_posts
from tidings.streaming import jobs

DAY = dt.date(2021, 1, 4)


def _land(spark, landing, week, ids):
    file = f"drop/{DAY + dt.timedelta(weeks=week)}/a.json"
    rows = [{"id": i, "text": f"in week {week}", "created_at": posted(DAY), "source_file": file} for i in ids]
    raw_posts(spark, rows).coalesce(1).write.parquet(f"{landing}/week={week}")


def test_the_first_of_several_weeks_in_a_batch_passes(spark, tmp_out):
    landing, out = f"{tmp_out}/landing", f"{tmp_out}/out"

    def run():
        stream = jobs.read_post_stream(spark, f"{landing}/*", max_files_per_trigger=3)
        jobs.run_dedup_posts(stream, out, f"{tmp_out}/checkpoint")
        return sorted((r.tweet_id, r.tweet_text) for r in spark.read.parquet(out).collect())

    # the later weeks' files are the older ones, and a batch takes all three
    for week, ids in ((2, range(60)), (1, range(40)), (0, [*range(20), 5, None])):
        _land(spark, landing, week, ids)
    want = [(i, f"in week {i // 20}") for i in range(60)]
    assert run() == want
    # after a stop the ids are still known
    _land(spark, landing, 3, range(50, 70))
    want += [(i, "in week 3") for i in range(60, 70)]
    assert run() == want
    # long after, they are forgotten
    _land(spark, landing, 12, [5])
    assert run() == sorted([*want, (5, "in week 12")])
