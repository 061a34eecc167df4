import datetime as dt

from tests.helpers import posted, raw_posts
from tidings.streaming import jobs, reports


def test_a_post_from_the_future_makes_no_other_late(spark, tmp_out):
    days = [dt.date(2021, 1, 4), dt.date(2035, 5, 5), dt.date(2021, 1, 5), dt.date(2021, 1, 6)]
    for i, day in enumerate(days):
        rows = [{"id": i, "lang": "en", "text": "#tag", "created_at": posted(day), "source_file": f"drop/2021-01-04/{i}.json"}]
        raw_posts(spark, rows).coalesce(1).write.parquet(f"{tmp_out}/landing/week={i}")
    stream = jobs.read_post_stream(spark, f"{tmp_out}/landing/*")
    jobs.run_daily_english_counts(stream, f"{tmp_out}/days", f"{tmp_out}/c1")
    assert sorted(map(tuple, reports.daily_english_counts(spark, f"{tmp_out}/days").collect())) == sorted((d, 1) for d in days)
    jobs.run_hashtag_windows(stream, f"{tmp_out}/tags", f"{tmp_out}/c2", size="1 hour", slide="15 minutes")
    got = reports.hashtag_counts(spark, f"{tmp_out}/tags").collect()
    assert len(got) == 4 * len(days) and {r.window_start.date() for r in got} == set(days)


def test_posts_collected_again_weeks_later_count(spark, tmp_out):
    day = dt.date(2021, 1, 4)
    # the same old post in every file, beside a new one
    for week in (1, 7, 10):
        file = f"drop/{day + dt.timedelta(weeks=week)}/a.json"
        rows = [{"id": i, "lang": "en", "text": "#tag", "created_at": posted(d), "source_file": file} for i, d in ((0, day), (week, day + dt.timedelta(weeks=week, days=6)))]
        raw_posts(spark, rows).coalesce(1).write.parquet(f"{tmp_out}/landing/week={week}")
    stream = jobs.read_post_stream(spark, f"{tmp_out}/landing/*")
    jobs.run_hashtag_windows(stream, f"{tmp_out}/tags", f"{tmp_out}/c")
    assert {r.n_posts for r in reports.hashtag_counts(spark, f"{tmp_out}/tags").collect() if r.window_start.date() == day} == {3}
