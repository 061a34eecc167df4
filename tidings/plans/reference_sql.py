"""Reference SQL (DuckDB dialect) stating what several jobs return, over the
input tables registered as views under their own names.  Tests compare each
job with its statement; the SQL shares no code with the Spark jobs."""

# Post time: created_at with a weekday prefix, parsed with its UTC offset.
_POST_TS = (
    "CASE WHEN regexp_matches(created_at, '^[A-Za-z]{3} ') "
    "THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') END"
)
_UTC_DAY = "(DATE '1970-01-01' + CAST(floor(epoch({ts}) / 86400) AS INTEGER))"
# Runs of the whitespace characters Python's str.split() uses.
_WS = "'[\\t-\\r\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+'"

_ENGLISH_WORDS = f"""
  SELECT lower(w) AS word
  FROM (SELECT unnest(regexp_split_to_array(coalesce(extended_tweet.full_text, text), {_WS})) AS w
        FROM tweet_raw WHERE lang = 'en')
  WHERE w <> '' AND lower(w) NOT IN (SELECT word FROM stop_words)
"""

FLATTEN_POSTS_SQL = """
SELECT id AS tweet_id, created_at AS tweet_created_at, lang AS tweet_lang, text AS tweet_text,
       extended_tweet.full_text AS tweet_extended_text, quoted_status.text AS quoted_status_text,
       quoted_status.extended_tweet.full_text AS quoted_status_extended_text, "user".id AS user_id,
       retweeted_status."user".id AS retweeted_user_id, quoted_status."user".id AS quoted_user_id
FROM tweet_raw
"""

BUILD_USERS_SQL = f"""
WITH p AS (
  SELECT id AS post_id, {_POST_TS} AS ts, 0 AS role, "user" AS u FROM tweet_raw
  UNION ALL SELECT id, {_POST_TS}, 1, retweeted_status."user" FROM tweet_raw
  UNION ALL SELECT id, {_POST_TS}, 2, quoted_status."user" FROM tweet_raw
), r AS (
  SELECT u.id AS user_id, u.created_at AS user_created_at, u.screen_name AS user_screen_name,
         u.verified AS user_verified, u.description AS user_description,
         u.followers_count AS user_followers_count, u.friends_count AS user_friends_count,
         row_number() OVER (PARTITION BY u.id ORDER BY ts DESC NULLS LAST, post_id DESC NULLS LAST, role,
            u.created_at DESC NULLS LAST, u.screen_name DESC NULLS LAST, u.verified DESC NULLS LAST,
            u.description DESC NULLS LAST, u.followers_count DESC NULLS LAST, u.friends_count DESC NULLS LAST) AS rn
  FROM p WHERE u.id IS NOT NULL
)
SELECT user_id, user_created_at, user_screen_name, user_verified, user_description,
       user_followers_count, user_friends_count FROM r WHERE rn = 1
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM ({_ENGLISH_WORDS}) GROUP BY word)
ORDER BY n DESC, word LIMIT 200
"""

WORD_COUNTS_SQL = f"""
SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank
FROM (SELECT word, count(*) AS n FROM ({_ENGLISH_WORDS}) GROUP BY word)
"""

_ENGLISH_DAILY = f"""
  SELECT {_UTC_DAY.format(ts="ts")} AS day, count(*) AS n_posts
  FROM (SELECT {_POST_TS} AS ts FROM tweet_raw WHERE lang = 'en') WHERE ts IS NOT NULL GROUP BY 1
"""

PEAK_DAY_SQL = f"""
SELECT day, n_posts FROM ({_ENGLISH_DAILY}) ORDER BY n_posts DESC, day LIMIT 1
"""

DAILY_POST_COUNTS_SQL = f"""
WITH d AS (
  SELECT {_UTC_DAY.format(ts="ts")} AS day, count(*) AS n_posts, count(*) FILTER (WHERE lang = 'en') AS n_english
  FROM (SELECT {_POST_TS} AS ts, lang FROM tweet_raw) WHERE ts IS NOT NULL GROUP BY 1
), span AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d
)
SELECT span.day, coalesce(d.n_posts, 0) AS n_posts, coalesce(d.n_english, 0) AS n_english
FROM span LEFT JOIN d USING (day)
"""

CHECK_ID_COLUMNS_SQL = """
SELECT 'tweet_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE id IS NULL) AS n_null,
       0 AS n_invalid, count(*) FILTER (WHERE id IS NULL) = 0 AS passed FROM tweet_raw
UNION ALL
SELECT 'user_id', count(*), count(*) FILTER (WHERE "user".id IS NULL), 0,
       count(*) FILTER (WHERE "user".id IS NULL) = 0 FROM tweet_raw
"""

LABEL_CONSENSUS_SQL = """
WITH v AS (
  SELECT tweet_id, labeler, lower(trim(sentiment)) AS value, labeled_at FROM post_labels
  WHERE lower(trim(sentiment)) IN ('positive', 'neutral', 'negative')
), latest AS (
  SELECT tweet_id, labeler, arg_max(value, (labeled_at, value)) AS value FROM v GROUP BY ALL
), t AS (
  SELECT tweet_id, count(*) AS n_votes, count(*) FILTER (WHERE value = 'positive') AS n_positive,
         count(*) FILTER (WHERE value = 'neutral') AS n_neutral, count(*) FILTER (WHERE value = 'negative') AS n_negative
  FROM latest GROUP BY tweet_id
)
SELECT *, CASE
    WHEN n_positive > n_neutral AND n_positive > n_negative THEN 'positive'
    WHEN n_neutral > n_positive AND n_neutral > n_negative THEN 'neutral'
    WHEN n_negative > n_positive AND n_negative > n_neutral THEN 'negative' END AS label,
  greatest(n_positive, n_neutral, n_negative) / n_votes AS agreement
FROM t
"""

_DISTINCT_POSTS = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC NULLS LAST, created_at DESC NULLS LAST,
                                 lang DESC NULLS LAST, text DESC NULLS LAST, "user" DESC NULLS LAST,
                                 retweeted_status DESC NULLS LAST, quoted_status DESC NULLS LAST) AS _rn
    FROM tweet_raw WHERE id IS NOT NULL) WHERE _rn = 1
"""

RETWEET_EDGES_SQL = f"""
WITH p AS ({_DISTINCT_POSTS}), e AS (
  SELECT "user".id AS src_user_id, retweeted_status."user".id AS dst_user_id, 'retweet' AS kind, id FROM p
  WHERE "user".id IS NOT NULL AND retweeted_status."user".id IS NOT NULL
  UNION ALL
  SELECT "user".id, quoted_status."user".id, 'quote', id FROM p
  WHERE "user".id IS NOT NULL AND quoted_status."user".id IS NOT NULL
)
SELECT src_user_id, dst_user_id, kind, count(*) AS n_posts, min(id) AS first_post_id, max(id) AS last_post_id
FROM e GROUP BY ALL
"""

LATE_ARRIVALS_SQL = f"""
WITH r AS (
  SELECT DISTINCT id AS tweet_id, source_file,
         {_UTC_DAY.format(ts=_POST_TS)} AS post_day,
         CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})/[^/]*$', 1) AS DATE) AS delivery_week
  FROM tweet_raw WHERE id IS NOT NULL
), w AS (
  SELECT *, CAST((delivery_week - (post_day - CAST((isodow(post_day) - 1) AS INTEGER))) / 7 - 1 AS INTEGER) AS weeks_late FROM r
)
SELECT tweet_id, source_file, post_day, delivery_week, weeks_late FROM w WHERE weeks_late >= 1
"""

FOLLOWER_GROWTH_SQL = f"""
WITH p AS (
  SELECT {_POST_TS} AS ts, "user" AS u FROM tweet_raw
  UNION ALL SELECT {_POST_TS}, retweeted_status."user" FROM tweet_raw
  UNION ALL SELECT {_POST_TS}, quoted_status."user" FROM tweet_raw
), s AS (SELECT u.id AS user_id, ts, u.followers_count AS f FROM p
         WHERE u.id IS NOT NULL AND u.followers_count IS NOT NULL AND ts IS NOT NULL)
SELECT user_id, arg_min(f, (ts, f)) AS first_followers, arg_max(f, (ts, f)) AS last_followers,
       arg_max(f, (ts, f)) - arg_min(f, (ts, f)) AS change, count(*) AS n_sightings
FROM s GROUP BY user_id
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH p AS ({_DISTINCT_POSTS}), d AS (
  SELECT *, {_UTC_DAY.format(ts=_POST_TS)} AS day FROM p WHERE "user".id IS NOT NULL
)
SELECT "user".id AS user_id, count(*) AS n_posts, count(retweeted_status) AS n_retweets,
       count(quoted_status) AS n_quotes, count(*) FILTER (WHERE lang = 'en') AS n_english,
       count(DISTINCT lower(trim(lang))) AS n_langs, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) AS active_days
FROM d GROUP BY 1
"""

