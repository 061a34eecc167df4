"""Declared schemas and column lists of the stored tables.

Raw posts are always read with :data:`RAW_POST_SCHEMA`; nothing is inferred,
so a batch without retweets, quotes or extended text still has every field
(as null).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

USER_STRUCT = StructType(
    [
        StructField("id", LongType()),
        StructField("created_at", StringType()),
        StructField("screen_name", StringType()),
        StructField("verified", BooleanType()),
        StructField("description", StringType()),
        StructField("followers_count", LongType()),
        StructField("friends_count", LongType()),
    ]
)

EXTENDED_STRUCT = StructType([StructField("full_text", StringType())])

EMBEDDED_POST_STRUCT = StructType(
    [
        StructField("text", StringType()),
        StructField("extended_tweet", EXTENDED_STRUCT),
        StructField("user", USER_STRUCT),
    ]
)

RAW_POST_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("created_at", StringType()),
        StructField("lang", StringType()),
        StructField("text", StringType()),
        StructField("extended_tweet", EXTENDED_STRUCT),
        StructField("user", USER_STRUCT),
        StructField("retweeted_status", EMBEDDED_POST_STRUCT),
        StructField("quoted_status", EMBEDDED_POST_STRUCT),
        StructField("_corrupt_record", StringType()),
    ]
)

# Flat Tweets table: output column -> path in the raw record.
TWEETS_COLUMNS = {
    "tweet_id": "id",
    "tweet_created_at": "created_at",
    "tweet_lang": "lang",
    "tweet_text": "text",
    "tweet_extended_text": "extended_tweet.full_text",
    "quoted_status_text": "quoted_status.text",
    "quoted_status_extended_text": "quoted_status.extended_tweet.full_text",
    "user_id": "user.id",
    "retweeted_user_id": "retweeted_status.user.id",
    "quoted_user_id": "quoted_status.user.id",
}

# Users table: output column -> field of the profile struct.
USERS_COLUMNS = {
    "user_id": "id",
    "user_created_at": "created_at",
    "user_screen_name": "screen_name",
    "user_verified": "verified",
    "user_description": "description",
    "user_followers_count": "followers_count",
    "user_friends_count": "friends_count",
}

EVENTS_COLUMNS = ["date", "type", "speakers"]

REQUIRED_COLUMNS = {
    "Tweets": list(TWEETS_COLUMNS),
    "Users": list(USERS_COLUMNS),
    "Events": EVENTS_COLUMNS,
}

DECISION_TYPE = "Monetary Policy Decision"
SPEECH_TYPE = "speech"
