"""Declared schemas of the raw inputs and of the tables the jobs write.

Ids are read as text from the first read, so that no type inference can
rewrite them (``007`` stays ``007``, ``17`` never becomes ``17.0``).
"""

from __future__ import annotations

from pyspark.sql import types as T

from churnwise.config import DOUBLE_FEATURES, FEATURES

_EVENT_FIELDS = [
    ("ts", T.LongType()),
    ("userId", T.StringType()),
    ("sessionId", T.LongType()),
    ("page", T.StringType()),
    ("auth", T.StringType()),
    ("method", T.StringType()),
    ("status", T.IntegerType()),
    ("level", T.StringType()),
    ("itemInSession", T.IntegerType()),
    ("song", T.StringType()),
    ("artist", T.StringType()),
    ("length", T.DoubleType()),
    ("gender", T.StringType()),
    ("location", T.StringType()),
    ("userAgent", T.StringType()),
    ("registration", T.LongType()),
    ("last_auth", T.StringType()),
]

# The full event log export: userId as text, padding and blanks kept.
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _EVENT_FIELDS])
EVENT_COLUMNS: list[str] = [n for n, _ in _EVENT_FIELDS]

# The small export: numeric userId and no last_auth column.
MINI_EVENT_SCHEMA = T.StructType(
    [
        T.StructField(n, T.LongType() if n == "userId" else t, True)
        for n, t in _EVENT_FIELDS
        if n != "last_auth"
    ]
)


def feature_type(name: str) -> T.DataType:
    if name == "is_paid":
        return T.IntegerType()
    return T.DoubleType() if name in DOUBLE_FEATURES else T.LongType()


USER_TABLE_SCHEMA = T.StructType(
    [T.StructField("userId", T.StringType(), False)]
    + [T.StructField(f, feature_type(f), False) for f in FEATURES]
    + [T.StructField("churn", T.IntegerType(), False)]
)

# Weekly serving-system extracts; note the column order differs from the user table
# and add_friend_count is absent.
USER_BATCH_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("total_listen_time", T.DoubleType()),
        T.StructField("total_events", T.LongType()),
        T.StructField("total_sessions", T.LongType()),
        T.StructField("active_days", T.LongType()),
        T.StructField("tenure_days", T.LongType()),
        T.StructField("days_since_last_activity", T.LongType()),
        T.StructField("avg_events_per_session", T.DoubleType()),
        T.StructField("total_songs", T.LongType()),
        T.StructField("avg_song_length", T.DoubleType()),
        T.StructField("unique_artists", T.LongType()),
        T.StructField("unique_songs", T.LongType()),
        T.StructField("thumbs_up_count", T.LongType()),
        T.StructField("thumbs_down_count", T.LongType()),
        T.StructField("add_to_playlist_count", T.LongType()),
        T.StructField("logout_count", T.LongType()),
        T.StructField("help_page_views", T.LongType()),
        T.StructField("error_rate", T.DoubleType()),
        T.StructField("is_paid", T.IntegerType()),
        T.StructField("paid_ratio", T.DoubleType()),
        T.StructField("events_last_7d", T.LongType()),
        T.StructField("events_last_30d", T.LongType()),
        T.StructField("songs_last_30d", T.LongType()),
        T.StructField("last_auth_status", T.StringType()),
        T.StructField("churn_score", T.DoubleType()),
        T.StructField("churn", T.IntegerType()),
    ]
)

SCORE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)
