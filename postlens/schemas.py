"""Explicit schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

GEO = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

STATUSES = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("geo", GEO),
    ]
)

SOCKET_LINES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Stored layouts written by the earlier per-window jobs: tuples reflected to positional names.
STORED_WORD_COUNTS = T.StructType(
    [
        T.StructField("_1", T.LongType()),
        T.StructField("_2", T.LongType()),
        T.StructField("_3", T.StringType()),
        T.StructField("_4", T.LongType()),
    ]
)

STORED_PAIR_COUNTS = T.StructType(
    [
        T.StructField("_1", T.LongType()),
        T.StructField("_2", T.LongType()),
        T.StructField(
            "_3",
            T.StructType(
                [
                    T.StructField("_1", T.StringType()),
                    T.StructField("_2", T.StructType([T.StructField("chars", T.StringType())])),
                ]
            ),
        ),
        T.StructField("_4", T.LongType()),
    ]
)

WORD_COUNTS = "window_start timestamp, window_ms bigint, word string, count bigint"
PAIR_COUNTS = "window_start timestamp, window_ms bigint, word string, emoji string, count bigint"
AFFINITY = "word string, emoji string, emoji_count bigint, overall_count bigint, ratio double"
