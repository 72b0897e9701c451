"""The schemas of the message envelope, the wire article and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, TS = T.StringType(), T.TimestampType()

# Columns of a Kafka record as the Spark Kafka source delivers it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", S),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", TS),
    T.StructField("timestampType", T.IntegerType()),
])

# The ten JSON fields of an article on the wire; every one is text.
WIRE_FIELDS = (
    "id", "title", "description", "author", "url", "published",
    "category", "language", "tags", "processing_timestamp",
)
WIRE = T.StructType([T.StructField(n, S) for n in WIRE_FIELDS])

# The keyed hot table, one row per id.
HOT = T.StructType([
    T.StructField("id", S),
    T.StructField("key", S),
    T.StructField("title", S),
    T.StructField("description", S),
    T.StructField("author", S),
    T.StructField("url", S),
    T.StructField("published", TS),
    T.StructField("category", S),
    T.StructField("processing_timestamp", TS),
    T.StructField("language", S),
    T.StructField("tags", T.ArrayType(S)),
])
HOT_COLUMNS = tuple(f.name for f in HOT.fields)

# The append-only analytics table: one row per stored message.
ANALYTICS = T.StructType(HOT.fields + [
    T.StructField("published_date", T.DateType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_timestamp", TS),
    T.StructField("batch_id", T.LongType()),
])
ANALYTICS_COLUMNS = tuple(f.name for f in ANALYTICS.fields)
ANALYTICS_PARTITIONS = ("published_date", "category")

# The older article shape.
LEGACY = T.StructType([
    T.StructField("id", S),
    T.StructField("title", S),
    T.StructField("content", S),
    T.StructField("summary", S),
    T.StructField("source", S),
    T.StructField("author", S),
    T.StructField("url", S),
    T.StructField("published_at", TS),
    T.StructField("category", S),
    T.StructField("language", S),
    T.StructField("tags", T.ArrayType(S)),
])
LEGACY_COLUMNS = tuple(f.name for f in LEGACY.fields)

# What enrichment adds to a message, keyed by partition and offset.
FEATURE_FIELDS = [
    T.StructField("entities", T.ArrayType(S)),
    T.StructField("sentiment", S),
    T.StructField("topics", T.ArrayType(S)),
    T.StructField("keywords", T.ArrayType(S)),
    T.StructField("readability_score", T.DoubleType()),
]
FEATURES = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                         T.StructField("id", S), *FEATURE_FIELDS])
# The analytics table of an ingest that stores the features too.
ENRICHED = T.StructType(ANALYTICS.fields + FEATURE_FIELDS)

# One row per written micro-batch.
STORAGE_METRICS = T.StructType([
    T.StructField("total_articles", T.LongType()),
    T.StructField("hot_count", T.LongType()),
    T.StructField("analytics_count", T.LongType()),
    T.StructField("last_processed", TS),
    T.StructField("processing_time_ms", T.DoubleType()),
])

# Quarantined messages that failed validation.
REJECTED = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", TS),
    T.StructField("key", S),
    T.StructField("value", S),
    T.StructField("errors", T.ArrayType(S)),
])

DAILY_SUMMARY = T.StructType([
    T.StructField("published_date", T.DateType()),
    T.StructField("category", S),
    T.StructField("rows", T.LongType()),
    T.StructField("distinct_ids", T.LongType()),
    T.StructField("distinct_authors", T.LongType()),
    T.StructField("first_published", TS),
    T.StructField("last_published", TS),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("token", S), T.StructField("weight", T.IntegerType())])
TOPIC_DICTIONARY = T.StructType([
    T.StructField("token", S), T.StructField("topic", S)])
DOCUMENT_FREQUENCY = T.StructType([
    T.StructField("token", S), T.StructField("df", T.LongType()),
    T.StructField("n_docs", T.LongType())])
