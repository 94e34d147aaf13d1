"""Schemas and column lists of the tracking data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns a topic source yields for every message.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The fixed JSON schema of one tracking event, in wire field order.
EVENT_FIELDS = [
    ("create_time", T.StringType()),
    ("bid", T.IntegerType()),
    ("campaign_id", T.IntegerType()),
    ("custom_track", T.StringType()),
    ("group_id", T.IntegerType()),
    ("job_id", T.IntegerType()),
    ("publisher_id", T.IntegerType()),
    ("ts", T.StringType()),
]
EVENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS])
EVENT_COLUMNS = [n for n, _ in EVENT_FIELDS]

# A decoded message: its position in the topic, the event fields and the
# parsed event time (the text ``ts`` is dropped).
DECODED_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "create_time",
    "bid",
    "campaign_id",
    "custom_track",
    "group_id",
    "job_id",
    "publisher_id",
    "event_time",
]

JOB_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("campaign_id", T.IntegerType()),
        T.StructField("group_id", T.IntegerType()),
        T.StructField("company_id", T.IntegerType()),
    ]
)

JOB_EDITS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("campaign_id", T.IntegerType()),
        T.StructField("group_id", T.IntegerType()),
        T.StructField("company_id", T.IntegerType()),
        T.StructField("edited_at", T.TimestampType()),
    ]
)

PUBLISHER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("publisher_name", T.StringType()),
    ]
)

# The six columns that identify one hourly fact.  NULL is a value of its own.
FACT_KEYS = ["job_id", "dates", "hours", "campaign_id", "group_id", "publisher_id"]

# The hourly fact, in output order.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.IntegerType()),
        T.StructField("dates", T.DateType()),
        T.StructField("hours", T.IntegerType()),
        T.StructField("disqualified_application", T.LongType()),
        T.StructField("qualified_application", T.LongType()),
        T.StructField("conversion", T.LongType()),
        T.StructField("company_id", T.IntegerType()),
        T.StructField("group_id", T.IntegerType()),
        T.StructField("campaign_id", T.IntegerType()),
        T.StructField("publisher_id", T.IntegerType()),
        T.StructField("bid_set", T.DoubleType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("spend_hour", T.DoubleType()),
        T.StructField("sources", T.StringType()),
        T.StructField("updated_at", T.StringType()),
    ]
)
FACT_COLUMNS = FACT_SCHEMA.fieldNames()

# The changelog is the hourly fact plus the micro-batch that emitted it.
CHANGELOG_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
CHANGELOG_COLUMNS = CHANGELOG_SCHEMA.fieldNames()

# Facts as the reports read them: live rows and archived rows together.
UNIFIED_SCHEMA = T.StructType(CHANGELOG_SCHEMA.fields + [T.StructField("history_id", T.LongType())])
UNIFIED_COLUMNS = UNIFIED_SCHEMA.fieldNames()

# Rows of a named fact store: live facts, and archived ones with their id.
STORE_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField("history_id", T.LongType())])

# Historical facts from the earlier store (16 columns, fixed order).
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("job_id", T.IntegerType()),
        T.StructField("dates", T.DateType()),
        T.StructField("hours", T.IntegerType()),
        T.StructField("disqualified_application", T.LongType()),
        T.StructField("qualified_application", T.LongType()),
        T.StructField("conversion", T.LongType()),
        T.StructField("company_id", T.IntegerType()),
        T.StructField("group_id", T.IntegerType()),
        T.StructField("campaign_id", T.IntegerType()),
        T.StructField("publisher_id", T.IntegerType()),
        T.StructField("bid_set", T.DoubleType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("spend_hour", T.DoubleType()),
        T.StructField("sources", T.StringType()),
    ]
)
HISTORY_COLUMNS = HISTORY_SCHEMA.fieldNames()

# Lineage tags written into ``sources``.
LIVE_SOURCE = "Kafka-Streaming"
