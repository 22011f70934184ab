"""Schemas of the tables replaywatch reads and writes.

The log record format has five fields: url (required string), action (REQUEST
or RESPONSE), headers (required map of strings), body (optional string) and
status (optional int). On a topic a record also has its correlation key, a
time and its position (topic, partition, offset).
"""

from pyspark.sql import types as T

# The two values the action field may take, case-sensitive.
ACTIONS = ("REQUEST", "RESPONSE")
REQUEST = "REQUEST"
RESPONSE = "RESPONSE"

# Topic names used by the log and its two replay feeds.
LOG_TOPIC = "commit.log"
REPLAY_TOPIC = "commit.log.replay"
REPLAY2_TOPIC = "commit.log.replay2"

HEADERS_TYPE = T.MapType(T.StringType(), T.StringType())

# One record of the typed log (decoded topic), in column order.
LOG_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("headers", HEADERS_TYPE),
    T.StructField("body", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# The value of a log record, as the JSON payload of a raw topic record.
VALUE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("headers", HEADERS_TYPE),
    T.StructField("body", T.StringType()),
    T.StructField("status", T.IntegerType()),
])

# Raw topic records, as a Kafka source delivers them.
RAW_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Calls recorded at the serving endpoint before they are logged.
CALLS_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("prefix", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("delay_ms", T.LongType()),
    T.StructField("force_failure", T.BooleanType()),
    T.StructField("latency_ms", T.LongType()),
])

# Session tables saved by stores, and the changelog of a session table.
SESSION_STORE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("n", T.LongType()),
])

SESSION_CHANGES_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("n", T.LongType()),
    T.StructField("emitted_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "commit_log": LOG_SCHEMA,
    "raw_records": RAW_SCHEMA,
    "api_calls": CALLS_SCHEMA,
    "session_store": SESSION_STORE_SCHEMA,
    "session_export": SESSION_STORE_SCHEMA,
    "session_changes": SESSION_CHANGES_SCHEMA,
}
