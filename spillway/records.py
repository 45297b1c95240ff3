"""Record shapes shared by the jobs: the topic envelope, the two Protobuf
message types, the JSON person, and the column lists of the target tables."""

from __future__ import annotations

from pyspark.sql import types as T

from spillway.functions.protobuf import MessageType, define_messages
from spillway.functions.wire import BYTES, VARINT

# One message read from a topic: the shape of Spark's Kafka source.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# Field numbers and types of the proto3 messages the producers send.
PEOPLE_FIELDS = [
    ("name", 1, "string"),
    ("timestamp", 2, "string"),
    ("country", 3, "string"),
    ("job", 4, "string"),
    ("image", 5, "string"),
]
EVENT_STORE_FIELDS = [
    ("event_store_id", 1, "string"),
    ("event_name", 2, "string"),
    ("item_number", 3, "string"),
    ("item_type", 4, "string"),
    ("user_id", 5, "int32"),
    ("user_login", 6, "string"),
    ("node_id", 7, "int32"),
    ("node_code", 8, "string"),
    ("created_at", 9, ".google.protobuf.Timestamp"),
]

_DESCRIPTORS = define_messages(
    "ingest", {"People": PEOPLE_FIELDS, "EventStore": EVENT_STORE_FIELDS}, "ingest/records.proto"
)
PEOPLE = MessageType(_DESCRIPTORS, "ingest.People")
EVENT_STORE = MessageType(_DESCRIPTORS, "ingest.EventStore")

# Fields of an event, by number and wire type, that no person has.
EVENT_ONLY_FIELDS = {5: VARINT, 6: BYTES, 7: VARINT, 8: BYTES, 9: BYTES}
# A batch of events: its id, and the repeated field that holds the events.
BATCH_ID_FIELD, BATCH_EVENTS_FIELD = 1, 2

PERSON_PROTO_COLUMNS = [f[0] for f in PEOPLE_FIELDS]
EVENT_COLUMNS = [f[0] for f in EVENT_STORE_FIELDS]
# The event_store table stores the first eight event fields, not created_at.
EVENT_TABLE_COLUMNS = EVENT_COLUMNS[:8]

# A person as JSON: six string fields; the people table drops id.
PERSON_JSON_FIELDS = ["id", "name", "timestamp", "country", "job", "image"]
PEOPLE_TABLE_COLUMNS = PERSON_JSON_FIELDS[1:]

# The key/value table of the text job.
TEXT_TABLE_COLUMNS = ["key_column", "value_column"]
