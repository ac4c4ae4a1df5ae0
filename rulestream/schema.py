"""Fixed schemas shared by every job."""

from pyspark.sql import types as T

# The insurance record that rules read and write, in record order.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("hasIncident", T.BooleanType()),
        T.StructField("address", T.StringType()),
        T.StructField("insuranceId", T.LongType()),
        T.StructField("premium", T.DoubleType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
RECORD_TYPES = {f.name: f.dataType for f in RECORD_SCHEMA.fields}

# Fields a record must carry, in the order validation reports them.
REQUIRED_FIELDS = ["insuranceId", "age", "hasIncident", "premium"]

# The columns of a Kafka source, which the topic dump reproduces.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
TOPIC_KEY = ["topic", "partition", "offset"]

RULEBOOK_SCHEMA = T.StructType(
    [
        T.StructField("ruleset", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("rule_id", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("condition", T.StringType()),
        T.StructField("actions", T.MapType(T.StringType(), T.StringType())),
        T.StructField("author", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Rule set whose rules are rows of the age-band decision table.
BAND_RULESET = "base_rate"
