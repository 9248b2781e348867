"""Fixed schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

# Columns of the run table in stored order, with their Spark types.
RUN_FIELDS = [
    ("id", T.LongType()),
    ("product_model", T.StringType()),
    ("work_order", T.StringType()),
    ("sn", T.StringType()),
    ("wifi_mac", T.StringType()),
    ("bt_mac", T.StringType()),
    ("test_time", T.TimestampNTZType()),
    ("result", T.BooleanType()),
    ("avg_24g", T.DoubleType()),
    ("min_24g", T.DoubleType()),
    ("max_24g", T.DoubleType()),
    ("std_24g", T.DoubleType()),
    ("samples_24g", T.IntegerType()),
    ("rssi_before_24g", T.DoubleType()),
    ("rssi_after_24g", T.DoubleType()),
    ("rssi_delta_24g", T.DoubleType()),
    ("attempt_count_24g", T.IntegerType()),
    ("band_result_24g", T.BooleanType()),
    ("avg_5g", T.DoubleType()),
    ("min_5g", T.DoubleType()),
    ("max_5g", T.DoubleType()),
    ("std_5g", T.DoubleType()),
    ("samples_5g", T.IntegerType()),
    ("rssi_before_5g", T.DoubleType()),
    ("rssi_after_5g", T.DoubleType()),
    ("rssi_delta_5g", T.DoubleType()),
    ("attempt_count_5g", T.IntegerType()),
    ("band_result_5g", T.BooleanType()),
    ("bt_avg_latency", T.DoubleType()),
    ("bt_min_latency", T.DoubleType()),
    ("bt_max_latency", T.DoubleType()),
    ("bt_loss_rate", T.DoubleType()),
    ("bt_result", T.BooleanType()),
    ("raw_log", T.StringType()),
    ("file_hash", T.StringType()),
    ("source_file", T.StringType()),
    ("created_at", T.TimestampNTZType()),
]

RUN_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RUN_FIELDS])
RUN_COLUMNS = [n for n, _ in RUN_FIELDS]

# Measurement columns produced by log extraction (everything between result and raw_log).
MEASUREMENT_COLUMNS = RUN_COLUMNS[RUN_COLUMNS.index("avg_24g"):RUN_COLUMNS.index("raw_log")]

# Raw log archive in the shape of Spark's binaryFile source.
LOG_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modification_time", T.TimestampType(), True),
    T.StructField("length", T.LongType(), True),
    T.StructField("content", T.BinaryType(), True),
])

UPLOAD_AUDIT_SCHEMA = T.StructType([
    T.StructField("upload_log", T.StringType(), True),
    T.StructField("log_mtime", T.TimestampNTZType(), True),
    T.StructField("row_index", T.LongType(), True),
    T.StructField("filename", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("message", T.StringType(), True),
])

ADMIN_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("requested_at", T.TimestampNTZType(), True),
    T.StructField("action", T.StringType(), True),
    T.StructField("record_id", T.LongType(), True),
    T.StructField("work_order", T.StringType(), True),
    T.StructField("requested_by", T.StringType(), True),
])
