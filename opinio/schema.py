"""Column names, label orders and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Class index order of both classifiers: 0 Neutral, 1 Positive, 2 Negative, 3 Irrelevant.
LABELS_BY_INDEX = ["Neutral", "Positive", "Negative", "Irrelevant"]
# Order in which the dashboard shows the labels.
DISPLAY_ORDER = ["Positive", "Negative", "Neutral", "Irrelevant"]
NUM_CLASSES = len(LABELS_BY_INDEX)

# Vocabulary cap and training budget of both saved pipelines.
VOCAB_SIZE = 262_144
MAX_ITER = 100
TOLERANCE = 1e-6

# Name of the cleaned-text field in the topic's messages.
CLEANED = "Cleaned Content"

# Fields of one message on the comment topic, all decoded first as text.
MESSAGE_FIELDS = ["ID", "Entity", "Content", CLEANED, "ID_Comment", "ID_User",
                  "Comment_Like", "Date"]
MESSAGE_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in MESSAGE_FIELDS])

# Columns of the comment CSV export, read by header name as strings.
EXPORT_INDEX = "_c0"
EXPORT_FIELDS = ["ID", "Entity", "Content", "ID_Comment", "ID_User", "Comment_Like", "Date"]

# Schema of a topic record as a stream source exposes it.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# The store of scored comments.  job, batch_id and Entity are the partition
# columns; rows of the compact (svm) job leave the lr-only columns null.
STORE_COLUMNS = ["ID", "Entity", "Content", "Predicted_Sentiment", "Confidence_Score",
                 "ID_Comment", "ID_User", "Comment_Like", "Date", "source_timestamp",
                 "source_partition", "source_offset", "job", "batch_id"]
STORE_SCHEMA = T.StructType([
    T.StructField("ID", T.LongType(), True),
    T.StructField("Content", T.StringType(), True),
    T.StructField("Predicted_Sentiment", T.StringType(), True),
    T.StructField("Confidence_Score", T.DoubleType(), True),
    T.StructField("ID_Comment", T.StringType(), True),
    T.StructField("ID_User", T.StringType(), True),
    T.StructField("Comment_Like", T.IntegerType(), True),
    T.StructField("Date", T.DateType(), True),
    T.StructField("source_timestamp", T.TimestampType(), True),
    T.StructField("source_partition", T.IntegerType(), True),
    T.StructField("source_offset", T.LongType(), True),
    T.StructField("job", T.StringType(), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("Entity", T.StringType(), True),
])
STORE_PARTITIONS = ["job", "batch_id", "Entity"]
