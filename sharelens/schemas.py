"""Fixed schemas of every table the recommender reads or writes.

Inputs are always read with these schemas, never inferred.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CELL = StructType(
    [
        StructField("family", StringType()),
        StructField("qualifier", StringType()),
        StructField("value", StringType()),
        StructField("ts", LongType()),
    ]
)

SHARE_LOG = StructType(
    [
        StructField("user_id", StringType()),
        StructField("url", StringType()),
        StructField("title", StringType()),
        StructField("shared_at", LongType()),
        StructField("request_id", LongType()),
        StructField("pos", IntegerType()),
    ]
)

SHARE_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

USER_ROWS = StructType([StructField("user_id", StringType()), StructField("cells", ArrayType(CELL))])

USER_VECTORS = StructType(
    [StructField("user_id", StringType()), StructField("features", ArrayType(FloatType()))]
)

LINK_VECTORS = StructType([StructField("url", StringType()), StructField("features", ArrayType(FloatType()))])

STORED_RESULTS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("result_json", StringType()),
        StructField("written_at", TimestampType()),
    ]
)

RESULT_LOOKUPS = StructType(
    [
        StructField("lookup_id", LongType()),
        StructField("user_id", StringType()),
        StructField("asked_at", TimestampType()),
    ]
)

SHARES = StructType(
    [
        StructField("user_id", StringType()),
        StructField("url", StringType()),
        StructField("title", StringType()),
        StructField("shared_at", LongType()),
    ]
)

LINKS = StructType(
    [
        StructField("url", StringType()),
        StructField("title", StringType()),
        StructField("latest_shared", LongType()),
        StructField("shared_times", LongType()),
    ]
)

LINK_NUMBERS = StructType([StructField("url", StringType()), StructField("iid", IntegerType())])

RESULTS = StructType([StructField("user_id", StringType()), StructField("result_json", StringType())])

REJECTED = StructType(
    [
        StructField("request_id", LongType()),
        StructField("reason", StringType()),
        StructField("body", StringType()),
    ]
)

RANKED = StructType(
    [
        StructField("user_id", StringType()),
        StructField("position", IntegerType()),
        StructField("url", StringType()),
        StructField("title", StringType()),
        StructField("rating", DoubleType()),
        StructField("score", DoubleType()),
    ]
)

TABLES = {
    "share_log": SHARE_LOG,
    "share_requests": SHARE_REQUESTS,
    "user_rows": USER_ROWS,
    "user_vectors": USER_VECTORS,
    "link_vectors": LINK_VECTORS,
    "stored_results": STORED_RESULTS,
    "result_lookups": RESULT_LOOKUPS,
}
