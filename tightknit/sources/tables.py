"""Schemas and readers for the raw social network tables at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "follow_edges": "src bigint, dst bigint, followed_at timestamp",
    "follow_events": (
        "event_id bigint, src bigint, dst bigint, kind string,"
        " event_time timestamp, arrived_at timestamp"
    ),
    "edge_lines": "file_name string, line_no bigint, line string",
    "crawl_lines": "file_name string, line_no bigint, line string, landed_at timestamp",
    "messages": (
        "message_id bigint, sender bigint, recipient bigint, sent_at timestamp, logged_at timestamp"
    ),
    "accounts": "account_id bigint, created_at timestamp, territory string, is_spam boolean",
    "memberships": "group_id bigint, account_id bigint, joined_at timestamp",
    "watchlist": "account_id bigint, added_at timestamp",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", name)


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files using the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_parquet_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = 1000
) -> DataFrame:
    """Stream Parquet files from a directory using the schema of table ``name``.

    Each micro-batch reads up to ``files_per_batch`` files, oldest first. Pass None for no limit.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)
