"""Access to the stored parquet tables.

Joins with the small dimension tables (calendar, pools, pool names) carry no
broadcast hint: Spark broadcasts a side only when its statistics put it under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-plans a
join at runtime from the real shuffle sizes, so a dimension that grows past
the limit falls back to a shuffle join instead of exhausting executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REGISTRATIONS = "registrations"
EVENT_CALENDAR = "event_calendar"
POOL_MEMBERS = "pool_members"
EXPORT_LINES = "export_lines"
ADVERT_PLAN = "advert_plan"
PREDICTION_REQUESTS = "prediction_requests"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def event_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, EVENT_CALENDAR)


def pool_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pool membership, one row per pool and event."""
    return (read_table(spark, base_dir, POOL_MEMBERS)
            .select("pool_id", "pool_name", "event_id").dropDuplicates(["pool_id", "event_id"]))
