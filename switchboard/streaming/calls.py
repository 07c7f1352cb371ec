"""Streaming jobs over call records as they land from the call distributor.

Every micro-batch is appended as plain Parquet, one version per call, and tables are merged when read: the latest
delivered version of a call counts. A batch that runs again after a failure, or a file delivered twice, therefore
changes nothing, whatever checkpoint the stream uses. Hourly counts are aggregated from the same stored versions, so a
late correction moves a call from one hour to another by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from switchboard.functions.columns import hour_start
from switchboard.operators.ordering import one_per_key
from switchboard.plans.volume import latest_records, latest_values
from switchboard.session import path_exists
from switchboard.sources.tables import CALLS_SCHEMA

HOUR_COLUMNS = ("call_id", "call_start", "upload_date")


def call_record_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Call records read as a stream of landing Parquet files, a few files per micro-batch."""
    return (
        spark.readStream.schema(CALLS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
        .select(*[f.name for f in CALLS_SCHEMA.fields])
    )


def _append_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, columns: Sequence[str],
                   files_per_batch: int, available_now: bool):
    def append(batch: DataFrame, batch_id: int) -> None:
        one_per_key(batch, ["call_id"], newest="upload_date").select(*columns).write.mode("append").parquet(table_dir)

    records = call_record_stream(spark, landing_dir, files_per_batch).select(*columns)
    writer = records.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def _stored_versions(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_dir)


def upsert_call_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                       files_per_batch: int = 1, available_now: bool = True):
    """Start the upsert stream; returns the running (or finished) StreamingQuery."""
    return _append_stream(spark, landing_dir, table_dir, checkpoint_dir, CALLS_SCHEMA.names, files_per_batch, available_now)


def current_call_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored call table: one row per call, the latest delivered version."""
    return latest_records(_stored_versions(spark, table_dir, CALLS_SCHEMA))


def compact_call_table(spark: SparkSession, table_dir: str, compacted_dir: str) -> None:
    """Write the current call table to a new folder, which a stream may go on appending to."""
    current_call_table(spark, table_dir).write.parquet(compacted_dir)


def hourly_volume_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                         files_per_batch: int = 1, available_now: bool = True):
    """Start the stream that stores what hourly counts need; returns the StreamingQuery."""
    return _append_stream(spark, landing_dir, table_dir, checkpoint_dir, HOUR_COLUMNS, files_per_batch, available_now)


def hourly_volume_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Calls per hour by each call's latest version; hours without calls have no row."""
    schema = StructType([CALLS_SCHEMA[name] for name in HOUR_COLUMNS])
    latest = latest_values(_stored_versions(spark, table_dir, schema), ["call_start"])
    return latest.groupBy(hour_start("call_start").alias("hour_start")).agg(F.count("*").alias("calls"))
