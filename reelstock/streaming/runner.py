"""Helpers for running streaming queries and replaying stored tables through them."""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelstock.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from reelstock.sources import files
from reelstock.workspace import temporary_tables

DEFAULT_MICRO_BATCHES = 3

# State grows with the number of lookups and movies seen, so store it on disk rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def foreach_micro_batch(
    stream: DataFrame, output: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a stream writer that calls ``process_batch`` with the new or updated rows and the batch ID.

    After a failure, the last micro-batch is replayed with the same batch ID.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_with_cleanup)
    return writer.option("checkpointLocation", f"{output}/checkpoint")


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, applying defaults for any unset state store and shuffle settings.

    A query copies the session config at startup, so the defaults are unset again immediately afterwards.
    """
    defaults = _STATE_STORE_DEFAULTS | {
        SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark))
    }
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the query's checkpoint, then stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()


def replay(
    df: DataFrame,
    order_by: Column,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = DEFAULT_MICRO_BATCHES,
) -> None:
    """Backfill a streaming job with all rows of ``df``, unchanged, in micro-batches of similar size.

    Rows are batched by the numeric ``order_by`` column. The query stops after each batch and resumes
    from its checkpoint, as it would when run on a schedule.
    """
    spark = df.sparkSession
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.select(order_by.alias("order")).approxQuantile(
        "order", probabilities, 0.01
    )
    batch_index = reduce(
        add, ((order_by > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    reader = spark.readStream.schema(df.schema)
    with temporary_tables(spark) as temp_dir:
        df.withColumn("arrival", batch_index).write.partitionBy("arrival").parquet(
            f"{temp_dir}/waiting"
        )
        for partition in files.list_partition_numbers(
            spark, f"{temp_dir}/waiting", "arrival"
        ):
            files.move(
                spark,
                f"{temp_dir}/waiting/arrival={partition}",
                f"{temp_dir}/inbox/{partition}",
            )
            run_available_now(
                spark, build_writer(reader.parquet(f"{temp_dir}/inbox/*"))
            )
