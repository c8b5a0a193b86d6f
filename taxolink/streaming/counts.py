"""Running counts of a stream, kept in Spark's state store and read back as a table.

Spark updates only the counts of keys that a batch contains, and commits them together with
the batch: after a failure the batch is repeated from the state before it, so nothing counts
twice.  There is no second copy in a sink; the table is read from the state itself.  State
lives in RocksDB, so it may be larger than the executors' memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxolink.session import setting

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def update_counts(stream: DataFrame, keys: list[str], checkpoint: str) -> DataFrame:
    """Process what has arrived in ``stream`` and return (*keys, n) for all rows that ever did.

    A later call with the same ``checkpoint`` goes on where this one stopped.
    """
    spark = stream.sparkSession
    with setting(spark, _PROVIDER, _ROCKSDB):
        writer = stream.groupBy(*keys).count().writeStream.format("noop").outputMode("update")
        writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return read_counts(spark, keys, checkpoint)


def read_counts(spark: SparkSession, keys: list[str], checkpoint: str) -> DataFrame:
    """The counts as the last finished batch left them."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.*", "value.*").toDF(*keys, "n")
