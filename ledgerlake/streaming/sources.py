"""Streams over arriving table files, and running them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import schema
from ledgerlake.sources import writers

#: Bytes of files that a micro-batch takes.  Each batch has fixed costs, so a backlog
#: of many small files is taken together rather than file by file.
BATCH_BYTES = 4 << 30

#: Streaming state lies on the executors' disks and in a bounded cache, since ids are kept for ever.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def table_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    file_glob: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream one table's files, with its declared schema.

    The table is ``<source_dir>/<table>.parquet``: a folder, whose part files
    are streamed as they land, or a single file.  With ``file_glob`` it is all
    files of ``source_dir`` with such a name.  A micro-batch takes files of up to
    ``batch_bytes``, but at least one, or else ``files_per_batch`` files.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", batch_bytes)
    reader = spark.readStream.schema(schema.struct(table)).option(*limit)
    folder = f"{source_dir}/{table}.parquet"
    if not file_glob and writers.is_folder(spark, folder):
        return reader.parquet(folder)
    # Spark streams folders only, so a single file is picked by name in its folder.
    return reader.option("pathGlobFilter", file_glob or f"{table}.parquet").parquet(source_dir)


def run_stream(query_df: DataFrame, checkpoint: str, handler, output_mode: str = "append") -> None:
    """Run ``handler`` on each micro-batch until all data that waits is used up."""
    writer = (
        query_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
    )
    conf = query_df.sparkSession.conf
    before = {k: conf.get(k, None) for k in STATE_STORE}
    try:
        # A query keeps the settings that it was started with.
        for k, v in STATE_STORE.items():
            conf.set(k, v)
        q = writer.start()
    finally:
        for k, v in before.items():
            conf.unset(k) if v is None else conf.set(k, v)
    q.awaitTermination()
