"""What the streaming jobs share: file streams, state stores, and results kept as deltas.

A job writes what each micro-batch adds to ``<state>/deltas/batch_id=<n>`` with
overwrite, so a batch replayed after a crash rewrites its own folder. Now and then
the deltas so far are merged into one table under ``<state>/merged``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketlens import filesystem as fsys

CHECKPOINT = "checkpoint"
DELTAS = "deltas"
MERGED = "merged"

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Counting the rows held would look up each row before it is written; a batch saves its changes, not the whole store.
ROCKSDB_SETTINGS = {
    STATE_PROVIDER: ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files as an unbounded stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_with_state(writer: DataStreamWriter, spark: SparkSession, rocksdb: bool = True) -> StreamingQuery:
    """Start a query with its state in RocksDB, or in the session's own provider."""
    settings = ROCKSDB_SETTINGS if rocksdb else {}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def delta_writer(
    state_path: str,
    delta_of: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    merge_every: int,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores ``delta_of(batch)`` and merges deltas every so many batches."""
    #: Folders written by this run and not yet removed, with the last batch that each holds.
    own: list[tuple[int, str]] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = fsys.join(state_path, DELTAS, f"batch_id={batch_id}")
        delta_of(batch).write.mode("overwrite").parquet(target)
        own.append((batch_id, target))
        if batch_id and batch_id % merge_every == 0:
            replaced, last = _last_merged(spark, state_path), batch_id - 1
            if replaced < last:
                merged = fsys.join(state_path, MERGED, f"upto={last}")
                merge(all_deltas(spark, state_path, last)).write.mode("overwrite").parquet(merged)
                # What the table before held goes, but not that table: a reader may have it open.
                for entry in [entry for entry in own if entry[0] <= replaced and not entry[1].endswith(f"upto={replaced}")]:
                    fsys.remove_own_folder(spark, entry[1])
                    own.remove(entry)
                own.append((last, merged))

    return write


def _last_merged(spark: SparkSession, state_path: str) -> int:
    """The last batch whose delta is in a completely written merged table; -1 if none."""
    folder = fsys.join(state_path, MERGED)
    names = fsys.list_names(spark, folder) if fsys.exists(spark, folder) else []
    done = [int(n.partition("=")[2]) for n in names if fsys.exists(spark, fsys.join(folder, n, "_SUCCESS"))]
    return max(done, default=-1)


def all_deltas(spark: SparkSession, state_path: str, last: int | None = None) -> DataFrame:
    """The newest merged table and the deltas after it, up to batch ``last`` if given."""
    merged = _last_merged(spark, state_path)
    deltas = spark.read.parquet(fsys.join(state_path, DELTAS)).where(F.col("batch_id") > merged)
    if last is not None:
        deltas = deltas.where(F.col("batch_id") <= last)
    deltas = deltas.drop("batch_id")
    if merged < 0:
        return deltas
    return deltas.unionByName(spark.read.parquet(fsys.join(state_path, MERGED, f"upto={merged}")))
