"""Running totals of the time clock as a Structured Streaming job.

New time-clock files are read as a stream; hours are totalled per (employee,
period, hour type) in Spark's state store, and every micro-batch writes the
totals it changed, keyed by batch id.  Now and then all totals up to a batch are
written as a snapshot of one row per key, so that reading the current totals costs the
newest snapshot and the few batches after it, however long the stream has run.

* No watermark drops rows: the key has no event time, so late rows simply
  update their total.
* Progress and state live in the checkpoint folder; a restarted query resumes
  from the last committed batch and never counts a file twice.
* A replayed batch overwrites its own ``batch_id`` partition with the same totals, so
  the sink is idempotent, snapshots included.
* A snapshot counts only once it is complete.  Nothing is deleted; batches up to the
  newest snapshot, and older snapshots, are never read again and may be removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salaria.sources.batches import append_batch, committed_batches, read_batches
from salaria.sources.tables import WORK_HOURS

KEY = ["id_empleado", "id_quincena", "tipo_hora"]
TOTALS = ("id_empleado long, id_quincena string, tipo_hora string, total_hours decimal(17,2), "
          "n_rows long, last_recorded_at timestamp_ntz, batch_id long")
#: Batches between two snapshots of the totals.
SNAPSHOT_EVERY = 50
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def hours_totals(stream: DataFrame) -> DataFrame:
    """Streaming aggregate of hours per (employee, period, hour type)."""
    return stream.groupBy(*KEY).agg(
        F.sum("cantidad_horas").cast("decimal(17,2)").alias("total_hours"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("registrado_en").alias("last_recorded_at"))


def _writer(out_dir: str, snapshot_every: int):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")
        if batch_id % snapshot_every == snapshot_every - 1:
            append_batch(_latest(batch.sparkSession, out_dir), f"{out_dir}/snapshots", str(batch_id))
    return write_batch


def start_hours_stream(spark: SparkSession, source_dir: str, out_dir: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       snapshot_every: int = SNAPSHOT_EVERY):
    """Start the totals stream over time-clock Parquet files in ``source_dir``.

    ``out_dir`` holds the checkpoint and the totals table.  With
    ``available_now`` the query processes what is there and stops.
    """
    if not spark.conf.get(STATE_STORE_CONF, None):
        # Keys grow with employees x periods x hour types; keep state off the heap.
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
    reader = spark.readStream.schema(WORK_HOURS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = (hours_totals(stream).writeStream.outputMode("update")
              .foreachBatch(_writer(out_dir, snapshot_every))
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def _latest(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per key with the ``batch_id`` that changed it last."""
    updates = spark.read.schema(TOTALS).parquet(f"{out_dir}/updates")
    snapshots = f"{out_dir}/snapshots"
    newest = max(map(int, committed_batches(spark, snapshots)), default=None)
    if newest is not None:
        # The batch id is a folder name, so older batches are not even opened.
        updates = updates.where(F.col("batch_id") > newest).unionByName(
            read_batches(spark, snapshots, TOTALS, [str(newest)]))
    latest = updates.groupBy(*KEY).agg(F.max_by(
        F.struct("total_hours", "n_rows", "last_recorded_at"), "batch_id").alias("t"),
        F.max("batch_id").alias("batch_id"))
    return latest.select(*KEY, "t.*", "batch_id")


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals table: the latest total per key."""
    return _latest(spark, out_dir).drop("batch_id")


def hours_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole time clock of a data folder and return the final totals.

    The file source watches a folder, so the table's Parquet files are matched
    by a glob on the table name.
    """
    from salaria.session import new_run_dir
    from salaria.sources.tables import table_path

    out = new_run_dir(spark, "hours-stream")
    source = table_path(data_dir, "work_hours")
    query = start_hours_stream(spark, f"{source}{{,/*.parquet}}", out)
    query.awaitTermination()
    return current_totals(spark, out)
