"""The time-clock stream totals every row once, including late ones, across restarts."""

import datetime as dt
import re
from decimal import Decimal as D

from pyspark.sql import functions as F

from salaria.sources import tables as T
from salaria.streaming.hours import current_totals, start_hours_stream


def _batch(spark, rows, path):
    spark.createDataFrame(rows, T.WORK_HOURS).coalesce(1).write.mode("append").parquet(path)


def test_stream_totals_and_restart(spark, scratch):
    source, out = f"{scratch}/feed", f"{scratch}/out"
    t = dt.datetime(2026, 5, 3)
    first = [(1, "2026-Q1-MAY", "NORMAL", D("8"), t), (1, "2026-Q1-MAY", "NORMAL", D("8"), t),
             (2, "2026-Q1-MAY", "NOCTURNA", None, t)]
    _batch(spark, first, source)
    start_hours_stream(spark, source, out).awaitTermination()
    late = [(1, "2026-Q1-MAY", "NORMAL", D("-1.5"), t + dt.timedelta(days=60)),
            (2, "2026-Q1-MAY", "NOCTURNA", D("2"), t)]
    _batch(spark, late, source)
    start_hours_stream(spark, source, out).awaitTermination()
    start_hours_stream(spark, source, out).awaitTermination()
    got = {(r.id_empleado, r.tipo_hora): (r.total_hours, r.n_rows, r.last_recorded_at)
           for r in current_totals(spark, out).collect()}
    assert got == {(1, "NORMAL"): (D("14.50"), 3, t + dt.timedelta(days=60)),
                   (2, "NOCTURNA"): (D("2.00"), 2, t)}


def test_stream_matches_batch(spark, sf0001, scratch):
    from salaria.sources.tables import read_table
    from salaria.streaming.hours import hours_stream_job

    got = hours_stream_job(spark, sf0001)
    hours = read_table(spark, sf0001, "work_hours")
    want = hours.groupBy("id_empleado", "id_quincena", "tipo_hora").agg(
        F.sum("cantidad_horas").cast("decimal(17,2)").alias("total_hours"),
        F.count(F.lit(1)).alias("n_rows"), F.max("registrado_en").alias("last_recorded_at"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_snapshots_keep_reads_short(spark, scratch):
    source, out, t = f"{scratch}/feed", f"{scratch}/out", dt.datetime(2026, 5, 3)
    for k in range(7):
        _batch(spark, [(k % 2, "2026-Q1-MAY", "NORMAL", D(k), t)], source)
        start_hours_stream(spark, source, out, snapshot_every=3).awaitTermination()
    totals = current_totals(spark, out)
    assert sorted((r.id_empleado, r.total_hours, r.n_rows) for r in totals.collect()) == [
        (0, D("12.00"), 4), (1, D("9.00"), 3)]
    # Folders of batches before the snapshot are left out by name.
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*\(batch_id#\d+L > 5\)", plan)
