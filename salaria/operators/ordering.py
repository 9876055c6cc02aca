"""Positions, ranks and ids in a stated order without funnelling a group into one task.

A window ``row_number().over(partitionBy(g).orderBy(o))`` sorts each whole group
in one task; with a group holding a third of all rows that task is the job.
Here rows are range-partitioned on the group and order keys, so a large group
spreads over many partitions.  Each partition numbers its own rows in sorted
order, per-(partition, group) counts give every piece its offset, and a row's
position is its piece offset plus its index within the piece.

The numbered partitions are stored before the counts and the rows are read from
them.  Range boundaries come from a sample, so a second exchange over the same rows may
cut them elsewhere and must never meet the first one's counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salaria.session import shared_dir

_PART, _MONO, _LOCAL, _COUNT, _FIRST, _BEFORE = (
    "_pos_part", "_pos_mono", "_pos_local", "_pos_count", "_pos_first", "_pos_before")


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def positions_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                     name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in ``order``.

    Rows equal on every group and order key are numbered in an arbitrary but
    consistent order; give a unique tie-breaker when positions must be exact.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    tagged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_MONO, F.monotonically_increasing_id()))
    tagged = tagged.withColumn(
        _LOCAL, F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)).drop(_MONO)
    shared_dir(spark)
    tagged = tagged.checkpoint()
    pieces = tagged.groupBy(_PART, *group_cols).agg(
        F.count(F.lit(1)).alias(_COUNT), F.min(_LOCAL).alias(_FIRST))
    earlier = (Window.partitionBy(*group_cols).orderBy(_PART)
               .rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn(_BEFORE, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)))
    pieces = pieces.select(
        *[F.col(c).alias(f"_pk_{c}") for c in [_PART, *group_cols]], _BEFORE, _FIRST)
    cond = F.col(_PART) == F.col(f"_pk_{_PART}")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_pk_{c}"))
    out = tagged.join(pieces, cond, "inner")
    out = out.withColumn(name, (F.col(_BEFORE) + F.col(_LOCAL) - F.col(_FIRST) + 1).cast("long"))
    return out.drop(_PART, _LOCAL, _BEFORE, _FIRST, *[f"_pk_{c}" for c in [_PART, *group_cols]])


def store_with_places(df: DataFrame, path: str, counted: Column, by: Sequence[str] = (),
                      order: Sequence[str] = ()) -> DataFrame:
    """Write a table with the ``place`` of each row and read it back, for ``number_stored``.

    A place names the partition that wrote the row and its position there; ``counted``
    rows come first in each partition, sorted by ``order``.  With ``by`` the table gets a folder
    for each value of these columns, and counted rows come first in each of them.
    """
    placed = (df.sortWithinPartitions(*by, F.coalesce(counted, F.lit(False)).desc(), *order)
              .withColumn("place", F.monotonically_increasing_id()))
    placed.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)


def number_stored(rows: DataFrame, start: int, name: str) -> DataFrame:
    """Replace ``place`` by dense ids from ``start`` on, in the order of the places.

    ``rows`` are the counted rows of a table written by ``store_with_places``, or of one of its
    folders.  Only the row counts of the partitions are added up, so nothing is sorted or
    sent around.
    """
    part = F.shiftright("place", 33)
    counts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_count"), F.min("place").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = counts.select("_part", (F.coalesce(F.sum("_count").over(earlier), F.lit(0)) - F.col("_first"))
                            .alias("_offset"))
    return (rows.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("place") + start).drop("_part", "_offset", "place"))


def dense_rank_within(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      order: Column, name: str = "dense_rank") -> DataFrame:
    """Gapless rank of ``value_col`` within each group, computed on distinct values."""
    distinct = df.select(*group_cols, value_col).distinct()
    ranked = positions_within(distinct, group_cols, [order], name=name)
    ranked = ranked.select(*[F.col(c).alias(f"_dr_{c}") for c in [*group_cols, value_col]], name)
    cond = F.lit(True)
    for c in [*group_cols, value_col]:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_dr_{c}"))
    return (df.join(ranked, cond, "left")
            .drop(*[f"_dr_{c}" for c in [*group_cols, value_col]]))


def ranks_within(df: DataFrame, group_cols: Sequence[str], value_col: str, value_order: Column,
                 tie_breaker: Sequence[Column], row_number: str = "row_number",
                 rank: str = "rank") -> DataFrame:
    """Row number (ties broken by ``tie_breaker``) and rank with gaps within each group.

    The rank of a value is the row number of its first row, found by a
    partially aggregated group-by on (group, value) and joined back.
    """
    numbered = positions_within(df, group_cols, [value_order, *tie_breaker], name=row_number)
    firsts = (numbered.groupBy(*group_cols, value_col).agg(F.min(row_number).alias(rank))
              .select(*[F.col(c).alias(f"_rk_{c}") for c in [*group_cols, value_col]], rank))
    cond = F.lit(True)
    for c in [*group_cols, value_col]:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_rk_{c}"))
    return numbered.join(firsts, cond, "inner").drop(
        *[f"_rk_{c}" for c in [*group_cols, value_col]])


def assign_ids(df: DataFrame, order: Sequence[Column], start: int = 1,
               name: str = "id") -> DataFrame:
    """Dense surrogate ids ``start, start+1, ...`` in the stated order."""
    out = positions_within(df, [], order, name="_assign_pos")
    return out.withColumn(name, F.col("_assign_pos") + F.lit(start - 1)).drop("_assign_pos")
