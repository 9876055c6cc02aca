"""Table-level operators: conditional update and appending explicit rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """A new DataFrame where rows meeting ``condition`` take the assigned values.

    Every assignment sees the row as it was before the update, as in SQL's
    ``UPDATE ... SET a = ..., b = ... WHERE ...``; a NULL condition updates nothing.
    """
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def with_defaults(rows: DataFrame, target_columns: list[str], types: Mapping[str, str],
                  defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Rows shaped like the target: missing columns take a default (or NULL), in target order."""
    defaults = defaults or {}
    cols = []
    for c in target_columns:
        if c in rows.columns:
            cols.append(F.col(c).cast(types[c]).alias(c))
        else:
            cols.append(F.lit(defaults.get(c)).cast(types[c]).alias(c))
    return rows.select(*cols)


def append_rows(rows: DataFrame, target_path: str, target_columns: list[str],
                types: Mapping[str, str], defaults: Mapping[str, object] | None = None,
                partition_by: list[str] | None = None) -> None:
    """Append explicit rows to a Parquet table in one write, filling omitted columns."""
    writer = with_defaults(rows, target_columns, types, defaults).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target_path)
