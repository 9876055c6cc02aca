"""Reading JSON text whose fields and types are not known beforehand."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def _last_of_repeated_names(spark: SparkSession) -> Iterator[None]:
    """Expressions built inside keep the last of several fields with one name."""
    before = spark.conf.get(_REPEATED_NAMES, None)
    spark.conf.set(_REPEATED_NAMES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_REPEATED_NAMES)
        else:
            spark.conf.set(_REPEATED_NAMES, before)


def with_json(df: DataFrame, text_col: str, name: str = "json") -> DataFrame:
    """Add the value of a JSON text as a VARIANT, null unless the text is exactly one value.

    Spark's parser stops after the first value and ignores what follows.  Here the text
    has to parse both as the only element of a list and as a field of an object; no
    text with something after its value passes both.
    """
    listed = F.concat(F.lit("["), F.col(text_col), F.lit("]"))
    held = F.concat(F.lit('{"value":'), F.col(text_col), F.lit("}"))
    with _last_of_repeated_names(df.sparkSession):
        parsed = df.withColumns({"__listed": F.try_parse_json(listed), "__held": F.try_parse_json(held)})
        value = F.variant_get("__listed", "$[0]", "variant")
        only = F.col("__held").isNotNull() & F.variant_get("__listed", "$[1]", "variant").isNull()
        return parsed.withColumn(name, F.when(only, value)).drop("__listed", "__held")


def json_type(value: Column) -> Column:
    """object, array, string, boolean, null or number; null for no value."""
    kind = F.schema_of_variant(value)
    return (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind == "VOID", "null").when(kind.isNotNull(), "number"))


def json_text(value: Column, path: str) -> Column:
    """The string at a path, null for any other type."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(json_type(found) == "string", F.try_variant_get(value, path, "string"))


def json_int(value: Column, path: str) -> Column:
    """The whole number at a path, quoted or not; null for any other value."""
    return F.trim(F.try_variant_get(value, path, "string")).try_cast("int")


def has_field(value: Column, path: str) -> Column:
    """Whether there is a value at a path, JSON's null included."""
    return F.try_variant_get(value, path, "variant").isNotNull()
