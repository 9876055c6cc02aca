"""Text spans as the scanners of this package return them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Code points, end exclusive; a score from 0 to 1.
SPAN_TYPE = "array<struct<kind:string,start:long,end:long,score:double>>"


def written(spans: Column, kinds: Sequence[str] | None = None) -> Column:
    """Spans as ``kind:start:end`` joined by commas, of the given kinds or of all."""
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
