"""Whitening of embeddings from exact variances.

Entries are put on a fixed-point grid, so sums and squares are whole numbers and come out
the same however the rows are split.  Covariances are never summed as products: for every
dimension and for every sum of two dimensions the squared centred values are added up, and
half of what the variance of a sum has over its two parts is their covariance.  The matrix
of all of them has the size of one vector squared, whatever the number of rows, and is
decomposed on the driver.

Only whole vectors count: null vectors, those with null or non-finite entries, and those of
another length than most have are left out.  Repeated rows and repeated or null ids count and
come back row by row.  Grid values beyond ``GRID_LIMIT`` either way count as that limit.
Directions without variance cannot be whitened and get no component, so an empty table, or
one of equal vectors, gives no components and no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salaria.llm.corpus import read_corpus

#: Steps of the grid in one unit of an entry.
GRID_STEPS = 64
GRID_LIMIT = 1 << 40
COMPONENTS = 32
#: Rows taken at a time; squares of this many small values fit into 64 bits.
BLOCK_ROWS = 1024
_SMALL = 1 << 25

_TOTALS = "size int, i int, j int, rows long, total decimal(38,0)"


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` vectors; the mean of dimension i is centre + rest / n."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float

    @property
    def explained(self) -> list[float]:
        """Each component's share of the whole variance."""
        return [float(e) / self.trace for e in self.eigenvalues]


def _vectors(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and grid values of the whole vectors, one block for each length."""
    for start in range(0, len(column), BLOCK_ROWS):
        part = column.slice(start, BLOCK_ROWS)
        sizes = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
        firsts = np.cumsum(sizes) - sizes
        values = part.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            block = values[firsts[rows][:, None] + np.arange(size)]
            whole = np.isfinite(block).all(axis=1)
            if whole.any():
                grid = np.clip(np.floor(block[whole] * GRID_STEPS), -GRID_LIMIT, GRID_LIMIT)
                yield start + rows[whole], grid.astype(np.int64)


def _exact(values: np.ndarray, bound: int = _SMALL) -> np.ndarray:
    """The same whole numbers, of unlimited size if 64 bits might not hold their squares' sum."""
    return values if np.abs(values).max(initial=0) < bound else values.astype(object)


def _sums(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    yield 0, values.sum(axis=0)


def _squares(centre: np.ndarray) -> Callable[[np.ndarray], Iterator[tuple[int, np.ndarray]]]:
    """Squared centred values, summed for each dimension and each sum of two dimensions."""
    def run(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        if values.shape[1] != len(centre):
            return
        values = _exact(values - centre)
        for i in range(len(centre)):
            pairs = values[:, i:] + values[:, i:i + 1]
            pairs[:, 0] = values[:, i]
            yield i, (pairs * pairs).sum(axis=0)
    return run


def _totals(vectors: DataFrame, measure: Callable) -> DataFrame:
    """What ``measure`` yields for each block of vectors, added up over the whole table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, rows = defaultdict(int), defaultdict(int)
        for batch in batches:
            for _, values in _vectors(batch.column(0)):
                size = values.shape[1]
                rows[size] += len(values)
                for i, found in measure(values):
                    totals[size, i] = totals[size, i] + found.astype(object)
        for (size, i), found in totals.items():
            count = len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([size] * count, pa.int32()), pa.array([i] * count, pa.int32()),
                 pa.array(range(i, i + count), pa.int32()), pa.array([rows[size]] * count, pa.int64()),
                 pa.array([Decimal(int(v)) for v in found], pa.decimal128(38, 0))],
                ["size", "i", "j", "rows", "total"])
    return (vectors.mapInArrow(run, _TOTALS).groupBy("size", "i", "j")
            .agg(F.sum("rows").alias("rows"), F.sum("total").alias("total")))


def fit_whitening(table: DataFrame, vector_col: str = "embedding",
                  components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of all whole vectors of a table; None if there are none."""
    vectors = table.select(F.col(vector_col).alias("vector"))
    sums = _totals(vectors, _sums).checkpoint()
    most = sums.where("j = 0").orderBy(F.desc("rows"), F.desc("size")).first()
    if most is None:
        return None
    n, size = most["rows"], most["size"]
    total = np.zeros(size, object)
    for row in sums.where(F.col("size") == size).toLocalIterator():
        total[row["j"]] = int(row["total"])
    centre = np.array([(2 * t + n) // (2 * n) for t in total], np.int64)
    rest = total - n * centre.astype(object)

    squares = np.zeros((size, size), object)
    for row in _totals(vectors, _squares(centre)).where(F.col("size") == size).toLocalIterator():
        squares[row["i"], row["j"]] = squares[row["j"], row["i"]] = int(row["total"])
    # n * n times the variance of each dimension and of each sum of two, in whole numbers.
    own = n * np.diagonal(squares) - rest * rest
    both = n * squares - (rest[:, None] + rest[None, :]) ** 2
    products = both - own[:, None] - own[None, :]
    np.fill_diagonal(products, 2 * own)
    covariance = (products / (2 * n * n)).astype(np.float64)

    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    varied = values > max(values[0], 0) * size * np.finfo(float).eps
    kept = np.flatnonzero(varied)[:components]
    return Whitening(n, centre, rest, values[kept], directions[:, kept],
                     float(np.trace(covariance)))


def _project(model: Whitening, grid: np.ndarray) -> np.ndarray:
    mean_rest = (model.rest / model.n).astype(np.float64)
    return ((grid - model.centre) - mean_rest) @ (model.components / np.sqrt(model.eigenvalues))


def _deviations(model: Whitening, grid: np.ndarray) -> list[int | None]:
    """Squared distance from the mean in units of 1/n, exactly; None beyond 64 bits."""
    n, centred = model.n, grid - model.centre
    centred = _exact(centred, min(_SMALL, (1 << 62) // (n * len(model.centre))))
    rest = model.rest if centred.dtype == object else model.rest.astype(np.int64)
    squares, cross = (centred * centred).sum(axis=1), (centred * rest).sum(axis=1)
    still = int((model.rest * model.rest).sum())
    exact = (n * n * int(a) - 2 * n * int(b) + still for a, b in zip(squares, cross, strict=True))
    return [v if v < 1 << 63 else None for v in exact]


def whiten(table: DataFrame, model: Whitening, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """(id, ``deviation``, ``whitened``) for every whole vector.

    ``whitened`` holds one value per component, largest variance first; ``deviation`` is the
    sum over dimensions of (n * grid value - the dimension's sum) squared, null where it
    exceeds 64 bits.
    """
    size = len(model.centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, grid in _vectors(batch.column(1)):
                if grid.shape[1] != size:
                    continue
                white = _project(model, grid)
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(_deviations(model, grid), pa.int64()),
                     pa.ListArray.from_arrays(offsets, white.ravel())],
                    [id_col, "deviation", "whitened"])

    schema = T.StructType([table.schema[id_col], T.StructField("deviation", T.LongType()),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return table.select(id_col, vector_col).mapInArrow(run, schema)


def identity_error(whitened: DataFrame, n: int, components: int) -> float:
    """Largest entry of the whitened values' covariance minus the identity, measured on all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components))
        for batch in batches:
            white = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, components)
            total += np.vstack([white.T @ white, white.sum(axis=0)])
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())],
                                         ["i", "j", "total"])

    total = np.zeros((components + 1, components))
    found = whitened.select("whitened").mapInArrow(run, "i long, j long, total double")
    for i, j, value in found.groupBy("i", "j").agg(F.sum("total")).toLocalIterator():
        total[i, j] = value / n
    covariance = total[:-1] - np.outer(total[-1], total[-1])
    return float(np.abs(covariance - np.eye(components)).max())


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along its whitened components, with what each component explains."""
    table = read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(table)
    count = 0 if model is None else len(model.eigenvalues)
    if not count:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, "
                                         "whitened double, explained double, identity_error double")
    white = whiten(table, model)
    error = identity_error(white, model.n, count)
    shares = F.array(*[F.lit(share) for share in model.explained])
    return (white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened", shares[F.col("at")].alias("explained"),
                    F.lit(error).alias("identity_error")))
