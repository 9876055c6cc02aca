"""Near-duplicate documents: MinHash bands propose, full shingle sets confirm.

Documents are sets of word shingles.  The minima of many universal hash functions
over a set form its signature; equal runs of minima (bands) bring similar documents
into the same bucket.  Within a bucket every document is compared with the smallest
one, first by a finer signature and then by the full sets, and confirmed links are
joined into groups.  While many members of a bucket stay outside its largest group, they
are compared with another one of them.  Only what is then still left over is compared
with the whole bucket, block by block, so a bucket of thousands of copies costs about as
much as its rows and no task holds more than two blocks.

Documents with equal sets are one node throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salaria.llm.components import connected_components
from salaria.llm.corpus import read_corpus
from salaria.session import new_run_dir

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: 25 bands of 4 minima miss a pair at similarity 0.8 about twice in a million.
BANDS, ROWS = 25, 4
#: The fine signature holds one byte of this many minima.  Its share of equal bytes
#: strays from the similarity by 0.018 or so; pairs four times that below 0.8 are dropped.
FINE = 512
FINE_FLOOR = 0.73
#: Members of a block, about; blocks of a bucket are compared two at a time.
BLOCK_ROWS = 1024
#: How often a bucket with more than a block left over gets another center.
MORE_CENTERS = 6

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are runs without ASCII white space, A-Z counted as a-z.  A text of fewer words
    is one shingle of all its words; without words the set is empty.
    """
    split = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not split:
        return np.empty(0, np.uint64)
    if len(split) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(split))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    count = len(split) - words + 1
    mixed = np.zeros(count, np.uint64)
    for k in range(words):
        mixed = (mixed ^ hashes[k:k + count]) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


@lru_cache(maxsize=2)
def _hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and offsets of universal hash functions x -> (a x + b) >> 32, from a fixed seed."""
    draws = np.random.default_rng(count).integers(0, 1 << 63, (2, count, 1), np.int64)
    return draws[0].astype(np.uint64) * np.uint64(2) + np.uint64(1), draws[1].astype(np.uint64)


def minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """The minimum of each of ``count`` hash functions over a set that is not empty."""
    factors, offsets = _hash_functions(count)
    out = np.full(count, 0xFFFFFFFF, np.uint64)
    for start in range(0, len(shingles), 1024):
        hashed = shingles[None, start:start + 1024] * factors
        hashed += offsets
        # The high half decides the order, so it can be taken after the minimum.
        np.minimum(out, hashed.min(axis=1) >> np.uint64(32), out=out)
    return out


def buckets(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit bucket per band: its minima and its number, hashed."""
    rows = minima(shingles, BANDS * ROWS).reshape(BANDS, ROWS)
    out = np.arange(1, BANDS + 1, dtype=np.uint64) * _MIX
    for row in range(ROWS):
        out = (out ^ rows[:, row]) * _MIX
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingle_set(text.as_py(), words) for text in batch.column(1))
            rows = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), buckets(s))
                    if len(s) else (0, None, None) for s in sets]
            sizes, digests, found = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(found, pa.list_(pa.int64()))], ["id", "set_id", "n_shingles", "buckets"])
    return run


def _close_up(words: int):
    """Add the fine signature and all buckets to documents that may have near-copies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([minima(s, FINE).astype(np.uint8).tobytes()
                                           if len(s) else bytes(FINE) for s in sets], pa.binary()),
                 pa.array([buckets(s).tobytes() if len(s) else bytes(8 * BANDS)
                           for s in sets], pa.binary())], ["id", "text", "fine", "buckets"])
    return run


def _matrix(column, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def _confirm(words: int):
    """Pairs whose fine signatures, if given, agree and whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Many rows share a bucket's smallest document; its set is kept for the next row.
        build = lru_cache(maxsize=64)(lambda text: shingle_set(text, words))
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            agreeing = np.ones(batch.num_rows)
            if batch.num_columns > 4:
                agreeing = (_matrix(batch.column(4), np.uint8, FINE)
                            == _matrix(batch.column(5), np.uint8, FINE)).mean(axis=1)
            for row in np.flatnonzero(agreeing >= FINE_FLOOR):
                a, b = (build(batch.column(c)[row].as_py()) for c in (2, 3))
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep[row] = 100 * shared >= SIMILAR_PERCENT * (len(a) + len(b) - shared)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep))
    return run


def _links(pairs: DataFrame, near: DataFrame, words: int, signed: bool = True) -> DataFrame:
    """Those of the distinct pairs (``a``, ``b``) whose documents are similar enough.

    Without ``signed`` the fine signatures were compared before and stay behind.
    """
    columns = ["text", "fine"] if signed else ["text"]
    left, right = (near.select(F.col("id").alias(n), *[F.col(c).alias(f"{c}_{n}") for c in columns])
                   for n in ("a", "b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", *[f"{c}_{n}" for c in columns for n in ("a", "b")])
            .mapInArrow(_confirm(words), "a long, b long").checkpoint())


def _across_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of one bucket tile that lie in different groups and have similar signatures.

    Rows arrive sorted by bucket and tile.  A tile holds two blocks, told apart by
    ``second``, or one block that is compared with itself.  A pair that shares several
    buckets is reported for the first of them only.
    """
    def pairs(rows: pa.Table) -> pa.RecordBatch:
        ids, groups = rows["id"].to_numpy(), rows["component"].to_numpy()
        second = rows["second"].to_numpy()
        fine = _matrix(rows["fine"], np.uint8, FINE)
        places = _matrix(rows["buckets"], np.int64, BANDS)
        earlier = places[:, :int(np.argmax(places[0] == rows["bucket"][0].as_py()))]
        alone = not second.any()
        found = [np.empty((0, 2), np.int64)]
        for i in np.flatnonzero(~second):
            others = np.flatnonzero((groups != groups[i]) & (ids < ids[i] if alone else second))
            equal = np.bitwise_count((fine[others] == fine[i]).view(np.uint64)).sum(axis=1)
            others = others[equal >= FINE_FLOOR * FINE]
            others = others[~(earlier[others] == earlier[i]).any(axis=1)]
            found.append(np.stack([np.full(len(others), ids[i]), ids[others]], axis=1))
        both = np.concatenate(found)
        return pa.RecordBatch.from_arrays(
            [pa.array(both.max(axis=1, initial=-1 << 63)),
             pa.array(both.min(axis=1, initial=(1 << 63) - 1))], ["a", "b"])

    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held else rows
        keys = np.stack([rows["bucket"].to_numpy(), rows["tile"].to_numpy()])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield pairs(rows.slice(start, end - start))
        held = rows.slice(cuts[-1])
    if held:
        yield pairs(held)


def _open_buckets(members: DataFrame, components: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members with their group, and the buckets holding several groups.

    Of each such bucket: its ``largest`` group, that group's members (``inside``) and the
    others (``outside``).
    """
    grouped = members.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "bucket", F.coalesce("component", "id").alias("component"))
    # Stored before it is joined: Spark splits a hot bucket only between two plain shuffles.
    mixed = grouped.groupBy("bucket", "component").count().groupBy("bucket").agg(
        F.max_by("component", "count").alias("largest"), F.max("count").alias("inside"),
        F.sum("count").alias("size"), F.count("*").alias("groups")).where(
        "size > 2 and groups > 1").select(
        "bucket", "largest", "inside", (F.col("size") - F.col("inside")).alias("outside"))
    return grouped, mixed.checkpoint()


def _center_pairs(grouped: DataFrame, crowded: DataFrame) -> DataFrame:
    """Pairs of one member outside its bucket's largest group with all others outside it."""
    left_over = grouped.join(crowded, "bucket").where("component != largest").select(
        "bucket", "id", "component")
    centers = left_over.groupBy("bucket").agg(
        F.min_by("id", F.xxhash64("id")).alias("center"),
        F.min_by("component", F.xxhash64("id")).alias("own")).checkpoint()
    return (left_over.join(centers, "bucket").where("component != own")
            .select(F.greatest("id", "center").alias("a"), F.least("id", "center").alias("b"))
            .distinct())


def _tiles(grouped: DataFrame, mixed: DataFrame) -> DataFrame:
    """A row for each tile in which a member is compared.

    The members outside a bucket's largest group fill its first blocks, that group the
    rest.  Each of the first blocks meets itself and every later block.
    """
    left_over = F.col("component") != F.col("largest")
    first, rest = (F.ceil(F.col(c) / BLOCK_ROWS) for c in ("outside", "inside"))
    own = F.when(left_over, F.pmod(F.xxhash64("id"), first)).otherwise(
        first + F.pmod(F.xxhash64("id"), rest))
    return (grouped.join(mixed, "bucket")
            .withColumn("own", own).withColumn("blocks", first + rest)
            .withColumn("other", F.explode(F.sequence(
                F.lit(0).cast("long"), F.when(left_over, first + rest).otherwise(first) - 1)))
            .select("bucket", "id", "component", (F.col("other") < F.col("own")).alias("second"),
                    (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
                    .alias("tile")))


def _open_pairs(grouped: DataFrame, mixed: DataFrame, near: DataFrame,
                tested: DataFrame) -> DataFrame:
    """Pairs in one bucket but not yet in one group that were never compared."""
    placed = _tiles(grouped, mixed).join(near.select("id", "fine", "buckets"), "id")
    return (placed.repartition("bucket", "tile").sortWithinPartitions("bucket", "tile")
            .select("bucket", "tile", "id", "component", "second", "fine", "buckets")
            .mapInArrow(_across_groups, "a long, b long").distinct()
            .join(tested, ["a", "b"], "left_anti"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id``, ``n_shingles``, ``component_id``, ``kept``) per row of ``docs``.

    Two documents are linked when their shingle sets share at least 80 percent of
    their union; a component is everything reachable over links, named by its smallest
    id, and ``kept`` marks the row with that id.  Null, empty and blank texts have
    no shingles and are linked with nothing.  Rows sharing an id are one document
    holding all their texts; a row without an id is kept and belongs to no component.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    (texts.mapInArrow(_sketch(shingle_words),
                      "id long, set_id binary, n_shingles long, buckets array<long>")
     .write.parquet(f"{work}/sketches"))
    sketches = spark.read.parquet(f"{work}/sketches")

    # Equal sets become one node, the smallest id among them.
    sets = sketches.where("set_id is not null and id is not null").groupBy("set_id").agg(
        F.min("id").alias("node")).checkpoint()
    (sketches.join(sets.withColumnRenamed("node", "id"), ["set_id", "id"], "left_semi")
     .select("id", F.explode("buckets").alias("bucket")).distinct()
     .write.parquet(f"{work}/bands"))
    bands = spark.read.parquet(f"{work}/bands")
    # Stored before it is joined: Spark splits a hot bucket only between two plain shuffles.
    shared = bands.groupBy("bucket").agg(
        F.min("id").alias("center"), F.count("*").alias("size")).where("size > 1").checkpoint()
    members = bands.join(shared, "bucket").select("bucket", "id", "center").checkpoint()

    # Whole texts are read again only for documents that share a bucket.
    (texts.join(members.select("id").distinct(), "id", "left_semi")
     .dropDuplicates(["id", "text"])
     .mapInArrow(_close_up(shingle_words), "id long, text string, fine binary, buckets binary")
     .write.parquet(f"{work}/near"))
    near = spark.read.parquet(f"{work}/near")
    proposed = members.where("id != center").select(
        F.col("id").alias("a"), F.col("center").alias("b")).distinct().checkpoint()
    links = _links(proposed, near, shingle_words)
    components = connected_components(links, "a", "b").checkpoint()

    grouped, mixed = _open_buckets(members, components)
    for _ in range(MORE_CENTERS):
        crowded = mixed.where(F.col("outside") > BLOCK_ROWS)
        if crowded.isEmpty():
            break
        pairs = _center_pairs(grouped, crowded).join(proposed, ["a", "b"], "left_anti").checkpoint()
        proposed = proposed.unionByName(pairs)
        found = _links(pairs, near, shingle_words)
        if found.isEmpty():
            break
        links = links.unionByName(found)
        components = connected_components(links, "a", "b").checkpoint()
        grouped, mixed = _open_buckets(members, components)

    more = _open_pairs(grouped, mixed, near, proposed).checkpoint()
    if not more.isEmpty():
        links = links.unionByName(_links(more, near, shingle_words, signed=False))
        components = connected_components(links, "a", "b").checkpoint()

    of_set = (sets.join(components, "node", "left")
              .select("set_id", F.coalesce("component", "node").alias("component")))
    return (sketches.join(of_set, "set_id", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def near_duplicate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-copies of every document by shingles of four words, and the one to keep."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir), shingle_words=4)
    return groups.withColumnRenamed("id", "doc_id")
