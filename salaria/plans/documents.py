"""Queries over nested documents: listings with embedded addresses and amenity
arrays, and raw player JSON documents loaded batch by batch.

Nested fields stay Spark structs and arrays, so filters on ``address.market``
or ``first_review`` reach the Parquet reader and only the touched leaves are
read.  Array predicates use higher-order functions evaluated in the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from salaria.functions import dec, ntz_literal
from salaria.functions.json import has_field, json_int, json_text, json_type, with_json
from salaria.session import new_run_dir
from salaria.sources.tables import read_table

AS_OF = dt.date(2026, 6, 30)

# --------------------------------------------------------------------------- listings

def match_path(df: DataFrame, **conditions) -> DataFrame:
    """Equality on top-level or dotted paths, all conditions together (``a__b`` is ``a.b``)."""
    cond = F.lit(True)
    for path, value in conditions.items():
        cond = cond & (F.col(path.replace("__", ".")) == F.lit(value))
    return df.filter(cond)


def year_range(field: str, year: int) -> Column:
    """``year(field) == year`` written as a half-open range the scan can prune on."""
    start = dt.datetime(year, 1, 1)
    end = dt.datetime(year + 1, 1, 1)
    c = F.col(field)
    return (c >= ntz_literal(start)) & (c < ntz_literal(end))


def find_market_year(listings: DataFrame, country: str = "Colombia", market: str = "Puerto Alondra",
                     as_of: dt.date = AS_OF, years_ago: int = 5) -> DataFrame:
    """Listings in a country and market first reviewed ``years_ago`` calendar years before as_of."""
    year = as_of.year - years_ago
    rows = listings.filter((F.col("address.country") == country)
                           & (F.col("address.market") == market)
                           & year_range("first_review", year))
    return rows.select("_id", "name", "property_type",
                       F.col("address.country").alias("country"),
                       F.col("address.market").alias("market"), "first_review", "price")


def elem_match(listings: DataFrame, field: str = "amenities", value: str = "TV") -> DataFrame:
    """Listings whose array holds an element equal to ``value``, with how many times it does."""
    hits = F.size(F.filter(F.col(field), lambda x: x == F.lit(value)))
    return (listings.filter(F.array_contains(F.col(field), value))
            .select("_id", hits.cast("int").alias("n_matches")))


def find_amenities(listings: DataFrame, property_type: str = "Apartment",
                   any_of: tuple[str, ...] = ("TV", "Wifi")) -> DataFrame:
    """Listings of a property type offering any of the amenities, projected to the amenities."""
    wanted = F.exists(F.col("amenities"), lambda x: x.isin(*any_of))
    return (listings.filter((F.col("property_type") == property_type)
                            & F.coalesce(wanted, F.lit(False)))
            .select("_id", "amenities", "property_type"))


def group_sum(listings: DataFrame, key: str = "address.market", value: str = "price") -> DataFrame:
    """Total of ``value`` per nested key; a missing key forms one group; no values give 0."""
    return listings.groupBy(F.col(key).alias("market")).agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.coalesce(F.sum(value), dec(0)).cast("decimal(22,2)").alias("total_price"))


def classify_listings(listings: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Every listing with ``is_valid`` and the first failing check as ``reason``.

    Repeated ids (all copies), negative prices and reviews after ``as_of`` are
    rejected; missing optional fields are fine.
    """
    # Only repeated ids are joined back, so the documents themselves need not be shuffled.
    copies = listings.groupBy("_id").agg(F.count(F.lit(1)).alias("_copies")).where(
        "_copies > 1").withColumnRenamed("_id", "_repeated")
    after = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    reason = (F.when(F.col("_copies").isNotNull(), "DUPLICATE_ID")
              .when(F.col("price") < dec(0), "BAD_PRICE")
              .when(F.col("first_review") >= ntz_literal(after), "FUTURE_REVIEW"))
    return (listings.join(copies, F.col("_id").eqNullSafe(F.col("_repeated")), "left")
            .withColumn("reason", reason)
            .withColumn("is_valid", F.col("reason").isNull())
            .drop("_copies", "_repeated"))


def load_listings(spark: SparkSession, listings: DataFrame, out_dir: str,
                  as_of: dt.date = AS_OF) -> DataFrame:
    """Write valid listings (nested fields kept) and quarantined ones with their reason.

    One pass: rows are written once, partitioned by ``quality`` (``valid`` or
    ``rejected``).  Returns the per-listing verdicts read back from the output.
    """
    classified = classify_listings(listings, as_of).withColumn(
        "quality", F.when(F.col("is_valid"), "valid").otherwise("rejected"))
    classified.write.mode("errorifexists").partitionBy("quality").parquet(out_dir)
    return spark.read.parquet(out_dir).select("_id", "is_valid", "reason")


# --------------------------------------------------------------------------- players

def parse_players(docs: DataFrame) -> DataFrame:
    """Typed player rows from raw JSON text; invalid JSON is kept with ``is_valid`` false.

    Only the text's validity decides: missing fields and fields of another type are NULL and
    unknown fields are ignored.  A number given as a quoted digit string is read as its
    integer; ``\\u`` escapes decode like raw text; of repeated fields the last counts.
    ``has_<field>`` tells whether the document carried the field.
    """
    player = F.col("player")

    def injury(value: Column) -> Column:
        return F.when(json_type(value) == "object", F.struct(
            *[json_text(value, f"$.{name}").alias(name) for name in ("lugar", "descripcion", "duracion")]))

    injuries = F.transform(F.try_variant_get(player, "$.lesiones", "array<variant>"), injury)
    valid = player.isNotNull()
    return with_json(docs, "doc", "player").select(
        "doc_id", "lote",
        *[json_text(player, f"$.{name}").alias(name) for name in ("nombre", "nacionalidad", "posicion")],
        *[json_int(player, f"$.{name}").alias(name) for name in ("goles", "asistencias", "partidos")],
        injuries.alias("lesiones"), valid.alias("is_valid"),
        F.when(~valid, "JSON_INVALIDO").alias("reason"),
        *[F.when(valid, has_field(player, f"$.{name}")).alias(f"has_{name}")
          for name in ("asistencias", "partidos", "lesiones")])


def ingest_players(spark: SparkSession, docs: DataFrame, out_dir: str) -> DataFrame:
    """Write parsed players and quarantine invalid documents in one partitioned write."""
    parsed = parse_players(docs).withColumn(
        "quality", F.when(F.col("is_valid"), "valid").otherwise("rejected"))
    parsed.write.mode("errorifexists").partitionBy("quality").parquet(out_dir)
    return spark.read.parquet(out_dir).drop("quality")


def insert_batches(spark: SparkSession, players: DataFrame, collection_dir: str) -> DataFrame:
    """Append valid players lote by lote, in increasing order, each document once.

    What is missing is decided per document, so a lote that was only partly written
    is completed by the next call.
    """
    new = players.filter(F.col("is_valid")).select(
        "doc_id", "lote", "nombre", "nacionalidad", "posicion", "goles", "asistencias",
        "partidos", "lesiones", "has_asistencias", "has_partidos", "has_lesiones")
    try:
        existing = spark.read.parquet(collection_dir).select("doc_id")
    except AnalysisException:
        existing = new.select("doc_id").limit(0)
    new = new.join(existing, "doc_id", "left_anti")
    # Stored by lote, so that appending one reads only its own documents.
    waiting = f"{new_run_dir(spark, 'player-batches')}/new"
    new.write.partitionBy("lote").parquet(waiting)
    new = spark.read.schema(new.schema).parquet(waiting)
    for row in new.select("lote").distinct().orderBy("lote").toLocalIterator():
        (new.filter(F.col("lote").eqNullSafe(row["lote"]))
         .write.mode("append").partitionBy("lote").parquet(collection_dir))
    if new.isEmpty():
        new.write.mode("append").partitionBy("lote").parquet(collection_dir)
    return spark.read.parquet(collection_dir)


# --------------------------------------------------------------------------- table jobs

def listings_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate listings, writing valid and quarantined documents to a new location."""
    return load_listings(spark, read_table(spark, data_dir, "listings"),
                         new_run_dir(spark, "listings-load"))


def find_market_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colombian listings in Puerto Alondra first reviewed in 2021."""
    return find_market_year(read_table(spark, data_dir, "listings"))


def elem_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with an amenity exactly equal to 'TV'."""
    return elem_match(read_table(spark, data_dir, "listings"))


def find_amenities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apartments offering TV or Wifi."""
    return find_amenities(read_table(spark, data_dir, "listings"))


def match_path_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Houses whose embedded address is in Colombia: one top-level and one dotted path."""
    return match_path(read_table(spark, data_dir, "listings"), property_type="House",
                      address__country="Colombia").select(
        "_id", "name", "property_type", "address.country", "address.market", "price")


def group_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total listing price per market."""
    return group_sum(read_table(spark, data_dir, "listings"))


def player_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw player documents, writing players and quarantined documents."""
    out = ingest_players(spark, read_table(spark, data_dir, "player_docs"),
                         new_run_dir(spark, "players-ingest"))
    return out.select("doc_id", "lote", "nombre", "nacionalidad", "posicion", "goles",
                      "asistencias", "partidos", "lesiones", "is_valid", "reason")


def insert_many_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the parsed player batches into one new collection, lote by lote."""
    players = parse_players(read_table(spark, data_dir, "player_docs"))
    collection = insert_batches(spark, players, f"{new_run_dir(spark, 'players')}/collection")
    return collection.select("doc_id", "lote", "nombre", "goles", "asistencias", "partidos",
                             "has_asistencias", "has_partidos", "has_lesiones")
