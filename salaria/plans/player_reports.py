"""Raw player documents before and after loading: which fields they have, and squads by country."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salaria.functions.json import json_type, with_json
from salaria.plans.documents import parse_players
from salaria.session import new_run_dir
from salaria.sources.tables import read_table

_FIELDS = ["nombre", "nacionalidad", "posicion", "goles", "asistencias", "partidos", "lesiones"]


def schema_profile(docs: DataFrame, work_dir: str, id_col: str = "doc_id",
                   text_col: str = "doc") -> DataFrame:
    """Every path found in JSON texts, the types of its values, and how many documents hold each.

    The document itself is ``$``, a field ``<object>.<name>`` and a list element ``<list>[]``.
    Texts that are not exactly one JSON value are left out.  The documents are taken apart
    level by level; each level's objects and lists are stored under the new folder
    ``work_dir``, so a level reads only what the one before left to open.
    """
    spark = docs.sparkSession
    found = with_json(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("__text")),
                      "__text", "value").where(F.col("value").isNotNull()).select(
        "doc_id", F.lit("$").alias("path"), "value")
    levels = []
    while True:
        place = f"{work_dir}/level-{len(levels)}"
        found.withColumn("json_type", json_type(F.col("value"))).write.parquet(place)
        level = spark.read.parquet(place)
        levels.append(level.select("doc_id", "path", "json_type"))
        inner = level.where(F.col("json_type").isin("object", "array"))
        if inner.isEmpty():
            break
        step = F.when(F.col("json_type") == "array", "[]").otherwise(F.concat(F.lit("."), F.col("key")))
        found = inner.select("doc_id", "path", "json_type", "value").lateralJoin(
            spark.tvf.variant_explode(F.col("value").outer()).select(
                "key", F.col("value").alias("part"))).select(
            "doc_id", F.concat("path", step).alias("path"), F.col("part").alias("value"))
    # Values are counted within a document first, which also makes documents countable.
    held = (reduce(DataFrame.unionByName, levels).groupBy("path", "json_type", "doc_id")
            .agg(F.count("*").alias("n")))
    return held.groupBy("path", "json_type").agg(
        F.count("*").alias("n_docs"), F.sum("n").alias("n_values"), F.min("doc_id").alias("first_doc_id"))


SQUAD_SQL = """
WITH valid AS (SELECT CAST(doc AS JSON) AS j FROM player_docs WHERE json_valid(doc)),
fields AS (
    SELECT DISTINCT j->>'$.nombre' AS nombre, j->>'$.nacionalidad' AS nacionalidad, j->>'$.posicion' AS posicion,
           TRY_CAST(j->>'$.goles' AS INT) AS goles, TRY_CAST(j->>'$.asistencias' AS INT) AS asistencias,
           TRY_CAST(j->>'$.partidos' AS INT) AS partidos,
           CAST(j->'$.lesiones' AS STRUCT(lugar VARCHAR, descripcion VARCHAR, duracion VARCHAR)[]) AS lesiones
    FROM valid),
best AS (
    SELECT nacionalidad, nombre, goles, row_number() OVER (
        PARTITION BY nacionalidad ORDER BY goles DESC, nombre) AS place
    FROM fields WHERE nombre IS NOT NULL AND goles IS NOT NULL)
SELECT f.nacionalidad, count(*) AS players, CAST(coalesce(sum(f.goles), 0) AS BIGINT) AS goals,
       CAST(coalesce(sum(asistencias), 0) AS BIGINT) AS assists,
       count(*) FILTER (WHERE len(lesiones) > 0) AS injured,
       CAST(coalesce(sum(len(lesiones)), 0) AS BIGINT) AS injuries,
       any_value(b.nombre) AS top_scorer, any_value(b.goles) AS top_goals
FROM fields f LEFT JOIN best b ON b.place = 1 AND b.nacionalidad IS NOT DISTINCT FROM f.nacionalidad
GROUP BY f.nacionalidad
"""


def squad_report(players: DataFrame) -> DataFrame:
    """Players, goals, assists, injuries and top scorer of each nationality.

    ``players`` are parsed documents.  Invalid ones don't count, and documents equal in all
    known fields are one player.  Of several top scorers the first by name is given.
    """
    once = players.where("is_valid").select(*_FIELDS).distinct()
    injuries = F.when(F.col("lesiones").isNotNull(), F.size("lesiones")).otherwise(0)
    scorer = F.when(F.col("nombre").isNotNull() & F.col("goles").isNotNull(),
                    F.struct((-F.col("goles").cast("long")).alias("order"), "nombre", "goles"))

    def total(count):
        return F.coalesce(F.sum(count), F.lit(0)).cast("long")

    return once.groupBy("nacionalidad").agg(
        F.count("*").alias("players"), total("goles").alias("goals"), total("asistencias").alias("assists"),
        F.count_if(injuries > 0).alias("injured"), total(injuries).alias("injuries"),
        F.min(scorer).alias("best")).select(
        "nacionalidad", "players", "goals", "assists", "injured", "injuries",
        F.col("best.nombre").alias("top_scorer"), F.col("best.goles").alias("top_goals"))


# --------------------------------------------------------------------------- table jobs

def schema_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and types of all raw player documents."""
    return schema_profile(read_table(spark, data_dir, "player_docs"), new_run_dir(spark, "schema-profile"))


def squad_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squads by nationality from all raw player documents."""
    return squad_report(parse_players(read_table(spark, data_dir, "player_docs")))
