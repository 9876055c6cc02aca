"""Fields of raw JSON documents and squad totals."""

import glob
import json
from collections import defaultdict

import duckdb
import pytest

from salaria.plans import player_reports as R
from salaria.plans.documents import parse_players
from salaria.sources.tables import read_table
from tests.helpers import duck_rows, rows_of


def profile_of(rows):
    """The same profile by walking through each document in Python."""
    seen = defaultdict(lambda: defaultdict(int))

    def walk(doc_id, path, value):
        kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
        seen[path, kinds.get(type(value), "number")][doc_id] += 1
        if isinstance(value, dict):
            for name, part in value.items():
                walk(doc_id, f"{path}.{name}", part)
        elif isinstance(value, list):
            for part in value:
                walk(doc_id, f"{path}[]", part)

    for doc_id, text in rows:
        try:
            walk(doc_id, "$", json.loads(text))
        except (TypeError, ValueError):
            pass
    return sorted(((*key, len(docs), sum(docs.values()), min(docs)) for key, docs in seen.items()), key=repr)


@pytest.mark.parametrize("place", ["sf0001", "sf001", "odd"])
def test_profile_of_player_documents(spark, request, place):
    folder = request.getfixturevalue(place)
    rows = [tuple(r) for r in read_table(spark, folder, "player_docs").select("doc_id", "doc").collect()]
    assert rows_of(R.schema_profile_job(spark, folder)) == profile_of(rows)


def test_profile_of_any_json(spark, scratch):
    texts = ['{"a.b": 1, "a": {"b": "x", "B": null}}', "[[1, 2.5, true], [], {}]", ' "text" ', "7", "null",
             '{"a": 1, "a": "last"}', '{"\\u00e9": [{"deep": [[{"er": 1e300}]]}]}', "{} {}", "", None, "{broken"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, doc string")
    assert rows_of(R.schema_profile(docs, f"{scratch}/any")) == profile_of(enumerate(texts))
    assert R.schema_profile(docs.limit(0), f"{scratch}/none").count() == 0


@pytest.mark.parametrize("place", ["sf0001", "sf001", "odd"])
def test_squads_agree_with_sql(spark, request, place):
    folder = request.getfixturevalue(place)
    con = duckdb.connect()
    (file,) = glob.glob(f"{folder}/player_docs.parquet")
    con.execute(f"create view player_docs as select * from '{file}'")
    assert rows_of(R.squad_report_job(spark, folder)) == duck_rows(con, R.SQUAD_SQL)


def test_equal_players_count_once(spark):
    texts = ['{"nombre": "B", "nacionalidad": "X", "goles": 2}', '{"goles": "2", "nombre": "B", "nacionalidad": "X"}',
             '{"nombre": "A", "nacionalidad": "X", "goles": 2, "lesiones": [{}, {}]}', '{"goles": 9}', "{"]
    docs = spark.createDataFrame([(i, 1, t) for i, t in enumerate(texts)], "doc_id long, lote int, doc string")
    assert rows_of(R.squad_report(parse_players(docs))) == sorted([
        ("X", 2, 4, 0, 1, 2, "A", 2), (None, 1, 9, 0, 0, 0, None, None)], key=repr)
