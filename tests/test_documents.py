"""Document parsing, array predicates and batch appends (documents made up for the tests)."""

import datetime as dt
from decimal import Decimal as D

from salaria.plans import documents as M
from salaria.sources import tables as T

DOCS = [
    (1, 1, '{"nombre": "Ana", "nacionalidad": "Perú", "posicion": "Delantero", "goles": 3}'),
    (2, 1, '{"nombre": "Jos\\u00e9", "nacionalidad": "Per\\u00fa", "posicion": "Defensa", '
           '"goles": "7", "asistencias": 2, "partidos": 40, "dorsal": 9, '
           '"lesiones": [{"lugar": "Rodilla", "descripcion": "Esguince", "duracion": "2 semanas"}]}'),
    (3, 2, '{"nombre": "Luz", "goles": 1, "asistencias": 4'),
    (4, 2, '{"nombre": "Ana", "nacionalidad": "Perú", "posicion": "Delantero", "goles": 3}'),
]


def test_parse_players(spark):
    docs = spark.createDataFrame(DOCS, T.PLAYER_DOCS)
    rows = {r.doc_id: r for r in M.parse_players(docs).collect()}
    assert rows[1].goles == 3 and rows[1].asistencias is None and rows[1].lesiones is None
    assert not rows[1].has_asistencias and not rows[1].has_lesiones
    assert rows[2].nombre == "José" and rows[2].nacionalidad == "Perú" and rows[2].goles == 7
    assert rows[2].lesiones[0].lugar == "Rodilla" and rows[2].has_lesiones
    assert not rows[3].is_valid and rows[3].reason == "JSON_INVALIDO" and rows[3].nombre is None
    assert rows[4].is_valid and rows[4].nombre == "Ana"


def test_insert_batches_skips_written_lotes(spark, scratch):
    players = M.parse_players(spark.createDataFrame(DOCS, T.PLAYER_DOCS))
    target = f"{scratch}/collection"
    first = M.insert_batches(spark, players, target).count()
    again = M.insert_batches(spark, players, target).count()
    assert first == again == 3


def _listings(spark):
    def addr(market, country):
        return {"street": "x", "market": market, "country": country}

    rows = [
        ("1", "a", None, "Apartment", addr("M1", "Colombia"), ["TV", "TV", "wifi"],
         dt.datetime(2021, 3, 1), 3, D("10.00")),
        ("2", "b", None, "Apartment", addr("M1", "Colombia"), ["TV ", "Wifi"],
         dt.datetime(2022, 1, 1), 1, None),
        ("3", "c", None, "apartment", None, None, None, 0, D("5.00")),
        ("4", "d", None, "House", addr(None, "Chile"), [], dt.datetime(2027, 1, 1), 0, D("-1.00")),
        ("4", "e", None, "House", addr("M2", "Chile"), ["Cable TV"], None, 0, None),
    ]
    return spark.createDataFrame(rows, T.LISTINGS)


def test_array_predicates(spark):
    df = _listings(spark)
    assert {(r._id, r.n_matches) for r in M.elem_match(df).collect()} == {("1", 2)}
    assert {r._id for r in M.find_amenities(df).collect()} == {"1", "2"}
    totals = {r.market: (r.n_listings, r.total_price) for r in M.group_sum(df).collect()}
    assert totals == {"M1": (2, D("10.00")), None: (2, D("4.00")), "M2": (1, D("0.00"))}


def test_listing_checks(spark):
    got = {(r._id, r.reason) for r in M.classify_listings(_listings(spark)).collect()}
    assert got == {("1", None), ("2", None), ("3", None), ("4", "DUPLICATE_ID")}


def test_insert_batches_resumes_after_a_stop(spark, scratch):
    players = M.parse_players(spark.createDataFrame(DOCS, T.PLAYER_DOCS))
    target = f"{scratch}/collection"
    # A stopped load left only lote 1 in the collection.
    M.insert_batches(spark, players.filter("lote = 1"), target)
    rows = M.insert_batches(spark, players, target).collect()
    assert sorted(r.doc_id for r in rows) == [1, 2, 4]
    assert sorted(r.lote for r in rows) == [1, 1, 2]


def test_match_path_is_exact_equality_on_both_paths(spark):
    def addr(country):
        return {"street": "x", "market": "M", "country": country}

    rows = [
        ("1", "a", None, "House", addr("Colombia"), [], None, 0, D("1.00")),
        ("2", "b", None, "house", addr("Colombia"), [], None, 0, D("1.00")),
        ("3", "c", None, "House", addr("colombia "), [], None, 0, D("1.00")),
        ("4", "d", None, "House", addr(None), [], None, 0, D("1.00")),
        ("5", "e", None, "House", None, [], None, 0, D("1.00")),
        ("6", "f", None, "Apartment", addr("Colombia"), [], None, 0, D("1.00")),
    ]
    listings = spark.createDataFrame(rows, T.LISTINGS)
    got = M.match_path(listings, property_type="House", address__country="Colombia")
    assert [r["_id"] for r in got.collect()] == ["1"]


def test_only_invalid_json_is_rejected(spark):
    # Texts made up for the test: fields of other types, and text after the document.
    texts = {
        '{"nombre": "A", "lesiones": "none", "goles": 2.5, "partidos": true, "posicion": 4}':
            ("A", None, None, None, None),
        '{"nombre": "A", "goles": 1, "goles": " 2 ", "lesiones": [{"lugar": "pie", "duracion": 3}, 7]}':
            ("A", None, 2, None, [("pie", None, None), None]),
        '{"nombre": null, "partidos": 99999999999}': (None, None, None, None, None),
        "[1, 2]": (None,) * 5, " 5 ": (None,) * 5, "{}": (None,) * 5,
    }
    invalid = ['{"nombre": "B"} sobra', '{"nombre": "B"}{"nombre": "C"}', '{"nombre": "B"},{"nombre": "C"}',
               "{}],[{}", '{},"value":{}', "{}}", "", "  ", None, "{'a': 1}", '{"a": 01}', '{"a": 1']
    docs = spark.createDataFrame([(i, 1, t) for i, t in enumerate([*texts, *invalid])], T.PLAYER_DOCS)
    rows = M.parse_players(docs).orderBy("doc_id").collect()
    for row, want in zip(rows, texts.values()):
        injuries = row.lesiones and [i and tuple(i) for i in row.lesiones]
        assert (row.nombre, row.posicion, row.goles, row.partidos, injuries) == want
        assert row.is_valid and row.reason is None
    assert rows[2].has_partidos and not rows[2].has_lesiones and rows[0].has_lesiones
    assert {(r.is_valid, r.reason, r.nombre, r.has_lesiones) for r in rows[len(texts):]} == {
        (False, "JSON_INVALIDO", None, None)}


def test_listings_without_id_are_kept(spark):
    rows = spark.createDataFrame([(i, "n", None, "House", None, None, None, 0, None)
                                  for i in (None, None, "1")], T.LISTINGS)
    assert sorted(str(r.reason) for r in M.classify_listings(rows).collect()) == [
        "DUPLICATE_ID", "DUPLICATE_ID", "None"]
