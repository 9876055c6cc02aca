"""Cutting repeated passages against a comparison of all windows."""

import random
from collections import Counter

import pytest

from salaria.llm import repeated_passages as rp

SCHEMA = "doc_id long, text string, kept string, n_words string"


def brute_force(rows, size):
    texts = [(text or "").encode().split() for _, text in rows]
    seen = Counter(tuple(w[i:i + size]) for w in texts for i in range(len(w) - size + 1))
    out = []
    for (doc_id, _), words in zip(rows, texts, strict=True):
        gone = set()
        for i in range(len(words) - size + 1):
            if seen[tuple(words[i:i + size])] > 1:
                gone.update(range(i, i + size))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((doc_id, len(words), len(gone), kept))
    return Counter(out)


def made_up_rows(seed):
    """Random texts over few and many words, with shared passages, runs and periods."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    shared = [" ".join(draw.choices(words, k=draw.randint(20, 120))) for _ in range(6)]
    rows = []
    for i in range(120):
        parts = [" ".join(draw.choices(words, k=draw.randint(0, 60)))]
        for _ in range(draw.randint(0, 3)):
            passage = draw.choice(shared).split()
            start = draw.randint(0, 15)
            parts += [" ".join(passage[start:len(passage) - draw.randint(0, 15)]),
                      " ".join(draw.choices(words, k=draw.randint(0, 9)))]
        rows.append((i, "\n".join(parts)))
    rows += [(200 + k, "a " * k) for k in (34, 35, 36, 50, 90)]
    rows += [(300 + k, "a b c " * k + "end") for k in (11, 12, 20, 40)]
    rows += [(400 + k, " ".join(draw.choices("xy", k=300))) for k in range(4)]
    rows += [(1, None), (None, None), (None, ""), (5, " \t\x0b "), (7, rows[7][1]), (None, rows[8][1]),
             (None, rows[8][1]), (9, "long " + "z" * 50_000), (10, shared[0] + " " + shared[0])]
    return rows


@pytest.mark.parametrize("size", [35, 50])
def test_equals_comparison_of_all_windows(spark, size, monkeypatch):
    rows = made_up_rows(size)
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], SCHEMA).repartition(3)
    got = rp.cut_repeated_passages(docs, size=size)
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept"]
    assert Counter(map(tuple, got.collect())) == brute_force(rows, size)


def test_no_rows(spark):
    assert rp.cut_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_stretches_get_equal_segments():
    draw = random.Random(3)
    passage = " ".join(f"p{draw.randint(0, 999)}" for _ in range(80))
    found = []
    for before in ("", "one two three ", "p1 p1 p1 p1 "):
        words = rp._Words(["other text", before + passage + " after", None])
        found.append(set(rp._segments(words, 35)[3].tolist()))
    assert len(found[0] & found[1] & found[2]) >= 3


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = rp.cut_repeated_passages(spark.read.parquet(f"{sf001}/documents.parquet"))
    assert Counter(map(tuple, got.collect())) == brute_force(rows, 35)
