"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from salaria.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a[i + 1:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i:] == b[i + 1:]


def brute_force(texts, letters=6, count=5, ratio=5):
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= letters and n >= count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def found(docs):
    return {tuple(r) for r in spelling.spelling_variants(docs).select(
        "word", "form", "root", "n", "n_near", "form_n").collect()}


def test_equals_comparison_of_all_pairs(spark):
    # Made-up words over few letters, so that many are one edit apart.
    draw = random.Random(5)
    words = {"".join(draw.choices("abÉé", k=draw.randint(5, 9))) for _ in range(500)}
    texts = [" ".join([w] * int(5 * 5 ** draw.uniform(0, 3))) for w in sorted(words)]
    texts += ["a" * k + " " for k in range(5, 40) for _ in range(6)]
    texts += ["Z" * 20_000, "z" * 19_999 + "y", "z" * 19_999] * 5
    texts += [None, "", "123 -- ", "colour Colour COLOUR colour, colour; color x colourful"] * 3
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    assert found(docs.repartition(4)) == brute_force(texts)


def test_no_rows_and_no_frequent_words(spark):
    assert found(spark.createDataFrame([], "text string")) == set()
    assert found(spark.createDataFrame([(None,), ("alone here",)], "text string")) == set()


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert found(docs) == brute_force([r.text for r in docs.select("text").collect()])
