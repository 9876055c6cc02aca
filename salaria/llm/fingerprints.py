"""Merkle trees of documents: one root to compare, branches to find an edit.

A document consists of sections (between empty lines), these of paragraphs (lines).
Each paragraph has the digest of its text, each section that of its paragraphs'
digests, and the root that of the sections'.  Equal roots mean equal texts; where roots
differ, only branches with differing digests need a look.

Below the paragraphs lie short clauses.  Their hashes are part of the printed
fingerprint, so how alike two texts are can be told from fingerprints alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A clause ends at punctuation or a line's end, or after this many characters.
CLAUSE_CHARS = 30
_CLAUSES = rf"[^.,;:!?\n]{{1,{CLAUSE_CHARS}}}+[.,;:!?\n]*+|[.,;:!?\n]++"


def merkle_tree(text: Column) -> Column:
    """``root`` and ``sections`` (``digest``, ``paragraphs``) of a text; null counts as empty."""
    sections = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), lambda section: F.transform(
        F.split(section, "\n"), lambda paragraph: F.sha2(paragraph, 256)))
    nodes = F.transform(sections, lambda paragraphs: F.struct(
        F.sha2(F.array_join(paragraphs, ""), 256).alias("digest"), paragraphs.alias("paragraphs")))
    return F.struct(merkle_root(text).alias("root"), nodes.alias("sections"))


def merkle_root(text: Column) -> Column:
    """The root alone, without keeping the tree."""
    return F.sha2(F.array_join(F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n\n"),
        lambda section: F.sha2(F.array_join(F.transform(
            F.split(section, "\n"), lambda paragraph: F.sha2(paragraph, 256)), ""), 256)), ""), 256)


def edited_paragraphs(before: Column, after: Column) -> Column:
    """(``section``, ``paragraph``), from 0, of paragraphs of ``after`` that differ in ``before``.

    Paragraphs are compared by place; sections with equal digests are passed over whole.
    """
    def differing(section: Column, at: Column) -> Column:
        old = F.get(before["sections"], at)
        places = F.transform(section["paragraphs"], lambda digest, i: F.when(
            ~digest.eqNullSafe(F.get(old["paragraphs"], i)),
            F.struct(at.alias("section"), i.alias("paragraph"))))
        return F.when(~section["digest"].eqNullSafe(old["digest"]), F.array_compact(places)
                      ).otherwise(F.array())
    return F.flatten(F.transform(after["sections"], differing))


def clause_hashes(text: Column) -> Column:
    """The distinct 32-bit hashes of a text's clauses."""
    clauses = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_CLAUSES), F.lit(0))
    return F.array_distinct(F.transform(clauses, lambda c: F.shiftrightunsigned(F.xxhash64(c), 32)))


def fingerprint(root: Column, hashes: Column) -> Column:
    """Root and clause hashes as text: ``root:hash.hash...``, all in hexadecimal."""
    return F.concat(root, F.lit(":"), F.array_join(F.transform(hashes, F.hex), "."))


def likeness(hashes: Column, others: Column) -> Column:
    """Share of clauses that two texts have in common, from 0 to 1; two empty texts are alike."""
    total = F.size(hashes) + F.size(others)
    return F.when(total == 0, 1.0).otherwise(
        2 * F.size(F.array_intersect(hashes, others)) / total)
