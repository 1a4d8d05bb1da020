"""Fingerprints of documents that show whether two texts are equal and, if not, where they differ.

A text is a tree: sections are divided by empty lines, paragraphs by line
breaks, and phrases are a few words each. Every section and paragraph carries a
hash of all that lies below it and the root a hash of them all (a Merkle tree).
Two texts are compared from the root down: equal branches count as a whole, and
only differing paragraphs are opened. The fingerprint is the tree written as
text, about a third of the document's length:

    <root>/<section>,<paragraph><phrase><phrase>...,<paragraph>.../<section>,...

Only built-in functions run here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PHRASE_WORDS = 6

#: Paragraphs with fewer characters have phrases of a single word.
SHORT_PARAGRAPH = 120

#: Hexadecimal digits of a section's or paragraph's hash, and of a phrase's.
BRANCH_DIGITS = 16
PHRASE_DIGITS = 6


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _hash(value: Column, digits: int) -> Column:
    """The last ``digits`` of a 64-bit hash; its first bit is set, so that it always has 16."""
    return F.right(F.hex(F.xxhash64(value).bitwiseOR(F.lit(-1 << 63))), F.lit(digits))


def _phrases(paragraph: Column) -> Column:
    """The hashes of a paragraph's phrases in a row; every character belongs to one phrase."""
    def cut(words: int) -> Column:
        return F.regexp_extract_all(paragraph, F.lit(rf"(?:\s*+\S++){{1,{words}}}+\s*+|\s++"), F.lit(0))
    phrases = F.when(F.length(paragraph) < SHORT_PARAGRAPH, cut(1)).otherwise(cut(PHRASE_WORDS))
    return F.array_join(F.transform(phrases, lambda p: _hash(p, PHRASE_DIGITS)), "")


def fingerprint(text: Column) -> Column:
    """The tree of ``text`` as a string; NULL counts as empty.

    Equal texts have equal fingerprints. Others have different ones, unless
    the 64-bit hashes of two different branches happen to agree.
    """
    def branch(section: Column) -> Column:
        leaves = F.transform(F.split(section, "\n"), lambda p: F.concat(_hash(p, BRANCH_DIGITS), _phrases(p)))
        return F.concat(F.lit("/"), _hash(section, BRANCH_DIGITS), F.lit(","), F.array_join(leaves, ","))

    tree = F.array_join(F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), branch), "")
    return _let(tree, lambda t: F.concat(F.sha2(t, 256).substr(1, 2 * BRANCH_DIGITS), t))


def _paragraphs(tree: Column) -> Column:
    """The paragraphs of a fingerprint in their order, each with its phrases."""
    branches = F.split(F.regexp_replace(tree, f"/[0-9A-F]{{{BRANCH_DIGITS}}}", ""), ",")
    return F.slice(branches, F.lit(2), F.size(branches))


def _opened(branches: Column) -> Column:
    """The distinct phrases of some paragraphs."""
    cut = lambda p: F.regexp_extract_all(p.substr(F.lit(BRANCH_DIGITS + 1), F.length(p)), F.lit(f".{{{PHRASE_DIGITS}}}"), F.lit(0))
    return F.array_distinct(F.flatten(F.transform(branches, cut)))


def likeness(tree: Column, other: Column) -> Column:
    """The share, from 0 to 1, of phrases that two fingerprints have in common; 1 only if they are equal.

    Repeated paragraphs and phrases count once. NULL if a fingerprint is.
    """
    def compared(sides: Column) -> Column:
        shared = F.array_intersect(sides["a"], sides["b"])
        equal = F.aggregate(shared, F.lit(0), lambda n, p: n + ((F.length(p) - BRANCH_DIGITS) / PHRASE_DIGITS).cast("int"))
        rest = F.struct(equal.alias("equal"), _opened(F.array_except(sides["a"], sides["b"])).alias("a"),
                        _opened(F.array_except(sides["b"], sides["a"])).alias("b"))
        return _let(rest, lambda r: F.coalesce(F.try_divide(
            2 * (r["equal"] + F.size(F.array_intersect(r["a"], r["b"]))), 2 * r["equal"] + F.size(r["a"]) + F.size(r["b"])), F.lit(0.0)))

    below_one = F.lit(1 - 2.0 ** -20)
    return F.when(tree == other, F.lit(1.0)).when(tree.isNotNull() & other.isNotNull(), F.least(below_one, _let(
        F.struct(_paragraphs(tree).alias("a"), _paragraphs(other).alias("b")), compared)))


def edited_paragraphs(tree: Column, other: Column) -> Column:
    """The numbers (from 0) of the paragraphs of ``tree`` that ``other`` does not have; empty lines between sections do not count."""
    def located(sides: Column) -> Column:
        missing = F.transform(sides["a"], lambda p, i: F.when(~F.array_contains(sides["b"], p), i))
        return F.filter(missing, lambda i: i.isNotNull())

    return _let(F.struct(_paragraphs(tree).alias("a"), _paragraphs(other).alias("b")), located)


def fingerprints(documents: DataFrame) -> DataFrame:
    """``documents`` with the ``fingerprint`` of each ``text``; a column of that name is replaced."""
    return documents.withColumn("fingerprint", fingerprint(F.col("text")))
