"""Spelling variants: words that differ by one character, with the common form each rare one stands for.

Words are compared many at a time. For a set of words, a bitset per position and
letter says which of them have that letter there. Reading a word letter by
letter, a few operations on whole bitsets keep track of the words that agree so
far, and of those that agree but for one replaced, added or missing character;
the latter two look at the positions beside the current one.

So that no set holds the whole vocabulary, words are first grouped by what a
single edit leaves alone: cut into blocks of ``BLOCK`` characters, two near words
agree in all blocks but one. A group's members differ only within one short
block, which bounds their number by the alphabet and not by the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.tokens import runs_up_to
from patronage.sources.scratch import scratch_table

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_CHARACTERS = 7
MIN_OCCURRENCES = 2

#: A word stands for a near one that occurs so many times as often.
DOMINANCE = 10

BLOCK = 3

#: Words with more blocks than this have larger ones instead.
MOST_BLOCKS = 32

#: Words whose bitsets are made together.
WORDS_AT_ONCE = 2048

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` and ``n`` for words of enough characters that occur often enough; only A to Z are lower-cased."""
    words = F.regexp_extract_all(F.translate("text", CAPITALS, CAPITALS.lower()), F.lit(LETTERS), F.lit(0))
    long = documents.select(F.explode(F.filter(words, lambda w: F.length(w) >= MIN_CHARACTERS)).alias("word"))
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_OCCURRENCES)


def _untouched(longer: int) -> Column:
    """Hashes of what is left of ``word`` when one block is edited, for each block.

    The word is the ``longer`` of two by 0 or 1 characters.
    """
    length = F.length("word") - longer
    size = F.greatest(F.lit(BLOCK), F.ceil(length / MOST_BLOCKS)).cast("int")
    blocks = F.sequence(F.lit(0), F.floor((length - 1) / size).cast("int"))
    return F.transform(blocks, lambda b: F.xxhash64(
        length, b, F.substring("word", F.lit(1), b * size), F.substring("word", (b + 1) * size + longer + 1, length)))


class LetterIndex:
    """Finds the words that are one edit away from a given one."""

    def __init__(self, words: list[str]):
        self.words = words
        self.all = (1 << len(words)) - 1
        self.letters: dict[tuple[int, str], int] = defaultdict(int)
        self.lengths: dict[int, int] = defaultdict(int)
        for i, word in enumerate(words):
            self.lengths[len(word)] |= 1 << i
            for place in enumerate(word):
                self.letters[place] |= 1 << i

    def near(self, word: str) -> list[str]:
        """The indexed words that differ from ``word`` by exactly one replaced, added or missing character."""
        letters = self.letters
        equal, replaced, added, missing = self.all, 0, 0, 0
        for i, letter in enumerate(word):
            here = letters.get((i, letter), 0)
            added = (added | equal) & letters.get((i + 1, letter), 0)
            missing = missing & letters.get((i - 1, letter), 0) | equal
            replaced = replaced & here | equal & ~here
            equal &= here
        n = len(word)
        found = replaced & self.lengths.get(n, 0) | (added | equal) & self.lengths.get(n + 1, 0) | missing & self.lengths.get(n - 1, 0)
        out = []
        while found:
            lowest = found & -found
            out.append(self.words[lowest.bit_length() - 1])
            found ^= lowest
        return out


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word`` and ``near`` of distinct values of ``word`` one edit apart, each pair both ways."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("members").to_pylist()
            for part in runs_up_to([len(g) for g in groups], WORDS_AT_ONCE):
                members = sorted({w for g in groups[part] for w in g})
                index = LetterIndex(members)
                pairs = [(w, near) for w in members for near in index.near(w)]
                yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)], ["word", "near"])

    keys = F.concat(_untouched(0), F.when(F.length("word") > 1, _untouched(1)).otherwise(F.array()))
    groups = words.select("word", F.explode(keys).alias("rest")).groupBy("rest").agg(F.collect_set("word").alias("members"))
    return groups.where(F.size("members") > 1).mapInArrow(compared, "word string, near string").distinct()


def common_forms(words: DataFrame, near: DataFrame) -> DataFrame:
    """``words`` (``word``, ``n``) with ``n_near``, the ``form`` each stands for and that form's ``form_n``.

    The form is the near word with the largest ``n``, of several the first in
    code-point order, if it dominates the word.
    """
    counted = near.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = counted.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("near"))).alias("best"))
    dominated = -F.col("best.rank") >= DOMINANCE * F.col("n")
    return words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(dominated, F.col("best.near")).alias("form"), F.when(dominated, -F.col("best.rank")).alias("form_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` with the ``root`` at the end of each word's chain of forms.

    Counts grow along a chain by ``DOMINANCE`` at least, so it has no circle and
    no more links than the largest count has digits. Every step halves what is left.
    """
    links = scratch_table(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if links.join(ahead, "root", "left_semi").isEmpty():
            break
        links = scratch_table(links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Every frequent enough word of ``text`` with its near words and common form.

    Returns ``word``, ``form`` (NULL if none dominates it), ``root`` (where the
    forms lead in the end, the word itself if nowhere), ``n``, ``n_near`` and
    ``form_n``. NULL and empty texts have no words; an empty table gives no rows.
    """
    words = scratch_table(word_counts(documents))
    forms = scratch_table(common_forms(words, near_words(words)))
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
