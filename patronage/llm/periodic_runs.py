"""Stretches of text that repeat with a fixed period, such as looped output and copied menus.

A run is a stretch of consecutive words that has a smallest period ``q``, holds
at least two periods and ``MIN_WORDS`` words, and cannot be extended. The words
of many texts lie in one array, each text closed by a word of its own, and
numpy works on all of them at once.

* Periods below ``DIRECT_PERIODS`` are found by comparing the array with
  itself, shifted by each of them.
* Longer periods are found scale by scale, each twice the one before. Of every
  window of hashed word sequences the smallest hash is retained (a minimizer).
  Inside a run the window a period later has the same smallest hash, so equal
  minimizers at a distance of that scale are where a run may be. It is then
  extended word by word.
* Sequences that lie inside a run of a much shorter period repeat too often to
  be minimizers. A run made of those alone consists of two touching runs of one
  short period, and those are few: every possible distance between them is tried.

So no run is missed, and none is reported without having been compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.shingles import mixed
from patronage.llm.tokens import runs_up_to

MIN_WORDS = 12
DIRECT_PERIODS = 64

#: Bytes of text searched at a time; a longer text is searched alone.
BYTES_AT_ONCE = 4_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every stretch of true values."""
    edges = np.flatnonzero(np.diff(flags.view("i1"), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _extended(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``period`` apart are equal, with the last period in it."""
    def reach(step: int) -> int:
        length, block = 0, 32
        while True:
            a = words[at + length:at + length + block] if step > 0 else words[max(at - length - block, 0):at - length][::-1]
            b = words[at + length + period:at + length + period + block] if step > 0 else \
                words[max(at - length - block, 0) + period:at - length + period][::-1]
            a = a[:len(b)]
            different = np.flatnonzero(a != b)
            if len(different) or len(a) < block:
                return length + (int(different[0]) if len(different) else len(a))
            length += block
            block *= 2
    return at - reach(-1), at + reach(1) + period


def _window_minimizers(values: np.ndarray, width: int) -> np.ndarray:
    """Positions of the first smallest value of every window; windows of nothing but the largest value have none."""
    hidden = np.iinfo("u8").max
    keys = np.where(values == hidden, hidden, (values & ~np.uint64(0xFFFFFFFF)) | np.arange(len(values), dtype="u8"))
    blocks = np.concatenate([keys, np.full(-len(keys) % width, hidden)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:len(keys) - width + 1], ahead[width - 1:len(keys)])
    least = least[least != hidden]
    return (least[np.flatnonzero(np.diff(least, prepend=hidden))] & np.uint64(0xFFFFFFFF)).astype("i8")


def _equal_minimizers(hashes: np.ndarray, size: int, found: np.ndarray, scale: int) -> Iterator[tuple[int, int]]:
    """Position and distance of equal minimizers that are ``scale`` to twice that apart."""
    short = found[(found[:, 2] <= size // 4) & (found[:, 1] - found[:, 0] >= size)]
    covered = np.zeros(len(hashes) + 1, "i4")
    np.add.at(covered, short[:, 0], 1)
    np.add.at(covered, short[:, 1] - size + 1, -1)
    hidden = np.cumsum(covered[:-1]) > 0
    kept = _window_minimizers(np.where(hidden, np.iinfo("u8").max, hashes), scale // 4)
    kept = kept[np.lexsort((kept, hashes[kept]))]
    for step in range(1, len(kept)):
        distance = np.where(hashes[kept[step:]] == hashes[kept[:-step]], kept[step:] - kept[:-step], 2 * scale)
        near = distance < 2 * scale
        if not near.any():
            return
        chosen = np.flatnonzero(near & (distance >= scale))
        yield from zip(kept[chosen].tolist(), distance[chosen].tolist())


def _touching_runs(words: np.ndarray, found: np.ndarray, scale: int) -> Iterator[tuple[int, int]]:
    """Position and distance of equal words in neighbouring runs that share a short period."""
    long = found[(found[:, 2] <= scale // 16) & (found[:, 1] - found[:, 0] >= scale)]
    long = long[np.lexsort((long[:, 0], long[:, 2]))]
    pairs = np.flatnonzero((long[1:, 2] == long[:-1, 2]) & (long[1:, 0] <= long[:-1, 1]))
    for (start, end, period), (other, other_end, _) in zip(long[pairs].tolist(), long[pairs + 1].tolist()):
        cycle, wanted = words[start:start + 2 * period - 1].tobytes(), words[other:other + period].tobytes()
        at = cycle.find(wanted)
        while at % words.itemsize:  # a match has to begin with a word; -1, no match, ends as one too
            if at < 0:
                break
            at = cycle.find(wanted, at + 1)
        if at < 0:
            continue
        least = (other - start - at // words.itemsize) % period
        first = scale + (least - scale) % period
        for distance in range(first, min(2 * scale, end - start + 1, other_end - other + 1), period):
            yield max(start, other - distance), distance


def periodic_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Start, end and smallest period of every run, by start and then period.

    Different texts in one array are kept apart by a word that occurs nowhere
    else; ``longest`` is then the number of words of the longest.
    """
    parts = [np.zeros((0, 3), "i8")]
    longest = longest or len(words)
    for period in range(1, min(DIRECT_PERIODS, longest // 2 + 1)):
        starts, ends = _stretches(words[period:] == words[:-period])
        enough = ends - starts >= max(MIN_WORDS - period, period)
        parts.append(np.stack([starts[enough], ends[enough] + period, np.full(enough.sum(), period)], axis=1))
    found = _smallest_periods(np.concatenate(parts))
    scale, size, hashes = DIRECT_PERIODS, 1, mixed(words.astype("u8") + np.uint64(1))
    while 2 * scale <= longest:
        while size < scale // 4:
            hashes = mixed(hashes[:-size] * _BASE + hashes[size:])
            size *= 2
        reached: dict[int, int] = {}
        more = []
        for at, period in sorted([*_equal_minimizers(hashes, size, found, scale), *_touching_runs(words, found, scale)]):
            if reached.get(period, 0) <= at:
                start, end = _extended(words, at, period)
                reached[period] = max(end - period, at + 1)
                if end - start >= 2 * period:
                    more.append((start, end, period))
        if more:
            found = _smallest_periods(np.concatenate([found, np.array(more, "i8")]))
        scale *= 2
    return found


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once: one with period ``q`` was also found with every multiple of ``q`` that fits twice."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(texts: list[bytes]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The words of every text and the runs in it."""
    for part in runs_up_to([len(t) for t in texts], BYTES_AT_ONCE):
        split = [t.split() for t in texts[part]]
        sizes = [len(w) for w in split]
        ids, known = pd.factorize(np.array([w for words in split for w in words], dtype=object))
        ends = np.cumsum(sizes)
        # each text is followed by a word of its own
        runs = periodic_runs(np.insert(ids, ends, len(known) + np.arange(len(split))).astype("i4"), max(sizes))
        firsts = ends - sizes + np.arange(len(split))
        bounds = np.searchsorted(runs[:, 0], [*firsts, firsts[-1] + sizes[-1] + 1])
        for words, first, a, b in zip(split, firsts, bounds, bounds[1:]):
            yield words, runs[a:b] - [first, first, 0]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, each run cut to its first period."""
    if not len(runs):
        return b" ".join(words)
    keep = np.ones(len(words), dtype=bool)
    for start, end, period in runs.tolist():
        keep[start + period:end] = False
    return b" ".join([words[i] for i in np.flatnonzero(keep)])


def find_runs(documents: DataFrame) -> DataFrame:
    """For every row its runs and the text without their repetitions.

    Reads ``doc_id`` and ``text``; words are divided by ASCII white space, and a
    NULL text has none. Returns ``doc_id``, ``runs`` (``start``, the number of
    its first word from 0, ``length`` and ``period`` in words, by start and then
    period) and ``collapsed``, the words joined by single spaces, each run cut to
    its first period.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, runs, texts = [0], [np.zeros((0, 3), "i8")], []
            for words, found in text_runs([t or b"" for t in batch.column("text").to_pylist()]):
                runs.append(found)
                offsets.append(offsets[-1] + len(found))
                texts.append(collapsed(words, found))
            start, end, period = np.concatenate(runs).T
            items = pa.StructArray.from_arrays([pa.array(start), pa.array(end - start), pa.array(period)], fields=list(run))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items), pa.array(texts, pa.binary())],
                ["doc_id", "runs", "collapsed"])

    found = documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        searched, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
                  "runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_summary(found: DataFrame) -> DataFrame:
    """Of each row's ``runs`` their number, the longest one and a checksum of all; with a checksum of ``collapsed``.

    Of equally long runs the first counts, then the one with the smaller
    period. Without runs ``start``, ``length``, ``period`` and ``exponent_milli``
    (thousandths of length over period) are NULL.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    summed = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                          F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length = -F.col("longest.length")
    return summed.select("doc_id", "n_runs", "longest.start", length.alias("length"), "longest.period",
                         F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
