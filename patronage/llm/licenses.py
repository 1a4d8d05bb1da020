"""License notices in documents, retrieved by MinHash bands and verified by shingle containment.

Texts and notices become word pairs. Every ``STRIDE`` words a window of
``WINDOW_WORDS`` begins, so each notice, or any such stretch of a longer one, has
a text window around it. Notices are cut into windows at every word. The
smallest pair of a window under each of ``BANDS`` orders is a band of its own:
windows that share half of their pairs meet with probability ``1 - 0.5 ** 8``,
over 99.6 percent. A notice that is met counts as found if enough of its pairs
occur in the words around.

Only built-in functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WINDOW_WORDS = 8
STRIDE = 4
BANDS = 8
CONTAINMENT = 0.75

#: How licenses are commonly declared: SPDX identifier and notice, or a passage that only its full text has.
NOTICES = [
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),  # opens all variants
    ("BSD-2-Clause", "other materials provided with the distribution. This software is provided by the"),
    ("BSD-2-Clause", "licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "other materials provided with the distribution. 3. Neither the name of"),
    ("BSD-3-Clause", "other materials provided with the distribution. Neither the name of"),
    ("BSD-3-Clause", "licensed under the BSD 3-Clause License"),
    ("CC0-1.0", "licensed under CC0 1.0 Universal"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that"),
    ("ISC", "Released under the ISC License"),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
for _short, _long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    NOTICES += [(f"CC-{_short}-4.0", f"Licensed under CC {_short} 4.0"),
                (f"CC-{_short}-4.0", f"licensed under a Creative Commons {_long} 4.0 International License"),
                (f"CC-{_short}-4.0", f"Creative Commons {_long} 4.0 International Public License")]
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in NOTICES} - {"BSD"})]

#: Two of these words, or numbers, in a row tell a license from its variants: a text must have all such pairs of a notice.
TELLING = ("gnu|lesser|affero|general|cc|by|nc|nd|sa|attribution|noncommercial|noderivatives|sharealike|"
           "version|granted|provided|distribution|this|neither|[0-9]+")


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for NULL."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def neighbours(own: str | Column, join) -> Column:
    """``join`` of every word with the next one."""
    own = F.col(own) if isinstance(own, str) else own
    return F.filter(F.zip_with(own, F.slice(own, F.lit(2), F.greatest(F.size(own), F.lit(1))), join), lambda p: p.isNotNull())


def band_values(pairs: Column, start: Column) -> Column:
    """The smallest hash of the window's pairs under each order; an order is an exclusive-or with a constant."""
    window = F.slice(pairs, start, F.lit(WINDOW_WORDS - 1))
    orders = [(i * 0x9E3779B97F4A7C15 + (1 << 63)) % (1 << 64) - (1 << 63) for i in range(1, BANDS + 1)]  # spread evenly

    def smallest(order: int) -> Column:
        return F.array_min(F.transform(window, lambda pair: pair.bitwiseXOR(F.lit(order))))

    return F.array(*map(smallest, orders))


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """``license``, ``notice_pairs`` and the ``bands`` of each window of each notice."""
    listed = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("notice")) for name, text in notices])).alias("n"))
    known = listed.select("n.license", words(F.col("n.notice")).alias("words")) \
        .select("license", neighbours("words", lambda a, b: F.concat(a, F.lit(" "), b)).alias("notice_pairs"),
                neighbours("words", lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))).alias("pairs"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("pairs") - (WINDOW_WORDS - 2), F.lit(1)))
    return known.select("license", F.array_distinct("notice_pairs").alias("notice_pairs"), "pairs", F.explode(starts).alias("start")) \
        .select("license", "notice_pairs", band_values(F.col("pairs"), F.col("start")).alias("bands"))


def find_licenses(documents: DataFrame, notices: list[tuple[str, str]] | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``license``, ``first_word`` (number of the window's first word, from 1) and ``containment``.

    One row for every license that a document declares, with its best match.
    Where notices differ in a detail such as the version, the closest one at a
    place counts. Rows with one ``doc_id``, also those without any, count as one
    document. NULL and empty texts declare nothing.
    """
    table = notice_table(documents.sparkSession, notices or NOTICES)
    longest = max(len(text.split()) for _, text in notices or NOTICES) + WINDOW_WORDS
    known = [[] for _ in range(BANDS)]
    for row in table.select("bands").collect():
        for values, value in zip(known, row["bands"]):
            values.append(value)

    pairs = documents.select("doc_id", words(F.col("text")).alias("words")).where(F.size("words") > 1) \
        .select("doc_id", "words", neighbours("words", lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))).alias("pairs"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("pairs") - (STRIDE - 1), F.lit(1)), F.lit(STRIDE))
    windows = F.transform(starts, lambda s: F.struct(s.alias("start"), band_values(F.col("pairs"), s).alias("bands")))
    met = F.filter(windows, lambda w: F.exists(
        F.array(*[w["bands"][i].isin(values) for i, values in enumerate(known)]), lambda found: found))
    first = lambda w: F.greatest(w["start"] - longest, F.lit(1))
    around = F.transform(met, lambda w: F.struct(
        w["start"].alias("start"), w["bands"].alias("bands"),
        F.slice(F.col("words"), first(w), F.lit(2 * longest + WINDOW_WORDS)).alias("around")))
    candidates = pairs.select("doc_id", F.explode(around).alias("w")).select("doc_id", "w.*")

    bands = table.select("license", "notice_pairs", F.posexplode("bands").alias("band", "value"))
    matched = candidates.select("doc_id", "start", "around", F.posexplode("bands").alias("band", "value")) \
        .join(F.broadcast(bands.distinct()), ["band", "value"])  # the list of notices is fixed
    shared = F.size(F.array_intersect("notice_pairs", neighbours("around", lambda a, b: F.concat(a, F.lit(" "), b))))
    telling = F.filter("notice_pairs", lambda pair: pair.rlike(f"^({TELLING}) ({TELLING})$"))
    checked = matched.withColumn("containment", shared / F.size("notice_pairs")).where(F.col("containment") >= containment) \
        .where(F.size(F.array_except(telling, neighbours("around", lambda a, b: F.concat(a, F.lit(" "), b)))) == 0)
    place = Window.partitionBy("doc_id", "start")
    closest = checked.groupBy("doc_id", "start", "license").agg(F.max("containment").alias("containment")) \
        .withColumn("best", F.max("containment").over(place)).where("containment = best")
    return closest.groupBy("doc_id", "license").agg(
        F.min("start").cast("long").alias("first_word"), F.max("containment").alias("containment"))


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that the stored documents declare."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
