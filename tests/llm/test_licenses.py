"""License notices against a plain search of every stretch of words, on texts made for the test."""

import random
import re

import pytest

from patronage.llm import licenses


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(6)
    common = [w for _, n in licenses.NOTICES for w in n.split()] + [f"w{i}" for i in range(50)]
    write = lambda n: " ".join(draw.choice(common) for _ in range(n))
    made = []
    for _ in range(150):
        name, notice = draw.choice(licenses.NOTICES)
        made.append((f"{write(draw.randrange(300))}\n {notice.upper() if draw.random() < 0.3 else notice}.\n{write(draw.randrange(300))}", name))
    return made + [(write(draw.randrange(300)), None) for _ in range(150)]


def test_every_notice_is_found_and_nothing_else(spark, texts):
    rows = [(i, t, "x", 1) for i, (t, _) in enumerate(texts)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string, start int")).collect()
    got = {(r.doc_id, r.license): r for r in found}
    assert {(i, name) for i, (_, name) in enumerate(texts) if name} <= set(got)
    for (doc_id, name), row in got.items():
        own = re.findall(r"[^\W_]+", texts[doc_id][0].lower())
        pairs = set(zip(own, own[1:]))
        best = 0
        for license_name, notice in licenses.NOTICES:
            if license_name == name:
                expected = re.findall(r"[^\W_]+", notice.lower())
                wanted = set(zip(expected, expected[1:]))
                best = max(best, len(wanted & pairs) / len(wanted))
        assert licenses.CONTAINMENT <= row.containment <= best


def test_versions_and_odd_rows(spark):
    odd = [(1, "licensed under the GNU General Public License, version 2"), (None, "Released under the MIT License."),
           (2, None), (3, ""), (4, "MIT"), (5, "the license"), (6, "x" * 100_000), (7, "Licensed under CC BY-SA 4.0"), (7, "Licensed under CC BY-SA 4.0")]
    rows = spark.createDataFrame(odd, "doc_id long, text string")
    assert {(r.doc_id, r.license, r.containment) for r in licenses.find_licenses(rows).collect()} == {
        (1, "GPL-2.0", 1.0), (None, "MIT", 1.0), (7, "CC-BY-SA-4.0", 1.0)}
    assert licenses.find_licenses(rows.limit(0)).count() == 0


def test_close_variants_are_told_apart(spark):
    clauses = "Redistributions must reproduce the above notice in the documentation and/or other materials provided with the distribution. "
    declared = {name: notice for name, notice in licenses.NOTICES if notice.startswith("SPDX")}
    cases = [(notice, name) for name, notice in licenses.NOTICES] + [(f"{n} or later", name) for name, n in declared.items()] + [
        ("This library is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        ("The server is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("Licensed under CC BY-ND 4.0", "CC-BY-ND-4.0"),
        (clauses + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS", "BSD-2-Clause"),
        (clauses + "3. Neither the name of the copyright holder nor the names of its contributors", "BSD-3-Clause"),
        ("Licensed under CC BY-XY 4.0", None), ("licensed under the GNU Special General Public License, version 3", None)]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {i: set() for i in range(len(cases))}
    for row in licenses.find_licenses(rows).collect():
        got[row.doc_id].add(row.license)
    assert {cases[i]: found for i, found in got.items()} == {case: {case[1]} - {None} for case in cases}
