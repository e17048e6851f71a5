"""Licences of files against hand-made trees and a plain computation of the cosine."""

from __future__ import annotations

import math
import re
from collections import Counter

from marketlens.llm.license_texts import TEMPLATES
from marketlens.llm.licenses import file_licenses

SCHEMA = "doc_id long, path string, text string, license string, directory string"
MIT_FILE = dict(text for text in TEMPLATES if text[0] == "MIT" and len(text[1]) > 200)["MIT"]


def licences(spark, rows):
    files = spark.createDataFrame([(*row, "clashing", "clashing") for row in rows], SCHEMA)
    return {row["doc_id"]: row for row in file_licenses(files).collect()}


def test_notices_in_whole_texts(spark):
    filler = "plain words of the story under a tree " * 3000
    found = licences(spark, [
        (1, "a.txt", filler + "\nReleased under the MIT License.\n" + filler),
        (2, "b.txt", "# Licensed under the\n# Apache License,\n# Version 2.0 (see below)"),
        (3, "c.txt", "This work is licensed under the GNU General Public License, version 3."),
        (4, "d.txt", "Text.\nLicensed under CC BY-NC 4.0.\nMore text of the same kind"),
        (5, "e.txt", "// SPDX-License-Identifier: BSD-3-Clause"),
        (6, "f.txt", "Copyright someone\n\n" + MIT_FILE + " THE SOFTWARE IS PROVIDED AS IS"),
        (7, "g.txt", "The driver has a license, released under the bridge. " + filler),
        (8, "h.txt", None),
        (9, "i.txt", ""),
        (10, "j.txt", "license " * 5000),
    ])
    assert [found[k]["license"] for k in range(1, 11)] == [
        "MIT", "Apache-2.0", "GPL-3.0", "CC-BY-NC-4.0", "BSD-3-Clause", "MIT", None, None, None, None
    ]
    assert all(found[k]["score"] == 1.0 for k in (1, 2, 3, 4, 5))
    assert found[6]["score"] > 0.95


def test_two_licences_in_one_file(spark):
    text = "Licensed under the Apache License, Version 2.0.\nOlder parts of it all are\nreleased under the MIT License."
    assert {one["license"] for one in licences(spark, [(1, "x", text)])[1]["notices"]} == {"Apache-2.0", "MIT"}


def test_nearest_directory_above(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    found = licences(spark, [
        (1, "LICENSE", mit),
        (2, "lib/COPYING", apache),
        (3, "lib/deep/er/code.c", "int x;"),
        (4, "library/code.c", "int x;"),
        (5, "lib/own.c", mit),
        (6, "lib/deep/notes.txt", apache),
        (7, "lib/deep/plain.txt", None),
        (8, None, "no place"),
        (9, "top.c", ""),
        (9, "top.c", ""),
    ])
    result = {k: (row["license"], row["inherited_from"]) for k, row in found.items()}
    assert result == {
        1: ("MIT", None), 2: ("Apache-2.0", None), 3: ("Apache-2.0", "lib"), 4: ("MIT", ""), 5: ("MIT", None),
        6: ("Apache-2.0", None), 7: ("Apache-2.0", "lib"), 8: (None, None), 9: ("MIT", ""),
    }


def test_no_files(spark):
    assert licences(spark, []) == {}


def test_cosine_of_an_altered_notice(spark):
    templates = [("one", "alpha beta beta gamma delta epsilon"), ("two", "alpha zeta eta theta")]
    text = "alpha beta beta gamma delta other"
    files = spark.createDataFrame([(1, "x", text)], "doc_id long, path string, text string")
    words = [Counter(re.findall(r"\w+", one)) for one in (templates[0][1], templates[1][1], text)]
    rarity = {word: 1 + math.log(3 / (1 + sum(word in one for one in words[:2]))) for one in words for word in one}
    vectors = [{word: times * rarity[word] for word, times in one.items()} for one in (words[0], words[2])]
    dot = sum(weight * vectors[1].get(word, 0) for word, weight in vectors[0].items())
    cosine = dot / math.prod(math.sqrt(sum(weight**2 for weight in one.values())) for one in vectors)
    row = file_licenses(files, templates, 0.5).first()
    assert row["license"] == "one" and abs(row["score"] - cosine) < 1e-5
