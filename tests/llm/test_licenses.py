import random
import re

import pytest

from corpus_texts import ODD_TEXTS, documents
from window_metrics.llm.license_rules import rules
from window_metrics.llm.licenses import PHRASES, detections, matches, scan, scan_licenses

TEXTS = [
    "Released under the MIT License.",
    "Licensed under the Apache License, Version 2.0. Apache license -- version 2!",
    "CC BY-NC cc by nc sa, under the mit-license",
    "under the mit licenses; apache license version 20; cc by ncé",
    "intro " * 5000 + "CC\nBY\nNC",
]


def base(text: str) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_phrases_are_found_wherever_their_words_stand(spark):
    texts = [*TEXTS, *ODD_TEXTS]
    rows = sorted(scan_licenses(documents(spark, texts)).collect())
    assert [tuple(row)[1:6] for row in rows] == [base(text or "") for text in texts]
    assert all(set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1 for row in rows)


FREE_SOFTWARE = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {0} as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {0} for more details.

You should have received a copy of the GNU {0}
along with this program."""
REDISTRIBUTION = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice,
   this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ADVERTISING = """3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement: This product includes software.
"""
ENDORSEMENT = """4. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software.
"""
GRANT = """/* Permission is hereby granted, free of charge, to any person
 * obtaining a copy of this software */"""


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (FREE_SOFTWARE.format("General Public License"), "gpl-3"),
        (FREE_SOFTWARE.format("Lesser General Public License"), "lgpl-3"),
        (FREE_SOFTWARE.format("Affero General Public License"), "agpl-3"),
        (FREE_SOFTWARE.format("General Public License").replace("version 3", "version 2"), "gpl-2"),
        ("# " + FREE_SOFTWARE.format("General Public License").replace("\n", "\n# "), "gpl-3"),
        (REDISTRIBUTION, "bsd-2"),
        (REDISTRIBUTION + ENDORSEMENT, "bsd-3"),
        (REDISTRIBUTION + ADVERTISING + ENDORSEMENT, "bsd-4"),
        (GRANT, "mit"),
        ("// SPDX-License-Identifier: GPL-2.0-or-later OR MIT", "gpl-2,mit"),
        ("SPDX-License-Identifier: (Apache-2.0 WITH LLVM-exception) AND (ISC OR 0BSD)", "0bsd,apache-2,isc"),
        ('Licensed under the Educational Community License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.', "ecl-2"),
        ('Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.', "apache-2"),
        ("This work is licensed under the GNU General Public License, version 3.", "gpl-3"),
        ("Shared under CC-BY-SA 4.0", "cc-by-sa"),
        ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3"),
        ("Released under the Expat License", "mit"),
        ("see https://creativecommons.org/licenses/by-nc-nd/4.0/", "cc-by-nc-nd"),
        ("The Mozilla Public License 2.0 or the zlib License", "mpl-2,zlib"),
        ("Permission is hereby granted, free\nof charge, to any person obtaining a copy", "mit"),
        ("The commit was made by MIT people with a licence to drive", ""),
    ],
)
def test_signatures(text, labels):
    assert scan(text.encode())[5] == labels


def test_rules_are_many_and_ordered():
    priorities = [rule.priority for rule in rules()]
    assert len(priorities) > 200 and priorities == sorted(priorities, reverse=True)


def test_matches_inside_stronger_ones_are_suppressed():
    rng = random.Random(1)
    notices = ["cc by-nc-sa", "cc by", "cc0", "licensed under the mit license", "gpl v3", "shared under cc by-nd", "spdx-license-identifier: mit or isc", "all rights reserved"]
    for _ in range(50):
        text = " ".join(rng.choices([*notices, "word", "under the"], k=12))
        found = matches(text)

        def inside(one, other) -> bool:
            covered = other.start <= one.start and one.end <= other.end and other.rule.priority >= one.rule.priority
            return covered and (other.start, other.end, other.rule.priority) != (one.start, one.end, one.rule.priority)

        expected = {(one.start, one.end) for one in found if not any(inside(one, other) for other in found)}
        assert {(one.start, one.end) for one in detections(text)} == expected
