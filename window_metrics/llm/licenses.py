"""Licence scan: ordered signature rules behind a keyword prefilter.

One pass of an Aho-Corasick automaton finds which rules' keywords a text
holds; only those rules' patterns run.  Where detections overlap, one that
lies inside another of the same or a higher priority is suppressed, so
"cc by-nc-sa" isn't also reported as "cc by".
"""

from __future__ import annotations

import functools
import re
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from window_metrics.llm.common import measured
from window_metrics.llm.license_rules import Rule, rules

#: Phrases that count wherever their words stand one after another, whatever is between them.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Word characters are a-z, 0-9 and all bytes of non-ASCII characters; A-Z becomes a-z and the rest a space.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


#: Signs that mark a line as a comment.
_COMMENT = re.compile(rb"^[ \t]*(?:/?\*+/?|//+|#+|;+|--+|\.\.|%+)(?=[ \t\r\n]|$)", re.MULTILINE)


class Detection(NamedTuple):
    start: int
    end: int
    rule: Rule


@functools.lru_cache(maxsize=1)
def _prefilter() -> tuple[ahocorasick.Automaton, list[list[Rule]]]:
    by_keyword: dict[str, list[Rule]] = {}
    for rule in rules():
        by_keyword.setdefault(rule.keyword, []).append(rule)
    automaton = ahocorasick.Automaton()
    for place, keyword in enumerate(by_keyword):
        automaton.add_word(keyword, place)
    automaton.make_automaton()
    return automaton, list(by_keyword.values())


def matches(text: str) -> list[Detection]:
    """All matches of all rules whose keyword the text holds."""
    automaton, gated = _prefilter()
    return [
        Detection(*match.span(), rule)
        for place in {place for _, place in automaton.iter(text)}
        for rule in gated[place]
        for match in rule.pattern.finditer(text)
    ]


def detections(text: str) -> list[Detection]:
    """Matches in a lower-cased text with single spaces, none inside another of the same or a higher priority, in text order."""
    found = matches(text)
    # The widest comes first at each start, so whatever holds a detection has been seen before it.
    found.sort(key=lambda d: (d.start, -d.end, -d.rule.priority, d.rule.label))
    kept: list[Detection] = []
    reach = [-1] * 6  # furthest end of the kept detections of each priority or a higher one
    for detection in found:
        if reach[detection.rule.priority] >= detection.end:
            continue
        kept.append(detection)
        for priority in range(detection.rule.priority + 1):
            reach[priority] = max(reach[priority], detection.end)
    return kept


def phrase_places(words: bytes) -> list[tuple[int, str]]:
    """(number of the first word, label) of every phrase in space-joined words."""
    padded = b" " + words + b" "
    found = []
    for phrase, label in PHRASES.items():
        sought = f" {phrase} ".encode()
        at, word, seen = padded.find(sought), 0, 0
        while at >= 0:
            word += padded.count(b" ", seen, at)
            found.append((word, label))
            seen, at = at, padded.find(sought, at + 1)
    return found


def scan(text: bytes) -> tuple:
    """The fields of ``scan_licenses`` for one text."""
    words = text.translate(_WORDS).split()
    places = phrase_places(b" ".join(words))
    found = detections(b" ".join(_COMMENT.sub(b"", text.lower()).split()).decode("utf-8", "replace"))
    base = {label for _, label in places}
    starts = [start for start, _ in places]
    return (
        len(words),
        len(places),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(base | {d.rule.label for d in found})),
        1.0 if base else max((d.rule.weight for d in found), default=0.0),
    )


def scan_licenses(docs: DataFrame, **columns: str) -> DataFrame:
    """Scan every whole text for licence statements; one row per document.

    ``n_base`` counts the places of the fixed phrases, ``first_word`` and
    ``last_word`` number their first words (null without any), ``base_labels``
    lists their labels, ``labels`` those of all detections, and ``score`` is
    the strength of the best one.  Null and empty texts have no labels and
    score 0.
    """
    schema = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return measured(docs, scan, schema, **columns)
