"""Quality rules, applied to lines before documents.

Each line is judged on its own: navigation, boilerplate, symbols, capitals,
repeated words and missing punctuation make it fail.  Failed lines go.  A
document goes if too much of its text went, or if the text as a whole is too
short or repeats itself.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_metrics.llm.common import measured, utf8

#: Fewest words of a document, and the most of its words, in percent, in repeated windows of WINDOW words.
LEAST_WORDS = 20
MOST_REPEATED = 30
WINDOW = 8
#: Largest share of a document's bytes that may go with its failed lines.
MOST_LOST = 0.5

SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
_SEPARATORS = frozenset((b"|", b">", b"\xc2\xbb", b"\xe2\x80\xa2", b"\xc2\xb7"))
_END_MARKS = (b".", b"!", b"?", b":", b";", b'"', b"'", b")", b"\xe2\x80\xa6", b"\xe2\x80\x9d", b"\xc2\xbb", b"\xe3\x80\x82", b"\xef\xbc\x81", b"\xef\xbc\x9f")
#: Phrases that mark a short line as page furniture.
BOILERPLATE = re.compile(
    rb"(?i)all rights reserved|cookie (?:policy|settings)|accept (?:all )?cookies|privacy policy|terms (?:of (?:use|service)|and conditions)"
    rb"|enable javascript|javascript is (?:disabled|required)|skip to (?:main )?content|back to top|click here|read more|sign (?:in|up)|log ?in"
    rb"|subscribe to (?:our|the)|share (?:on|this)|follow us|lorem ipsum|page not found|powered by"
)


def line_fault(line: bytes) -> str:
    """The first rule that a line breaks, or an empty text."""
    words = line.split()
    if not words:
        return ""
    count = len(words)
    if sum(map(_SEPARATORS.__contains__, words)) * 5 >= count:
        return "navigation"
    if count <= 20 and BOILERPLATE.search(line):
        return "boilerplate"
    if (len(line) - len(line.translate(None, SYMBOLS))) * 5 > count:
        return "symbols"
    if count >= 5 and line.isupper():
        return "capitals"
    if count >= 10 and len(set(words)) * 4 < count:
        return "repetition"
    if count < 10 and not words[-1].endswith(_END_MARKS):
        return "punctuation"
    return ""


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words stand in windows of ``window`` words (a power of 2) found twice or more."""
    if len(words) <= window:
        return 0
    known: dict[bytes, int] = {}
    names = np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(words))
    span = 1
    while span < window:  # names of twice the length from pairs of names
        _, names = np.unique(names[:-span] * np.int64(len(words)) + names[span:], return_inverse=True)
        span *= 2
    twice = np.bincount(names)[names] > 1
    marks = np.zeros(len(words) + 1, np.int64)
    marks[:-window] += twice
    marks[window:] -= twice
    return int((np.cumsum(marks[:-1]) > 0).sum())


def clean_lines(text: bytes) -> bytes:
    """The text without the lines that break a rule."""
    return b"\n".join(line for line in text.split(b"\n") if not line_fault(line))


#: Place of the verdict among the fields of ``judge``.
KEPT = 6


def judge(text: bytes) -> tuple:
    """The fields of ``quality`` for one text."""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = repeated_words(words)
    failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED * len(words)
    held = sum(map(len, lines))
    lost = 0 if failed else sum(len(line) for line in lines if line_fault(line))
    return (
        len(words),
        len(joined.translate(None, _CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        failed,
        not failed and lost <= MOST_LOST * held,
        lost / held if held else 0.0,
    )


def quality(docs: DataFrame, **columns: str) -> DataFrame:
    """Judge every document; one row each.

    Words are runs between ASCII white space.  ``word_chars``: code points in
    words; ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines
    equal to an earlier one; ``n_repeat_words``: words in repeated windows;
    ``base_failed``: too short or repetitive; ``kept``: the verdict;
    ``lost_share``: share of bytes in failed lines (0 if ``base_failed``).  Null
    and empty texts have no words and are not kept.
    """
    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, lost_share double"
    return measured(docs, judge, schema, **columns)


def cleaned(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """The documents that ``quality`` keeps, in all their columns, without the lines that break a rule."""

    @F.pandas_udf("binary")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([clean_lines(text) if judge(text)[KEPT] else None for text in texts], dtype=object)

    # Marked as non-deterministic so that the filter does not evaluate it a second time.
    once = clean.asNondeterministic()(utf8(text_column)).cast("string")
    return docs.withColumn(text_column, once).filter(F.col(text_column).isNotNull())
