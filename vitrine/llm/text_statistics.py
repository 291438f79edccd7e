"""Counts of what a text consists of, exact over the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import ship_package

#: Words of a window that is looked for again in the same text.
WINDOW = 8
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

_STEP = np.uint64(0x9E3779B97F4A7C15)
_CONTINUED = bytes(range(128, 192))
_SPACE = b" \t\n\r\x0b\x0c"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that stand in a window which the text holds more than once."""
    if len(words) <= window:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(word, len(number)) for word in words], np.uint64) + np.uint64(1)
    last = len(ids) - window + 1
    keys = np.zeros(last, np.uint64)
    for k in range(window):
        keys = (keys ^ keys >> np.uint64(29)) * _STEP + ids[k:k + last]
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges = np.zeros(len(ids) + 1, np.int64)
    edges[twice] += 1
    edges[twice + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """``COUNTS`` of a UTF-8 text; zeros for null."""
    if not text:
        return (0,) * len(COUNTS)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), len(text.translate(None, _SPACE + _CONTINUED)), symbols, len(lines) - len(set(lines)), repeated_words(words), len(lines)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([text_counts(text.as_py()) for text in batch["text"]], np.int64).reshape(-1, len(COUNTS))
        yield pa.RecordBatch.from_arrays([batch["row"], *map(pa.array, found.T)], ["row", *COUNTS])


def with_counts(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the counts of each text, as longs.

    ``n_words`` runs without ASCII white space, ``word_chars`` characters in
    them, ``n_symbols`` of ``#*$%&|<>``, ``n_lines`` lines with a word and
    ``n_dup_lines`` of them equal to an earlier line, ``n_repeat_words`` words in
    eight-word windows that the text holds more than once. Null and empty texts
    have zeros.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).cast("binary").alias("text"))
    kind = f"row {rows.schema['row'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(_count, kind).select("row.*", *COUNTS)
