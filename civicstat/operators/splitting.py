"""Recursive text splitting into overlapping pieces of bounded length.

A document is cut preferring, in order: Markdown headings, blank lines, line
breaks, spaces, and finally anywhere. Pieces are contiguous substrings of the
text (so ``chunk_text`` can be traced back to its offsets), no longer than
``size`` code points, and consecutive pieces overlap by at most ``overlap``
code points. Every character of the text lies in some piece. Text without any
separator reduces to fixed windows starting at 0, size - overlap, ... .

The splitter is a small per-document helper; Spark runs it over Arrow batches
of documents on the executors and explodes the pieces into rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from civicstat.functions.batches import light_slices
from civicstat.functions.text import strip_ws

# Cut points, most preferred first: before a Markdown heading line, before a
# blank line, before a line break, before a space.
SEPARATORS = (
    re.compile(r"\n(?=#{1,6}[ \t])"),
    re.compile(r"\n[ \t\r]*\n"),
    re.compile(r"\r?\n|\r"),
    re.compile(r" "),
)


def _windows(start: int, end: int, size: int, overlap: int) -> list[tuple[int, int]]:
    step = max(size - overlap, 1)
    spans = []
    pos = start
    while True:
        stop = min(pos + size, end)
        spans.append((pos, stop))
        if stop >= end:
            return spans
        pos += step


def _merge(text: str, segments: list[tuple[int, int]], level: int, size: int, overlap: int) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    current: list[tuple[int, int]] = []
    length = 0
    for seg in segments:
        seg_len = seg[1] - seg[0]
        if seg_len > size:
            if current:
                spans.append((current[0][0], current[-1][1]))
                current, length = [], 0
            spans.extend(_split(text, seg[0], seg[1], level + 1, size, overlap))
            continue
        if current and length + seg_len > size:
            spans.append((current[0][0], current[-1][1]))
            carried: list[tuple[int, int]] = []
            carried_len = 0
            for prev in reversed(current):
                prev_len = prev[1] - prev[0]
                if carried_len + prev_len > overlap or carried_len + prev_len + seg_len > size:
                    break
                carried.insert(0, prev)
                carried_len += prev_len
            current, length = carried, carried_len
        current.append(seg)
        length += seg_len
    if current:
        spans.append((current[0][0], current[-1][1]))
    return spans


def _split(text: str, start: int, end: int, level: int, size: int, overlap: int) -> list[tuple[int, int]]:
    if end - start <= size:
        return [(start, end)]
    if level >= len(SEPARATORS):
        return _windows(start, end, size, overlap)
    cuts = [m.start() for m in SEPARATORS[level].finditer(text, start, end) if m.start() > start]
    if not cuts:
        return _split(text, start, end, level + 1, size, overlap)
    bounds = [start, *cuts, end]
    segments = [(a, b) for a, b in zip(bounds, bounds[1:]) if b > a]
    return _merge(text, segments, level, size, overlap)


def split_spans(text: str | None, size: int = 500, overlap: int = 50) -> list[tuple[int, int]]:
    """(start, end) offsets of the pieces of ``text``; none for NULL or empty text."""
    if not text:
        return []
    return _split(text, 0, len(text), 0, size, overlap)


def split_text(text: str | None, size: int = 500, overlap: int = 50) -> list[str]:
    """The pieces of ``text`` in order."""
    return [text[a:b] for a, b in split_spans(text, size, overlap)]


def split_column(text: Column | str, size: int = 500, overlap: int = 50) -> Column:
    """Column expression: ``array<string>`` of the pieces of each text, in order."""

    @F.arrow_udf(ArrayType(StringType()))
    def _pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in light_slices(batches):
            yield pa.array([split_text(t, size, overlap) for t in texts.to_pylist()], pa.list_(pa.string()))

    return _pieces(F.col(text) if isinstance(text, str) else text)


def text_windows(df: DataFrame, text: str, size: int = 500, step: int = 450, min_chars: int = 30) -> DataFrame:
    """Overlapping windows of fixed length: ``df`` without ``text``, with chunk_index and chunk_text.

    Windows of ``size`` characters start every ``step`` characters, up to the
    first that reaches the end of the text, and are numbered from 0; those of
    ``min_chars`` characters or less after trimming are then left out. Null
    texts have none. The text is cut into consecutive blocks once, so the work
    grows with its length; a window is a block and the start of the next.
    """
    if not step <= size <= 2 * step:
        raise ValueError("windows must overlap by no more than one step")
    blocks = df.where(F.length(text) > 0).withColumn("_blocks", F.regexp_extract_all(text, F.lit(f"(?s).{{1,{step}}}"), F.lit(0)))
    # A short last block lies wholly inside the window before it.
    spare = (F.size("_blocks") > 1) & (F.length(F.element_at("_blocks", -1)) <= size - step)
    starts = F.slice("_blocks", F.lit(1), F.size("_blocks") - F.when(spare, 1).otherwise(0))
    windows = F.transform(
        starts, lambda b, i: F.concat(b, F.coalesce(F.substring(F.get("_blocks", i + 1), 1, size - step), F.lit("")))
    )
    others = [c for c in df.columns if c != text]
    return (
        blocks.select(*others, F.posexplode(windows).alias("chunk_index", "chunk_text"))
        .where(F.length(strip_ws("chunk_text")) > min_chars)
        .withColumn("chunk_index", F.col("chunk_index").cast("long"))
    )
