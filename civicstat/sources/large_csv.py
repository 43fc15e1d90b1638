"""Load one very large CSV file with many tasks.

A quoted field may hold line breaks, so a line break ends a record only outside
quotes, and no part of the file can tell by itself whether it begins inside
them. Two passes settle it:

1. each part counts its quotes, and the records that would begin in it if it
   began outside or inside a quoted field;
2. from the running total of the quotes, each part knows which of the two holds
   and the number of its first record. It parses every record that begins in it
   and reads on past its end until the last one is complete.

So every record is read by exactly one task, wherever the parts meet. Parts are
byte ranges; they are cut into text only at record ends, never inside a
character.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from civicstat.functions.text import quote_ident
from civicstat.sources.storage import open_folder
from civicstat.sources.tables import unique_names

MIN_PART, MAX_PART = 1 << 20, 64 << 20
BATCH_RECORDS = 2000
QUOTE, LINE_FEED, RETURN = 34, 10, 13


def _read(source, begin: int, count: int) -> bytes:
    source.seek(begin)
    return source.read(count)


def record_starts(data: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Where records may begin in ``data[first:last]``, and how many quotes stand before each place from ``first`` on.

    A record may begin behind a line feed, or at the very first byte of the
    file (``first`` is 0); blank lines are no records. ``data`` should hold one
    byte before ``first``, if there is one, and two behind ``last``.
    """
    places = np.flatnonzero(data[max(first - 1, 0) : last - 1] == LINE_FEED) + max(first, 1)
    if first == 0:
        places = np.insert(places, 0, 0)
    places = places[places < min(last, len(data))]
    after = np.append(data, [0, 0])
    blank = (after[places] == LINE_FEED) | ((after[places] == RETURN) & (after[places + 1] == LINE_FEED))
    places = places[~blank]
    quotes = np.cumsum(np.insert(data[first:last] == QUOTE, 0, False))
    return places, quotes[places - first]


def _records(source, begin: int, end: int, inside: bool) -> Iterator[list[str]]:
    """All records that begin in a byte range, the last one whole."""
    lead = min(begin, 1)
    data = _read(source, begin - lead, end - begin + lead + 2)
    places, quotes = record_starts(np.frombuffer(data, np.uint8), lead, lead + end - begin)
    outside = places[(quotes + inside) % 2 == 0]
    if not len(outside):
        return iter(())
    data = data[outside[0] :]
    start, wanted = (begin - lead + int(place) for place in outside[[0, -1]])  # where the first and the last record begin
    while True:
        tail = np.frombuffer(data, np.uint8)[wanted - start :]
        closed = np.flatnonzero((tail == LINE_FEED) & (np.cumsum(tail == QUOTE) % 2 == 0))
        if len(closed):
            data = data[: wanted - start + int(closed[0]) + 1]
            break
        more = _read(source, start + len(data), max(len(data), MIN_PART))
        if not more:
            break
        data += more
    csv.field_size_limit(sys.maxsize)
    return (record for record in csv.reader(io.StringIO(data.decode("utf-8"), newline="")) if record)


def load_large_csv(spark: SparkSession, path: str, output: str, part_bytes: int | None = None) -> DataFrame:
    """Load the UTF-8 CSV file ``path`` into the table ``output``, its parts read by different tasks.

    The first record names the columns; each further one becomes a row of text
    with its number, from 1, in ``record_no``. Fields stay as they are, empty
    ones included; short records are filled up with empty fields and long ones
    cut. Records end with a line feed, with or without a carriage return before
    it, and quotes stand only around fields and, doubled, inside them.
    """
    system, file = open_folder(path)
    size = system.get_file_info(file).size or 0
    part = part_bytes or min(max(size // (4 * spark.sparkContext.defaultParallelism), MIN_PART), MAX_PART)
    parts = -(-size // part)
    with system.open_input_file(file) as source:
        header = next(_records(source, 0, 1, False), []) if size else []
    names = ["record_no", *unique_names([name.lstrip("\ufeff") for name in header])]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, file = open_folder(path)
        for batch in batches:
            found = []
            for number in batch.column(0).to_pylist():
                lead = min(number, 1)
                with system.open_input_file(file) as source:
                    data = np.frombuffer(_read(source, number * part - lead, part + lead + 2), np.uint8)
                _, quotes = record_starts(data, lead, lead + part)
                total = int(np.count_nonzero(data[lead : lead + part] == QUOTE))
                found.append((number, total, int(np.sum(quotes % 2 == 0)), int(np.sum(quotes % 2 == 1))))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["part", "quotes", "outside", "inside"])

    tasks = spark.range(0, parts, 1, max(parts, 1))
    # Four numbers per part, whatever its records hold.
    sums = sorted(tuple(r) for r in tasks.mapInArrow(count, "part long, quotes long, outside long, inside long").collect())
    states, first = [], 0
    inside = False
    for _, quotes, if_outside, if_inside in sums:
        states.append((inside, first))
        first += if_inside if inside else if_outside
        inside ^= bool(quotes % 2)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, file = open_folder(path)
        width = len(names) - 1
        for number in chain.from_iterable(b.column(0).to_pylist() for b in batches):
            inside, first = states[number]
            with system.open_input_file(file) as source:
                records = _records(source, number * part, min((number + 1) * part, size), inside)
                if number == 0:
                    next(records, None)  # the header is record 0
                    first = 1
                while some := [(r + [""] * width)[:width] for r in islice(records, BATCH_RECORDS)]:
                    columns = [pa.array(range(first, first + len(some)), pa.int64()), *[pa.array(c, pa.string()) for c in zip(*some)]]
                    yield pa.RecordBatch.from_arrays(columns, names=names)
                    first += len(some)

    kinds = ", ".join([f"{quote_ident(names[0])} long", *[f"{quote_ident(n)} string" for n in names[1:]]])
    tasks.mapInArrow(parse, kinds).write.parquet(output)
    return spark.read.schema(kinds).parquet(output)
