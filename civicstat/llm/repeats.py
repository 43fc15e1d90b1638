"""Remove passages that an earlier document already holds, byte for byte.

A byte goes if a run of ``LENGTH`` bytes that covers it also starts in a
document with a smaller doc_id, judged on the texts as they came in.

The corpus is indexed in shards. Every run of that length is assigned to the
20-byte gram inside it with the smallest hash, its anchor, so equal runs meet
in the same shard wherever they stand. Neighbouring runs mostly have the same
anchor and travel together as one segment. Segments whose anchor occurs in one
document only cannot repeat and never leave it. Each shard builds a suffix
array of its different segments by induced sorting; the common prefixes of
neighbours in it show which runs are equal, and the smallest document of each
group of equal runs keeps them. A segment that occurs again as a whole is
indexed once, for its first document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.llm.bytetext import RangeHasher, mix, text_blocks
from civicstat.llm.suffixes import permuted_prefixes, suffix_array
from civicstat.sources.tables import load

LENGTH = 50
GRAM = 20
SHARD_BYTES = 1 << 21  # different segments indexed together
SEPARATOR = 255  # in no UTF-8 text

SEGMENTS = "anchor long, doc_id long, start int, segment binary"
REMOVED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"


def segments(data: np.ndarray, offsets: np.ndarray, hasher: RangeHasher, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, first start, start after the last and row of every group of runs with one anchor."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    hasher.load(data)
    least, have, width = hasher.grams(GRAM), 1, length - GRAM + 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    fresh = np.ones(len(least), bool)
    fresh[1:] = least[1:] != least[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(least)]] = True
    starts = np.flatnonzero(fresh)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(least)), offsets[rows + 1] - length + 1)
    whole = ends > starts
    # 48 bits tell anchors apart well enough, as the shards compare the bytes, and shuffle smaller.
    return least[starts[whole]] >> np.uint64(16), starts[whole], ends[whole], rows[whole]


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, _, data, offsets in text_blocks(batch.column(1)):
                anchor, _, _, rows = segments(data, offsets, hasher, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(ids[first + rows], pa.int64())], names=["anchor", "doc_id"]
                )

    return docs.mapInArrow(find, "anchor long, doc_id long")


def _whole_copies(known: DataFrame, length: int) -> DataFrame:
    """(doc_id, 0, size) of the documents whose whole text an earlier one has; they need no search."""
    prints = known.select("doc_id", F.sha2("text", 256).alias("print"), F.octet_length("text").alias("stop")).where(
        F.col("stop") >= length
    )
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    return prints.join(first, "print").where("doc_id > first").select("doc_id", F.lit(0).alias("start"), "stop").distinct()


def _shared_segments(marked: DataFrame, length: int) -> DataFrame:
    """Segments, with their bytes, whose anchors are listed in column ``anchors``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, last, data, offsets in text_blocks(batch.column(1)):
                anchor, starts, ends, rows = segments(data, offsets, hasher, length)
                lists = batch.column(2).slice(first, last - first)
                listed = np.repeat(np.arange(last - first), lists.value_lengths().to_numpy())
                salt = mix(np.arange(1, last - first + 1, dtype=np.uint64))
                wanted = lists.flatten().to_numpy().view(np.uint64) ^ salt[listed]
                shared = np.isin(anchor ^ salt[rows], wanted)
                anchor, starts, ends, rows = anchor[shared], starts[shared], ends[shared], rows[shared]
                for part in range(0, len(anchor), 20000):
                    some = slice(part, part + 20000)
                    sizes = ends[some] - starts[some] + length - 1
                    edges = np.concatenate([[0], np.cumsum(sizes)])
                    content = data[np.arange(edges[-1]) - np.repeat(edges[:-1] - starts[some], sizes)]
                    text = pa.BinaryArray.from_buffers(
                        pa.binary(), len(sizes), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(content)]
                    )
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(anchor[some].view(np.int64)),
                            pa.array(ids[first + rows[some]], pa.int64()),
                            pa.array((starts[some] - offsets[rows[some]]).astype(np.int32)),
                            text,
                        ],
                        names=["anchor", "doc_id", "start", "segment"],
                    )

    return marked.select("doc_id", "text", "anchors").mapInArrow(cut, SEGMENTS)


def repeated_runs(texts: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(segment, place) of every run of ``length`` bytes that also lies in a segment of a smaller owner."""
    data = np.frombuffer(bytes([SEPARATOR]).join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    order = suffix_array(data)
    shared = permuted_prefixes(data, order)[order]
    group = np.cumsum(shared < length)
    segment = np.searchsorted(begins, order, side="right") - 1
    inside = order + length <= begins[segment] + sizes[segment]
    order, segment, group = order[inside], segment[inside], group[inside]
    if not len(order):
        return order, order
    heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    smallest = np.repeat(np.minimum.reduceat(owners[segment], heads), np.diff(np.append(heads, len(group))))
    later = owners[segment] > smallest
    return segment[later], order[later] - begins[segment[later]]


def _spans_in_shards(shards: DataFrame, length: int) -> DataFrame:
    """Byte spans to remove: (doc_id, start, stop). ``shards`` come ordered by anchor, segment and doc_id."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per different segment of the current shard: bytes, first document, place in it, anchor.
        held: list[tuple[bytes, int, int, int]] = []
        size = 0

        def result(ids: list | np.ndarray, starts: list | np.ndarray, stops: list | np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(stops, pa.int32())],
                names=["doc_id", "start", "stop"],
            )

        def settle() -> pa.RecordBatch:
            # An anchor with a single segment has nothing to compare.
            alone = [
                (k == 0 or held[k - 1][3] != h[3]) and (k + 1 == len(held) or held[k + 1][3] != h[3])
                for k, h in enumerate(held)
            ]
            several = [h for h, single in zip(held, alone) if not single]
            if not several:
                return result([], [], [])
            texts, owners, places, _ = zip(*several)
            owners, places = np.array(owners), np.array(places)
            segment, place = repeated_runs(list(texts), owners, length)
            by_place = np.lexsort((place, segment))
            segment, place = segment[by_place], place[by_place]
            new = np.ones(len(segment), bool)
            new[1:] = (segment[1:] != segment[:-1]) | (place[1:] != place[:-1] + 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(segment)) - 1 if len(first) else first
            starts = places[segment[first]] + place[first]
            return result(owners[segment[first]], starts, places[segment[last]] + place[last] + length)

        for batch in batches:
            again: tuple[list[int], list[int], list[int]] = ([], [], [])
            for anchor, doc, start, text in zip(*[batch.column(k).to_pylist() for k in ("anchor", "doc_id", "start", "segment")]):
                if held and held[-1][3] == anchor and held[-1][0] == text:
                    if doc > held[-1][1]:
                        for values, value in zip(again, (doc, start, start + len(text))):
                            values.append(value)
                        continue
                if size > SHARD_BYTES and held[-1][3] != anchor:
                    yield settle()
                    held, size = [], 0
                held.append((text, doc, start, anchor))
                size += len(text) + 1
            yield result(*again)
        if held:
            yield settle()

    return shards.mapInArrow(index, "doc_id long, start int, stop int")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: its size, what was removed, and what is left (see REMOVED).

    ``kept`` is the remaining text; where a removal cuts a character in two,
    its other bytes show as U+FFFD there, while ``kept_sha256`` is taken from
    the remaining bytes themselves. Null texts count as empty. A row without
    a doc_id is compared with nothing and stays whole, and rows that repeat a
    doc_id do not remove each other's text.
    """
    # The joins below read one exchange of these texts, so they must stay the same plan.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = texts.where("doc_id is not null")
    by_anchor = Window.partitionBy("anchor")
    copies = _whole_copies(known, length)
    originals = known.join(copies.select("doc_id").hint("shuffle_merge"), "doc_id", "left_anti")
    shared = (
        _anchors(originals, length)
        .select(
            "anchor", "doc_id", F.min("doc_id").over(by_anchor).alias("low"), F.max("doc_id").over(by_anchor).alias("high")
        )
        .where("low < high")
        .groupBy("doc_id")
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    marked = known.join(shared.hint("shuffle_merge"), "doc_id")
    shards = _shared_segments(marked, length).repartition("anchor").sortWithinPartitions("anchor", "segment", "doc_id", "start")
    spans = (
        _spans_in_shards(shards, length)
        .union(copies)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    found = known.join(spans.hint("shuffle_merge"), "doc_id", "left").select("doc_id", "text", "spans")
    nothing = F.lit(None).cast("array<struct<start:int,stop:int>>").alias("spans")
    return found.union(texts.where("doc_id is null").select("doc_id", "text", nothing)).mapInArrow(_cut_spans, REMOVED)


def _cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(*[column.to_pylist() for column in batch.columns]):
            data = text.encode()
            merged: list[list[int]] = []
            for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], stop)
                else:
                    merged.append([start, stop])
            edges = [0, *[x for span in merged for x in span], len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append(
                (doc, len(data), len(data) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept.decode(errors="replace"))
            )
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        kinds = [*[pa.int64()] * 4, pa.string(), pa.string()]
        columns = zip(*rows) if rows else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds)], names=names)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a checksum of the rest."""
    return remove_repeats(load(spark, data_dir, "documents")).drop("kept")
