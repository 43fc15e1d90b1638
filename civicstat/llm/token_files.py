"""Write a corpus as files of token ids in sequences of equal length.

Documents are put in ascending doc_id order, encoded, and each followed by an
end id. Every task packs its run of documents into sequences of fixed length
and writes them as an Arrow stream-format file: record batches of two
fixed-size-list columns, ``ids`` and ``mask``. All sequences being equally
long, a reader that maps the file into memory finds sequence k by arithmetic
alone and copies nothing. Only a file's last sequence is padded; its mask
tells ids (1) from padding (0).

A task writes under a name of its own attempt and reports it with the
documents' places. Only reported files are read, so a task that was lost and
run again leaves no trace in the result.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.llm.fragments import encode_by_fragment, text_slices
from civicstat.llm.frames import stored
from civicstat.llm.tokens import load_tokenizer
from civicstat.session import work_dir
from civicstat.sources.storage import open_folder
from civicstat.sources.tables import load

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE = 2048
BATCH_SEQUENCES = 256
GROUP_TEXTS = 200
GROUP_FRAGMENTS = 200
SLICE_BYTES = 1 << 24  # of texts whose fragments are encoded together

# A character that is always a token of its own; it parts fragments that are encoded together.
MARK = "\x01"
WORD_AND_SIGNS = r"^(\pL+)([!-/:-@\[-`{-~]+)$"

PLACES = "doc_id long, file string, shard int, first long, n_tokens long"


def sequence_type(length: int) -> pa.Schema:
    """Columns of a file whose sequences hold ``length`` ids."""
    return pa.schema([("ids", pa.list_(pa.uint16(), length)), ("mask", pa.list_(pa.uint8(), length))])


class SequenceWriter:
    """Packs ids into equally long sequences of one file."""

    def __init__(self, sink: pa.NativeFile, length: int) -> None:
        self.length = length
        self.schema = sequence_type(length)
        self.writer = pa.ipc.new_stream(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = self.written = 0

    def add(self, ids: np.ndarray) -> int:
        """Append ids; returns the place of the first one in the file."""
        first = self.written + self.held
        self.waiting.append(ids)
        self.held += len(ids)
        whole = self.length * BATCH_SEQUENCES
        if self.held >= whole:
            self._flush(self.held // whole * whole)
        return first

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.waiting)
        whole = BATCH_SEQUENCES * self.length
        for begin in range(0, count, whole):
            part = ids[begin : min(begin + whole, count)]
            padding = -len(part) % self.length
            columns = (np.pad(part, (0, padding)), np.pad(np.ones(len(part), np.uint8), (0, padding)))
            self.writer.write_batch(
                pa.RecordBatch.from_arrays(
                    [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in columns], schema=self.schema
                )
            )
        self.waiting, self.held, self.written = [ids[count:]], self.held - count, self.written + count

    def close(self) -> None:
        if self.held:
            self._flush(self.held)
        self.writer.close()


class SequenceFile:
    """A file of equally long sequences, mapped into memory: reading one copies nothing."""

    def __init__(self, path: str) -> None:
        self.batches = list(pa.ipc.open_stream(pa.memory_map(path)))

    def __len__(self) -> int:
        return sum(b.num_rows for b in self.batches)

    def __getitem__(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``k``, as views of the file."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        batch = self.batches[k // BATCH_SEQUENCES]  # all but the last are full
        ids, mask = (batch.column(c).slice(k % BATCH_SEQUENCES, 1).flatten().to_numpy() for c in (0, 1))
        return ids, mask


def encode_fragments(tokenizer, fragments: pa.Array) -> pa.ListArray:
    """The ids of every fragment, many of them encoded together with marks in between."""
    texts = fragments.to_pylist()
    if pc.any(pc.match_substring(fragments, MARK)).as_py():
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([e.ids for e in found], pa.list_(pa.uint16()))
    (mark,) = tokenizer.encode(MARK, add_special_tokens=False).ids
    groups = [f" {MARK} ".join([*texts[k : k + GROUP_FRAGMENTS], ""]) for k in range(0, len(texts), GROUP_FRAGMENTS)]
    encoded = tokenizer.encode_batch_fast(groups, add_special_tokens=False)
    ids = np.concatenate([np.array(e.ids, np.uint16) for e in encoded] or [np.zeros(0, np.uint16)])
    ends = np.flatnonzero(ids == mark)
    offsets = np.append(0, ends - np.arange(len(ends)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids[ids != mark]))


def encode_texts(tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where each text's ids end.

    This tokenizer drops white space, so no token reaches across a blank or a
    line break, and every different fragment between them is encoded once. Nor
    does one reach from a word into the signs that end it.
    """

    def encode(fragments: pa.Array) -> pa.ListArray:
        apart = pc.replace_substring_regex(fragments, WORD_AND_SIGNS, r"\1 \2")
        return encode_by_fragment(apart, lambda x: encode_fragments(tokenizer, x))

    ids = encode_by_fragment(pc.replace_substring(texts, "\n", " "), encode)
    return ids.values.to_numpy(), ids.offsets.to_numpy()[1:]


def write_token_files(
    docs: DataFrame, folder: str, length: int = SEQUENCE, end_id: int = END_ID, tokenizers: str | None = None
) -> DataFrame:
    """Write the ids of all texts to ``folder`` and return where each document lies.

    The result has a row per document: doc_id, file, shard (the file's rank in
    doc_id order), first (place of its first id in the file) and n_tokens,
    the end id included. Null and empty texts have the end id alone. Rows that
    repeat a doc_id are all written, next to each other; rows without one come
    first.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first_batch = next((b for b in batches if b.num_rows), None)
        if first_batch is None:
            return
        shard = TaskContext.get().partitionId()
        name = f"tokens-{shard:06d}-{uuid.uuid4().hex[:12]}.arrows"
        tokenizer = load_tokenizer(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER))
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        reports = []
        with system.open_output_stream(f"{path}/{name}") as sink:
            writer = SequenceWriter(sink, length)
            for batch in chain([first_batch], batches):
                for rows in text_slices(batch, 1, SLICE_BYTES):
                    ids, ends = encode_texts(tokenizer, rows.column(1))
                    first = writer.add(np.insert(ids, ends, end_id))
                    sizes = np.diff(ends, prepend=0) + 1
                    n = len(sizes)
                    reports.append(
                        pa.RecordBatch.from_arrays(
                            [
                                rows.column(0),
                                pa.array([name] * n),
                                pa.array([shard] * n, pa.int32()),
                                pa.array(first + np.cumsum(sizes) - sizes, pa.int64()),
                                pa.array(sizes, pa.int64()),
                            ],
                            names=["doc_id", "file", "shard", "first", "n_tokens"],
                        )
                    )
            writer.close()
        yield from reports  # only after the file is complete

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, PLACES), "token-places")


def read_token_files(places: DataFrame, folder: str) -> DataFrame:
    """``places`` with each document's ids, read back from the files, as little-endian 32-bit bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, stream, ids, begin = None, None, np.zeros(0, np.uint16), 0
        for batch in batches:
            for part in range(0, batch.num_rows, GROUP_TEXTS):
                rows = batch.slice(part, GROUP_TEXTS)
                found = []
                for file, first, size in zip(*[rows.column(k).to_pylist() for k in ("file", "first", "n_tokens")]):
                    if file != name:
                        name, ids, begin = file, np.zeros(0, np.uint16), 0
                        stream = pa.ipc.open_stream(system.open_input_stream(f"{path}/{file}"))
                    pieces = [ids[first - begin :]]
                    begin, held = first, len(pieces[0])
                    while held < size:
                        block = stream.read_next_batch()
                        pieces.append(block.column(0).flatten().to_numpy()[block.column(1).flatten().to_numpy() == 1])
                        held += len(pieces[-1])
                    ids = np.concatenate(pieces) if len(pieces) > 1 else pieces[0]
                    found.append(ids[:size].astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, pa.binary())], names=[*rows.schema.names, "ids"])

    in_order = places.repartition("file").sortWithinPartitions("file", "first")
    return in_order.mapInArrow(read, PLACES + ", ids binary")


def token_file_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back where each lies and a checksum of its ids."""
    folder = work_dir(spark, "token-files")
    places = write_token_files(load(spark, data_dir, "documents"), folder)
    shards = places.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))  # a row per file
    return (
        read_token_files(places, folder)
        .select("doc_id", "shard", "first", "n_tokens", F.crc32("ids").alias("ids_crc32"))
        .join(starts, "shard")
        .select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
    )
