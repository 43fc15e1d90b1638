"""Encode text to SentencePiece ids and back, matching pieces by suffix array.

Texts are cut before blanks and between letters and other signs, where no
piece of the model reaches across, and each different cut of a batch is
encoded once. These cuts are joined to one text and indexed by a suffix array; a binary search per vocabulary piece gives the range of all its
occurrences. These are the edges of a graph over the text's positions. Sorted
by position they are relaxed: as the model is a byte-pair one, the adjacent
pair whose edge has the best score is joined first, the leftmost of equals,
until no edge spans a pair. Characters without a piece become byte pieces.
The ids are those of the sentencepiece library.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstat.llm.fragments import encode_by_fragment, text_slices
from civicstat.llm.frames import unused_name
from civicstat.sources.tables import load

MODEL = "piece_bpe_32k.model"
BLANK = "▁"
# Blanks with the letters and digits, or the other characters, that follow them.
CUTS = re.compile(rf"{BLANK}*[^\W_²]+|{BLANK}*(?:[^\w{BLANK}]|[_²])+|{BLANK}+")
BLOCK_CUTS = 1 << 16  # different cuts that are indexed together
LONG_CUT = 48  # cuts beyond this length are relaxed one by one
NO_EDGE = np.int64(1 << 40)


class PieceEncoder:
    """The vocabulary of one model file, ready to encode and decode."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        ids = [i for i in range(size) if i not in special]
        pieces = [model.id_to_piece(i) for i in ids]
        if any(CUTS.match(p).end() < len(p) for p in pieces):
            raise ValueError("pieces of this model cross the places where texts are cut")
        contents = [b""] * (size + 1)  # the last stands for ids that the model lacks
        for i, content in chain(zip(ids, map(str.encode, pieces)), zip(self.byte_ids, (bytes([b]) for b in range(256)))):
            contents[i] = content
        self.contents = pa.array(contents, pa.binary())
        self.ids = np.array(ids, np.int64)
        self.lengths = np.array([len(p) for p in pieces], np.int64)
        self.width = int(self.lengths.max())
        letters = np.unique(np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4"))
        self.codes = np.zeros(0x110000, ">u2")  # 0: in no piece
        self.codes[letters] = np.arange(1, len(letters) + 1)
        scores = np.array([model.get_score(i) for i in ids])
        self.ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        low = np.zeros((len(pieces), self.width), ">u2")
        high = np.full((len(pieces), self.width), 0xFFFF, ">u2")
        for k, piece in enumerate(pieces):
            low[k, : len(piece)] = high[k, : len(piece)] = self.codes[[ord(c) for c in piece]]
        self.low, self.high = self._keys(low), self._keys(high)

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows).view(f"S{2 * self.width}").ravel()

    def _edges(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every occurrence of a piece: (position and length as one sorted key, rank, id)."""
        codes = np.zeros(len(text) + self.width, ">u2")
        codes[: len(text)] = self.codes[np.frombuffer(text.encode("utf-32-le"), "<u4")]
        suffixes = self._keys(np.lib.stride_tricks.sliding_window_view(codes, self.width)[: len(text)])
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        first = np.searchsorted(suffixes, self.low, side="left")
        count = np.searchsorted(suffixes, self.high, side="right") - first
        piece = np.repeat(np.arange(len(count)), count)
        nth = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        keys = order[first[piece] + nth] * (self.width + 1) + self.lengths[piece]
        by_place = np.argsort(keys)
        piece = piece[by_place]
        return keys[by_place], self.ranks[piece], self.ids[piece]

    def _encode_cuts(self, cuts: list[str]) -> pa.ListArray:
        """Ids of each of the different cuts."""
        text = "\0".join(cuts)
        keys, ranks, ids = self._edges(text)
        sizes = np.array([len(c) for c in cuts])
        begins = np.cumsum(sizes + 1) - sizes - 1
        step = self.width + 1

        def rank_of(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            wanted = starts * step + np.minimum(ends - starts, step)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return np.where((keys[at] == wanted) & (ends - starts <= self.width), ranks[at], NO_EDGE)

        short = np.flatnonzero(sizes <= LONG_CUT)
        owner = np.repeat(short, sizes[short])
        starts = np.arange(len(owner)) - np.repeat(np.cumsum(sizes[short]) - sizes[short], sizes[short]) + begins[owner]
        ends = starts + 1
        settled: list[tuple[np.ndarray, np.ndarray]] = []
        if len(keys):
            joined = np.full(len(owner), NO_EDGE)
            inner = np.flatnonzero(owner[:-1] == owner[1:]) if len(owner) else owner
            joined[inner] = rank_of(starts[inner], ends[inner + 1])
            while len(owner):
                heads = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
                best = np.minimum.reduceat(joined * (1 << 22) + np.arange(len(owner)) - np.repeat(heads, np.diff(np.append(heads, len(owner)))), heads)
                going = best < NO_EDGE * (1 << 22)
                active = np.repeat(going, np.diff(np.append(heads, len(owner))))
                settled.append((starts[~active], ends[~active]))
                merged = (heads + best % (1 << 22))[going]
                ends[merged] = ends[merged + 1]
                active[merged + 1] = False
                new_place = np.cumsum(active) - 1
                merged = new_place[merged]
                owner, starts, ends, joined = owner[active], starts[active], ends[active], joined[active]
                for left in (merged, merged[merged > 0] - 1):
                    inside = left + 1 < len(owner)
                    inside[inside] = owner[left[inside]] == owner[left[inside] + 1]
                    joined[left[~inside]] = NO_EDGE
                    left = left[inside]
                    joined[left] = rank_of(starts[left], ends[left + 1])
        else:
            settled.append((starts, ends))
        starts, ends = (np.concatenate(x) for x in zip(*settled))
        for k in np.flatnonzero(sizes > LONG_CUT):
            a, b = self._relax_long(int(begins[k]), int(sizes[k]), keys, ranks)
            starts, ends = np.concatenate([starts, a]), np.concatenate([ends, b])
        order = np.argsort(starts)
        starts, ends = starts[order], ends[order]
        wanted = starts * step + ends - starts
        at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
        found = np.where(keys[at] == wanted, ids[at], -1) if len(keys) else np.full(len(starts), -1)

        # A character without a piece gives way to the ids of its bytes.
        missing = found < 0
        letters = np.frombuffer(text.encode("utf-32-le"), "<u4")[starts[missing]]
        sizes = np.ones(len(found), np.int64)
        sizes[missing] += np.searchsorted([0x80, 0x800, 0x10000], letters, side="right")
        found, missing = np.repeat(found, sizes), np.repeat(missing, sizes)
        found[missing] = self.byte_ids[np.frombuffer(letters.tobytes().decode("utf-32-le").encode(), np.uint8)]
        edges = np.append(0, np.cumsum(sizes))[np.searchsorted(starts, np.append(begins, len(text) + 1))]
        return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(found, pa.int32()))

    def _relax_long(self, begin: int, size: int, keys: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same joining order for one long cut, with a queue of its candidate edges."""
        step = self.width + 1
        low, high = np.searchsorted(keys, [begin * step, (begin + size) * step])
        rank = dict(zip((keys[low:high] - begin * step).tolist(), ranks[low:high].tolist()))
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(left: int) -> None:
            middle = after[left]
            if middle < size and after[middle] - left <= self.width:
                r = rank.get(left * step + after[middle] - left)
                if r is not None:
                    heapq.heappush(queue, (r, left, middle, after[middle]))

        for left in range(size - 1):
            offer(left)
        alive = bytearray(b"\1") * size
        while queue:
            _, left, middle, end = heapq.heappop(queue)
            if alive[left] and after[left] == middle and middle < size and after[middle] == end:
                alive[middle] = 0
                after[left] = end
                if end < size:
                    before[end] = left
                offer(left)
                if before[left] >= 0:
                    offer(before[left])
        starts = np.flatnonzero(np.frombuffer(alive, np.uint8))
        return starts + begin, np.append(starts[1:], size) + begin

    def _encode_marked(self, texts: list[str]) -> pa.ListArray:
        """Ids of texts whose blanks are marked."""
        cut = pa.array(map(CUTS.findall, texts), pa.list_(pa.string()))
        numbered = cut.values.dictionary_encode()
        if not len(numbered):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        cuts = numbered.dictionary.to_pylist()
        blocks = [self._encode_cuts(cuts[k : k + BLOCK_CUTS]) for k in range(0, len(cuts), BLOCK_CUTS)]
        ids = pa.concat_arrays(blocks).take(numbered.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(cut.offsets), ids.values)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        # Blanks in a row can share a piece: such texts are not cut at each blank.
        odd = pc.match_substring_regex(texts, f"^$|^ |  |{BLANK}")
        whole = self._encode_marked([BLANK + x.replace(" ", BLANK) if x else "" for x in texts.filter(odd).to_pylist()])
        if len(whole) == len(texts):
            return whole
        plain = encode_by_fragment(
            texts.filter(pc.invert(odd)), lambda x: self._encode_marked([BLANK + f for f in x.to_pylist()])
        )
        if not len(whole):
            return plain
        places = np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays([plain, whole]).take(pa.array(np.argsort(places)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that form no character become U+FFFD, other ids nothing."""
        offsets = pa.array(np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))), pa.int32())
        flat = pc.fill_null(ids.flatten(), -1).to_numpy()
        last = len(self.contents) - 1
        contents = self.contents.take(pa.array(np.where((flat < 0) | (flat > last), last, flat)))
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, contents), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([x.decode(errors="replace") for x in joined.to_pylist()], pa.string())
        texts = pc.replace_substring_regex(pc.replace_substring(texts, BLANK, " "), r"\A ", "", max_replacements=1)
        return pc.if_else(ids.is_valid(), texts, None)


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, or in the folder TOKENIZER_DIR names where the task runs."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def encode_pieces(
    docs: DataFrame, text: str = "text", ids: str = "ids", folder: str | None = None, decoded: str | None = None
) -> DataFrame:
    """``docs`` with the piece ids of column ``text`` in an integer array column.

    Whole texts are encoded. Null and empty texts get an empty array; a text
    of white space alone gets the ids of its blanks. Rows and other columns
    stay as they are. With ``decoded``, a column of that name holds the text
    that the ids stand for.
    """
    place = docs.columns.index(text)
    added = [T.StructField(ids, T.ArrayType(T.IntegerType()))]
    if decoded:
        added.append(T.StructField(decoded, T.StringType()))
    schema = T.StructType([*docs.schema.fields, *added])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_path(folder))
        for batch in batches:
            for part in text_slices(batch, place):
                found = encoder.encode(part.column(place))
                texts = [encoder.decode(found)] if decoded else []
                yield pa.RecordBatch.from_arrays([*part.columns, found, *texts], names=schema.names)

    return docs.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, ids: str = "ids", text: str = "decoded", folder: str | None = None) -> DataFrame:
    """``encoded`` with the text of its id arrays in a further column; a null array gives a null."""
    place = encoded.columns.index(ids)
    schema = T.StructType([*encoded.schema.fields, T.StructField(text, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_path(folder))
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, encoder.decode(batch.column(place))], names=schema.names)

    return encoded.mapInArrow(decode, schema)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text again."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, decoded="decoded").select(
        "doc_id",
        F.size("ids").alias("n_ids"),
        "ids",
        (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("round_trip"),
    )


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their piece ids in one more column."""
    return encode_pieces(docs, ids=unused_name(docs, "ids"))
