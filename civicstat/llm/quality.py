"""Judge documents by how far their make-up lies from their language's.

Each document gives two histograms: the classes of its characters, and its
use of a language's common words (with one bin for all other words). The same
histograms pooled over the whole corpus are the language's reference. The
Jensen-Shannon distance (base 2, 0 to 1) between the two tells prose from
menus, shouting, symbol noise and endless repeats. Short documents use too few
common words for a histogram of each, so below a minimum length only the share
of all common words together is compared.

Two passes read the table and neither shuffles a text: the first adds up a
reference per language (five rows, whatever the corpus), the second judges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstat.llm.bytetext import (
    RangeHasher,
    counts_by_row,
    is_white,
    lower_ascii,
    text_blocks,
    windows,
    word_spans,
)
from civicstat.llm.frames import unused_name
from civicstat.sources.tables import load

# The most frequent function words of each supported language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec son elle aux",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si",
}
LANGUAGES = (*COMMON_WORDS, "other")

# Character classes: a-z, A-Z, digits, blanks and breaks, sentence marks, other ASCII, non-ASCII.
CHAR_CLASSES = 7
WORD_BINS = 1 + max(len(words.split()) for words in COMMON_WORDS.values())
SYMBOLS = b"#*$%&|<>"

BASE_MIN_WORDS = 50
MIN_WORDS = 100  # from here on, each common word counts by itself
# Largest sum of the two distances at which a document still reads like its language.
MAX_DISTANCE = 0.45

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT = T.StructType(
    [T.StructField(name, T.LongType()) for name in COUNTS]
    + [T.StructField("base_failed", T.BooleanType())]
    + [T.StructField(name, T.DoubleType()) for name in ("char_distance", "word_distance")]
    + [T.StructField("kept", T.BooleanType())]
)


def _class_table() -> np.ndarray:
    table = np.full(256, 5, np.uint8)
    table[97:123] = 0
    table[65:91] = 1
    table[48:58] = 2
    table[[32, *range(9, 14)]] = 3
    table[list(b".,;:!?'\"()-")] = 4
    table[128:] = 6
    return table


def _sums(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marked bytes each row of a block has."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])


class Profiler:
    """Counts and histograms of blocks of documents."""

    def __init__(self) -> None:
        self.hasher = RangeHasher()
        self.classes = _class_table()
        symbol = np.zeros(256, bool)
        symbol[list(SYMBOLS)] = True
        self.symbol = symbol
        self.words = {}
        for lang, words in COMMON_WORDS.items():
            raw = [w.encode() for w in words.split()]
            data = np.frombuffer(b"".join(raw), np.uint8)
            ends = np.cumsum([len(w) for w in raw])
            self.hasher.load(data)
            self.words[lang] = np.sort(self.hasher.of(ends - [len(w) for w in raw], ends))

    def profile(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per row of a block: the counts of COUNTS, the character classes, the common words."""
        n = len(offsets) - 1
        starts, ends, rows = word_spans(data, offsets)
        white = is_white(data)
        leads = (data & 0xC0) != 0x80
        counts = np.zeros((n, len(COUNTS)), np.int64)
        counts[:, 0] = counts_by_row(rows, n)
        counts[:, 1] = _sums(leads & ~white, offsets)
        counts[:, 2] = _sums(self.symbol[data], offsets)
        self.hasher.load(data)
        counts[:, 3] = self._repeated_lines(data, offsets, starts)
        counts[:, 4] = self._repeated_words(self.hasher.of(starts, ends), rows, n)
        kinds = self.classes[data]
        chars = np.stack([_sums((kinds == k) & leads, offsets) for k in range(CHAR_CLASSES)], axis=1)
        self.hasher.load(lower_ascii(data))
        return counts, chars, self._common_words(self.hasher.of(starts, ends), rows, langs)

    def _repeated_lines(self, data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
        breaks = np.flatnonzero(data == 10)
        begins = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
        begins = begins[begins < len(data)]
        after = np.concatenate([begins[1:], [len(data)]]) if len(begins) else begins
        finish = after - (data[after - 1] == 10) if len(begins) else after
        seen = np.searchsorted(word_starts, finish) > np.searchsorted(word_starts, begins)
        begins, finish = begins[seen], finish[seen]
        rows = np.searchsorted(offsets, begins, side="right") - 1
        pairs = np.stack([rows.astype(np.uint64), self.hasher.of(begins, finish)], axis=1)
        order = np.lexsort((pairs[:, 1], pairs[:, 0]))
        pairs = pairs[order]
        again = (pairs[1:] == pairs[:-1]).all(axis=1)
        return counts_by_row(pairs[1:][again][:, 0].astype(np.int64), len(offsets) - 1)

    def _repeated_words(self, hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        found, first = windows(hashes, rows, 3)
        # The row number takes part in the key, so only windows of one text can be equal.
        keys = found + rows[first].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        ordered = np.sort(keys)
        repeats = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        covered = np.zeros(len(hashes), bool)
        if len(repeats):
            at = np.minimum(np.searchsorted(repeats, keys), len(repeats) - 1)
            hits = first[repeats[at] == keys]
            for k in range(3):
                covered[hits + k] = True
        return counts_by_row(rows[covered], n)

    def _common_words(self, hashes: np.ndarray, rows: np.ndarray, langs: np.ndarray) -> np.ndarray:
        out = np.zeros((len(langs), WORD_BINS), np.int64)
        spoken = langs[rows]
        for lang, known in self.words.items():
            mine = np.flatnonzero(spoken == lang)
            at = np.minimum(np.searchsorted(known, hashes[mine]), len(known) - 1)
            bins = np.where(known[at] == hashes[mine], at + 1, 0)
            out += np.bincount(rows[mine] * WORD_BINS + bins, minlength=out.size).reshape(out.shape)
        return out


def _languages(column: pa.Array) -> np.ndarray:
    return np.array([x if x in COMMON_WORDS else "other" for x in column.to_pylist()], dtype="U5")


def distance(found: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row's histogram to one reference; 0 where either is empty."""
    total = found.sum(axis=1, keepdims=True)
    if not reference.sum():
        return np.zeros(len(found))
    p = found / np.maximum(total, 1)
    q = np.broadcast_to(reference / reference.sum(), p.shape)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.where(total[:, 0] > 0, np.sqrt(np.clip(terms.sum(axis=1) / 2, 0, 1)), 0)


def _common_share(words: np.ndarray) -> np.ndarray:
    """Word histograms with the bins of all common words added up."""
    return np.stack([words[..., 0], words[..., 1:].sum(axis=-1)], axis=-1)


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Pooled histograms of every language over all documents that pass the base rule."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler()
        totals = {name: np.zeros(CHAR_CLASSES + WORD_BINS, np.int64) for name in LANGUAGES}
        for batch in batches:
            spoken = _languages(batch.column(1))
            for first, last, data, offsets in text_blocks(batch.column(0)):
                counts, chars, words = profiler.profile(data, offsets, spoken[first:last])
                good = ~base_failed(counts)
                for name in LANGUAGES:
                    mine = good & (spoken[first:last] == name)
                    totals[name] += np.concatenate([chars[mine].sum(axis=0), words[mine].sum(axis=0)])
        rows = [(name, k, int(v)) for name, sums in totals.items() for k, v in enumerate(sums) if v]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows) if rows else ([], [], []), (pa.string(), pa.int32(), pa.int64()))],
            names=["language", "bin", "total"],
        )

    sums = (
        docs.select(F.col(text), F.col(lang))
        .mapInArrow(add_up, "language string, bin int, total long")
        .groupBy("language", "bin")
        .agg(F.sum("total").alias("total"))
        .collect()  # at most five languages times the fixed number of bins
    )
    pooled = {name: np.zeros(CHAR_CLASSES + WORD_BINS) for name in LANGUAGES}
    for row in sums:
        pooled[row["language"]][row["bin"]] = row["total"]
    return {name: (v[:CHAR_CLASSES], v[CHAR_CLASSES:]) for name, v in pooled.items()}


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Too few words, or more than half of them inside repeated three-word windows."""
    return (counts[:, 0] < BASE_MIN_WORDS) | (100 * counts[:, 4] > 50 * counts[:, 0])


def judge(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    verdict: str = "verdict",
    min_words: int = MIN_WORDS,
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Every row of ``docs`` with a struct column ``verdict`` (see VERDICT).

    A null text counts as empty and fails the base rule, as does any document
    of fewer than 50 words; a null or unknown language is judged against the
    pool of all such documents, by its characters alone. Below ``min_words``
    words, all common words count as one. Equal rows get equal verdicts. Other
    columns pass through unchanged.
    """
    references = language_references(docs, text, lang)
    schema = T.StructType([*docs.schema.fields, T.StructField(verdict, VERDICT)])
    places = (docs.columns.index(text), docs.columns.index(lang))

    def assess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler()
        for batch in batches:
            spoken = _languages(batch.column(places[1]))
            parts = []
            for first, last, data, offsets in text_blocks(batch.column(places[0])):
                counts, chars, words = profiler.profile(data, offsets, spoken[first:last])
                gaps = np.zeros((2, last - first))
                for name, (char_reference, word_reference) in references.items():
                    mine = spoken[first:last] == name
                    gaps[0, mine] = distance(chars[mine], char_reference)
                    gaps[1, mine] = distance(words[mine], word_reference)
                    few = mine & (counts[:, 0] < min_words)
                    gaps[1, few] = distance(_common_share(words[few]), _common_share(word_reference))
                failed = base_failed(counts)
                far = gaps.sum(axis=0) > max_distance
                kept = ~failed & ~far
                parts.append([*counts.T, failed, *gaps, kept])
            columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0)] * len(VERDICT)
            kinds = [*[pa.int64()] * len(COUNTS), pa.bool_(), pa.float64(), pa.float64(), pa.bool_()]
            column = pa.StructArray.from_arrays([pa.array(x).cast(t) for x, t in zip(columns, kinds)], names=VERDICT.names)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, verdict])

    return docs.mapInArrow(assess, schema)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and the verdict of every document."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return judge(docs).select("doc_id", "verdict.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose verdict is to keep them, with their columns as they are."""
    verdict = unused_name(docs, "_verdict")
    return judge(docs, verdict=verdict).where(F.col(verdict)["kept"]).drop(verdict)
