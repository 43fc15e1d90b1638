"""Count the tokens of whole documents, huge ones in overlapping chunks.

A single blank between two other characters always begins a token of its own,
whatever stands before or after it: it is a stable boundary. Short texts are
cut at these boundaries, and each different fragment is encoded once.

A huge text is encoded in chunks that overlap, each with the character offsets
of its tokens. Two neighbouring chunks are spliced at a stable boundary that
both encodings have in their overlap. From there on the later chunk's tokens
are those of the whole text. If the overlap holds no such
boundary it is widened, up to the rest of the text, so the count always
equals that of the text encoded in one piece while memory stays bounded for
texts that have blanks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstat.sources.tables import load

TOKENIZER = "byte_bpe_50k.json"
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256
TOKEN_LIMIT = 512
GROUP_CHARS = 1 << 20  # characters of short texts counted together
KNOWN_FRAGMENTS = 1 << 20  # fragments remembered by a task before it starts afresh

FRAGMENTS = re.compile(r"(?<=\S)(?= \S)")
STABLE = re.compile(r"(?<=\S) (?=\S)")


def load_tokenizer(path: str):
    """The tokenizer of a .json file, on one thread: Spark runs the tasks in parallel."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _splice(text: str, left, left_start: int, right, right_start: int, left_end: int) -> int | None:
    """The last stable boundary that starts a token in both encodings, if the overlap has one."""
    ours = {left_start + a for a, _ in left.offsets}
    theirs = {right_start + a for a, _ in right.offsets}
    stable = [m.start() for m in STABLE.finditer(text, max(right_start, 1) - 1, left_end)]
    return next((p for p in reversed(stable) if p > right_start and p in ours and p in theirs), None)


def count_long(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text that is encoded chunk by chunk."""
    total, start, end = 0, 0, min(chunk, len(text))
    current = tokenizer.encode(text[:end], add_special_tokens=False)
    begin = 0  # tokens of ``current`` before this position are counted already
    while end < len(text):
        width = overlap
        while True:
            next_start = max(end - width, begin)
            next_end = min(end - width + chunk, len(text)) if width < chunk else min(end + width, len(text))
            following = tokenizer.encode(text[next_start:next_end], add_special_tokens=False)
            seam = _splice(text, current, start, following, next_start, end)
            if seam is not None:
                break
            if next_start <= begin:
                # No boundary in the whole chunk: take the chunk and what follows as one.
                if next_end == len(text):
                    return total + sum(begin <= begin + a for a, _ in following.offsets)
                end = next_end
                current, start = following, next_start
                width = overlap
                continue
            width *= 2
        total += sum(begin <= start + a < seam for a, _ in current.offsets)
        begin, start, end, current = seam, next_start, next_end, following
    return total + sum(start + a >= begin for a, _ in current.offsets)


def count_tokens(
    docs: DataFrame, text: str = "text", count: str = "n_tokens", folder: str | None = None, chunk: int = CHUNK_CHARS
) -> DataFrame:
    """``docs`` with the number of tokens of every whole text, as the library counts them.

    No begin, end or other special token is added; special strings inside a
    text are treated as the tokenizer does by default. A null or empty text
    has 0 tokens. Rows and other columns stay as they are.
    """
    place = docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, T.StructField(count, T.LongType())])

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER))
        known: dict[str, int] = {}
        for batch in batches:
            counts: list[int] = []
            group: list[str] = []
            held = 0
            for x in batch.column(place).to_pylist():
                x = x or ""
                if len(x) > chunk:
                    counts += count_short(tokenizer, group, known)
                    counts.append(count_long(tokenizer, x, chunk))
                    group, held = [], 0
                    continue
                group.append(x)
                held += len(x)
                if held >= GROUP_CHARS:
                    counts += count_short(tokenizer, group, known)
                    group, held = [], 0
            counts += count_short(tokenizer, group, known)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(counts, pa.int64())], names=[*batch.schema.names, count]
            )

    return docs.mapInArrow(add_counts, schema)


def count_short(tokenizer, texts: list[str], known: dict[str, int]) -> list[int]:
    """Tokens of each text; ``known`` holds the counts of fragments met before."""
    cut = [FRAGMENTS.split(x) if x else [] for x in texts]
    if len(known) > KNOWN_FRAGMENTS:
        known.clear()
    new = [x for x in set().union(*cut) if x not in known]
    known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False))))
    return [sum(map(known.__getitem__, x)) for x in cut]


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds the token limit."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
