"""Find personal data, and the words that give it away, in whole texts.

Four kinds of values are found by pattern and checked: e-mail addresses, IPv4
addresses, card numbers (Luhn) and telephone numbers. Masking them is not
enough where other words identify the same person: if nearly every text that
uses a rare word holds the same address, however far from the word, the word
tells a reader which address was masked. The corpus itself shows how much a word discloses. With
p(e) the share of texts that hold a protected value e, and p(e|t) its share
among the texts that use term t, the value's information is -log2 p(e) and
the part that t discloses is log2 p(e|t)/p(e). A term that leaves less than
``MAX_REST_BITS`` of it undisclosed is reported as a span of its own wherever
it occurs, to be removed; a text's other words stay.

Everything is built-in Spark functions. Exact copies count as one text, so a
page that was crawled a thousand times proves nothing about its words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.frames import stored, unused_name
from civicstat.sources.tables import load

# A pattern may start where the last match ended or where no character of its
# first run stands before; other starts could only repeat a failed attempt.
# Possessive runs never give characters back, which keeps long texts linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
HINTS = {"email": "%@%", "ip": "%.%.%.%", "phone": "%+%"}  # texts without these hold no match

SAMPLE = 16  # one text in so many helps to rule out common words early
MIN_TEXTS = 5
MAX_REST_BITS = 0.5
TERM = r"[\p{L}]+"


def _literal(pattern: str) -> str:
    return "r'" + pattern + "'"


def _valid(kind: str, value: str) -> str:
    digits = f"regexp_replace({value}, '[^0-9]', '')"
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
        return f"{value} RLIKE {_literal('^' + r'\.'.join([part] * 4) + '$')}"
    if kind == "card":
        digit = "cast(substring(d, length(d) - i, 1) AS int)"
        doubled = f"IF(i % 2 = 0, {digit}, {digit} * 2 - IF({digit} > 4, 9, 0))"
        luhn = (
            f"aggregate(transform(array({digits}), d -> aggregate(sequence(0, length(d) - 1), 0, (s, i) -> s + {doubled})), "
            "0, (s, x) -> s + x) % 10 = 0"
        )
        return f"length({digits}) BETWEEN 12 AND 19 AND {luhn}"
    if kind == "phone":
        return f"length({digits}) BETWEEN 9 AND 15"
    return "true"


def _matches(text: str, pattern: str, kind: int, valid: str = "true") -> str:
    """Spans of all matches: what lies between them, added up, gives their places."""
    placed = (
        f"aggregate(zip_with(hits, slice(split({text}, {pattern}, -1), 1, size(hits)), (v, gap) -> struct(v, length(gap) AS gap)), "
        "struct(0 AS at, cast(array() AS array<struct<start:int,kind:int,stop:int,value:string>>) AS found), "
        "(s, h) -> struct(s.at + h.gap + length(h.v) AS at, array_append(s.found, "
        f"struct(s.at + h.gap AS start, {kind} AS kind, s.at + h.gap + length(h.v) AS stop, h.v AS value)) AS found), "
        "s -> s.found)"
    )
    found = f"transform(array(regexp_extract_all({text}, {pattern}, 0)), hits -> IF(size(hits) = 0, NULL, {placed}))[0]"
    return f"filter({found}, m -> {valid})"


NO_SPANS = "cast(array() AS array<struct<start:int,kind:int,stop:int,value:string>>)"


def base_spans(text: str = "text") -> Column:
    """Checked matches of the four patterns by start, then kind; positions count code points.

    Each is a struct of start, kind (index into KINDS), stop (exclusive) and
    value. Matches that fail their check are dropped, not tried again shorter.
    """
    parts = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        found = _matches(text, _literal(pattern), k, _valid(kind, "m.value"))
        if kind in HINTS:
            found = f"IF({text} LIKE '{HINTS[kind]}', {found}, NULL)"
        parts.append(f"coalesce({found}, {NO_SPANS})")
    return F.expr(f"array_sort(concat({', '.join(parts)}))")


def _terms(text: str) -> str:
    return f"array_distinct(regexp_extract_all(lower({text}), {_literal(TERM)}, 0))"


def revealing_terms(
    docs: DataFrame, found: DataFrame, min_texts: int = MIN_TEXTS, max_rest_bits: float = MAX_REST_BITS
) -> DataFrame:
    """(doc_id, terms) of the documents with terms that disclose a protected value.

    ``found`` has a row per different text with any value, and some others:
    print (a hash of the text), its values and its other terms. A term needs
    ``min_texts`` different texts that hold the value before it can be judged.
    """
    least_share = math.pow(2, -max_rest_bits)
    held = found.select("terms", F.explode("values").alias("value"))
    frequent = held.groupBy("value").agg(F.count("*").alias("n")).where(F.col("n") >= min_texts).select("value")
    # What these texts alone show to be too common discloses nothing; its other uses need no counting.
    anywhere = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("anywhere"))
    candidates = stored(
        held.join(frequent, "value")
        .select("value", F.explode("terms").alias("term"))
        .groupBy("value", "term")
        .agg(F.count("*").alias("together"))
        .where(F.col("together") >= min_texts)
        .groupBy("term")
        .agg(F.max("together").alias("together"))
        .join(anywhere, "term")
        .where(F.col("together") >= least_share * F.col("anywhere"))
        .drop("anywhere"),
        "terms",
    )
    words = F.expr(_terms("text"))
    used = stored(
        docs.where("doc_id is not null and text is not null")
        .select("doc_id", F.xxhash64("text").alias("print"), F.explode(words).alias("term"))
        .join(candidates, "term"),
        "term-use",
    )
    # log2 p(e|t)/p(e) >= -log2 p(e) - rest is the same as p(e|t) >= 2**-rest.
    telling = (
        used.groupBy("term", "together")
        .agg(F.countDistinct("print").alias("texts"))
        .where(F.col("together") >= least_share * F.col("texts"))
        .select("term")
    )
    return used.join(telling, "term").groupBy("doc_id").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def personal_spans(docs: DataFrame, spans: str = "spans") -> DataFrame:
    """``docs`` with all spans of personal data, in the form of ``base_spans``.

    The base matches always stay; terms that disclose them come on top. A null
    or empty text has none. Rows without a doc_id, and repeated rows, get
    their base matches like any other.
    """
    found = stored(
        docs.where("text is not null")
        .select(F.xxhash64("text").alias("print"), "text", base_spans().alias("found"))
        .where(f"size(found) > 0 OR pmod(print, {SAMPLE}) = 0")
        .select(
            "print",
            F.expr("array_distinct(transform(found, s -> concat_ws(':', s.kind, s.value)))").alias("values"),
            F.expr(_terms("aggregate(array_distinct(found.value), text, (t, v) -> replace(t, v, ' '))")).alias("terms"),
        )
        .dropDuplicates(["print"]),
        "personal",
    )
    key, terms = unused_name(docs, "_doc"), unused_name(docs, "_terms")
    telling = stored(revealing_terms(docs, found).toDF(key, terms), "telling")
    pattern = f"concat('(?iu)(?<!\\\\p{{L}})(?:', array_join({terms}, '|'), ')(?!\\\\p{{L}})')"
    more = f"IF({terms} IS NULL, {NO_SPANS}, {_matches('text', pattern, KINDS.index('term'))})"
    return docs.join(telling.hint("shuffle_merge"), docs["doc_id"] == telling[key], "left").select(
        *docs.columns,
        F.coalesce(F.array_sort(F.concat(base_spans(), F.expr(more))), F.expr(NO_SPANS)).alias(spans),
    )


def listed(spans: str) -> Column:
    """Spans as text: kind:start:stop, comma-joined in their order."""
    names = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', {names}[s.kind], s.start, s.stop)), ',')")


def masked(text: str, spans: str) -> Column:
    """The text with values replaced by their kind and disclosing terms taken out.

    Of overlapping spans the first by start is applied.
    """
    names = "array(" + ", ".join(f"'[{k}]'" if k != "term" else "''" for k in KINDS) + ")"
    return F.expr(
        f"aggregate({spans}, struct('' AS done, 0 AS at), (a, s) -> IF(s.start < a.at, a, "
        f"struct(concat(a.done, substring({text}, a.at + 1, s.start - a.at), {names}[s.kind]) AS done, s.stop AS at)), "
        f"a -> concat(a.done, substring({text}, a.at + 1)))"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: numbers by kind, a checksum of the base matches, all spans."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_spans(docs).select(
        "doc_id", "spans", F.expr(f"filter(spans, s -> s.kind < {len(PATTERNS)})").alias("base")
    )
    return found.select(
        "doc_id",
        *[
            F.expr(f"size(filter(base, s -> s.kind = {k}))").cast("long").alias(f"n_{kind}")
            for k, kind in enumerate(PATTERNS)
        ],
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
