"""Near copies, repeated lines and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from civicstat.llm.components import connected_components
from civicstat.llm.lines import drop_repeated_lines, remove_repeated_lines
from civicstat.llm.near_copies import keep_one_of_each_group, near_copy_groups, word_set
from civicstat.llm.repeats import remove_repeats
from civicstat.llm.suffixes import permuted_prefixes, suffix_array
from tests.llm.rows import WORDS, documents, prose, texts


def test_near_copy_groups_equal_all_pairs(spark):
    rows = [(i, t) for i, t in texts() if i is not None]
    sets = {i: word_set(t) for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_copy_groups(documents(spark)).collect()
    assert len(found) == len(texts())
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)


def test_near_copy_filter_keeps_columns_and_rows_without_id(spark):
    docs = documents(spark)
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(None) == 2 and 1 in ids and 2 not in ids
    assert near_copy_groups(documents(spark, [])).count() == 0


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(50, 60), (60, 50), (70, 70)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(41)}, 50: 50, 60: 50}


def _clauses(line: str) -> list[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", line.lower())
    out: list[tuple[str, ...]] = [()]
    for word in words:
        out[-1] += (word,)
        if word[-1] in ".,;:!?":
            out.append(())
    return [c for c in out if c]


def _one_word_apart(a: list[str], b: list[str]) -> bool:
    """Whether one changed, added or missing word, at most a fifth of the longer line, is all that differs."""
    if max(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def _variants(line: str) -> set[tuple]:
    """The words of a line as it is and without each small clause."""
    clauses = _clauses(line)
    total = sum(map(len, clauses))
    cuts = [clauses[:k] + clauses[k + 1 :] for k, c in enumerate(clauses) if total >= 5 and len(c) <= 0.2 * total]
    return {tuple(w for c in kept for w in c) for kept in [clauses, *cuts]}


def _near(a: str, b: str) -> bool:
    one, two = a.lower().split(), b.lower().split()
    numbers = [sorted(w for w in words if any(c.isdigit() for c in w)) for words in (one, two)]
    if one == two:
        return True
    clauses = min(len(one), len(two)) >= 5 and not _variants(a).isdisjoint(_variants(b))
    return numbers[0] == numbers[1] and (clauses or _one_word_apart(one, two))


def _scan(rows: list[tuple]) -> dict:
    """Each text without the lines that are near-equal to an earlier line that stays, or repeat any."""
    seen, stays, expected = set(), [], {}
    for i, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            words = tuple(line.lower().split())
            if i is None or not words:
                kept.append(line)
                continue
            if words not in seen and not any(_near(line, other) for other in stays):
                kept.append(line)
                stays.append(line)
            seen.add(words)
        expected[i] = None if text is None else "\n".join(kept)
    return expected


def test_repeated_lines_equal_scan_in_order(spark):
    base = prose(7, 12)
    first = base.split(", ")[0]
    rows = [
        (1, base),
        (2, "new line of five words\n" + base.upper() + "\n\nshort"),
        (3, base.replace(first, "other clause", 1) + "\nshort"),
        (4, "a, " + prose(8, 30, 30)),
        (5, prose(8, 30, 30)),
        (6, None),
        (7, ""),
        (8, "new line of five words\nnew line of five words"),
    ]
    expected = _scan(rows)
    found = drop_repeated_lines(documents(spark, [*rows, (None, base)])).collect()
    assert {r.doc_id: r.text for r in found} == {**expected, None: base}
    assert expected[5] == "" and expected[8] == ""
    docs = documents(spark, [])
    assert remove_repeated_lines(spark, docs, "").columns == docs.columns


def test_lines_with_one_other_word_go(spark):
    lines = []
    for seed, size in enumerate((2, 4, 5, 6, 7, 8, 9, 10, 17, 40)):
        words = prose(seed, size, size).replace(",", "").split()
        lines.append(words)
        for k in range(0, size, 1 + size // 8):
            lines += [words[:k] + ["other"] + words[k + 1 :], words[:k] + ["more"] + words[k:], words[:k] + words[k + 1 :]]
        lines.append(["two", *words[1:-1], "changes"])
    random.Random(3).shuffle(lines)
    rows = [(k, " ".join(line)) for k, line in enumerate(lines)]
    found = drop_repeated_lines(documents(spark, rows))
    assert {r.doc_id: r.text for r in found.collect()} == _scan(rows)


def test_lines_unlike_all_that_stay_are_kept(spark):
    words = prose(9, 11, 11).replace(",", "").split()
    chain = [" ".join([f"new{'abcdefghijkl'[j]}" for j in range(k)] + words[k:]) for k in range(12)]  # one more word changes each time
    numbers = [f"District number {k} of the old town" for k in range(6)] + ["District number 3 of the new town"]
    clauses = [", ".join(prose(30 + k % 3 + j, 4, 4).replace(",", "") for j in range(6)) + "." for k in range(9)]
    rows = list(enumerate([*chain, *numbers, *clauses]))
    found = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, rows)).collect()}
    assert found == _scan(rows)
    assert [bool(found[k]) for k in range(12)] == [k % 2 == 0 for k in range(12)]
    assert [bool(found[k]) for k in range(12, 19)] == [True] * 6 + [False]


def test_a_line_of_many_clauses_takes_linear_work(spark):
    long = ", ".join(a + b + c for a in WORDS for b in WORDS for c in WORDS[:9])
    rows = [(1, long), (2, "more, " + long), (3, "short")]
    found = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, rows)).collect()}
    assert found == {1: long, 2: "", 3: "short"}


def test_repeated_passages_equal_byte_scan(spark):
    rows = [(i, t) for i, t in texts() if i is not None]
    first: dict[bytes, int] = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], i)
    found = {r.doc_id: r for r in remove_repeats(documents(spark)).collect() if r.doc_id is not None}
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < i:
                gone[p : p + 50] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum())
        row = found[i]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), int(gone.sum()), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert remove_repeats(documents(spark, [])).count() == 0


def test_suffix_array_of_random_and_periodic_bytes():
    rng = np.random.default_rng(5)
    for letters in (1, 2, 4, 255):
        for size in (1, 2, 17, 150):
            data = rng.integers(0, letters, size).astype(np.uint8)
            text = data.tobytes()
            order = suffix_array(data)
            assert order.tolist() == sorted(range(size), key=lambda i: text[i:])
            shared = permuted_prefixes(data, order)
            for a, b in zip(order, order[1:]):
                k = int(shared[b])
                assert text[a : a + k] == text[b : b + k] and text[a + k : a + k + 1] != text[b + k : b + k + 1]
