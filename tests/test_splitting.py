"""Properties of the recursive text splitter."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from civicstat.operators.splitting import split_column, split_spans, split_text

ALPHABET = st.sampled_from(list("abcあいう漢字 \n#\t。、") + ["\n\n", "\n# ", "\r\n"])


def _check(text: str, size: int, overlap: int) -> None:
    spans = split_spans(text, size, overlap)
    for a, b in spans:
        assert 0 <= a < b <= len(text)
        assert b - a <= size
    for (a1, b1), (a2, b2) in zip(spans, spans[1:]):
        assert a2 >= a1
        assert max(0, b1 - a2) <= overlap
    covered = [False] * len(text)
    for a, b in spans:
        for i in range(a, b):
            covered[i] = True
    for i, ch in enumerate(text):
        if not ch.isspace():
            assert covered[i], (i, ch)


@settings(max_examples=300, deadline=None)
@given(st.lists(ALPHABET, max_size=400).map("".join), st.integers(5, 60), st.integers(0, 20))
def test_pieces_are_bounded_contiguous_and_cover_text(text, size, overlap):
    _check(text, size, min(overlap, size - 1))


def test_text_without_separators_gives_fixed_windows():
    text = "字" * 1200
    spans = split_spans(text, 500, 50)
    assert [a for a, _ in spans] == [0, 450, 900]
    assert spans[-1][1] == 1200


def test_headings_are_preferred_cuts():
    section = "word " * 60
    text = f"# One\n{section}\n# Two\n{section}\n# Three\n{section}"
    pieces = split_text(text, 500, 50)
    assert all(p.lstrip("\n").startswith("#") for p in pieces)


def test_null_and_empty_text_give_no_pieces():
    assert split_text(None) == []
    assert split_text("") == []


def test_blank_lines_preferred_over_spaces():
    para = ("x" * 9 + " ") * 30
    text = para + "\n\n" + para
    pieces = split_text(text, 400, 0)
    assert pieces[0].endswith(para[-50:]) or "\n\n" not in pieces[0]


def test_texts_of_one_batch_are_split_in_slices(spark):
    # Made-up texts: together more than one slice holds.
    texts = [("word " * (60_000 * (k % 3)), k) for k in range(9)] + [(None, 9)]
    df = spark.createDataFrame(texts, "text string, k long").coalesce(1)
    got = {r.k: r.p for r in df.select("k", split_column("text").alias("p")).collect()}
    assert got == {k: split_text(t) for t, k in texts}
