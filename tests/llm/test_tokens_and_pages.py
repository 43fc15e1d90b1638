"""Token counts, token files, piece ids and page text against the libraries and by hand."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from civicstat.llm.page_text import extract_main_text, main_text
from civicstat.llm.pieces import decode_pieces, encode_pieces, model_path
from civicstat.llm.token_files import BATCH_SEQUENCES, TOKENIZER, SequenceFile, SequenceWriter, encode_texts
from civicstat.llm.token_files import read_token_files, write_token_files
from civicstat.llm.tokens import TOKENIZER as COUNTING
from civicstat.llm.tokens import count_long, count_tokens, load_tokenizer
from civicstat.session import work_dir
from tests.llm.rows import documents, texts


def _library(name: str):
    return load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts_equal_the_library_in_chunks_too(spark):
    tokenizer = _library(COUNTING)
    expected = sorted((i or -1, len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in texts())
    for chunk in (64, 1 << 15):
        found = count_tokens(documents(spark), chunk=chunk).collect()
        assert sorted((r.doc_id or -1, r.n_tokens) for r in found) == expected
    no_boundary = "ab's  12\n\n" * 50
    assert count_long(tokenizer, no_boundary, 40, 4) == len(tokenizer.encode(no_boundary, add_special_tokens=False))


def test_token_files_round_trip_in_order(spark):
    folder = work_dir(spark, "token-test")
    places = write_token_files(documents(spark), folder, length=64)
    found = read_token_files(places, folder).orderBy("shard", "first").collect()
    tokenizer = _library(TOKENIZER)
    expected = [
        (i, zlib.crc32(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()))
        for i, t in sorted(texts(), key=lambda r: (r[0] or -1, r[1] or ""))
    ]
    got = [(r.doc_id, zlib.crc32(r.ids)) for r in found]
    assert [i for i, _ in got] == [i for i, _ in expected]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_any_sequence_of_a_mapped_file_is_read_without_copying(tmp_path):
    path = str(tmp_path / "tokens.arrows")
    ids = np.arange(4 * BATCH_SEQUENCES * 2 + 6, dtype=np.uint16)
    with pa.OSFile(path, "wb") as sink:
        writer = SequenceWriter(sink, 4)
        assert [writer.add(part) for part in np.split(ids, [3, 1500])] == [0, 3, 1500]
        writer.close()
    file = SequenceFile(path)
    assert len(file) == 2 * BATCH_SEQUENCES + 2
    before = pa.total_allocated_bytes()
    for k in (0, BATCH_SEQUENCES - 1, BATCH_SEQUENCES, 2 * BATCH_SEQUENCES):
        found, mask = file[k]
        assert found.tolist() == ids[4 * k : 4 * k + 4].tolist() and mask.all()
        assert not found.flags.owndata and pa.total_allocated_bytes() == before
    assert [x.tolist() for x in file[len(file) - 1]] == [[*ids[-2:].tolist(), 0, 0], [1, 1, 0, 0]]
    with pytest.raises(IndexError):
        file[len(file)]


def test_ids_of_texts_with_the_mark_between_fragments():
    tokenizer = _library(TOKENIZER)
    rows = ["a\x01b \x01", "It's 10<|endoftext|> x", None, "", " \n "]
    for kept in (rows, rows[1:]):  # with and without the mark in the batch
        ids, ends = encode_texts(tokenizer, pa.array(kept))
        assert [x.tolist() for x in np.split(ids, ends[:-1])] == [tokenizer.encode(x or "").ids for x in kept]


def test_piece_ids_equal_the_library_and_decode(spark):
    library = SentencePieceProcessor(model_file=model_path())
    extra = [(200, "a" * 500 + "  b\n\tc"), (201, "▁x <s> <0x0A>"), (202, "=-" * 90), (203, "².;² _a_b"), (204, " a▁ b "), (205, "\0 ☃☃")]
    encoded = encode_pieces(documents(spark, texts() + extra))
    for row in decode_pieces(encoded).collect():
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.ids)


PROSE = "It is the story of a man who was in the house and had the garden for all of the years that he was there."


def test_page_text_inside_an_article():
    page = (
        "<head><title>T</title></head><nav><a href=/>Home</a></nav><div class='ad'>Buy</div><article><h1>A &amp;amp; B</h1>"
        "<p>Short.<p>Two\n <b>bold</b>&nbsp;words<br>here</p><section id=comments><p>" + PROSE + "</p></section>"
        "<script>var a = '</p>';</script></article><footer>&copy; x</footer>"
    )
    assert main_text(page) == "A &amp; B\nShort.\nTwo bold words here"


def test_page_text_by_block_rules():
    page = f"<header>Site</header><h2>Title</h2><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p><ul><li><a href=x>More</a></ul><p>Last"
    assert main_text(page) == f"Title\n{PROSE}\nShort.\n{PROSE}"
    assert main_text(f"<noscript><p>{PROSE}</p>") == PROSE  # an element that never closes hides nothing


JAPANESE = "市の路面電車は、平日の朝に最も多くの人を運びます。車両は十年ごとに新しくなり、古いものは博物館で見ることができます。"
RUSSIAN = "Городской трамвай перевозит больше всего людей утром в будние дни, а старые вагоны можно увидеть в музее."


def test_page_text_in_languages_without_stop_words():
    # Made-up pages without an article element.
    for text in (JAPANESE, RUSSIAN):
        page = f"<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><h1>Tram</h1><p>{text}<p>1903<p>{text}<div class=footer>x {text}</div>"
        assert main_text(page) == f"Tram\n{text}\n1903\n{text}"


def test_names_of_wrappers_do_not_hide_the_article():
    body = f"<article><div class='elementor-widget'><p>{PROSE}</div><div class='cookie-notice'>We use them</div><p>Last.</article>"
    for wrapper in ("has-sidebar", "elementor-widget", "page social", "is-widget-ready no-comments"):
        assert main_text(f"<body><div class='{wrapper}'>{body}</div><div id=site-footer>f</div>") == f"{PROSE}\nLast."


def test_page_text_of_odd_rows(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (None, "<p"), (2, "")], "page_id long, html string")
    assert [r.text for r in extract_main_text(pages).collect()].count("") >= 3
