"""What must hold for any rows: long ids beside nulls, odd markup, very long texts, and columns of any name."""

from __future__ import annotations

import os
import time

import pytest

from tidemark.llm import html_text, mixing, packing, secrets, simhash, token_counts, toxicity, warc
from tidemark.llm.html_text import lines

BIG = (1 << 60) + 1
MODEL = toxicity.Model({"moron": 5.0})


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_long_ids_stay_exact_beside_nulls(spark, tokenizers):
    rows = [(BIG, "some plain words", BIG + 1), (None, "other words here", None), (BIG + 2, None, None), (5, "you moron", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra long").coalesce(1)
    ids = {BIG, BIG + 2, 5, None}
    for found in (
        toxicity.score(docs, MODEL), secrets.scan(docs, n_samples=200), simhash.near_duplicates(docs),
        packing.pack(docs, tokenizers), token_counts.token_counts(docs, tokenizers),
    ):
        assert {r.doc_id for r in found.collect()} == ids
    assert sorted(map(str, toxicity.without_toxic(docs, MODEL).collect())) == sorted(map(str, docs.where("doc_id is null or doc_id > 5").collect()))


def test_revisits_name_a_page_that_exists(spark):
    page = "<p>" + "same " * 400
    rows = [(BIG, "http://a/1", page), (BIG + 2, "http://a/2", page), (None, "http://a/3", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: r.refers_to for r in warc.round_trip(spark, pages).collect()}
    assert found == {BIG: BIG + 2, BIG + 2: None, None: None}
    assert {r.page_id for r in html_text.extract(pages).collect()} == {BIG, BIG + 2, None}


def test_layout_classes_and_stray_quotes_keep_their_text():
    for name in ("layout has-sidebar", "no-sidebar", "page with_sidebar wide"):
        assert [b.text for b in lines(f'<div class="{name}"><p>Story</p></div>')] == ["Story"]
    for name in ("sidebar", "main-sidebar", "layout sidebar-left", "has-image comments"):
        assert lines(f'<div class="{name}"><p>Story</p></div>') == []
    assert [b.text for b in lines("<p><a title=don't>One</a> two, it's</p><p>three</p>")] == ["One two, it's", "three"]
    assert [b.text for b in lines('<a title="a > b">One</a>')] == ["One"]
    assert [b.text for b in lines("<p>One</p><script>var a = 1;")] == ["One"]
    assert [b.text for b in lines("<p>One</p>two <!-- three")] == ["One", "two"]
    assert [b.text for b in lines("<p>One</p><style>p > b {}")] == ["One"]


def test_long_texts_take_time_in_proportion(tokenizers):
    """The keys are made up for the test."""
    start = time.monotonic()
    keys = "deadbeef0123456789abcdef01 plainword123456789 " * 100_000
    ratio = secrets.train(secrets.samples(["plain", "words"], 400))
    assert len(secrets.spans(keys, ratio, threshold=1e9)) == 100_000
    assert toxicity.weigh(toxicity.matcher(MODEL.weights), "trash can moron " * 300_000)[0] == 5.0 * 300_000
    assert lines("<p>One</p>" + "<a " * 1_500_000)[0].text == "One"
    assert time.monotonic() - start < 120


def test_a_million_blanks_pack_like_the_tokenizers_file(tokenizers):
    from tokenizers import Tokenizer

    text = "a" + " " * 1_000_000 + "b\n"
    ids = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert packing.encode(tokenizers, text).tolist() == ids


def test_mixing_allows_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "a b c", "x", i, "y") for i in range(9)], "doc_id long, text string, source string, copies long, _size string")
    mixed = mixing.repeated(docs)
    assert mixed.columns == docs.columns and all(r.copies == r.doc_id for r in mixed.collect())
