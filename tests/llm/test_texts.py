"""Secrets, toxicity, packing, token counts, page texts and archives."""

import hashlib
import io
import math
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import html_text, packing, queries, secrets, token_counts, toxicity, warc


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def test_secret_spans(spark):
    # Invented credentials.
    key, run = "AKIA" + "Q7" * 9, "0123456789abcdef" * 2
    texts = [f'é Password = "hunter2x" {key} {run}', "token: a secret=abcdefg", None, "", "AKIASHORT 0123abc", f"api-key=zzzzzz api_key:{run}",
             "see fT9xQz2LmW8vKp4RbN7yHc3D for src/main/reader_group_12"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    got = {r.doc_id: r for r in secrets.scan(docs).collect()}
    assert got[0].base == f"assign:2:22,access:24:{24 + len(key)},hex:{25 + len(key)}:{25 + len(key) + 32}"
    assert got[1].base == "assign:9:23" and got[1].n_assign == 1
    assert (got[5].n_assign, got[5].n_hex) == (1, 1)
    assert all(got[i].spans == "" for i in (2, 3, 4))
    assert got[6].spans == "random:4:28"
    assert secrets.scan(docs.limit(0)).count() == 0


def test_markov_ratio_tells_held_out_strings_apart(spark):
    docs = spark.createDataFrame([(1, "the reader opened another window and counted every passing train before breakfast " * 3)], "doc_id long, text string")
    samples = secrets.labelled_samples(docs, 2000)
    ratio = secrets.train(samples[:2000])
    right = [(secrets.score(ratio, s) > secrets.THRESHOLD) == random for s, random in samples[2000:]]
    assert np.mean(right) > 0.97


def test_random_strings_without_digits_are_found(spark):
    # Invented credentials, and long words and names that are none.
    keys = ["fTzxQzqLmWvvKpjRbNxyHcgD", "qZxKvJwPfHbTgMrLcY", "kqzvxjwpqmfhzbxgtvcd"]
    plain = ["Arbeitsunterbrechungsversicherung", "Verantwortlichkeiten", "proportionnellement", "institutionalization", "getWindowBeforeBreakfast",
             "OTHER_WINDOW_READER", "another/passing/train", "-" * 30, "=" * 30, "4111111111111111"]
    text = "the reader opened another window and counted every passing train before breakfast "
    docs = spark.createDataFrame([(i, text + word) for i, word in enumerate(keys + plain)], "doc_id long, text string")
    got = {r.doc_id: r.spans for r in secrets.scan(docs).collect()}
    assert got == {i: f"random:{len(text)}:{len(text + word)}" if word in keys else "" for i, word in enumerate(keys + plain)}


def test_toxicity_learns_stems_and_folds_disguises(spark):
    # Invented insults of an invented language: the stem is shared, endings vary.
    rows, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        words = [f"{a}{b}" for a, b in zip("lamo nire tusa kelo".split() * 15, np.random.default_rng(i).choice(list("xyzw"), 60))]
        if toxic:
            words[i % 50] = f"gruzb{'aeou'[i % 4]}{'ktl'[i % 3]}"
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    new = [(1, "lamo nire gruzbing tusa " * 3, 1), (2, "You are an 1dіоt", 1), (3, "put it in the trash can", 0), (4, None, 0), (5, "", 0),
           (6, "lamo " * 50, 0), (None, "c1own and M0R0N", 1)]
    frame = spark.createDataFrame([(i, t, "x") for i, t, _ in new], "doc_id long, text string, score string")
    got = {r.doc_id: r.score for r in toxicity.score(frame, model).collect()}
    assert {i: int(s >= 0.7) for i, s in got.items()} == {i: y for i, _, y in new}
    assert {r.doc_id for r in toxicity.without_toxic(frame, model).collect()} == {3, 4, 5, 6}
    assert toxicity.learn(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int")).weights


def test_toxicity_learns_short_words(spark):
    # Invented insults of an invented language, of two and three letters.
    rows = []
    for i in range(600):
        words = [f"{a}{b}" for a, b in zip("lamo nire tusa kelo".split() * 15, np.random.default_rng(i).choice(list("xyzw"), 60))]
        if i % 5 == 0:
            words[i % 50] = ("gru", "id")[i % 2]
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.drop("toxic"), docs.drop("text"))
    new = [(1, "lamo gru nire", 1), (2, "tusa id", 1), (3, "you idiot", 1), (4, "grumo idea lamo", 0)]
    frame = spark.createDataFrame([(i, t) for i, t, _ in new], "doc_id long, text string")
    assert {r.doc_id: int(r.score >= 0.7) for r in toxicity.score(frame, model).collect()} == {i: y for i, _, y in new}


def test_toxicity_accuracy_on_held_out_labels(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.1")
    scored = queries.toxicity_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert counts.get((1, 1), 0) >= 0.9 * (counts.get((1, 1), 0) + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.02 * counts[(0, 0)]


def test_packing_round_trip(spark, tokenizers_dir):
    texts = [None, "", "one two", "Ünïcode <|endoftext|> text " * 900, "a" * 9000] + [f"document {i} " * (i * 7 % 400) for i in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string").repartition(3)
    pieces = packing.pack(docs, tokenizers_dir, buffer_tokens=50_000).toPandas()
    tokenizer = Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json")
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for p in own.itertuples():
            assert p.start == at and p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[at : at + p.length])
            at += p.length
        assert at == len(ids)
    assert pieces["doc_id"].nunique() == len(texts)
    lengths = []
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"].to_numpy() == np.r_[0, own["length"].cumsum()[:-1]]).all()
        lengths.append(own["length"].sum())
    assert all(n <= 2048 and n & (n - 1) == 0 for n in lengths)
    assert packing.pack(docs.limit(0), tokenizers_dir).count() == 0


def test_assignment_balances_cost():
    pieces = list(packing.assign([900, 800, 700, 100, 100, 100, 100], [1400, 1400], 1 / 2048))
    assert sum(n for _, _, n, _, _ in pieces) == 2800
    assert pieces[0][3] != pieces[1][3]


def test_token_counts_match_each_word_alone(spark, tokenizers_dir):
    scores = token_counts.vocabulary(tokenizers_dir)
    words = ["▁the", "▁there", "▁therefore", "▁x", "▁", "▁über", "▁\U0001f98a͸", "▁" + "ab" * 500, "▁thesis"]

    def alone(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(best[s][0] + scores[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in scores]
            width = len(word[end - 1].encode())
            best.append(max(options, key=lambda o: o[0]) if options else (best[-1][0] - 20 * width, best[-1][1] + width))
        return best[-1][1]

    counts = token_counts.count_words(words, scores)
    assert counts == {w: alone(w) for w in words}
    docs = spark.createDataFrame([(1, "the there the"), (2, None), (3, " \n"), (None, "x")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.token_counts(docs, tokenizers_dir).collect()}
    assert got == {1: (3, 2 * counts["▁the"] + counts["▁there"]), 2: (0, 0), 3: (0, 0), None: (1, counts["▁x"])}


def test_fitted_pieces_explain_unseen_text_better(spark, test_data_dir, tokenizers_dir):
    docs = spark.read.parquet(f"{test_data_dir}/sf0.001/documents.parquet")
    zipf = token_counts.vocabulary(tokenizers_dir)
    fitted = token_counts.fitted(docs.where("doc_id % 2 = 0"), zipf)
    assert fitted.keys() == zipf.keys() and sum(map(math.exp, fitted.values())) == pytest.approx(1)
    unseen = [token_counts.START + w for r in docs.where("doc_id % 2 = 1 and text is not null").collect() for w in r.text.split()]
    before, after = (sum(best[-1] for _, best, _, _ in token_counts.segment(unseen, scores)) for scores in (zipf, fitted))
    assert after > 0.9 * before  # log-likelihoods are negative
    assert token_counts.fitted(docs.limit(0), zipf) == pytest.approx(zipf)


PAGE = """<html><head><title>No</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/x">Menu</a></li></ul></nav>
<div class="ad">Buy <div>now</div></div><article><header><h1>Head &amp; line</h1></header><p><b>One
 two<br><p>Thr<i>ee</i></p><aside>Side</aside><div class="comments"><p>Me too</p></div><p>End &lt;here&gt;</p></article><footer>&copy; us</footer>"""


def test_page_text(spark):
    bare = "<body><div>Top line</div><div class=sidebar>side</div><div>{}</div><p>Bottom line</p>"
    rows = [(1, "http://a.org/x", PAGE), (2, "http://b.org/p/1", bare.format("first text")), (3, "http://b.org/p/2", bare.format("second text")),
            (4, None, None), (5, "not a url", ""), (6, "http://c.org/", "plain <b>te</b>xt"), (None, None, "<p>no id")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, host int")
    got = {r.page_id: r.text for r in html_text.extract(pages.coalesce(1)).collect()}
    assert got == {1: "Head & line One two Three End <here>", 2: "first text", 3: "second text", 4: "", 5: "", 6: "plain text", None: "no id"}
    assert html_text.extract(pages.limit(0)).count() == 0


def test_copied_pages_keep_their_text(spark):
    bare = "<body><div>Top line</div><div>{}</div><p>Bottom line</p>"
    rows = [(1, "http://a.org/p/1", bare.format("same")), (2, "http://a.org/p/2", bare.format("same")), (3, "http://a.org/p/2", None),
            (4, "http://a.org/p/3", bare.format("same")), (5, "http://a.org/p/4", bare.format("other")),
            (6, "http://b.org/1", bare.format("alone")), (7, "http://b.org/2", bare.format("alone"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract(pages.coalesce(1)).collect()}
    whole = "Top line alone Bottom line"
    assert got == {1: "same", 2: "same", 3: "", 4: "same", 5: "other", 6: whole, 7: whole}


def test_text_outside_of_articles_is_compared_too():
    page = "<div>Top line</div><div>{}</div><article>Teaser</article><p>Bottom line</p>"
    first, second = (html_text.lines(page.format(story)) for story in ("first story", "second story"))
    assert html_text.main_text(first, html_text.marks(second)) == "first story Teaser"
    assert html_text.main_text(first, None) == "Top line first story Teaser Bottom line"
    teaser = html_text.lines("<article>first story</article><div>Top line</div>")
    assert html_text.main_text(first, html_text.marks(teaser)) == "first story Teaser Bottom line"


def test_page_texts_do_not_depend_on_partitions(spark):
    bare = "<div>Top line</div><div>{}</div><p>Bottom line</p>"
    stories = ["one", "same", "same", "same", "same", "two", "two", "three"]
    rows = [(i, f"http://a.org/p/{i}", bare.format(story)) for i, story in enumerate(stories)]
    rows += [(10 + i, f"http://b.org/{i}", bare.format(story)) for i, story in enumerate(["x", "y"])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    settings = ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")
    usual = {name: spark.conf.get(name) for name in settings}
    try:
        for partitions in ("1", "3", "10"):
            for name, value in zip(settings, ("false", partitions)):
                spark.conf.set(name, value)
            got = {r.page_id: r.text for r in html_text.extract(pages).collect()}
            assert got == {**dict(enumerate(stories)), 10: "x", 11: "y"}
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)


@pytest.mark.parametrize("a,b", [("abcbdab", "bdcaba"), ("aaaa", "aa"), ("", "x"), ("xyz", "abc")])
def test_shared_lines_are_a_longest_common_subsequence(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    found = sorted(html_text.shared(list(a), list(b)))
    rest = iter(b)
    assert len(found) == table[-1][-1] and all(a[i] in rest for i in found)


def test_archive_round_trip(spark):
    big = "<p>payload é</p>" * 100
    rows = [(1, "http://a/\r\nx", big), (2, None, big), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", big + "!"), (None, "u", big), (7, "u", "z" * 3_000_000),
            (-5, "u", big + "?"), (-6, "u", big + "?")]
    stored = {big: 2, big + "?": -5}
    pages = spark.createDataFrame([(*r, "k") for r in rows], "page_id long, url string, html string, digest string")
    got = {r.page_id: r for r in warc.round_trip(spark, pages).collect()}
    assert len(got) == len(rows)
    for page_id, _, text in rows:
        payload = (text or "").encode()
        refers = stored.get(text) if page_id != stored.get(text) else None
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == ("revisit" if refers is not None else "response", refers)
    assert warc.round_trip(spark, pages.limit(0)).count() == 0


def test_damaged_archives_are_refused():
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:page:1>", "WARC-Date": "1970-01-01T00:00:00Z"}
    out = io.BytesIO()
    warc.write_archive(out, [warc.record(headers, b"x" * n) for n in range(50)])
    data = out.getvalue()
    assert [len(warc.parse(r)[1]) for r in warc.read_archive(io.BytesIO(data), chunk=7)] == list(range(50))
    with pytest.raises(ValueError):
        list(warc.read_archive(io.BytesIO(data[:-5])))
    with pytest.raises(ValueError):
        list(warc.read_archive(io.BytesIO(data[8:])))
    with pytest.raises(ValueError):
        warc.parse(warc.record(headers, b"abc")[:-1])
    with pytest.raises(ValueError):
        warc.parse(b"HTTP/1.1 200 OK\r\n\r\n")
