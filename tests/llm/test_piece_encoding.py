"""Piece encoding against the model's own library."""

from __future__ import annotations

import os
import random

import pytest

from tidemark.llm.piece_encoding import encoder, round_trip


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_random_texts_encode_as_in_the_library(model_path):
    model, rng = encoder(model_path), random.Random(5)
    pieces = list(model.ids)
    texts = ["", " ", "  a", "a  ", "▁ ▁", "<0x41></s><s>", "\x00", "你好吗" * 40, " " * 3000, "a" * 3000, "².²a", "= - =" * 50]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 12))).replace("▁", " ") for _ in range(3000)]
    texts += ["".join(chr(rng.choice([rng.randint(32, 126), rng.randint(32, 0x2FFF), 0x1F600])) for _ in range(30)) for _ in range(1000)]
    texts += ["".join(rng.choices(" -=*#\n\tab", k=rng.randint(1, 50))) for _ in range(2000)]
    for text in texts:
        assert model.encode(text) == model.library.encode(text, add_eos=True), text


def test_rows_keep_their_ids_and_decode_to_their_text(spark, model_path):
    rows = [((1 << 60) + 1, "Two words", "x"), (None, "naïve  \n", None), (3, None, "y"), (3, "", "y"), (4, "x" * 200_000, "")]
    found = round_trip(spark.createDataFrame(rows, "doc_id long, text string, ids string"), model_path).collect()
    assert [(r.doc_id, r.decoded) for r in found] == [(i, t or "") for i, t, _ in rows]
    library = encoder(model_path).library
    assert [r.ids for r in found] == [library.encode(t or "", add_eos=True) for _, t, _ in rows]
    assert round_trip(spark.createDataFrame([], "doc_id long, text string"), model_path).collect() == []
