"""Phrase mining against a direct count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tidemark.llm.collocations import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, n long, rank string"


def direct(rows, least, best):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, min(5, len(words) - i) + 1):
                    counts[lang][tuple(words[i : i + k])] += 1
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        hidden = {
            q[i:j] for q, b in frequent.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
            if j - i < len(q) and b >= found[q[i:j]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in hidden:
                cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_phrases_match_a_direct_count(spark):
    rng = random.Random(4)
    words = ["the", "The", "new", "york", "York", "city", "é", "a", "a", "of it", "\x1cx"]
    signs = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "; "]
    rows = [(i, "".join(rng.choice(words) + rng.choice(signs) for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None, ""]), 1, "x")
            for i in range(300)]
    rows += [(1, "passage that many texts share word by word", "en", None, None)] * 40
    rows += [(None, None, "en", 0, ""), (5, "", None, 0, ""), (6, " . .. ", "xx", 0, ""), (7, "one", "yy", 0, "")]
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), least=12, best=60).collect()
    assert sorted(map(tuple, got)) == direct(rows, 12, 60)


def test_products_past_64_bits_and_empty_tables(spark):
    rows = [(i, "ab cd " * 3000, "en", 0, "") for i in range(4)]
    got = collocations(spark.createDataFrame(rows, SCHEMA), least=100).collect()
    assert sorted(map(tuple, got)) == direct(rows, 100, 2000)
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(1, " ", "en", 0, "")], SCHEMA)).collect() == []
