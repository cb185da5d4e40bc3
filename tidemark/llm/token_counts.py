"""Token counts under a unigram vocabulary, computed once per shared word prefix."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import by_name, by_number, settled

START = "▁"  # marks the start of a word in the vocabulary


@lru_cache(maxsize=2)
def vocabulary(folder: str) -> dict[str, float]:
    """Log-probability of each piece of the 32,000-piece vocabulary in ``folder`` before any text is seen.

    The file lists pieces by falling frequency; Zipf's law turns their ranks into probabilities.
    """
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    ranked = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    total = math.log(sum(1 / r for r in range(1, len(ranked) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(ranked, 1)}


def segment(words: Iterable[str], scores: dict[str, float], unknown: float = -20.0) -> Iterator[tuple[str, list[float], list[int], list[int]]]:
    """Each word with its forward scores, token counts and last pieces' starts, one entry per prefix.

    Sorted words visit a trie depth first: the forward scores of the prefix a
    word shares with the one before stay on the stack, and only its own
    characters are scored.  A character that no piece covers costs one token
    per UTF-8 byte, each of log-probability ``unknown``.  The lists are only
    valid until the next word.
    """
    longest = max(map(len, scores), default=1)
    best, tokens, starts = [0.0], [0], [0]
    before = ""
    find = scores.get
    for word in sorted(words):
        same = 0
        for a, b in zip(before, word):
            if a != b:
                break
            same += 1
        del best[same + 1 :], tokens[same + 1 :], starts[same + 1 :]
        for end in range(same + 1, len(word) + 1):
            top, n, cut = -math.inf, 0, end - 1
            for start in range(max(0, end - longest), end):
                score = find(word[start:end])
                if score is not None and best[start] + score > top:
                    top, n, cut = best[start] + score, tokens[start] + 1, start
            if top == -math.inf:
                width = len(word[end - 1].encode("utf-8", "replace"))
                top, n = best[end - 1] + unknown * width, tokens[end - 1] + width
            best.append(top)
            tokens.append(n)
            starts.append(cut)
        yield word, best, tokens, starts
        before = word


def count_words(words: Iterable[str], scores: dict[str, float], unknown: float = -20.0) -> dict[str, int]:
    """Tokens in the likeliest segmentation of each word."""
    return {word: tokens[-1] for word, _, tokens, _ in segment(words, scores, unknown)}


def _used(scores: dict[str, float]):
    """How often the likeliest segmentations of counted words use each piece."""

    def used(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts, uses = dict(zip(frame["word"], frame["n"])), Counter()
            for word, _, _, starts in segment(counts, scores):
                end = len(word)
                while end:
                    uses[word[starts[end] : end]] += int(counts[word])
                    end = starts[end]
            known = [(piece, n) for piece, n in uses.items() if piece in scores]
            yield pd.DataFrame(known, columns=["piece", "n"]).astype({"n": "int64"})

    return used


def fitted(docs: DataFrame, scores: dict[str, float], rounds: int = 2) -> dict[str, float]:
    """``scores`` fitted to the words of all ``docs``.

    Each round segments every distinct word once, counts the pieces used and
    takes their shares as new probabilities.  The given ones weigh as much as
    one use per piece, so no piece becomes impossible.  Only the pieces' counts,
    one number per piece of the vocabulary, reach the driver.
    """
    word = F.explode(F.split("text", r"(?U)\s+"))
    words = docs.select(word.alias("word")).where("word <> ''").groupBy("word").agg(F.count("*").alias("n"))
    words = settled(words.select(F.concat(F.lit(START), "word").alias("word"), "n"))
    prior, weight = {piece: math.exp(score) for piece, score in scores.items()}, len(scores)
    for _ in range(rounds):
        uses = dict(words.mapInPandas(_used(scores), "piece string, n long").groupBy("piece").agg(F.sum("n")).collect())
        total = math.log(sum(uses.values()) + weight)
        scores = {piece: math.log(uses.get(piece, 0) + weight * p) - total for piece, p in prior.items()}
    return scores


def _count(scores: dict[str, float], batch_chars: int):
    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def tokens(ids: list, texts: list[Counter]) -> pd.DataFrame:
            counts = count_words({w for text in texts for w in text}, scores)
            return pd.DataFrame(
                {"doc_id": pd.Series(ids, dtype=object), "n_words": [t.total() for t in texts], "n_tokens": [sum(counts[w] * n for w, n in t.items()) for t in texts]}
            )

        ids, texts, size = [], [], 0
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids.append(doc_id)
                texts.append(Counter(START + word for word in (text or "").split()))
                size += len(text or "")
                if size >= batch_chars:
                    yield tokens(ids, texts)
                    ids, texts, size = [], [], 0
        yield tokens(ids, texts)

    return count


def token_counts(docs: DataFrame, tokenizer_dir: str, batch_chars: int = 1 << 24) -> DataFrame:
    """Words and unigram tokens of every document.

    Input columns: doc_id, text; others are ignored.  Returns one row per input
    row: doc_id, n_words, n_tokens.  The pieces' probabilities are fitted to the
    words of all documents first.  Distinct words of ``batch_chars``
    characters of text share a trie.  Null, empty and blank texts count 0; an
    empty table gives no rows.
    """
    rows = by_name(docs.select("doc_id", "text"), "doc_id")
    scores = fitted(docs, vocabulary(tokenizer_dir))
    return by_number(rows.mapInPandas(_count(scores, batch_chars), "doc_id string, n_words long, n_tokens long"), "doc_id")
