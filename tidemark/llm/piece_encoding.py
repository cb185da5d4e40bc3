"""Encode texts with a sentencepiece BPE model through a table of each prefix's last token.

Merging characters by score gives every prefix of a text exactly one encoding,
and two tokens may stand side by side only if merging their joined characters
gives those two back.  So one pass over the pieces that end at each place finds
the one last token that fits the token before it, in time that grows with the
text, and the ids are read off backwards.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from tidemark.llm.common import per_text

SPACE = "▁"  # stands for a blank inside pieces
NORMAL, BYTE = 1, 6  # kinds of pieces in the model file
# Ways to cut a text into segments, the finest first; one holds for a model if it cuts none of its pieces.
LATIN = "A-Za-zÀ-ɏ"
CUTS = (f"{SPACE}*[{LATIN}]+|{SPACE}*[^{LATIN}{SPACE}]+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s).+")
# Segments up to this length are remembered; longer ones are rarely seen twice.
SHORT = 32
REMEMBERED = 1 << 20  # pairs of tokens
NONE = float("-inf")


class Encoder:
    """The model's pieces, their scores, and which tokens may be neighbours."""

    def __init__(self, model_path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.library = sentencepiece.SentencePieceProcessor(model_file=model_path)
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_path, "rb") as file:
            model.ParseFromString(file.read())
        pieces = [(i, p) for i, p in enumerate(model.pieces) if p.type == NORMAL]
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback:
            raise ValueError(f"{model_path} isn't a BPE model with byte fallback")
        self.ids = {p.piece: i for i, p in pieces}
        self.scores = {p.piece: p.score for _, p in pieces}
        self.bytes = [i for i, p in enumerate(model.pieces) if p.type == BYTE]
        self.end = self.library.eos_id()
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.segments = next(c for c in map(re.compile, CUTS) if all(len(c.findall(p)) == 1 for p in self.ids)).findall
        self.fits: dict[tuple[str, str], bool] = {}  # (token before or empty, token): may they be neighbours
        self.short = lru_cache(maxsize=1 << 19)(self.segment)

    def merge(self, text: str) -> list[str]:
        """Tokens of a short text by definition: join the best-scored neighbours, leftmost first, until none is a piece."""
        parts, score = list(text), self.scores.get
        joined = [score(a + b, NONE) for a, b in zip(parts, parts[1:])]
        while joined:
            best = max(joined)
            if best == NONE:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at], NONE)
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1], NONE)
        return parts

    def tokens(self, text: str) -> list[str]:
        """Tokens of a text, from the last token of each of its prefixes."""
        # A place where no piece fits ends in a sign outside the vocabulary.
        last = ["", *text]
        done, fits = 0, self.fits
        for end, piece in self.automaton.iter(text):
            if end < done:
                continue  # the place has its token
            before = last[end + 1 - len(piece)]
            fit = fits.get((before, piece))
            if fit is None:
                if len(fits) >= REMEMBERED:
                    fits.clear()
                fit = fits[before, piece] = self.merge(before + piece) == ([before, piece] if before else [piece])
            if fit:
                last[end + 1] = piece
                done = end + 1
        out, at = [], len(text)
        while at:
            out.append(last[at])
            at -= len(last[at])
        return out[::-1]

    def segment(self, text: str) -> tuple[int, ...]:
        """Ids of one segment; signs outside the vocabulary become their bytes."""
        ids: list[int] = []
        for token in self.tokens(text):
            known = self.ids.get(token)
            ids.extend([known] if known is not None else [self.bytes[b] for b in token.encode()])
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text and the end id."""
        ids: list[int] = []
        for part in self.segments(self.library.normalize(text)):
            ids.extend(self.short(part) if len(part) <= SHORT else self.segment(part))
        ids.append(self.end)
        return ids


@lru_cache(maxsize=2)
def encoder(model_path: str) -> Encoder:
    return Encoder(model_path)


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids (with the end id) and decoded text of every row.

    Input columns: doc_id, text; others are ignored.  A null or empty text has
    the end id alone and decodes to an empty text.  Rows that repeat are
    encoded each; an empty table gives no rows.
    """

    def start():
        model = encoder(model_path)

        def both(text: str) -> tuple[list[int], str]:
            ids = model.encode(text)
            return ids, model.library.decode(ids)

        return both

    return per_text(docs.select("doc_id", "text"), "text", "ids array<int>, decoded string", start)
