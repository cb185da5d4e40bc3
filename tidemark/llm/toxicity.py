"""Toxicity: a weighted lexicon matched by Aho-Corasick in folded text, per word of text."""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import by_name, by_number, settled

# Insults known before any label is seen; labels add stems and weights.
INSULTS = (
    "bastard", "clown", "cretin", "disgusting", "dumbass", "idiot", "imbecile", "jackass", "loser", "moron", "pathetic",
    "scum", "stupid", "trash", "vermin", "worthless",
)
# Least weights tried when fitting; rare words of copied texts weigh little.
FLOORS = (2.0, 3.0, 4.0, 5.0)
# Harmless phrases that hold an insult's letters.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "clownfish", "circus clown", "stupid simple")
# Letters of other scripts, and digits and signs, by the Latin letter they pass for.
LOOKALIKES = {
    "a": "аαàáâã4@", "b": "вβ8", "c": "сϲ", "e": "еεèéêë3", "h": "һ", "i": "іιìíîïı1l|", "j": "ј", "k": "кκ", "m": "м",
    "n": "ո", "o": "оοòóôõ0", "p": "рρ", "s": "ѕ5$", "t": "тτ7", "u": "υùúû", "v": "ν", "x": "хχ", "y": "уγ",
}
_FOLD = {ord(sign): letter for letter, signs in LOOKALIKES.items() for sign in signs}
_FOLD |= {ord(chr(0xFF41 + i)): chr(97 + i) for i in range(26)}  # full-width a to z
_FOLD |= dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF])  # invisible characters
_FOLD[0xFF4C] = "i"
_LOOSE = re.compile(r"[$@|]+(?!\w)")
_LETTERS = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    """Lower case, with look-alike letters, digits and signs as one letter each (l counts as i).

    Signs at the end of a word are punctuation and don't count as letters.
    """
    return _LOOSE.sub(" ", text).lower().translate(_FOLD)


@dataclass(frozen=True)
class Model:
    """Weight per folded word stem, weight expected per word of text, and excess at which the score is 0.7.

    A stem matches where a word begins; one that ends in a space is a whole word.
    """

    weights: dict[str, float]
    per_word: float = 0.01
    cut: float = 1.0

    def score(self, weight: float, words: int) -> float:
        """From 0 to 1, by how far the weight found exceeds what the length lets expect."""
        excess = weight - self.per_word * words - self.cut
        return 1 / (1 + 3 / 7 * math.exp(-max(-50.0, min(50.0, excess)))) if weight else 0.0


def matcher(weights: dict[str, float]) -> ahocorasick.Automaton:
    """Automaton over stems (with their weights) and exception phrases (without)."""
    automaton = ahocorasick.Automaton()
    for stem, weight in weights.items():
        word = stem.rstrip()
        known = automaton.get(word, (0, 0.0, False))
        automaton.add_word(word, (len(word), max(weight, known[1]), known[2] or word == stem))
    for phrase in map(fold, EXCEPTIONS):
        automaton.add_word(phrase, (len(phrase), None, True))
    automaton.make_automaton()
    return automaton


def weigh(automaton: ahocorasick.Automaton, text: str) -> tuple[float, int]:
    """Weight of all stems in the text, and its words; exception phrases hide what they cover."""
    folded = fold(text)
    hits, hidden = {}, []
    for end, (length, weight, stem) in automaton.iter(folded):
        start = end - length + 1
        if start and folded[start - 1].isalnum() or not stem and folded[end + 1 : end + 2].isalpha():
            continue
        if weight is None:
            hidden.append((start, end))
        else:
            hits[start] = max(weight, hits.get(start, 0.0))
    hidden.sort()
    starts, reach = [a for a, _ in hidden], list(accumulate((b for _, b in hidden), max))
    total = sum(w for at, w in hits.items() if not (before := bisect_right(starts, at)) or reach[before - 1] < at)
    return total, len(folded.split()) if total else 0


def _stems(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per word and word stem of labelled texts: the places where each class has it, and its toxic texts.

    A place is named by the words around it, so copied passages count once.
    Words of fewer than four letters count as whole words only.
    """
    for frame in frames:
        places: dict[str, tuple[set[int], set[int]]] = {}
        texts: Counter[str] = Counter()
        for text, label in zip(frame["text"], frame["toxic"]):
            words, own = ["", *_LETTERS.findall(fold(text)), ""], set()
            for before, word, after in zip(words, words[1:], words[2:]):
                place = zlib.crc32(f"{before} {after}".encode())
                for stem in (word + " ", *(word[:n] for n in range(4, min(len(word), 10) + 1))):
                    places.setdefault(stem, (set(), set()))[label].add(place)
                    own.add(stem)
            if label:
                texts.update(own)
        yield pd.DataFrame(
            [(stem, len(toxic), len(clean), texts[stem]) for stem, (clean, toxic) in places.items()],
            columns=["stem", "toxic", "clean", "texts"],
        )


def learn(docs: DataFrame, labels: DataFrame, per_class: int = 2000, n_stems: int = 5000) -> Model:
    """Fit the lexicon on at most ``per_class`` labelled documents of each class.

    ``labels`` has doc_id and toxic (0 or 1; null is no label).  A word or stem
    enters if toxic texts have it far more often than chance allows, and weighs
    the logarithm of that ratio; of stems that share a start, the most telling
    enters.  Without usable labels the known insults alone decide.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.where("toxic = 1").orderBy(*order).limit(per_class).unionByName(
        known.where("toxic = 0").orderBy(*order).limit(per_class)
    )
    # At most 2 * per_class rows are broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("text is not null")
    texts = settled(texts.select("text", "toxic"))
    sizes = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.sum(F.char_length("text")).alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Model({fold(w): 3.0 for w in INSULTS})
    share = sizes[1] / (sizes[0] + sizes[1])
    counted = texts.mapInPandas(_stems, "stem string, toxic long, clean long, texts long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.sum("texts").alias("texts")
    )
    ratio = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (1 - share) / share)
    telling = counted.withColumn("weight", ratio).withColumn("gain", F.least("toxic", 3 * F.col("texts")) * (F.col("weight") - 1))
    # With a gain of 16, one stem in ten million enters by chance; one long text alone can't reach it.
    best = telling.where("weight > 2 and gain > 16").orderBy(F.col("gain").desc(), F.length("stem").desc(), "stem").limit(n_stems)
    found = {r["stem"]: (r["toxic"], r["weight"]) for r in best.collect()}
    weights: dict[str, float] = {}
    for stem, (places, _) in found.items():
        if not any(stem.startswith(w) or w.startswith(stem) for w in weights):
            longer = [w for w, (n, _) in found.items() if w.startswith(stem) and n * 1.2 >= places and not w.endswith(" ")]
            stem = max(longer, key=len, default=stem)
            weights[stem] = found[stem][1]
    usual = max(weights.values(), default=3.0)
    weights |= {w: usual for w in map(fold, INSULTS) if not any(f"{w} ".startswith(x) for x in weights)}
    scored = texts.mapInPandas(_weights(weights), "floor double, weight double, words long, toxic int").collect()
    fits = {floor: fit([r[1:] for r in scored if r["floor"] == floor]) for floor in FLOORS}
    floor = min(FLOORS, key=lambda f: (fits[f][0], -f))
    return Model({w: x for w, x in weights.items() if x >= floor}, *fits[floor][1:])


def fit(scored: list[tuple[float, int, int]]) -> tuple[int, float, float]:
    """(errors, per_word, cut) of the rule that splits (weight, words, label) rows best."""
    best = (math.inf, 0.0, 1.0)
    for per_word in (0.0, 0.002, 0.005, 0.01, 0.02, 0.04):
        rows = sorted(((w - per_word * n if w else -1e9, label) for w, n, label in scored), reverse=True)
        errors = sum(label for _, label in rows)
        for (excess, label), (below, _) in zip(rows, [*rows[1:], (-1e9, 0)]):
            errors += -1 if label else 1
            if excess > below and excess > -1e9 and errors < best[0]:
                best = (errors, per_word, (excess + max(below, excess - 2)) / 2)
    return best


def _weights(weights: dict[str, float]):
    def measure(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automata = {floor: matcher({w: x for w, x in weights.items() if x >= floor}) for floor in FLOORS}
        for frame in frames:
            yield pd.DataFrame(
                [(f, *weigh(a, text), toxic) for f, a in automata.items() for text, toxic in zip(frame["text"], frame["toxic"])],
                columns=["floor", "weight", "words", "toxic"],
            )

    return measure


def _scores(model: Model, texts: Iterable[str | None], automaton: ahocorasick.Automaton) -> list[float]:
    return [model.score(*weigh(automaton, text)) if text else 0.0 for text in texts]


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and a toxicity score from 0 to 1 for every row; null and empty texts score 0.

    Input columns: doc_id, text; others are ignored.  Rows that repeat are
    scored each; an empty table gives no rows.
    """

    def add(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = matcher(model.weights)
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": _scores(model, frame["text"], automaton)})

    return by_number(by_name(docs.select("doc_id", "text"), "doc_id").mapInPandas(add, "doc_id string, score double"), "doc_id")


def without_toxic(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; columns unchanged."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = matcher(model.weights)
        for batch in batches:
            scores = _scores(model, batch.column("text").to_pylist(), automaton)
            yield batch.filter(pa.array([s < threshold for s in scores], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
