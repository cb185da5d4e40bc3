"""Secrets in text: key patterns, and random strings told from identifiers by Markov models."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import by_name, by_number

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "random")

# Mean log-likelihood ratio above which a string counts as random.
THRESHOLD = 0.2

# Long words of the languages that join or derive them most, for tables too small to teach their letter pairs.
LONG_WORDS = (
    "Aufmerksamkeitsspanne Bezirksschornsteinfegermeister Bundesverfassungsgericht Donaudampfschifffahrtsgesellschaft Freundschaftsbezeugungen"
    " Geschwindigkeitsbegrenzung Grundstücksverkehrsgenehmigung Haftpflichtversicherung Jugendherbergsverzeichnis Krankenversicherungskarte"
    " Lebensmittelvergiftung Nachhaltigkeitsbericht Quarantänevorschriften Rechtsschutzversicherung Sehenswürdigkeiten Unabhängigkeitserklärung"
    " Verantwortungsbewusstsein Wahrscheinlichkeitsrechnung Wettbewerbsbedingungen Zusammengehörigkeit anticonstitutionnellement approvisionnement"
    " bibliothécaires caractéristiques chronologiquement développements enthousiasmants environnementaux exceptionnellement fonctionnellement"
    " gouvernementales hypothétiquement industrialisation juridictionnelle kinésithérapeute malheureusement professionnellement quotidiennement"
    " reconnaissance subventionnements techniquement vraisemblablement acknowledgements bioluminescence characteristically"
    " counterrevolutionary disproportionately electromagnetically heterogeneousness incomprehensibilities internationalization"
    " jurisprudentially knowledgeableness misunderstandings notwithstanding oversimplification psychophysiological quintessentially"
    " responsibilities straightforwardness telecommunications uncharacteristically vulnerabilities whatsoever administraciones"
    " agradecimientos constitucionalidad desafortunadamente electrodomésticos extraordinariamente funcionamiento independientemente"
    " jurisdiccionales otorrinolaringólogo responsabilidades simultáneamente"
).split()

SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODE = np.full(128, len(SYMBOLS), np.int64)
_CODE[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))


def _transitions(samples: list[str]) -> np.ndarray:
    """Log-probability of each character after the one before, with one added count each."""
    size = len(SYMBOLS) + 1
    counts = np.ones((size, size))
    for sample in samples:
        codes = _CODE[np.frombuffer(sample.encode("ascii", "replace"), np.uint8)]
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def train(samples: Iterable[tuple[str, bool]]) -> np.ndarray:
    """Log-likelihood ratio per character pair, from (string, is random) samples."""
    samples = list(samples)
    return _transitions([s for s, random in samples if random]) - _transitions([s for s, random in samples if not random])


def score(ratio: np.ndarray, text: str) -> float:
    """Mean log-likelihood ratio of the string; above zero it looks random."""
    codes = _CODE[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]
    return float(ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def labelled_samples(docs: DataFrame, n_samples: int = 4000) -> list[tuple[str, bool]]:
    """At most ``n_samples`` strings of each label, as :func:`samples` makes them.

    The words come from n_samples / 40 documents, chosen by a hash of their ids.
    """
    few = docs.select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max(1, n_samples // 40))
    found = few.select(F.explode(F.regexp_extract_all("text", F.lit(r"\b([A-Za-z]{3,12})\b"), F.lit(1))).alias("w"))
    return samples(sorted(r[0] for r in found.distinct().collect()), n_samples)


def samples(words: list[str], n_samples: int) -> list[tuple[str, bool]]:
    """``n_samples`` strings of each label.

    Random ones are base64 and hexadecimal digests.  Ordinary ones are words
    joined as identifiers are, with and without numbers: camelCase, snake_case,
    CONSTANTS and paths; compounds and other long words; long numbers; and
    rulers, one sign repeated.
    """
    words = words or ["value", "name", "count"]
    out = []
    for i in range(n_samples):
        digest = hashlib.sha256(str(i).encode()).digest()
        symbols = SYMBOLS[:62] if i % 4 else "0123456789abcdef"
        out.append(("".join(symbols[b % len(symbols)] for b in digest), True))
        a, b, c = (words[int.from_bytes(digest[k : k + 4], "little") % len(words)] for k in (0, 4, 8))
        number, long = digest[12] * 8, LONG_WORDS[digest[13] % len(LONG_WORDS)]
        joined = (
            f"{a}{b.title()}{c.title()}{number}", f"{a}_{b}_{c}_{number}", f"{a}/{b}/{c}-{number}", f"{a}-{b}-{c}{number % 10}",
            f"{a}{b.title()}{c.title()}", f"{a}_{b}_{c}", f"{a}/{b}-{c}", f"{a}_{b}_{c}".upper(),
            f"{a}{b}{c}".lower(), long, (long if digest[14] % 2 else a + b).upper(), SYMBOLS[i // 13 % len(SYMBOLS)] * 24,
            str(int.from_bytes(digest[16:23], "little")),
        )
        out.append((joined[i % len(joined)], False))
    return out


def spans(text: str, ratio: np.ndarray, threshold: float) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, by start; ends are exclusive, kinds index ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    base = sorted(found)
    starts = [start for start, _, _ in base]
    reach = list(accumulate((end for _, _, end in base), max))  # how far the spans up to each one go
    for m in CANDIDATE.finditer(text):
        before = bisect_left(starts, m.end())
        if before and reach[before - 1] > m.start():
            continue
        if score(ratio, m.group()) > threshold:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _scan(ratio: np.ndarray, threshold: float):
    def named(found: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)

    def scan(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [spans(text or "", ratio, threshold) for text in frame["text"]]
            counts = {f"n_{k}": [sum(s[1] == i for s in f) for f in found] for i, k in enumerate(KINDS)}
            base = [named([s for s in f if s[1] < 3]) for f in found]
            yield pd.DataFrame(
                {"doc_id": frame["doc_id"], **counts, "base": base, "spans": [named(f) for f in found]}
            )

    return scan


def scan(docs: DataFrame, threshold: float = THRESHOLD, n_samples: int = 4000) -> DataFrame:
    """Find secrets in every whole text.

    Input columns: doc_id, text; others are ignored.  Returns one row per input
    row: doc_id, a count per kind (n_assign, n_access, n_hex, n_random), base
    (spans of the first three kinds) and spans (all), each ``kind:start:end``
    in code points, by start.  ``random`` spans are strings of 16 characters or
    more whose mean log-likelihood ratio exceeds ``threshold`` and that no other
    span touches.  Null texts count as empty; an empty table gives no rows.
    """
    ratio = train(labelled_samples(docs, n_samples))
    found = by_name(docs.select("doc_id", "text"), "doc_id").mapInPandas(
        _scan(ratio, threshold),
        "doc_id string, n_assign long, n_access long, n_hex long, n_random long, base string, spans string",
    )
    return by_number(found, "doc_id")
