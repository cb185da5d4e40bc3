"""Phrases whose words keep company: a weighted de Bruijn graph of the corpus, one graph per language.

Every place in a text gives one edge: the phrase of up to five words that begins
there, shorter only where its piece of text ends.  The occurrences of a shorter
phrase are the weights of the edges that lead on from it, plus those of the
edges that end with it.  A phrase whose whole flow runs on into one longer
phrase is an inner node of an unbranched path and is merged into it.

A phrase can't be more frequent than any shorter one in it.  So frequent words,
then pairs and triples of frequent ones, are marked first, and edges stop at the
first rare one.  The marks are hashed bits: a collision lets a rare phrase
through, to be counted like any other, and never hides a frequent one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import settled

LONGEST = 5
# Phrases of up to so many words are marked before edges are counted.
MARKED = 3
# All signs that end a piece become a full stop, tabs become blanks.
ENDS = bytes.maketrans(b",;:!?\n\v\f\r\t", b"......... ")
# Marks are at most 2^27 bits (16 MB); beyond some 50 million frequent phrases they sort out less.
MOST_BITS = 27
# Parts of a language that are ranked on their own first.
SHARES = 256
# Bytes of text that a task counts at a time.
CHUNK = 1 << 22
# Bytes of counts that a task adds up before it hands them on.
HELD = 1 << 25


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash for pairs of word hashes."""
    both = first * np.uint64(0x9E3779B97F4A7C15) + second
    return (both ^ (both >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class Chunk:
    """Words of some texts of one language: distinct words, and each place's index into them."""

    def __init__(self, lang: str, texts: list[bytes]):
        places = pa.array(b" . ".join(texts).split(), pa.binary()).dictionary_encode()
        self.lang, self.words, self.at = lang, places.dictionary.to_pylist(), places.indices.to_numpy()
        seed = xxhash.xxh64_intdigest(lang.encode(), 42)
        self.hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.words], np.uint64)
        self.hashes_at = self.hashes[self.at]

    def counts(self) -> tuple[list[bytes], np.ndarray]:
        """Distinct words and their occurrences, ends of pieces left out."""
        n = np.bincount(self.at, minlength=len(self.words))
        kept = [i for i, w in enumerate(self.words) if w != b"."]
        return [self.words[i] for i in kept], n[kept]

    def runs(self, marks: list[Marks]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Of every phrase one word longer than the last marks: its hash, and whether both phrases in it are frequent.

        Also tells for each size before whether the phrase at a place is frequent.
        """
        keys, whole = self.hashes_at, np.array([w != b"." for w in self.words], bool)[self.at]
        frequent = []
        for size, known in enumerate(marks, 1):
            whole[whole] = known.has(keys[whole])
            frequent.append(whole)
            keys, whole = _mixed(keys[:-1], self.hashes_at[size:]), whole[:-1] & whole[1:]
        return keys, whole, frequent

    def edges(self, marks: list[Marks]) -> tuple[list[bytes], np.ndarray]:
        """Distinct phrases from every place on, up to LONGEST words or the next rare phrase, and their occurrences."""
        frequent = [np.append(x, np.zeros(LONGEST, bool)) for x in self.runs(marks)[2]]
        starts = np.flatnonzero(frequent[1])
        rows = np.full((len(starts), LONGEST), -1, np.int32)
        rows[:, 0] = self.at[starts]
        going = np.ones(len(starts), bool)
        for k in range(1, LONGEST):
            # The longest marked phrase that ends with the next word decides whether the edge leads on to it.
            size = min(k + 1, len(marks))
            going &= frequent[size - 1][starts + k + 1 - size]
            rows[going, k] = self.at[starts[going] + k]
        phrases, n = np.unique(rows.view([("", np.int32)] * LONGEST).ravel(), return_counts=True)
        return [b" ".join([self.words[i] for i in p if i >= 0]) for p in phrases.tolist()], n


class Marks:
    """A set of 64-bit hashes as bits; may hold more than was put in, never less."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.mask = bits, np.uint64(len(bits) * 8 - 1)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes & self.mask
        return self.bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 == 1

    @staticmethod
    def of(hashes: DataFrame, column: str) -> Marks:
        """Marks for the hashes of a table; the tasks set the bits, at most 16 MB reach the driver."""
        size = min(MOST_BITS, max(16, (16 * hashes.count()).bit_length()))
        slot = F.col(column).bitwiseAND((1 << size) - 1)
        bytes_ = hashes.groupBy(F.shiftright(slot, 3).cast("int").alias("at")).agg(
            F.bit_or(F.expr(f"shiftleft(1, cast({column} & 7 as int))")).cast("int").alias("bits")
        )
        found, bits = bytes_.toArrow(), np.zeros(1 << size - 3, np.uint8)
        bits[found["at"].to_numpy()] = found["bits"].to_numpy()
        return Marks(bits)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    texts: dict[str, list[bytes]] = {}
    held = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            # Lower-casing bytes changes A to Z alone.
            text = text.as_py().encode().lower().translate(ENDS).replace(b".", b" . ")
            texts.setdefault(lang.as_py(), []).append(text)
            held += len(text)
            if held >= CHUNK:
                yield from (Chunk(*x) for x in texts.items())
                texts, held = {}, 0
    yield from (Chunk(*x) for x in texts.items())


def _summed(counts: Iterable[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Counts (``names``, n) of successive chunks, equal keys added up as far as HELD bytes reach."""

    def total() -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(held).group_by(names, use_threads=False).aggregate([("n", "sum")])
        return table.select([*names, "n_sum"]).rename_columns([*names, "n"]).to_batches()

    held: list[pa.RecordBatch] = []
    for batch in counts:
        held.append(batch)
        if sum(x.nbytes for x in held) >= HELD:
            yield from total()
            held = []
    if held:
        yield from total()


def _counted(docs: DataFrame, key: str, kind: str, count: Callable[[Chunk], tuple]) -> DataFrame:
    """Sum of the counts that ``count`` finds in every chunk of text, by language and ``key``.

    Hashes (``kind`` long) name the language themselves.
    """
    hashed = kind == "long"
    names = [key] if hashed else ["lang", key]

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            keys, n = count(chunk)
            if hashed:
                columns = [pa.array(keys, pa.int64())]
            else:
                columns = [pa.array([chunk.lang] * len(keys), pa.string()), pa.array(keys, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n, pa.int64())], [*names, "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _summed(counts(batches), names)

    fields = f"{key} long, n long" if hashed else f"lang string, {key} string, n long"
    return docs.mapInArrow(run, fields).groupBy(*names).agg(F.sum("n").alias("n"))


def phrases(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Occurrences of all phrases of one to five words that occur ``least`` times, and words per language.

    Returns (lang, phrase, size, n) and (lang, n).
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    words = settled(_counted(texts, "phrase", "string", Chunk.counts))
    frequent = words.where(F.col("n") >= least)
    # Phrases are marked by short hashes, with at least eight of them for each word of the corpus: a shared
    # one only adds to a phrase's count, and few share one.
    total = words.agg(F.sum("n")).first()[0] or 0
    short = np.uint64((1 << min(62, max(30, total.bit_length() + 3))) - 1)
    marks = [Marks.of(frequent.select(F.xxhash64("lang", "phrase").alias("h")), "h")]

    def longer_by_one(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        keys, whole, _ = chunk.runs(marks)
        found, n = np.unique(keys[whole] & short, return_counts=True)
        return found.view(np.int64), n

    while len(marks) < MARKED:
        marks.append(Marks.of(settled(_counted(texts, "h", "long", longer_by_one).where(F.col("n") >= least).select("h")), "h"))
    edges = _counted(texts, "edge", "string", lambda chunk: chunk.edges(marks))
    # The flow through a phrase: all edges that begin with it, whether they lead on or end there.
    # Nothing leads on from the longest phrases, so the rare ones among them count for their beginnings alone.
    inner = F.split("edge", " ")
    most = F.when(F.col("n") < least, F.least(F.size(inner), F.lit(LONGEST - 1))).otherwise(F.size(inner))
    ahead = F.transform(F.sequence(F.lit(2), most), lambda k: F.struct(F.array_join(F.slice(inner, 1, k), " ").alias("phrase"), k.alias("size")))
    flow = edges.select("lang", "n", F.explode(ahead).alias("p")).groupBy("lang", "p.phrase", "p.size").agg(F.sum("n").alias("n"))
    longer = flow.where(F.col("n") >= least)
    counts = frequent.select("lang", "phrase", F.lit(1).alias("size"), "n").unionByName(longer)
    return settled(counts), words.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """Each language's ``best`` phrases of two to five words by how much oftener they occur than chance allows.

    Input columns: lang (null counts as ``und``), text (null has no words);
    others are ignored.  Texts are cut at ``.,;:!?`` and line ends, then into
    words at blanks and tabs; A to Z count as lower case.  A phrase needs
    ``least`` occurrences, and is left out if a longer one has as many.  Its
    score is the least over its cuts in two of floor(1000 a n / (l r)), for a, l
    and r occurrences of the phrase and its parts among n words.  Equal scores
    go by a, then by the phrase in UTF-8 order.  Returns lang, rank, phrase, a,
    l, r, n, score.  An empty table gives no rows.
    """
    counts, totals = phrases(docs, least)
    inner = F.split("phrase", " ")

    def part(first, length):
        return F.array_join(F.slice(inner, first, length), " ")

    longer = counts.where("size > 1")
    # One word less at either end: if it is no more frequent, the shorter phrase is part of this path.
    ends = F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1)))
    merged = longer.where("size > 2").select("lang", "n", ends.alias("phrase")).distinct()
    kept = longer.join(merged, ["lang", "phrase", "n"], "left_anti").withColumnRenamed("n", "a")
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Products may pass 64 bits; 38 digits hold them.
    score = F.expr("(1000 * cast(a as decimal(16,0)) * cast(n as decimal(16,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = (F.desc("cut.score"), F.desc("a"), "phrase")
    # The best of each share of a language's phrases hold the best of all.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*order)
    leading = lowest.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= best)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
