"""Pack tokenised documents into fixed-length sequences of balanced attention cost."""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidemark.llm.common import by_name, by_number

# The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = (
    "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


@lru_cache(maxsize=2)
def encoder(folder: str):
    """The 50,257-id byte-level BPE of the vocabulary files in ``folder``."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": 50256})


@lru_cache(maxsize=2)
def _file_encoder(folder: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def encode(folder: str, text: str) -> np.ndarray:
    """Token ids of a text."""
    try:
        return encoder(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its split pattern gives up on runs of about a million blanks
        return np.array(_file_encoder(folder).encode(text, add_special_tokens=False).ids)


def capacities(tokens: int, most: int, last: bool) -> list[int]:
    """Lengths of the sequences that ``tokens`` fill: full ones, at the end also powers of two."""
    rest = tokens % most if last else 0
    return [most] * (tokens // most) + [1 << k for k in reversed(range(most.bit_length())) if rest >> k & 1]


def assign(lengths: list[int], rooms: list[int], quadratic: float) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of each piece.

    Documents in descending length go to the sequence of lowest cost, where a
    piece of n tokens costs n + quadratic * n^2.  A document longer than the
    room left is cut there and goes on in the next; when the rooms are full,
    the rest stays unassigned.
    """
    used = [0] * len(rooms)
    heap = [(0.0, s) for s in range(len(rooms))]
    for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        start = 0
        while start < lengths[doc] and heap:
            cost, s = heap[0]
            n = min(lengths[doc] - start, rooms[s] - used[s])
            yield doc, start, n, s, used[s]
            used[s] += n
            start += n
            if used[s] == rooms[s]:
                heapq.heappop(heap)
            else:
                heapq.heapreplace(heap, (cost + n + quadratic * n * n, s))


def _pack(folder: str, end_id: int, most: int, quadratic: float, buffer_tokens: int):
    def pack(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 33
        held: list[tuple] = []  # (doc_id, ids, start, all tokens)

        def flush(last: bool) -> pd.DataFrame:
            nonlocal held, first
            rooms = capacities(sum(len(ids) for _, ids, _, _ in held), most, last)
            rows, done = [], [0] * len(held)
            for doc, start, n, s, offset in assign([len(ids) for _, ids, _, _ in held], rooms, quadratic):
                doc_id, ids, before, total = held[doc]
                rows.append((doc_id, before + start, n, zlib.crc32(ids[start : start + n]), total, first + s, offset))
                done[doc] = start + n
            held = [(d, ids[k:], before + k, total) for (d, ids, before, total), k in zip(held, done) if k < len(ids)]
            first += len(rooms)
            return pd.DataFrame(rows, columns=[f.split()[0] for f in PIECES.split(", ")])

        waiting = 0
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = np.append(encode(folder, text or ""), end_id).astype("<u4")
                held.append((doc_id, ids, 0, len(ids)))
                waiting += len(ids)
                if waiting >= buffer_tokens:
                    yield flush(last=False)
                    waiting = sum(len(ids) for _, ids, _, _ in held)
        yield flush(last=True)

    return pack


def pack(
    docs: DataFrame,
    tokenizer_dir: str,
    end_id: int = 1,
    most: int = 2048,
    quadratic: float = 1 / 2048,
    buffer_tokens: int = 1 << 21,
) -> DataFrame:
    """Cut and pack every document into sequences of at most ``most`` tokens, without padding.

    Input columns: doc_id, text; others are ignored.  A document's tokens are
    its ids and then ``end_id``.  Returns one row per piece: doc_id, start,
    length, ids_crc32 (of the ids as little-endian 32-bit), doc_tokens,
    sequence_id, offset.  Each task packs its own documents, ``buffer_tokens``
    at a time, so nothing shuffles.  Only a task's last sequences are shorter,
    and their lengths are powers of two.  Null and empty texts have the end id
    alone; rows that repeat a doc_id are packed each; an empty table gives no
    rows.
    """
    rows = by_name(docs.select("doc_id", "text"), "doc_id")
    return by_number(rows.mapInPandas(_pack(tokenizer_dir, end_id, most, quadratic, buffer_tokens), PIECES), "doc_id")
