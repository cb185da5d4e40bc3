"""WARC archives compressed with Zstandard: one frame per record, the dictionary in front.

The first frame of an archive is skippable and holds the dictionary that all
its records share.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import by_name, by_number, settled, with_facts
from tidemark.session import shared_root

DICTIONARY_FRAME = 0x184D2A5D
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record; headers without a value are left out, line ends in values are escaped."""
    lines = ["WARC/1.1"]
    for name, value in (headers | {"Content-Length": str(len(block))}).items():
        if value is not None:
            lines.append(f"{name}: " + value.replace("\r", "%0D").replace("\n", "%0A"))
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of one record; raises ValueError unless version, headers and lengths are right."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not gap or not version.startswith("WARC/1."):
        raise ValueError(f"not a WARC record: {data[:40]!r}")
    headers = dict(line.split(": ", 1) for line in lines)
    missing = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} - headers.keys()
    if missing:
        raise ValueError(f"record without {', '.join(sorted(missing))}")
    length = int(headers["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{headers['WARC-Record-ID']}: block of {len(rest) - 4} bytes, not {length}")
    return headers, rest[:length]


def write_archive(out, records: Iterable[bytes], dictionary_from: int = 1 << 21, dictionary_size: int = 1 << 15) -> int:
    """Write an archive to the open file ``out``; its dictionary is trained on the first records."""
    records, first, size = iter(records), [], 0
    for data in records:
        first.append(data)
        size += len(data)
        if size >= dictionary_from:
            break
    try:
        trained = zstandard.train_dictionary(dictionary_size, first)
    except zstandard.ZstdError:  # too few or too short records
        trained = zstandard.ZstdCompressionDict(b"".join(first)[:dictionary_size], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    raw = trained.as_bytes()
    out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(raw).to_bytes(4, "little") + raw)
    compress = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True).compress
    written = 0
    for part in (first, records):
        for data in part:
            out.write(compress(data))
            written += 1
    return written


def read_archive(source, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The records of the archive in the open file ``source``, one frame at a time."""
    head = source.read(8)
    if len(head) < 8 or int.from_bytes(head[:4], "little") != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    size = int.from_bytes(head[4:], "little")
    raw = source.read(size)
    if len(raw) != size:
        raise ValueError("the dictionary frame is cut off")
    codec = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
    data = source.read(chunk)
    while data:
        frame, parts = codec.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            data = source.read(chunk)
            if not data:
                raise ValueError("the last record is cut off")
        data = frame.unused_data or source.read(chunk)
        yield b"".join(parts)


def _name(page_id) -> str:
    return f"<urn:page:{'' if pd.isna(page_id) else page_id}>"


def _write(folder: str, date: str):
    """Writes each task's pages to one archive; a repeated attempt writes another and returns that one."""

    def write(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def records() -> Iterator[bytes]:
            for frame in frames:
                for row in frame.itertuples():
                    again = not pd.isna(row.refers_to)
                    headers = {
                        "WARC-Type": "revisit" if again else "response", "WARC-Record-ID": _name(row.page_id), "WARC-Date": date,
                        "WARC-Target-URI": row.url, "WARC-Payload-Digest": f"sha1:{row.digest}",
                        "WARC-Refers-To": _name(row.refers_to) if again else None, "WARC-Profile": SAME_PAYLOAD if again else None,
                        "WARC-Payload-Length": str(row.size), "Content-Type": "application/http;msgtype=response",
                    }
                    yield record(headers, HTTP if again else HTTP + (row.payload or b""))

        system, path = _open(folder)
        system.create_dir(path, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
        with system.open_output_stream(f"{path}/{name}") as out:
            n = write_archive(out, records())
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [n]})

    return write


def write(pages: DataFrame, folder: str, revisit_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page to archives in ``folder``; returns their paths and record counts.

    Input columns: page_id, url, html; others are ignored.  Of pages with equal
    payloads of at least ``revisit_bytes`` bytes, the largest page_id is stored
    and the others become revisit records.  A null html is an empty payload; a
    null url leaves out its header; a page without an id is stored only where
    no page with an id has its payload.  Rows that repeat the stored page_id
    are stored each.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")}
    )
    again = rows.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    marked = with_facts(rows, again.where("n > 1").drop("n"), "digest")
    revisits = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    return settled(by_name(marked.withColumn("refers_to", revisits).drop("stored"), "page_id", "refers_to").mapInPandas(_write(folder, date), "path string, records long"))


def _read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    number = re.compile(r"<urn:page:(-?\d+)?>")

    def page(value: str | None) -> str | None:
        found = number.fullmatch(value or "")
        return found[1] if found else None

    for frame in frames:
        for path, expected in zip(frame["path"], frame["records"]):
            system, place = _open(path)
            rows = []
            with system.open_input_stream(place) as source:
                for data in read_archive(source):
                    headers, block = parse(data)
                    kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    size, body = int(headers["WARC-Payload-Length"]), block.partition(b"\r\n\r\n")[2]
                    if kind == "response" and (len(body) != size or hashlib.sha1(body).hexdigest() != digest):
                        raise ValueError(f"{path}: {headers['WARC-Record-ID']} has another payload than its headers say")
                    rows.append((page(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), size, digest, kind, page(headers.get("WARC-Refers-To"))))
            if len(rows) != expected:
                raise ValueError(f"{path} has {len(rows)} records, not {expected}")
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in FIELDS.split(", ")])


def read(archives: DataFrame) -> DataFrame:
    """One row per record of the archives that :func:`write` returned; damaged archives raise ValueError."""
    return by_number(archives.mapInPandas(_read, FIELDS), "page_id", "refers_to")


def round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new folder under the cluster's shared folder and read them back."""
    return read(write(pages, f"{shared_root(spark)}/tidemark/warc-{uuid.uuid4().hex}"))
