"""Web archives as seekable Zstandard bundles.

Records are WARC 1.1. A bundle compresses groups of records as independent frames and ends in
a seek table of the frames' sizes (a skippable frame, so plain Zstandard tools read the file
too). An index maps each record to its frame and its place in it, so one record can be read
without the rest of the file. Repeated payloads are stored once; later ones refer to them.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import accumulate
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import kept, read
from crashlens.session import job_folder

#: Numbers that the Zstandard seekable format prescribes for the seek table.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id bigint, file string, frame int, offset bigint, length bigint"
RECORDS = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary, "
    "payload_bytes bigint, payload_digest string"
)


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def record_bytes(page: dict, date: str) -> bytes:
    """A page as a WARC record: an HTTP response, or a revisit of an equal one without its body."""
    payload = page["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    body = http if revisit else http + payload
    name = lambda number: f"<urn:page:{'' if number is None else number}>"
    lines = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", page["url"] or ""),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if revisit:
        lines["WARC-Refers-To"] = name(page["refers_to"])
        lines["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{key}: {value}\r\n" for key, value in lines.items())
    return f"WARC/1.1\r\n{head}\r\n".encode("utf-8", "replace") + body + b"\r\n\r\n"


def parse_records(frame: bytes) -> Iterator[dict]:
    """The records of a decompressed frame."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        lines = dict(line.split(": ", 1) for line in frame[at:end].decode("utf-8").split("\r\n")[1:])
        body = frame[end + 4 : end + 4 + int(lines["Content-Length"])]
        at = end + 8 + len(body)
        http, _, payload = body.partition(b"\r\n\r\n")
        number = lambda name: int(found[1]) if (found := re.search(r":(-?\d+)>$", lines.get(name, ""))) else None
        response = lines["WARC-Type"] == "response"
        yield {
            "page_id": number("WARC-Record-ID"),
            "url": lines["WARC-Target-URI"],
            "record_type": lines["WARC-Type"],
            "refers_to": number("WARC-Refers-To"),
            "payload": payload if response else None,
            "payload_bytes": len(payload) if response else int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if response else lines["WARC-Payload-Digest"].removeprefix("sha256:"),
        }


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames of the given compressed and decompressed sizes."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer


def read_seek_table(path: str) -> list[tuple[int, int]]:
    """``(offset, compressed size)`` of each frame of a bundle, from its footer alone."""
    system, path = storage(path)
    size = system.get_file_info(path).size
    with system.open_input_file(path) as file:
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        sizes = [entry[0] for entry in struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count))]
    return list(zip(accumulate(sizes, initial=0), sizes))


def read_frame(path: str, offset: int, size: int) -> bytes:
    """One decompressed frame of a bundle."""
    system, path = storage(path)
    with system.open_input_file(path) as file:
        return zstandard.ZstdDecompressor().decompress(file.read_at(size, offset))


def first_equal_pages(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, digest, refers_to`` for pages whose payload one with a smaller id has too.

    ``pages`` has ``page_id``, ``digest`` and ``n_bytes``; shorter payloads don't count.
    """
    long = kept(pages.where(F.col("n_bytes") >= least_bytes).select("page_id", "digest"), "page-digests")
    firsts = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    firsts = kept(firsts.select("digest", "refers_to"), "page-copies")
    return long.join(firsts, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()


def write_bundles(
    pages: DataFrame,
    folder: str,
    least_bytes: int = 100,
    frame_bytes: int = 1 << 20,
    file_bytes: int = 1 << 30,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Archive ``page_id, url, html`` in new files of ``folder``; returns the index of records.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest id is
    stored and the others refer to it. A frame closes at ``frame_bytes`` and a file at
    ``file_bytes``. Null pages are empty. A page without an id is always stored whole, and its
    record has no number. Pages that share an id are told apart by their payloads and have a
    record each. Each try of a task writes files of its own, and only those of
    successful tries are in the index.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    copies = kept(first_equal_pages(rows.withColumn("n_bytes", F.octet_length("payload")), least_bytes), "page-revisits")
    schema = pa.schema([("page_id", pa.int64()), ("file", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for i in range(len(batch)) for page in batch.slice(i, 1).to_pylist())
        page = next(pages, None)
        while page is not None:
            path, frames, index = f"{folder}/{uuid4().hex}.warc.zst", [], []
            system, at = storage(path)
            system.create_dir(at.rpartition("/")[0], recursive=True)
            with system.open_output_stream(at, compression=None) as file:
                while page is not None and file.tell() < file_bytes:
                    group = bytearray()
                    while page is not None and len(group) < frame_bytes:
                        record = record_bytes(page, date)
                        index.append((page["page_id"], path, len(frames), len(group), len(record)))
                        group += record
                        page = next(pages, None)
                    packed = zstandard.ZstdCompressor(level=3).compress(bytes(group))
                    file.write(packed)
                    frames.append((len(packed), len(group)))
                file.write(seek_table(frames))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*index), schema)], schema=schema)

    return kept(rows.join(copies, ["page_id", "digest"], "left").mapInArrow(write, INDEX), "warc-index")


def read_bundles(files: DataFrame, task_bytes: int = 64 << 20) -> DataFrame:
    """All records of the bundles named in the column ``file``, a task reading frames of about ``task_bytes``.

    ``payload`` is null for revisits; their size and digest are those of the payload they refer to.
    """

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"file": f, "offset": at, "size": n} for f in batch["file"].to_pylist() for at, n in read_seek_table(f)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("file", pa.string()), ("offset", pa.int64()), ("size", pa.int64())]))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string()}
        schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in RECORDS.split(", "))])
        for batch in batches:
            for frame in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(list(parse_records(read_frame(frame["file"], frame["offset"], frame["size"]))), schema)

    # Names and places are tiny beside the bytes they lead to, so Spark would merge them into
    # few tasks; it leaves a stated number of partitions alone.
    tasks = files.sparkSession.sparkContext.defaultParallelism
    footers = files.select("file").distinct().repartition(tasks, "file")
    places = kept(footers.mapInArrow(frames, "file string, offset bigint, size bigint"), "warc-frames")
    size = places.agg(F.sum("size")).first()[0] or 0
    return places.repartition(max(tasks, size // task_bytes + 1), "file", "offset").mapInArrow(records, RECORDS)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of all pages hold, read back from the files."""
    index = write_bundles(read(spark, folder, "pages"), job_folder(spark, "llm/warc"))
    return read_bundles(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
