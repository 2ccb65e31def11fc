"""Web archives (WARC) of pages, compressed record by record with a shared dictionary."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D

#: Pages whose starts train the dictionary, bytes taken of each, dictionary size.
SAMPLE_PAGES, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 16_384, 65_536

#: Record bytes after which a task starts another archive.
ARCHIVE_BYTES = 256 << 20

#: Upper half of the UUID of a record made from a page id, which is the lower half.
PAGE_ID_SPACE = 1


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 1000, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page to ``folder``, a new folder on shared storage.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the largest id is archived in full (response) and the others refer to it
    (revisit). A NULL payload is empty, and a page without id is archived in full.
    Tasks write ``archives/*.warc.zst``: a skippable frame with the dictionary,
    then a frame for each record. The table ``manifest`` lists the archives of tasks
    that succeeded, so what a lost task left behind is never read.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{url_col}`").alias("url"),
                         F.coalesce(F.col(f"`{html_col}`"), F.lit("")).cast("binary").alias("payload"))
    digests = pages.where((F.octet_length("payload") >= revisit_bytes) & F.col("id").isNotNull()).select(
        "id", F.sha1("payload").alias("digest"))
    digests.groupBy("digest").agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n")).where(
        "n > 1").drop("n").write.parquet(f"{folder}/originals")
    originals = spark.read.parquet(f"{folder}/originals")
    # Read as a table of known size, the repeated payloads are sent to all tasks if
    # they are few; the pages themselves are then not shuffled.
    records = pages.withColumn("digest", F.sha1("payload")).join(originals, "digest", "left").select(
        "id", "url", "payload", "digest", F.when(
            (F.col("original") != F.col("id")) & (F.octet_length("payload") >= revisit_bytes),
            F.col("original")).alias("refers_to"))
    dictionary = _dictionary(pages)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = f"{folder}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _storage(archives)
        store.create_dir(path, recursive=True)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) \
            if dictionary else zstandard.ZstdCompressor()
        rows = (row for batch in batches for row in _rows(batch))
        row = next(rows, None)
        while row is not None:
            name, size, count = f"{uuid.uuid4().hex}.warc.zst", 0, 0
            with store.open_output_stream(f"{path}/{name}") as out:
                if dictionary:
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                while row is not None and size < ARCHIVE_BYTES:
                    record = _record(*row, date)
                    out.write(compressor.compress(record))
                    size, count, row = size + len(record), count + 1, next(rows, None)
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count], pa.int64())],
                                             names=["archive", "records"])

    records.mapInArrow(write, "archive string, records bigint").write.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of a folder written by ``write_archives``.

    ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest``
    (SHA-1, of the full payload for revisits too), ``refers_to``, and with
    ``payloads`` the ``payload`` itself, NULL for revisits. Digests of responses are
    taken from what was read and must agree with their headers.
    """
    archives = f"{folder}/archives"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _storage(archives)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            with store.open_input_stream(f"{path}/{name}") as archive:
                rows, size = [], 0
                for record in _read_records(archive):
                    rows.append(record if payloads else record[:-1])
                    size += len(record[-1] or b"") if payloads else 0
                    if len(rows) == 4096 or size > 16 << 20:
                        yield _batch(rows, payloads)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, payloads)

    manifest = spark.read.parquet(f"{folder}/manifest")
    tasks = max(1, manifest.count())
    schema = ("page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
              "refers_to bigint" + ", payload binary" * payloads)
    return manifest.select("archive").repartition(tasks).mapInArrow(read, schema)


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder) if ":" in folder else f"file://{folder}")


def _dictionary(pages: DataFrame) -> bytes:
    """A dictionary from the starts of a bounded sample of pages; empty if they are too few."""
    share = min(1.0, 2 * SAMPLE_PAGES / max(1, pages.count()))
    starts = pages.where(F.pmod(F.xxhash64("id", "url"), F.lit(1_000_000)) < int(share * 1_000_000)).select(
        F.substring("payload", 1, SAMPLE_BYTES)).limit(SAMPLE_PAGES).collect()
    samples = [_record(0, "http://www.example.com/", bytes(r[0]), "0" * 40, None, "2000-01-01T00:00:00Z")
               for r in starts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(batch.column(i).to_pylist() for i in range(batch.num_columns)), strict=True)


def _record_id(page_id: int | None) -> str:
    number = uuid.uuid4() if page_id is None else uuid.UUID(int=PAGE_ID_SPACE << 64 | page_id & (1 << 64) - 1)
    return f"<urn:uuid:{number}>"


def _page_id(record_id: str | None) -> int | None:
    if record_id is None:
        return None
    space, number = divmod(uuid.UUID(record_id.strip("<>")).int, 1 << 64)
    return (number - (1 << 64) * (number >> 63)) if space == PAGE_ID_SPACE else None


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
            date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page_id),
              "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"}
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields["WARC-Refers-To"] = _record_id(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        found[name] = value
    return found


def _read_records(archive: pa.NativeFile) -> Iterator[tuple]:
    start = archive.read(8)
    magic, size = struct.unpack("<II", start) if len(start) == 8 else (0, 0)
    if magic == DICTIONARY_FRAME:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive.read(size)))
        start = b""
    else:
        reader = zstandard.ZstdDecompressor()
    source = _Rest(start, archive)
    stream = io.BufferedReader(reader.stream_reader(source, read_across_frames=True), 1 << 20)
    while stream.readline():
        fields = _fields(stream)
        body = io.BytesIO(stream.read(int(fields["Content-Length"])))
        stream.read(4)
        size = int(_fields(body)["Content-Length"])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        payload = body.read() if fields["WARC-Type"] == "response" else None
        if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
        yield (_page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], size, digest,
               _page_id(fields.get("WARC-Refers-To")), payload)


class _Rest:
    """What follows in a file, after bytes that were read ahead."""

    def __init__(self, ahead: bytes, file: pa.NativeFile) -> None:
        self.ahead, self.file = ahead, file

    def read(self, size: int) -> bytes:
        ahead, self.ahead = self.ahead, b""
        return ahead or self.file.read(size)


def _batch(rows: list[tuple], payloads: bool) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=False)],
                                      names=names[:6 + payloads])
