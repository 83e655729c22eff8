"""Web archives: one gzip member per record, written and read in a stream.

Writing gives each distinct payload one ``response`` record; other pages with
the same payload ``revisit`` it. Reading inflates an archive piece by piece,
frames records by their Content-Length and checks every digest, so neither side
ever holds more than one record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane.session import cut_lineage, scratch_path

READ_BYTES = 1 << 16
SALTS = 64
_ID = "urn:page:"
_RECORD_SCHEMA = "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, " \
                 "url string, payload binary"


class Record(NamedTuple):
    """One record: its named fields (lower-case names) and its block."""

    fields: dict[str, str]
    block: bytes


def digest(data: bytes) -> str:
    """Upper-case base32 SHA-1, the usual digest of web archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_member(fields: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    fields = fields | {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(head.encode() + block + b"\r\n\r\n") + squeeze.flush()


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Records of a gzip-compressed archive in order; a damaged record raises ValueError."""
    member, packed, plain = zlib.decompressobj(31), b"", bytearray()
    while True:
        packed = packed or stream.read(READ_BYTES)
        if not packed:
            if plain:
                raise ValueError("archive ends within a record")
            return
        plain += member.decompress(packed)
        packed = member.unused_data
        if member.eof:
            yield _parse(bytes(plain))
            member, plain = zlib.decompressobj(31), bytearray()


def _parse(data: bytes) -> Record:
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not found or not version.startswith("WARC/"):
        raise ValueError("not a web archive record")
    length = int(fields["content-length"])
    block = rest[:length]
    if len(block) != length or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} isn't as long as it says")
    if fields["warc-block-digest"] != f"sha1:{digest(block)}":
        raise ValueError(f"record {fields.get('warc-record-id')} doesn't match its digest")
    return Record(fields, block)


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A page's record: the whole HTTP message, or for a revisit only its header."""
    name = "" if page_id is None else str(page_id)
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    # A field must stay on its line, whatever the address holds.
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{_ID}{name}>",
              "WARC-Target-URI": "".join((url or "").splitlines()), "WARC-Payload-Digest": f"sha1:{digest(payload)}",
              "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_ID}{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return record_member(fields, header.encode() + (payload if refers_to is None else b""))


def _page_number(name: str | None) -> int | None:
    number = (name or "").strip("<>").removeprefix(_ID)
    return int(number) if number else None


def _page_row(record: Record) -> dict:
    fields, (head, _, payload) = record.fields, record.block.partition(b"\r\n\r\n")
    own, other = (_page_number(fields.get(name)) for name in ("warc-record-id", "warc-refers-to"))
    length = next(int(x.split(b":")[1]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    known = fields["warc-payload-digest"].removeprefix("sha1:")
    response = fields["warc-type"] == "response"
    if response and (len(payload) != length or digest(payload) != known):
        raise ValueError(f"payload of {fields['warc-record-id']} doesn't match its digest")
    return {"page_id": own, "record_type": fields["warc-type"], "refers_to": other, "payload_bytes": length, "payload_digest": known,
            "url": fields.get("warc-target-uri"), "payload": payload if response else None}


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages with ``refers_to``: the largest page_id with the same payload, null for that page itself.

    Payloads under ``least_bytes`` refer to nothing. A null html is an empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("_sha1"))
    shared = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("_sha1")
              .agg(F.max("page_id").alias("_original"), F.count("*").alias("_n")).where("_n > 1"))
    # One payload may belong to a large share of all pages: its rows meet copies of the answer in many tasks.
    shared = shared.select("_sha1", "_original", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int"))
    original = F.when(F.col("_original") != F.col("page_id"), F.col("_original"))
    return salted.join(shared, ["_sha1", "_salt"], "left").select("page_id", "url", "payload", original.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive per task below ``folder`` (any location pyarrow can write) and list them.

    ``pages`` has page_id, url, payload and refers_to. Every attempt of a task
    writes a file of its own name; the returned table of paths holds only those
    of attempts that counted.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, path = fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)
        where.create_dir(path, recursive=True)
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        with where.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for row in range(batch.num_rows):
                    out.write(page_record(*(batch.column(i)[row].as_py() for i in range(4))))
                    records += 1
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder.rstrip('/')}/{name}"], "records": [records]})

    return cut_lineage(pages.select("page_id", "url", "payload", "refers_to").mapInArrow(
        write, "archive string, records bigint"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Every page record of the archives listed in column ``archive``, checked against its digests.

    ``payload`` is null for revisits; length and digest are always those of the full payload.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                where, path = fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)
                with where.open_input_stream(path, compression=None) as stream:
                    rows, held = [], 0
                    for record in read_records(stream):
                        rows.append(_page_row(record))
                        held += len(record.block)
                        if held > 1 << 22 or len(rows) >= 5000:
                            yield _batch(rows)
                            rows, held = [], 0
                    yield _batch(rows)

    files = archives.select("archive")
    count = archives.count()
    return files.repartition(max(1, count), "archive").mapInArrow(read, _RECORD_SCHEMA)


_ARROW = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("url", pa.string()),
                    ("payload", pa.binary())])


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=_ARROW)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back: length, digest and kind of each page's record."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    archives = write_archives(with_originals(pages), scratch_path(spark, "archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
