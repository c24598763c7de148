"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC file opens with a version block that names the fields of its header
lines; version 1 and 2 differ in those fields. Each record is one such line, as
many bytes as its last field says, and a line break. The converter gives every
record the identifier, timestamp, type and digests that WARC asks for. Of
records with equal payloads, one is kept as response and the others become
revisits that refer to it.

Archives are read and written through `pyarrow.fs`, so paths may lie in any
store it knows. Each archive is converted by one task as a stream of records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.llm.common import runs_of, stored

_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class ArcRecord:
    """One record: the header line's fields by lower-case name, and the bytes after it."""

    fields: dict[str, str]
    block: bytes
    complete: bool = True


@dataclass(frozen=True)
class WarcRecord:
    """One record: its headers by lower-case name, and its block."""

    headers: dict[str, str]
    block: bytes = field(repr=False, default=b"")


def open_archive(path: str) -> BinaryIO:
    """The bytes of an archive, unpacked if its name ends in `.gz`."""
    store, name = fs.FileSystem.from_uri(path)
    stream = store.open_input_stream(name, compression=None)
    return gzip.GzipFile(fileobj=stream) if name.endswith(".gz") else stream


def packed_record(content: bytes) -> bytes:
    """`content` as a gzip member of its own, so that readers can start at any record."""
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(content) + packer.flush()


def parse_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """The records of an ARC file after its version block.

    A URL may hold spaces, since the other fields are counted from the end. The
    last record may be shorter than it says, and is then marked incomplete.
    """
    names = ["url", "ip-address", "archive-date", "content-type", "archive-length"]
    lines = _lines(stream)
    for line in lines:
        if not line.strip():
            continue
        opening = line.startswith(b"filedesc:")
        count = line.count(b" ") + 1 if opening else len(names)
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", count - 1)
        if len(values) != count or not values[-1].isdigit():
            raise ValueError(f"not an ARC header line: {line[:200]!r}")
        block = stream.read(int(values[-1]))
        if opening:
            names = block.decode("utf-8", "replace").splitlines()[1].lower().split()
            continue
        yield ArcRecord(dict(zip(names, values)), block, len(block) == int(values[-1]))


def _lines(stream: BinaryIO) -> Iterator[bytes]:
    """Lines of a stream that others may read from in between."""
    return iter(stream.readline, b"")


def parse_warc(stream: BinaryIO) -> Iterator[WarcRecord]:
    """The records of a WARC file."""
    for line in _lines(stream):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        headers = {}
        for header in _lines(stream):
            if not header.strip():
                break
            name, _, value = header.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield WarcRecord(headers, stream.read(int(headers["content-length"])))


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP headers of a block with the empty line after them, and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[:end.end()], block[end.end():]) if end else (block, b"")


def http_header(headers: bytes, name: str) -> str | None:
    found = re.search(rb"^" + re.escape(name.encode()) + rb":[ \t]*([^\r\n]*)", headers, re.IGNORECASE | re.MULTILINE)
    return found[1].decode("utf-8", "replace").strip() if found else None


def header_number(headers: bytes, name: str) -> int | None:
    """The whole number of 64 bits in an HTTP header; None if it holds anything else."""
    value = http_header(headers, name) or ""
    number = int(value) if re.fullmatch(r"-?\d{1,19}", value, re.ASCII) else None
    return number if number is not None and -2**63 <= number < 2**63 else None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(archive: str, number: int) -> str:
    """The identifier of an archive's record: the same in every conversion."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{posixpath.basename(archive)}#{number}')}>"


def warc_date(date: str) -> str:
    """An ARC date of 4 to 14 digits as a WARC timestamp."""
    digits = date + "00000101000000"[len(date):]
    return "{}-{}-{}T{}:{}:{}Z".format(digits[:4], *(digits[i:i + 2] for i in range(4, 14, 2)))


def to_warc(arc: ArcRecord, own_id: str, refers_to: str | None) -> bytes:
    """The WARC record for an ARC record, a revisit of `refers_to` if that is given."""
    head, payload = split_http(arc.block)
    kind = "revisit" if refers_to else "response" if head else "resource"
    block = head if refers_to else arc.block
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": own_id, "WARC-Date": warc_date(arc.fields["archive-date"]),
        "WARC-Target-URI": arc.fields["url"], "WARC-IP-Address": arc.fields["ip-address"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response" if head else arc.fields["content-type"],
        "Content-Length": str(len(block)),
    }
    if refers_to:
        headers |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": refers_to, "WARC-Truncated": "length"}
    elif not arc.complete:
        headers["WARC-Truncated"] = "unspecified"
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + _END


def _numbered(archives: DataFrame) -> tuple[DataFrame, int]:
    """Archives (`path`) dealt out one to a task, with a number each."""
    numbered = archives.select("path").distinct().withColumn(
        "archive", (F.row_number().over(Window.orderBy("path")) - 1).cast("int"))
    count = max(1, archives.count())
    return numbered.repartitionById(count, "archive"), count


def convert_archives(archives: DataFrame, out_dir: str, order_header: str, least_bytes: int = 0) -> DataFrame:
    """Convert the ARC files in column `path` to WARC files below `out_dir`; return theirs as `path`.

    Of HTTP responses with equal payloads of at least `least_bytes`, the one
    whose HTTP header `order_header` holds the largest number stays a response,
    and the others become revisits of it; ties and records without the header
    go by archive and position. Payloads are never shuffled: a first pass
    gathers digests, a second one writes. Only files that the result lists are
    part of it; a repeated task writes a new one.
    """
    numbered, count = _numbered(archives)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, archive in zip(batch.column("path").to_pylist(), batch.column("archive").to_pylist()):
                rows = []
                with open_archive(path) as stream:
                    for number, record in enumerate(parse_arc(stream)):
                        head, payload = split_http(record.block)
                        shared = bool(head) and len(payload) >= least_bytes
                        rows.append((archive, path, number, header_number(head, order_header),
                                     payload_digest(payload) if shared else record_id(path, number)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                        zip(*rows), (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.string()))],
                        names=["archive", "path", "number", "order", "digest"])

    records = stored(numbered.mapInArrow(
        index, "archive int, path string, number long, order long, digest string"), "arc_records")
    first = stored(records.groupBy("digest").agg(F.max(F.struct("order", "path", "number")).alias("first")), "arc_responses")
    planned = (records.join(first, "digest").select("archive", "path", "number", F.when(
        (F.col("first.path") != F.col("path")) | (F.col("first.number") != F.col("number")), F.col("first")).alias("first"))
        .select("archive", "path", "number", F.col("first.path").alias("first_path"), F.col("first.number").alias("first_number")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_of(batches, "archive"):
            plan = (row for part in group for row in zip(*(part.column(c).to_pylist() for c in (
                "path", "first_path", "first_number"))))
            path, *first = next(plan)
            name = re.sub(r"\.arc(\.gz)?$", "", posixpath.basename(path))
            target = f"{out_dir}/{name}-{uuid.uuid4().hex}.warc.gz"
            store, inside = fs.FileSystem.from_uri(target)
            store.create_dir(posixpath.dirname(inside), recursive=True)
            with open_archive(path) as stream, store.open_output_stream(inside, compression=None) as out:
                for number, record in enumerate(parse_arc(stream)):
                    refers_to = record_id(*first) if first[0] is not None else None
                    out.write(packed_record(to_warc(record, record_id(path, number), refers_to)))
                    _, *first = next(plan, (None, None, None))
            yield pa.RecordBatch.from_arrays([pa.array([target])], names=["path"])

    return stored(planned.repartitionById(count, "archive").sortWithinPartitions("archive", "number")
                  .mapInArrow(write, "path string"), "warc_files")


def read_archives(archives: DataFrame, item_header: str) -> DataFrame:
    """One row per record of the WARC files in column `path`.

    `record_id`, `record_type`, `target_uri`, `date`, `refers_to` (a record's
    identifier), `payload_digest` as written, `payload_bytes` (null for
    revisits, which hold none) and `item`, the number in the HTTP header
    `item_header`. The digest of every payload is made again and must agree.
    """
    names = ["record_id", "record_type", "target_uri", "date", "refers_to", "payload_digest", "payload_bytes", "item"]
    kinds = [pa.string()] * 6 + [pa.int64()] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                with open_archive(path) as stream:
                    for record in parse_warc(stream):
                        h = record.headers
                        head, payload = split_http(record.block)
                        digest, revisit = h.get("warc-payload-digest", "").removeprefix("sha1:"), h["warc-type"] == "revisit"
                        if not revisit and digest and digest != payload_digest(payload):
                            raise ValueError(f"{path}: the payload of {h['warc-record-id']} doesn't match its digest")
                        rows.append((h["warc-record-id"], h["warc-type"], h.get("warc-target-uri"), h["warc-date"],
                                     h.get("warc-refers-to"), digest, None if revisit else len(payload),
                                     header_number(head, item_header)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return _numbered(archives)[0].mapInArrow(
        run, "record_id string, record_type string, target_uri string, date string, refers_to string, "
             "payload_digest string, payload_bytes long, item long")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """`item`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` (an item) of every record.

    Revisits take the size of the payload, and the item, from the response that they refer to.
    """
    first = records.filter("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("item").alias("first_item"), F.col("payload_bytes").alias("first_bytes"))
    return records.join(first, "refers_to", "left").select(
        "item", F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        F.col("first_item").alias("refers_to"))
