"""Web archives packaged as ZIP files, read by ranges.

An archive holds a WARC file, each record compressed on its own, and an index of where the
records begin. Both members are stored in the ZIP without further compression. A reader
therefore needs the ZIP's directory and the index to fetch any record by its byte range;
nothing is unpacked. Directories of archives beyond 4 GiB or 65,535 members (ZIP64) are
read as well.
"""

from __future__ import annotations

import gzip
import hashlib
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlake.llm.workers import python_session
from plantlake.session import scratch, stored

RECORDS, INDEX = "archive/records.warc.gz", "indexes/records.idx"
ARCHIVE_BYTES = 256 << 20
"""A task begins a new archive after so many bytes."""
LEAST_SHARED_BYTES = 1000
"""Smaller payloads are always kept in full."""
BLOCK_BYTES = 16 << 20
"""Records of one archive that are read by one task lie in such blocks."""


class Member(NamedTuple):
    """A stored file inside a ZIP archive: where its bytes begin, and how many there are."""

    name: str
    offset: int
    size: int


def _open(path: str):
    system, inside = fs.FileSystem.from_uri(path)
    return system, inside


def _read_at(file, offset: int, size: int) -> bytes:
    file.seek(offset)
    data = file.read(size)
    if len(data) != size:
        raise ValueError("the archive ends too early")
    return data


def stored_members(file) -> list[Member]:
    """The members of a ZIP archive that can be read by range, in directory order.

    ``file`` is a seekable binary file. Compressed members are left out.
    """
    file.seek(0, 2)
    length = file.tell()
    tail_size = min(length, 22 + 0xFFFF)
    tail = _read_at(file, length - tail_size, tail_size)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP archive")
    count, size, offset = struct.unpack("<10xHII", tail[at : at + 20])
    if count == 0xFFFF or 0xFFFFFFFF in (size, offset):
        signature, wide = struct.unpack("<4s4xQ4x", _read_at(file, length - tail_size + at - 20, 20))
        if signature != b"PK\x06\x07":
            raise ValueError("the ZIP64 directory is missing")
        count, size, offset = struct.unpack("<32xQQQ", _read_at(file, wide, 56))
    directory = _read_at(file, offset, size)
    found, at = [], 0
    for _ in range(count):
        (flags, method, packed, plain, name_size, extra_size, comment_size, header) = struct.unpack(
            "<8xHH8xIIHHH8xI", directory[at : at + 46]
        )
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:
                values = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                plain = next(values) if plain == 0xFFFFFFFF else plain
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        if method == zipfile.ZIP_STORED:
            own_name, own_extra = struct.unpack("<26xHH", _read_at(file, header, 30))
            found.append(Member(name, header + 30 + own_name + own_extra, packed))
        at += 46 + name_size + extra_size + comment_size
    return found


def _header(value: object) -> str:
    """A value that cannot break out of its header line."""
    return "".join(char if char.isprintable() and char != " " else f"%{ord(char):02X}" for char in str(value))


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: a response, or a revisit of the page ``refers_to``, whose HTTP headers
    still tell the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}"]
    lines += [f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    lines += [f"WARC-Target-URI: {_header(url)}"] if url else []
    lines += [f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """page_id, url, record_type, refers_to, payload_digest, payload_bytes and payload (None for a revisit).

    Digest and length of a response are those of its payload; a record that says otherwise
    is damaged and raises an error. A revisit only has what it says.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    sizes = [int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]

    def number(name: str) -> int | None:
        value = fields.get(name, "")[len("<urn:page:") : -1]
        return int(value) if value else None

    digest, is_response = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
    if is_response and (len(payload), hashlib.sha1(payload).hexdigest()) != (sizes[0], digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_digest": digest,
        "payload_bytes": sizes[0],
        "payload": payload if is_response else None,
    }


def _write(folder: str, date: str):
    def archive(rows: Iterator[tuple]) -> Iterator[str]:
        """Write archives until the rows end."""
        row = next(rows, None)
        while row is not None:
            path = f"{folder}/pages-{uuid.uuid4().hex}.wacz"
            system, inside = _open(path)
            index, offset = [], 0
            with system.open_output_stream(inside) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as member:
                    while row is not None and offset < ARCHIVE_BYTES:
                        data = gzip.compress(warc_record(*row, date), 6, mtime=0)
                        member.write(data)
                        index.append(f"{offset} {len(data)}\n")
                        offset += len(data)
                        row = next(rows, None)
                package.writestr(zipfile.ZipInfo(INDEX), "".join(index))
            yield path

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for page_id, url, html, digest, refers_to in zip(*batch.columns):
                    yield page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), digest.as_py(), refers_to.as_py()

        for path in archive(rows()):
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["archive"])

    return run


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record per page (page_id, url, html) into archives in ``folder``; returns
    the archives' paths.

    ``folder`` is on storage that every executor reaches (a URI or a shared path). Of
    pages with equal html of at least 1000 bytes the one with the largest page_id is kept
    in full and the others refer to it. A null html is an empty page. A repeated task
    writes files of its own, and only finished ones are listed.
    """
    spark = python_session()
    system, inside = _open(folder)
    system.create_dir(inside, recursive=True)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    large = rows.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest")
    kept = large.agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").select("digest", "response")
    kept = stored(kept, "responses")
    refers_to = F.when(F.col("page_id") < F.col("response"), F.col("response"))
    rows = rows.join(kept, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(rows.mapInArrow(_write(folder, date), "archive string"), "archives")


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            system, inside = _open(path)
            with system.open_input_file(inside) as file:
                members = {member.name: member for member in stored_members(file)}
                lines = _read_at(file, members[INDEX].offset, members[INDEX].size).split(b"\n")[:-1]
            begin = members[RECORDS].offset
            places = [tuple(map(int, line.split())) for line in lines]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(places), pa.string()), pa.array([begin + at for at, _ in places], pa.int64()), pa.array([n for _, n in places], pa.int64())],
                ["archive", "offset", "size"],
            )


def record_index(archives: DataFrame) -> DataFrame:
    """archive, offset and size of every record, from the archives' own indexes."""
    python_session()
    # a given number keeps Spark from merging partitions because paths are short
    return archives.select("archive").repartition(max(1, archives.count()), "archive").mapInArrow(_index, "archive string, offset bigint, size bigint")


RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def _records(with_payload: bool):
    schema = RECORD if with_payload else pa.schema(list(RECORD)[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            for at in range(0, len(batch), 256):
                found = []
                for archive, offset, size in batch.slice(at, 256).to_pandas().itertuples(index=False):
                    if archive != path:
                        if file is not None:
                            file.close()
                        system, inside = _open(archive)
                        path, file = archive, system.open_input_file(inside)
                    found.append(parse_record(gzip.decompress(_read_at(file, offset, size))))
                yield pa.RecordBatch.from_pylist([{name: row[name] for name in schema.names} for row in found], schema)
        if file is not None:
            file.close()

    return run


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records at the places that ``index`` lists, each fetched by its byte range.

    ``index`` is read twice: its sizes tell how many tasks share the work.
    """
    python_session()
    block = F.struct("archive", F.floor(F.col("offset") / BLOCK_BYTES))
    tasks = index.agg(F.count_distinct(block)).first()[0]
    types = {"int64": "bigint", "binary": "binary", "string": "string"}
    schema = ", ".join(f"{field.name} {types[str(field.type)]}" for field in RECORD if with_payload or field.name != "payload")
    blocks = index.repartition(max(1, tasks), "archive", F.floor(F.col("offset") / BLOCK_BYTES)).sortWithinPartitions("archive", "offset")
    return blocks.mapInArrow(_records(with_payload), schema)


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all pages to archives, read these back and return what they hold: page_id,
    payload_bytes, payload_digest, record_type and refers_to.

    A revisit takes length and digest from the response it refers to; if the archives lack
    that payload, the job fails. Repeated rows are written and returned as often as given.
    """
    folder = folder or scratch(pages.sparkSession, "web-archives")
    index = stored(record_index(write_archives(pages, folder)), "record-index")
    records = stored(read_records(index, with_payload=False).drop("url"), "records")
    responses = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("found_bytes")
    )
    found = records.join(responses.distinct(), ["refers_to", "payload_digest"], "left")
    missing = F.raise_error(F.concat(F.lit("no response with the payload of page "), "page_id")).cast("bigint")
    size = F.when(F.col("record_type") == "response", F.col("payload_bytes")).otherwise(F.coalesce("found_bytes", missing))
    return found.select("page_id", size.alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
