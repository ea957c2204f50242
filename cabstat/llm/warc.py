"""Web archives in WARC 1.1 files: written with an index, read back by byte ranges.

Every record is a gzip member of its own, so it can be read alone. Writing returns the
index first: file, offset, length, URL and payload digest of each record. Reading takes
any selection of index rows, sorts them by file and offset, and fetches neighbouring
records with one request.

Files are written through Arrow's file systems to any folder that workers share. A task
that runs again writes a new file; only files named in the index count.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstat.llm.store import stored
from cabstat.workspace import run_folder

INDEX = "page_id long, url string, payload_digest string, record_type string, file string, offset long, length long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"
RECORD_ID = "urn:page:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 1 << 30
GAP_BYTES = 64 << 10
RANGE_BYTES = 4 << 20
TASK_BYTES = 32 << 20


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers hold it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _one_line(text: str | None) -> str:
    return "".join(c if c > " " else "%%%02X" % ord(c) for c in text or "")


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response with its payload, or a revisit that refers to the same payload's response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    header = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_ID}{page_id}>",
        f"WARC-Target-URI: {_one_line(url)}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        header += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """A record's page_id, url, payload size, digest, type, refers_to and payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    refers_to = fields.get("WARC-Refers-To")
    if refers_to is None and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda text: int(text.strip("<>").removeprefix(RECORD_ID))
    return (
        page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], size, digest, fields["WARC-Type"],
        None if refers_to is None else page(refers_to), None if refers_to else payload.decode(),
    )


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Writes a record for each row of ``pages`` (page_id, url, html); returns their index.

    The payload is the html in UTF-8, empty for null. Of pages with equal payloads of at
    least ``min_revisit_bytes`` the smallest page_id gets a response record and the others
    revisits; smaller payloads are always responses. Rows that repeat a page_id each get a
    record, by their own payload. Control characters and blanks in URLs are percent-encoded;
    rows with a null page_id are left out, as a record needs an id. No pages, no files.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).where("page_id is not null").withColumn("digest", F.sha1("html"))
    digests = rows.select("page_id", "digest", F.octet_length("html").alias("size"))
    digests = stored(digests.where(F.col("size") >= min_revisit_bytes), "payload-digests")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = stored(
        digests.join(firsts, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        out = name = None
        for batch in batches:
            index = []
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                payload = html.encode()
                digest = payload_digest(payload)
                packed = gzip.compress(record_bytes(page_id, url, payload, digest, refers_to), 2, mtime=0)
                out.write(packed)
                index.append((page_id, url, digest, "response" if refers_to is None else "revisit", name, offset, len(packed)))
                offset += len(packed)
                if offset >= FILE_BYTES:
                    out.close()
                    out = None
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(c) if i != 1 else pa.array(c, pa.string()) for i, c in enumerate(zip(*index))], [f.split()[0] for f in INDEX.split(", ")])
        if out is not None:
            out.close()

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    return stored(rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to").mapInArrow(write, INDEX), "archive-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (file, offset, length) selects, parsed and verified.

    Revisits have a null payload. An index row given twice is read twice.
    """

    def fetch(store: fs.FileSystem, path: str, wanted: list[tuple[str, int, int]]) -> list[tuple]:
        first, end = wanted[0][1], max(offset + length for _, offset, length in wanted)
        with store.open_input_file(f"{path}/{wanted[0][0]}") as file:
            data = file.read_at(end - first, first)
        return [parse_record(zlib.decompress(data[offset - first : offset - first + length], 31)) for _, offset, length in wanted]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        kinds = {"long": pa.int64(), "string": pa.string()}
        fields = [f.split() for f in RECORDS.split(", ")]

        def parsed(wanted: list) -> pa.RecordBatch:
            columns = zip(*fetch(store, path, wanted))
            return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])

        wanted: list[tuple[str, int, int]] = []
        for batch in batches:
            for file, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                if wanted and (
                    file != wanted[0][0]
                    or offset - (wanted[-1][1] + wanted[-1][2]) > GAP_BYTES
                    or offset + length - wanted[0][1] > RANGE_BYTES
                ):
                    yield parsed(wanted)
                    wanted = []
                wanted.append((file, offset, length))
        if wanted:
            yield parsed(wanted)

    # The index is tiny beside what it leads to: the records' size says how many tasks read them.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = 1 + size // TASK_BYTES
    ranges = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ranges.mapInArrow(read, RECORDS)


def archived_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes ``pages`` to archives and reads every record back, without the payloads."""
    folder = folder or run_folder(pages.sparkSession, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return read_archives(write_archives(pages, folder), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
