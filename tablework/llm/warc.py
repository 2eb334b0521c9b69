"""WARC archives: one gzip member per record, written and read in parallel, each file in sequence.

Files are opened through ``pyarrow.fs``, so a folder may be local, shared or in an object store.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.storage import saved

CHUNK = 1 << 16
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes bigint, "
          "payload_digest string, verified boolean")


class ArchiveError(ValueError):
    """An archive ends inside a record or breaks the record format."""


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header_text(value: str) -> str:
    return "".join(f"%{ord(c):02X}" if c < " " else c for c in value)


def encode_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A compressed response record, or a revisit without its payload if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<urn:{record_id}>"), ("WARC-Date", date),
            ("WARC-Target-URI", uri), ("WARC-Refers-To", refers_to and f"<urn:{refers_to}>"),
            ("WARC-Profile", refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Payload-Digest", _digest(payload)), ("WARC-Block-Digest", _digest(block)),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {_header_text(v)}\r\n" for k, v in head if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


class Members:
    """The uncompressed bytes of a gzip file, inflated as they are asked for."""

    def __init__(self, source, name: str):
        self.source, self.name = source, name
        self.inflate, self.packed, self.plain = zlib.decompressobj(31), b"", bytearray()

    def _more(self) -> bool:
        if self.inflate.eof:
            self.packed, self.inflate = self.inflate.unused_data, zlib.decompressobj(31)
        fresh = not self.packed
        data = self.packed or self.source.read(CHUNK)
        if not data:
            return False
        try:
            self.plain += self.inflate.decompress(data, CHUNK * 16)
        except zlib.error as e:
            raise ArchiveError(f"{self.name}: {e}") from e
        self.packed = self.inflate.unconsumed_tail
        return fresh or bool(data)

    def line(self) -> bytes | None:
        """The next line without its end; None at the end of the file."""
        searched = 0
        while (end := self.plain.find(b"\r\n", searched)) < 0:
            searched = max(0, len(self.plain) - 1)
            if not self._more():
                if self.plain:
                    raise ArchiveError(f"{self.name}: the file ends inside a header")
                return None
        out = bytes(self.plain[:end])
        del self.plain[:end + 2]
        return out

    def take(self, n: int) -> bytes:
        while len(self.plain) < n:
            if not self._more():
                raise ArchiveError(f"{self.name}: the file ends inside a record")
        out = bytes(self.plain[:n])
        del self.plain[:n]
        return out


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def read_records(source, name: str = "archive") -> Iterator[dict]:
    """The records of an open archive, one after the other.

    ``payload_bytes`` and ``payload_digest`` (lower-case hex SHA-1) describe the full payload; a revisit takes them from
    its headers.  ``verified`` tells whether the stored digests match what was read.
    """
    members = Members(source, name)
    while (version := members.line()) is not None:
        if not version:
            continue
        if not version.startswith(b"WARC/"):
            raise ArchiveError(f"{name}: a record starts with {version[:20]!r}")
        head = _fields(iter(members.line, b""))
        if not head.get("content-length", "").isdigit():
            raise ArchiveError(f"{name}: a record has no length")
        block = members.take(int(head["content-length"]))
        if members.take(4) != b"\r\n\r\n":
            raise ArchiveError(f"{name}: a record is longer than its length")
        is_http = head.get("content-type", "").startswith("application/http")
        http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
        revisit = head.get("warc-type") == "revisit"
        wanted = head.get("warc-payload-digest")
        length = _fields(iter(http.split(b"\r\n")[1:])).get("content-length", "") if revisit else str(len(payload))
        digest = base64.b32decode(wanted[5:]).hex() if revisit and wanted else hashlib.sha1(payload).hexdigest()
        yield {
            "record_id": head.get("warc-record-id", "").removeprefix("<urn:").removesuffix(">"), "record_type": head.get("warc-type"),
            "target_uri": head.get("warc-target-uri"),
            "refers_to": head["warc-refers-to"].removeprefix("<urn:").removesuffix(">") if "warc-refers-to" in head else None,
            "payload_bytes": int(length) if length.isdigit() else None, "payload_digest": digest,
            "verified": head.get("warc-block-digest") in (None, _digest(block)) and (revisit or wanted in (None, _digest(payload))),
            "payload": None if revisit else payload,
        }


def _write(folder: str, date: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, rows = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        out = None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("record_id", "target_uri", "payload", "refers_to"))):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                out.write(encode_record(*(v.as_py() for v in row), date))
                rows += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rpartition('/')[2]}"], "records": [rows]})

    return run


def with_revisits(records: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to`` to ``records (record_id, order, payload, ...)``: of records with equal payloads of at least
    ``least_bytes``, the id of that with the largest ``order``; NULL for itself and for all others."""
    records = records.withColumn("digest", F.when(F.octet_length("payload") >= least_bytes, F.sha1("payload")))
    kept = (records.where("digest IS NOT NULL").groupBy("digest")
            .agg(F.max(F.struct("order", "record_id")).alias("kept"), F.count("*").alias("n")).where("n > 1")
            .select(F.col("digest").alias("same"), F.col("kept.record_id").alias("kept")))
    joined = records.join(kept, F.col("digest") == F.col("same"), "left")
    return joined.withColumn("refers_to", F.when(F.col("kept") != F.col("record_id"), F.col("kept"))).drop("digest", "same", "kept")


def write_archives(records: DataFrame, folder: str, captured: dt.datetime | None = None) -> DataFrame:
    """Write ``records (record_id, target_uri, payload, refers_to)`` under ``folder``, one file per task.

    Returns ``(path, records)`` of the files.  A task that is repeated writes a new file, and only files of
    finished tasks are returned, so a lost executor neither drops nor doubles records.  An empty table gives no
    file; a NULL ``target_uri`` is left out.
    """
    date = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = records.select("record_id", "target_uri", F.coalesce("payload", F.lit(b"")).alias("payload"), "refers_to")
    return saved(rows.mapInArrow(_write(folder, date), "path string, records bigint"), "archives")


def read_archives(files: DataFrame, payloads: bool = False) -> DataFrame:
    """The records of the archives named in ``files (path)``, with their payloads if asked for."""
    schema = RECORD + (", payload binary" if payloads else "")
    names = [field.split()[0] for field in schema.split(", ")]

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        kinds = {"payload_bytes": pa.int64(), "verified": pa.bool_(), "payload": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            store, inside = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(inside, compression=None) as source:
                for record in read_records(source, path):
                    rows.append(record if payloads else record | {"payload": None})
                    size += len(record["payload"] or b"") if payloads else 0
                    if len(rows) >= 5000 or size > 32 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    n = max(1, files.count())
    return files.select("path").repartition(n).mapInArrow(run, schema)
