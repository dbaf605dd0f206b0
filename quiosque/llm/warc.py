"""WARC archives of pages: written as one gzip stream each, then normalised for keyed access.

An archive that was compressed as a whole can only be read from its start.  The normaliser inflates such a
file once, from front to back, and writes every record as a gzip member of its own, which readers of WARC
expect.  Beside it goes ``<archive>.idx``, a line of JSON per record with its offset and length.

Of pages with equal payloads, the one with the least page_id is a ``response`` and the others are
``revisit`` records without payload that refer to it.  Repeated rows of that page are responses too.  A
null html is an empty payload; a null page_id sorts first.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.llm.arrays import bound_batches
from quiosque.session import new_workspace

LEVEL = 1                       # of compression
READ = 1 << 20
NO_ID = -2 ** 63
_RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the payload's digest and length but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = {"WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
            "WARC-Target-URI": re.sub(r"\s", "%20", url or ""), "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response"}
    if refers_to is None:
        body += payload
    else:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head["Content-Length"] = str(len(body))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """A record's header fields and its block."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The records of an inflated stream, one at a time."""
    buffer, source = bytearray(), iter(chunks)

    def fill(until) -> bool:
        while not until():
            chunk = next(source, None)
            if chunk is None:
                return False
            buffer.extend(chunk)
        return True
    while fill(lambda: b"\r\n\r\n" in buffer):
        head = buffer.index(b"\r\n\r\n") + 4
        size = head + int(re.search(rb"\r\nContent-Length: (\d+)", buffer[:head])[1]) + 4
        if not fill(lambda: len(buffer) >= size):
            raise ValueError("the archive ends within a record")
        yield bytes(buffer[:size])
        del buffer[:size]


def inflate(source) -> Iterator[bytes]:
    stream = zlib.decompressobj(31)
    while data := source.read(READ):
        yield stream.decompress(data)
    yield stream.flush()


def _gzip():
    return zlib.compressobj(LEVEL, zlib.DEFLATED, 31)


def _write_archives(folder: str, date: str):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        name, out, stream = f"{uuid.uuid4().hex}.warc.gz", None, _gzip()
        for batch in batches:
            if batch.num_rows and out is None:
                out = files.open_output_stream(f"{path}/{name}")
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                out.write(stream.compress(record(page_id, url, (html or "").encode(), refers_to, date)))
        if out is not None:
            out.write(stream.flush())
            out.close()
            yield pa.record_batch({"archive": pa.array([name])})
    return task


def normalise(source, target, index) -> int:
    """Rewrite one archive so that each record is a gzip member; returns the number of records."""
    offset = count = 0
    for data in split_records(inflate(source)):
        stream = _gzip()
        member = stream.compress(data) + stream.flush()
        target.write(member)
        fields, _ = parse(data)
        index.write(json.dumps({"id": fields["WARC-Record-ID"], "offset": offset, "length": len(member)}).encode()
                    + b"\n")
        offset, count = offset + len(member), count + 1
    return count


def _normalise_archives(whole: str, folder: str):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, source = fs.FileSystem.from_uri(whole)
        _, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                # a task that runs again writes new files, and only the listed ones are read
                new = f"{uuid.uuid4().hex}.warc.gz"
                with (files.open_input_stream(f"{source}/{name}") as data,
                      files.open_output_stream(f"{path}/{new}", compression=None) as target,
                      files.open_output_stream(f"{path}/{new}.idx") as index):
                    normalise(data, target, index)
                yield pa.record_batch({"archive": pa.array([new])})
    return task


def _read_archives(folder: str):
    def number(urn: str) -> int | None:
        page_id = int(urn[len("<urn:page:"):-1])
        return None if page_id == NO_ID else page_id

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                rows = []
                with (files.open_input_stream(f"{path}/{name}.idx") as index,
                      files.open_input_file(f"{path}/{name}") as archive):
                    for line in index.read().splitlines():
                        entry = json.loads(line)
                        archive.seek(entry["offset"])
                        fields, block = parse(zlib.decompress(archive.read(entry["length"]), 31))
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = fields["WARC-Payload-Digest"][5:]
                        if fields["WARC-Type"] == "response" and digest != base64.b32encode(
                                hashlib.sha1(payload).digest()).decode():
                            raise ValueError(f"{name}: the payload of {entry['id']} does not fit its digest")
                        refers_to = fields.get("WARC-Refers-To")
                        rows.append((number(entry["id"]), int(http.rpartition(b" ")[2]), digest, fields["WARC-Type"],
                                     refers_to and number(refers_to)))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
    return task


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives of one gzip stream; returns their names."""
    bound_batches(pages.sparkSession)
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path)
    pages = pages.select(F.coalesce("page_id", F.lit(NO_ID)).alias("page_id"), "url", "html",
                         F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    first = pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # the second join key deals the copies of one page out, however many there are
    salt = 16
    spread = first.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
    repeats = (pages.select("page_id", "digest", F.pmod(F.hash("page_id"), F.lit(salt)).alias("salt"))
               .join(spread, ["digest", "salt"]).where("page_id > first").select("page_id", "digest", "first").distinct())
    records = pages.join(repeats, ["page_id", "digest"], "left").select("page_id", "url", "html", "first")
    return records.mapInArrow(_write_archives(folder, date), "archive string")


def normalise_archives(archives: DataFrame, whole: str, folder: str) -> DataFrame:
    """Normalise the named ``archives`` of the folder ``whole`` into ``folder``; returns the new names."""
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path)
    return archives.mapInArrow(_normalise_archives(whole, folder), "archive string")


def warc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and read every record through its index."""
    root = new_workspace(spark, "warc")
    root = root if ":/" in root else f"file://{root}"
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")

    def listed(names: DataFrame) -> DataFrame:
        """The names of finished archives (one for each task), with a task for each."""
        found = names.collect()
        return spark.createDataFrame(found, "archive string").repartition(max(1, len(found)))
    whole = listed(write_archives(pages, f"{root}/whole"))
    members = listed(normalise_archives(whole, f"{root}/whole", f"{root}/members"))
    return members.mapInArrow(_read_archives(f"{root}/members"), _RECORDS)
