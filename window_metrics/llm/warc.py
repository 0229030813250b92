"""WARC archives with an index that comes first.

Every task writes its records to an archive of its own, one gzip member per
record, and returns the index: file, offset, length, URL and digest of each.
Readers never scan archives.  They select index rows, sort them by place and
fetch neighbouring records with one byte-range read.  A repeated task writes a
new file, and only files of finished tasks are in the index.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_metrics.llm.common import utf8, written

#: Payloads under this many bytes are stored again each time.
LEAST_SHARED = 100
#: Bytes between two records that are read along, and the most that one read fetches unless a record is larger.
MOST_GAP = 65_536
MOST_READ = 8 << 20
#: Bytes of an archive that one task reads records from, about.
TASK_BYTES = 16 << 20

INDEX = "file string, offset long, length long, url string, digest string, record_id string"
RECORD = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def _record(row: tuple, date: str) -> bytes:
    """A response with its payload, or a revisit with the HTTP header alone."""
    revisit = row.refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row.payload)}\r\n\r\n".encode()
    block = http if revisit else http + row.payload
    header = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Date: {date}", f"WARC-Record-ID: <urn:page:{row.record_id}>"]
    if row.url:
        header.append("WARC-Target-URI: " + row.url.replace("\r", "%0D").replace("\n", "%0A"))
    header.append(f"WARC-Payload-Digest: sha256:{row.digest}")
    if revisit:
        header += [f"WARC-Refers-To: <urn:page:{row.refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    header += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parsed(record: bytes) -> tuple:
    """The fields of RECORD."""
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(next(line for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))[16:])
    revisit = fields["WARC-Type"] == "revisit"
    name = lambda field: fields[field][len("<urn:page:") : -1] if field in fields else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return name("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], name("WARC-Refers-To"), digest, size, None if revisit else payload


def write_archives(pages: DataFrame, folder: str, *, date: str = "1970-01-01T00:00:00Z", id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write every page to archives in ``folder`` and return their index.

    Of pages with equal payloads of at least LEAST_SHARED bytes, that with the
    smallest id is stored and the others refer to it.  ``folder`` is a path or
    address that all executors reach.  A null payload is empty, a null URL is
    left out, and rows that repeat an id are records of their own.
    """
    records = pages.select(F.col(id_column).alias("_id"), F.col(url_column).cast("string").alias("url"), utf8(html_column).alias("payload"))
    records = records.withColumn("digest", F.sha2("payload", 256))
    shared = records.filter(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
    shared = shared.agg(F.min("_id").alias("_least"), F.count(F.lit(1)).alias("_copies")).filter("_copies > 1").drop("_copies")
    records = records.join(written(shared, "shared-payloads"), "digest", "left").select(
        F.coalesce(F.col("_id").cast("string"), F.lit("")).alias("record_id"),
        "url",
        "payload",
        "digest",
        F.expr("if(_least <=> _id, null, _least)").cast("string").alias("refers_to"),
    )

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for frame in frames:
                index = []
                for row in frame.itertuples(index=False):
                    member = gzip.compress(_record(row, date), 4, mtime=0)
                    out.write(member)
                    index.append((name, offset, len(member), row.url, row.digest, row.record_id))
                    offset += len(member)
                yield pd.DataFrame(index, columns=[field.split()[0] for field in INDEX.split(", ")])

    return written(records.mapInPandas(write, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of the given index rows; revisits have no payload but tell its digest and size.

    The index is tiny beside the archives, so the number of tasks follows the
    bytes that its rows stand for, and a large archive is read by several tasks.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for frame in frames:
            places = list(frame.itertuples(index=False, name=None))
            at = 0
            while at < len(places):
                file, start, length = places[at]
                end, last = start + length, at + 1
                while last < len(places) and places[last][0] == file and places[last][1] - end <= MOST_GAP and sum(places[last][1:]) - start <= MOST_READ:
                    end, last = sum(places[last][1:]), last + 1
                with store.open_input_file(f"{path}/{file}") as source:
                    held = source.read_at(end - start, start)
                found = [_parsed(gzip.decompress(held[a - start : a - start + n])) for _, a, n in places[at:last]]
                yield pd.DataFrame(found, columns=[field.split()[0] for field in RECORD.split(", ")])
                at = last

    places = index.select("file", "offset", "length")
    tasks = 1 + (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    stretches = places.repartition(tasks, "file", F.floor(F.col("offset") / TASK_BYTES))
    return stretches.sortWithinPartitions("file", "offset").mapInPandas(read, RECORD)
