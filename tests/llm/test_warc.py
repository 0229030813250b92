import gzip
import hashlib
import uuid

from pyspark.sql import functions as F

from window_metrics.llm import warc
from window_metrics.llm.warc import read_records, write_archives
from window_metrics.plans.workspace import fresh_folder

LONG = "<p>é 🙂</p>" * 20


def archived(spark, rows):
    folder = fresh_folder(spark, f"archives-{uuid.uuid4().hex}")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    return write_archives(pages, folder), folder


def test_round_trip_with_revisits(spark):
    rows = [(5, "http://a.example/\r\nX: y", LONG, ""), (3, None, LONG, None), (9, "u", LONG, ""), (4, "u", "short", ""), (6, "u", "short", ""), (7, "u", None, ""), (8, "", "\r\n\r\n" * 60, "")]
    index, folder = archived(spark, rows)
    found = {int(row["record_id"]): row for row in read_records(index, folder).collect()}
    assert set(found) == {row[0] for row in rows}
    for page_id, url, html, _ in rows:
        row, payload = found[page_id], (html or "").encode()
        assert (row["payload_digest"], row["payload_bytes"]) == (hashlib.sha256(payload).hexdigest(), len(payload))
        assert row["url"] == (url.replace("\r", "%0D").replace("\n", "%0A") if url else None)
        copy = html == LONG and page_id != 3
        assert (row["record_type"], row["refers_to"]) == (("revisit", "3") if copy else ("response", None))
        assert row["payload"] is None if copy else bytes(row["payload"]) == payload


def test_selected_records_and_whole_archives(spark):
    index, folder = archived(spark, [(i, f"http://{i}.example/", f"page {i} " * 30, "") for i in range(40)])
    chosen = read_records(index.filter(F.col("url").isin("http://7.example/", "http://31.example/")), folder)
    assert sorted(bytes(row["payload"]).decode()[:7] for row in chosen.collect()) == ["page 31", "page 7 "]
    files = spark.read.format("binaryFile").load(f"{folder}/*.warc.gz").collect()
    assert sum(gzip.decompress(row["content"]).count(b"WARC/1.1\r\n") for row in files) == 40


def test_several_tasks_read_one_archive(spark, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 500)
    pages = [(i, "u", f"page {i} " * 30, "") for i in range(60)]
    index, folder = archived(spark, pages)
    records = read_records(index.coalesce(1), folder)
    assert sorted((int(row["record_id"]), bytes(row["payload"]).decode()) for row in records.collect()) == [(i, html) for i, _, html, _ in pages]
    assert records.select(F.spark_partition_id()).distinct().count() > 3


def test_odd_and_no_rows(spark):
    index, folder = archived(spark, [(None, None, None, None), (None, None, LONG, None), (1, "u", LONG, ""), (1, "u", LONG, "")])
    assert read_records(index, folder).groupBy("record_type").count().collect()
    assert read_records(index, folder).count() == 4
    index, folder = archived(spark, [])
    assert read_records(index, folder).count() == 0
