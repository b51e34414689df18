"""Archives give back what was written, read whole or record by record."""

import hashlib
import zlib

from pyspark.sql import functions as F

from loadaudit.llm import warc


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 20_000)
    big, small = "<p>é\r\n\r\n</p>" * 200, "tiny"
    rows = [(i, f"http://x/{i}", f"page {i} " * (i * 7)) for i in range(40)]
    rows += [(50, None, big), (51, "a b\r\nWARC-Type: x", big), (52, "u", big), (53, "u", small), (54, "u", small),
             (55, "u", None), (None, "u", big), (56, "u", "z" * 3_000_000)]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string")
    written = warc.write_archives(df.repartition(3))
    archives = warc.normalise_archives(warc.revisits(written))
    got = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), got[page_id]
        revisit = page_id in (50, 51)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 52) if revisit else ("response", None))
        assert r.html == (None if revisit else html or "")
    for row in archives.collect():  # every record is a gzip member of its own
        data = open(row.archive, "rb").read()
        for line in open(row.archive + ".idx"):
            _, offset, length = line.rsplit(" ", 2)
            assert zlib.decompress(data[int(offset):int(offset) + int(length)], 31).startswith(b"WARC/1.1")


def test_empty_table(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.normalise_archives(warc.revisits(warc.write_archives(none)))).count() == 0


def test_archives_spread_over_tasks(spark, monkeypatch):
    rows = [(i, "u", f"page {i}") for i in range(64)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(16)
    written = warc.write_archives(pages)
    assert written.select("archive").distinct().count() == 16
    tasks = []
    monkeypatch.setattr(warc, "stored", lambda df, name: tasks.append(
        df.select(F.spark_partition_id().alias("task")).distinct().count()) or df)
    read = warc.read_archives(warc.normalise_archives(warc.revisits(written)))
    assert tasks[0] > 3 and read.select(F.spark_partition_id().alias("task")).distinct().count() > 3
