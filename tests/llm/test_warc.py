import gzip
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.llm import warc
from tests.llm import brute
from tests.llm.texts import ordered


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.tuples(st.integers(0, 9)), max_size=8), max_size=9))
def test_merge_of_sorted_runs(runs):
    assert list(warc.merge_runs([sorted(r) for r in runs])) == sorted(e for r in runs for e in r)


def test_captures_come_back(spark):
    rng = random.Random(1)
    big = "é" * 700
    # Made up for the test: payloads that look like parts of an archive.
    bodies = [None, "", "x", "x", "WARC/1.1\r\nWARC-Type: response\r\n\r\n", "\r\n\r\n" * 500, big, big,
              big[:499], big[:500], "\n" * 999, "\n" * 1000, "\n" * 1000, "\x00\r" * 800]
    pages = [(n, rng.choice(["http://b.org/x", "http://a.b.org/?q", None, "u\r\nX-Page: 7"]), b)
             for n, b in enumerate(bodies * 3)]
    table = spark.createDataFrame([(*p, "f") for p in pages],
                                  "page_id bigint, url string, html string, file string")
    got = warc.archive_pages(table)
    told = got.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert ordered(told.collect()) == ordered(brute.captures([(p, h) for p, _, h in pages]))
    history = [(r.url_key, r.captured_at, r.page_id) for r in got.collect()]
    assert history == sorted(history)
    assert warc.archive_pages(table.limit(0)).count() == 0


def test_archive_gives_payloads_back(spark, tmp_path):
    bodies = ["a\r\n\r\nb", "é\n", "", "z" * 3000, "z" * 3000]
    pages = spark.createDataFrame([(n, "http://x.org/", b) for n, b in enumerate(bodies)],
                                  "page_id bigint, url string, html string").selectExpr(
        "*", "timestamp'2026-01-02 03:04:05' as captured_at")
    warc.write_archive(pages, str(tmp_path / "warc"), "test")
    got = {r.page_id: bytes(r.payload).decode()
           for r in warc.read_archive(spark, str(tmp_path / "warc"), "test").collect()}
    assert got == {0: bodies[0], 1: bodies[1], 2: "", 3: "", 4: bodies[4]}


def test_damaged_payloads_are_found(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "http://x.org/a", "fine"), (2, "http://x.org/b", "y" * 2000),
         (3, "http://x.org/c", "y" * 2000)],
        "page_id bigint, url string, html string").withColumn(
        "captured_at", F.lit("2026-01-02").cast("timestamp"))
    warc.write_archive(pages, str(tmp_path / "whole"), "test")
    (tmp_path / "damaged").mkdir()
    for file in (tmp_path / "whole").glob("*.gz"):
        # Made up for the test: one byte of the archived payload has changed.
        damaged = gzip.decompress(file.read_bytes()).replace(b"yyy", b"yay", 1)
        (tmp_path / "damaged" / file.name).write_bytes(gzip.compress(damaged))
    for folder, intact in (("whole", {1: True, 2: True, 3: True}),
                           ("damaged", {1: True, 2: False, 3: False})):
        read = warc.with_revisited(warc.read_archive(spark, str(tmp_path / folder), "test"))
        assert {r.page_id: r.intact for r in read.collect()} == intact
