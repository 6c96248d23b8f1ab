"""Archives: an exact round trip of pages, read by index and as plain gzip."""

import gzip
import hashlib

from orderflow.llm.warc import read_records, write_archives


def test_pages_survive_the_round_trip(spark, workdir):
    long = "<p>é👍\r\n\r\n" * 200
    rows = [(i, f"http://h/{i}", f"<p>{i}</p>" * (i % 7) * 50, "x") for i in range(120)]
    rows += [(200, "u", long, "x"), (205, "u\r\nbad", long, "x"), (203, None, long, "x"), (300, "e", None, "x"),
             (301, "e", "", "x"), (400, "s", "short", "x"), (401, "s", "short", "x"), (None, "n", "no id", "x"), (300, "e", None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, archive string").repartition(4)
    index = write_archives(pages, workdir, archive_bytes=4000)
    found = index.collect()
    assert len(found) == len(rows) and len({r.archive for r in found}) > 4
    by_id = {r.page_id: r for r in found}
    assert [by_id[i].record_type for i in (200, 203, 205, 400, 401)] == ["revisit", "revisit", "response", "response", "response"]
    assert by_id[200].refers_to == by_id[203].refers_to == 205 and by_id[205].refers_to is None
    html = {i: (h or "").encode() for i, _, h, _ in rows}
    got = {r.page_id: bytes(r.payload) for r in read_records(index).collect()}
    assert got == {i: html[i] for i, r in by_id.items() if r.record_type == "response"}
    assert all(r.payload_digest == hashlib.sha1(html[r.page_id]).hexdigest() and r.payload_bytes == len(html[r.page_id])
               for r in found)
    few = index.where("page_id in (3, 60, 205)")
    assert {r.page_id for r in read_records(few, gap=0, most=1).collect()} == {r.page_id for r in few.collect() if r.record_type == "response"}
    with gzip.open(found[0].archive.removeprefix("file:"), "rb") as archive:
        assert archive.read().startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")


def test_no_pages(spark, workdir):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(write_archives(none, workdir)).count() == 0


def test_large_ids_and_pages_are_exact(spark, workdir):
    big, long = 2**53 + 3, "<p>é</p>" * 400_000
    rows = [(big - 2, "a", long), (big, "b", long), (None, "c", "no id"), (big + 2, "d", "other"), (2**63 - 1, "e", "x" * 2000)]
    index = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), workdir)
    assert {(r.page_id, r.refers_to) for r in index.collect()} == {
        (big - 2, big), (big, None), (None, None), (big + 2, None), (2**63 - 1, None)}
    assert {r.page_id: len(r.payload) for r in read_records(index).collect()} == {
        big: len(long.encode()), None: 5, big + 2: 5, 2**63 - 1: 2000}
