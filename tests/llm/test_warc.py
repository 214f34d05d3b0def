import base64
import gzip
import hashlib
import io
from collections import defaultdict
from pathlib import Path

import pytest

from fleetlake.llm import jobs
from fleetlake.llm.warc import FilteringWarcReader, page_index, read_records, read_warc, write_warc
from tests.llm.samples import same_rows

PAGES = [
    (1, "http://a/1", "<p>one</p>"),
    (2, "http://a/2 x\r\nBad: header", "<p>one</p>"),
    (9, None, "<p>one</p>"),
    (3, "http://b", None),
    (4, "http://b", ""),
    (5, "http://c", "WARC/1.1\r\nContent-Length: 5\r\n\r\nÉß\n\r\n\r\n"),
    (6, "http://d", "x" * 300_000),
    (None, "http://e", "no id"),
    (None, "http://e", "<p>one</p>"),
    (7, "http://f", "twice"),
    (7, "http://f", "twice"),
    (7, "http://f", "other text"),
]


def brute_force(pages, least=0):
    groups = defaultdict(list)
    for page_id, _, html in pages:
        groups[html or ""].append(page_id)
    out = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        keep = max((i for i in groups[html or ""] if i is not None), default=None)
        response = page_id == keep or len(payload) < least
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out.append((page_id, len(payload), digest, "response" if response else "revisit", None if response else keep))
    return out


@pytest.mark.parametrize("pages, least", [(PAGES, 0), (PAGES, 6), ([], 0), ([(i, "u", "same") for i in range(300)], 0)])
def test_round_trip(spark, tmp_path, pages, least):
    table = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, digest string")
    write_warc(table, f"{tmp_path}/out", least_revisit_bytes=least)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    same_rows(page_index(read_warc(spark, f"file://{tmp_path}/out", payloads=False)).select(columns), brute_force(pages, least))
    stored = {(r.payload or b"").decode() for r in read_warc(spark, f"{tmp_path}/out", record_type=["response"]).collect()}
    assert stored == {html or "" for _, _, html in pages}


@pytest.mark.parametrize("stored", ["<p>one</p>", "<p>0ne</p>"], ids=["sound", "damaged"])
def test_the_index_tells_what_is_stored(spark, tmp_path, monkeypatch, stored):
    """The damage to the archives is made up for this test."""

    def write(pages, path):
        write_warc(pages, path)
        for file in Path(path).glob("*.gz"):
            file.write_bytes(gzip.compress(gzip.decompress(file.read_bytes()).replace(b"<p>one</p>", stored.encode())))

    monkeypatch.setattr(jobs.warc, "write_warc", write)
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = jobs.archive_pages(spark, str(tmp_path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    same_rows(found, brute_force([(i, url, stored if html == "<p>one</p>" else html) for i, url, html in PAGES]))


def test_filters_reach_the_reader(spark, tmp_path):
    write_warc(spark.createDataFrame(PAGES, "page_id long, url string, html string"), f"{tmp_path}/out")
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        revisits = read_warc(spark, f"{tmp_path}/out").where("record_type = 'revisit' AND payload_length > 5")
        assert {r.record_id for r in revisits.collect()} == {"<urn:page:1>", "<urn:page:2>", "<urn:page:>"}
    finally:
        spark.conf.unset("spark.sql.python.filterPushdown.enabled")
    assert "pushFilters" in vars(FilteringWarcReader)


def test_unwanted_records_are_skipped_and_broken_ones_reported():
    record = b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    data = gzip.decompress(gzip.compress(record % b"warcinfo") + gzip.compress(record % b"resource"))
    rows = list(read_records(io.BytesIO(data), {"record_type": frozenset(["resource"])}, True))
    assert [r["payload"] for r in rows] == [b"body"]
    for payloads in (True, False):
        with pytest.raises(ValueError, match="ends early"):
            list(read_records(io.BytesIO((record % b"resource")[:-6]), {}, payloads))
    with pytest.raises(ValueError, match="not the start"):
        list(read_records(io.BytesIO(b"junk\r\n"), {}, True))
