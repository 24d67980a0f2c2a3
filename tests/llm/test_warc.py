"""Web archives, written and read back. All pages are made up."""

import gzip
import io
import os
import random
from collections import Counter

import pytest

from batchloom.llm.warc import parse, read_archives, read_members, record, write_archives

LONG = "<p>equal page</p>" * 20


def archive(payloads):
    members = [record("response", f"urn:page:{i}", f"http://a/{i}", "1970-01-01T00:00:00Z", "0", p) for i, p in enumerate(payloads)]
    starts = [sum(map(len, members[:i])) for i in range(len(members))]
    return b"".join(members), starts


@pytest.mark.parametrize("range_bytes", [1, 700, 5000, 70_000, 10_000_000])
def test_ranges_share_the_records(range_bytes):
    draw = random.Random(2)
    # Random bytes are stored as they are and hold signatures of gzip that begin no record.
    payloads = [draw.randbytes(draw.choice([0, 10, 3000])) + b"\x1f\x8b\x08\x1f\x8b" * draw.randint(0, 3) for _ in range(30)] + [draw.randbytes(200_000), b"end"]
    data, starts = archive(payloads)
    found = []
    for start in range(0, len(data), range_bytes) if range_bytes > 1 else [s for p in starts for s in (p, p + 1)]:
        found += read_members(io.BytesIO(data), start, start + range_bytes)
    assert [at for at, _ in found] == starts
    assert [parse(member)["payload"] for _, member in found] == payloads
    assert gzip.decompress(data).count(b"WARC/1.1") == len(payloads)


def test_bytes_between_records_are_skipped_and_a_cut_record_is_an_error():
    data, starts = archive([b"one", b"two" * 1000])
    damaged = b"junk" + data[: starts[1]] + gzip.compress(b"no record") + data[starts[1] :]
    assert len(list(read_members(io.BytesIO(damaged), 0, len(damaged)))) == 2
    with pytest.raises(EOFError):
        list(read_members(io.BytesIO(data[:-20]), 0, len(data)))


def test_pages_come_back(spark, tmp_path):
    rows = [
        (7, "http://a/7", LONG), (3, "http://a b/\r\n3", LONG), (9, None, LONG), (4, "http://a/4", "short"), (5, "http://a/5", "short"),
        (6, None, None), (8, "", ""), (8, "", ""), (None, "x", LONG), (None, None, "ä\U0001f600\r\n\r\n" * 40_000), (3, "again", LONG),
    ]
    pages = spark.createDataFrame([(*row, "extra") for row in rows], "page_id long, url string, html string, digest string")
    folder = f"{tmp_path}/with space/archives"
    assert write_archives(pages.repartition(3), folder) == len(rows)
    assert all(name.startswith("part-") for name in os.listdir(folder) if not name.startswith("."))
    for range_bytes in (500, 1 << 20):
        found = read_archives(spark, folder, range_bytes).collect()
        assert all(r["record_type"] == ("revisit" if r["refers_to"] else "response") for r in found)
        assert all(r["payload"] == b"" and r["http_length"] == len(LONG) for r in found if r["refers_to"])
        got = Counter((r["record_id"].split(":")[-1], r["refers_to"], bytes(r["payload"]).decode()) for r in found)
        first = "urn:page:3"
        expected = [("" if i is None else str(i), first if text == LONG and i != 3 else None, "" if text == LONG and i != 3 else text or "") for i, _, text in rows]
        assert got == Counter(expected)


def test_no_pages(spark, tmp_path):
    assert write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none") == 0
    assert read_archives(spark, f"{tmp_path}/none").count() == 0
