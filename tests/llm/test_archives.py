from __future__ import annotations

import gzip
import os
from pathlib import Path

from pyspark.sql import DataFrameWriter

from pomona.llm.archives import convert_arc, damaged_arc, iso_date, parse_warc, read_arc, read_warc, sha1_base32


def arc(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    """A made-up ARC file."""
    extra = b"200 - - 0 file.arc " if version == 2 else b""
    info = b"%d 0 Example\nURL IP-address Archive-date ...\n" % version
    out = b"filedesc://file.arc 0.0.0.0 20010101000000 text/plain %s%d\n%s\n" % (extra, len(info), info)
    for url, date, block in records:
        out += b"%s 192.0.2.1 %s text/html %s%d\n%s\n" % (url.encode(), date.encode(), extra, len(block), block)
    return out


HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
BINARY = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n\r\n"


def test_both_versions_become_warc(spark, scratch):
    folder = f"{scratch}/arc"
    os.mkdir(folder)
    first = arc(1, [("http://a/x y", "20010203040506", HTTP + BINARY), ("http://b/", "2001", HTTP + b"same"), ("dns:c", "1", b"192.0.2.1")])
    second = arc(2, [("http://d/", "20010101000000", HTTP + b"same"), ("http://e/", "20020101000000", HTTP), ("http://f/", "2003", HTTP + b"same")])
    with open(f"{folder}/1.arc", "wb") as f:
        f.write(first)
    with open(f"{folder}/2.arc.gz", "wb") as f:  # two members, as archives compressed by record have
        f.write(gzip.compress(second[:100]) + gzip.compress(second[100:]))
    assert read_arc(spark, folder).count() == 6
    convert_arc(spark, folder, f"{scratch}/warc")
    rows = {r["target_uri"]: r for r in read_warc(spark, f"{scratch}/warc").collect()}
    assert len(rows) == 6
    assert bytes(rows["http://a/x y"]["payload"]) == BINARY and rows["http://a/x y"]["date"] == "2001-02-03T04:05:06Z"
    assert rows["dns:c"]["type"] == "resource"
    # the earliest date keeps the payload; "2001" is its first second, and a tie goes to the smaller identifier
    same = [rows[u] for u in ("http://b/", "http://d/", "http://f/")]
    original = [r for r in same if r["type"] == "response"]
    assert len(original) == 1 and original[0]["target_uri"] != "http://f/"
    for row in same:
        assert row["payload_bytes"] == 4 and row["payload_digest"] == sha1_base32(b"same")
        assert row["refers_to"] == (None if row is original[0] else original[0]["record_id"])
    assert rows["http://e/"]["payload_bytes"] == 0


def test_archives_are_compressed_at_the_fastest_level(spark, scratch):
    os.mkdir(f"{scratch}/arc")
    # made-up pages of words that repeat, so that levels differ
    pages = [b" ".join(b"word%d" % (i * j % 997) for j in range(3000)) for i in range(1, 40)]
    with open(f"{scratch}/arc/1.arc", "wb") as f:
        f.write(arc(1, [(f"http://{i}/", "2001", HTTP + page) for i, page in enumerate(pages)]))
    convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc")
    sizes = {0: 0, 1: 0, 6: 0}
    for part in Path(f"{scratch}/warc").glob("part-*.gz"):
        stored = part.read_bytes()
        for level in sizes:
            sizes[level] += len(gzip.compress(gzip.decompress(stored), level) if level else stored)
    assert abs(sizes[0] - sizes[1]) < abs(sizes[0] - sizes[6])


def test_payloads_are_not_shuffled(spark, scratch, monkeypatch, capsys):
    os.mkdir(f"{scratch}/arc")
    for part in range(2):  # made-up archives; every page of the first is in the second, too
        with open(f"{scratch}/arc/{part}.arc", "wb") as f:
            f.write(arc(1, [(f"http://{part}/{i}", "2001", HTTP + b"page %d" % i) for i in range(5 + part)]))
    write = DataFrameWriter.text

    def explained(writer, path):
        writer._df.explain("formatted")
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "text", explained)
    convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc")
    plan = capsys.readouterr().out
    assert "payload_digest#" in plan and "payload#" not in plan
    found = read_warc(spark, f"{scratch}/warc")
    assert (found.where("type = 'revisit'").count(), found.count()) == (5, 11)


def test_smallest_payloads_can_stay_responses(spark, scratch):
    os.mkdir(f"{scratch}/arc")
    with open(f"{scratch}/arc/1.arc", "wb") as f:
        f.write(arc(1, [(f"http://{i}/", "2001", HTTP + b"x" * (i // 2)) for i in range(6)]))
    convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc", min_revisit_bytes=2)
    assert read_warc(spark, f"{scratch}/warc").where("type = 'revisit'").count() == 1


def test_dates_and_files_without_records():
    assert iso_date("19990102") == "1999-01-02T00:00:00Z"
    assert iso_date("unknown") == iso_date("") == "1970-01-01T00:00:00Z"
    assert list(parse_warc(b"")) == []


def test_damaged_archives_are_listed_and_the_rest_is_converted(spark, scratch):
    """Archives damaged on purpose."""
    os.mkdir(f"{scratch}/arc")
    good = [(f"http://{i}/", "2001", HTTP + b"page %d" % i) for i in range(4)]
    whole = arc(1, good)
    files = {
        "no length": whole.replace(b"http://1/ 192.0.2.1 2001 text/html 5", b"http://1/ 192.0.2.1 2001 text/html x"),
        "field missing": whole.replace(b"http://2/ 192.0.2.1 2001 text/html ", b"http://2/ 2001 "),
        "cut": whole[:-5],
        "cut.gz": gzip.compress(whole[:300], mtime=0) + gzip.compress(whole[300:], mtime=0)[:-12],
        "no archive": b"\x00\xff" * 50,
        "empty": b"",
    }
    for name, data in files.items():
        with open(f"{scratch}/arc/{name}", "wb") as f:
            f.write(data)
    damaged = {(r["file"].rsplit("/", 1)[1], r["number"], r["reason"]) for r in damaged_arc(spark, f"{scratch}/arc").collect()}
    assert {x for x in damaged if x[0] != "cut.gz"} == {
        ("no length", 2, "header"), ("field missing", 3, "header"), ("cut", 4, "cut short"), ("no archive", 1, "header")
    }
    assert [x[2] for x in damaged if x[0] == "cut.gz"] == ["compression"]
    convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc")
    found = read_warc(spark, f"{scratch}/warc")
    assert found.where("type = 'response'").count() == 4
    assert found.count() == read_arc(spark, f"{scratch}/arc").count() >= 3 + 3 + 3
