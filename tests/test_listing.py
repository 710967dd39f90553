"""Current versions and rejection reasons on small hand-built listings with odd rows."""

from datetime import datetime, timezone

from pomona.operators import listing as L

ROOT = "file:/data/produce/Test"


def _ts(day, sec=0):
    return datetime(2026, 1, day, 0, 0, sec, tzinfo=timezone.utc)


# Made-up listing rows: repeats, a rewrite, a same-time tie with different bytes
# and lengths, hidden and empty entries, names the *.jpg filter rejects.
ROWS = [
    (f"{ROOT}/Apple/a.jpg", _ts(1), 3, b"abc"),
    (f"{ROOT}/Apple/a.jpg", _ts(1), 3, b"abc"),
    (f"{ROOT}/Apple/b.jpg", _ts(1), 3, b"old"),
    (f"{ROOT}/Apple/b.jpg", _ts(5), 4, b"new!"),
    (f"{ROOT}/Pear/tie.jpg", _ts(2), 2, b"zz"),
    (f"{ROOT}/Pear/tie.jpg", _ts(2), 3, b"aaa"),
    (f"{ROOT}/Pear/.hidden.jpg", _ts(2), 3, b"xyz"),
    (f"{ROOT}/_tmp/c.jpg", _ts(2), 3, b"xyz"),
    (f"{ROOT}/Pear/empty.jpg", _ts(3), 0, b""),
    (f"{ROOT}/Pear/d.JPG", _ts(3), 3, b"jpg"),
    (f"{ROOT}/Pear/e.jpg._COPYING_", _ts(3), 3, b"cpy"),
    (f"{ROOT}/top.jpg", _ts(4), 3, b"top"),
]
SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def test_current_metadata_breaks_ties_by_bytes(spark):
    listing = spark.createDataFrame(ROWS, SCHEMA)
    cur = {r["path"]: r for r in L.current_metadata(listing).collect()}
    assert len(cur) == 9
    assert cur[f"{ROOT}/Apple/b.jpg"]["length"] == 4
    # b"zz" > b"aaa" bytewise, so the two-byte version is current
    assert cur[f"{ROOT}/Pear/tie.jpg"]["length"] == 2
    full = {r["path"]: r for r in L.current_rows(listing).collect()}
    assert bytes(full[f"{ROOT}/Pear/tie.jpg"]["content"]) == b"zz"
    digests = {r["path"]: r for r in L.current_digests(listing).collect()}
    import hashlib

    assert digests[f"{ROOT}/Pear/tie.jpg"]["content_sha256"] == hashlib.sha256(b"zz").hexdigest()
    assert digests[f"{ROOT}/Apple/b.jpg"]["content_sha256"] == hashlib.sha256(b"new!").hexdigest()


def test_image_files_and_reasons(spark):
    listing = spark.createDataFrame(ROWS, SCHEMA)
    files = sorted(r["path"] for r in L.image_files(listing, ROOT).collect())
    assert files == sorted(
        [f"{ROOT}/Apple/a.jpg", f"{ROOT}/Apple/b.jpg", f"{ROOT}/Pear/tie.jpg", f"{ROOT}/top.jpg"]
    )
    cur = L.current_metadata(listing)
    reasons = {
        r["path"]: r["reason"]
        for r in cur.select("path", L.rejection_reason("path", "length", ROOT).alias("reason")).collect()
    }
    assert reasons[f"{ROOT}/Pear/.hidden.jpg"] == "hidden"
    assert reasons[f"{ROOT}/_tmp/c.jpg"] == "hidden"
    assert reasons[f"{ROOT}/Pear/empty.jpg"] == "empty"
    assert reasons[f"{ROOT}/Pear/d.JPG"] == "name"
    assert reasons[f"{ROOT}/Pear/e.jpg._COPYING_"] == "name"
    assert reasons[f"{ROOT}/top.jpg"] is None
    rewritten = {r["path"]: r["n_versions"] for r in L.rewritten_paths(listing).collect()}
    assert rewritten == {f"{ROOT}/Apple/b.jpg": 2, f"{ROOT}/Pear/tie.jpg": 2}
