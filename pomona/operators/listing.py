"""Listing hygiene: current versions, the image-file rule and rejection reasons.

A *listing* is a DataFrame shaped like a recursive binary-file scan:
``path string, modification_time timestamp, length bigint, content binary``.
A path may be listed more than once (a file read twice, or rewritten later);
its *current row* is the one with the latest ``modification_time``, and among
rows with that time the one with the greatest ``content`` compared bytewise.

An *image file* is a path whose current row passes the extraction scan's rules:
the name ends in ``.jpg`` (case-sensitive), no segment below the collection root
starts with ``.`` or ``_``, and the length is above zero.

Scale notes.  ``content`` is nearly all of a listing's bytes, so the metadata
operators never read it unless two rows of one path share the latest time with
different lengths (only then does the byte comparison decide which length is
current).  Name and hidden-part rules depend on the path alone and are applied
before the per-path aggregation, so rejected names never reach a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomona.functions.paths import has_hidden_part, label_from_path, matches_image_name
from pomona.operators.components import saved

LISTING_COLUMNS = ("path", "modification_time", "length", "content")

# File lengths stay below 2^40 bytes (1 TiB), which leaves room to pack a
# length under a microsecond timestamp in one exact decimal.
_LENGTH_SPAN = 1 << 40


def utc_week(time: Column | str) -> Column:
    """The Monday on or before a time, by UTC days whatever the session's time zone."""
    c = F.col(time) if isinstance(time, str) else time
    days = F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days - F.pmod(days + 3, F.lit(7)))


def content_digest(content: Column | str = "content") -> Column:
    """SHA-256 of the bytes as a 32-byte binary: the identity used for byte equality."""
    c = F.col(content) if isinstance(content, str) else content
    return F.unhex(F.sha2(c, 256))


def current_rows(listing: DataFrame) -> DataFrame:
    """One row per path, the current version, content included.

    A single shuffle keyed by path; the byte-wise tie-break travels inside the
    aggregate (``max`` over a struct orders by time, then content, then length).
    """
    best = listing.groupBy("path").agg(
        F.max(F.struct("modification_time", "content", "length")).alias("_cur")
    )
    return best.select(
        "path",
        F.col("_cur.modification_time").alias("modification_time"),
        F.col("_cur.length").alias("length"),
        F.col("_cur.content").alias("content"),
    )


def time_length_key(time: str, length: str, mirrored: bool = False) -> Column:
    """``micros * 2^40 + length`` as an exact decimal: its max is the latest time with its largest length.

    With ``mirrored`` the length enters as ``2^40 - 1 - length``, so the max is
    the latest time with its smallest length.  A fixed-width key keeps the
    per-path aggregate a hash aggregate with map-side combining.
    """
    span = F.lit(_LENGTH_SPAN).cast("decimal(38,0)")
    micros = F.unix_micros(F.col(time)).cast("decimal(38,0)")
    ln = F.col(length).cast("decimal(38,0)")
    return micros * span + ((span - 1 - ln) if mirrored else ln)


def key_length(key: Column) -> Column:
    """The length packed in a :func:`time_length_key` (not mirrored)."""
    return F.pmod(key, F.lit(_LENGTH_SPAN).cast("decimal(38,0)")).cast("long")


def content_fingerprint(content: Column | str = "content") -> list[Column]:
    """Two independent 64- and 32-bit hashes of the bytes, as fixed-width columns.

    Different contents agree on both with probability about 2^-96; comparing
    min and max of each per group tells one content from several without
    shuffling bytes or variable-width digests.  Null content gives nulls, which
    the aggregates skip, as a distinct count would.
    """
    c = F.col(content) if isinstance(content, str) else content
    return [F.when(c.isNotNull(), F.xxhash64(c)), F.when(c.isNotNull(), F.hash(c).cast("long"))]


def current_metadata(listing: DataFrame) -> DataFrame:
    """One row per path: ``path, modification_time, length`` of its current version.

    Reads only the three metadata columns.  When two rows of a path share the
    latest time but differ in length, the byte comparison is needed; only those
    paths are re-read with content (a tiny metadata job decides whether any exist).
    """
    # One hash aggregate per path (map-side partial aggregation, one shuffle):
    # time and length are packed into one exact decimal key, micros * 2^40 +
    # length, whose max is the latest time with its largest length; a second key
    # with the length mirrored gives the smallest length at that same time.
    span = F.lit(_LENGTH_SPAN).cast("decimal(38,0)")
    high = time_length_key("modification_time", "length")
    low = time_length_key("modification_time", "length", mirrored=True)
    keys = listing.groupBy("path").agg(F.max(high).alias("_hi_key"), F.max(low).alias("_lo_key"))
    hi_rem = F.pmod(F.col("_hi_key"), span)
    lo_rem = F.pmod(F.col("_lo_key"), span)
    per_path = keys.select(
        "path",
        F.timestamp_micros(((F.col("_hi_key") - hi_rem) / span).cast("long")).alias("modification_time"),
        hi_rem.cast("long").alias("_hi"),
        (span - 1 - lo_rem).cast("long").alias("_lo"),
    )
    settled = per_path.where(F.col("_lo") == F.col("_hi")).select(
        "path", "modification_time", F.col("_hi").alias("length")
    )
    ambiguous = per_path.where(F.col("_lo") != F.col("_hi")).select("path", "modification_time")
    if ambiguous.isEmpty():
        return settled
    tied_rows = listing.join(ambiguous, ["path", "modification_time"], "left_semi")
    resolved = current_rows(tied_rows).select("path", "modification_time", "length")
    return settled.unionByName(resolved)


def current_digests(listing: DataFrame) -> DataFrame:
    """One row per path: ``path, modification_time, length, content_sha256`` of its current version.

    The bytes are hashed where they are read; the shuffles carry the 64-hex
    digest, never the file.  Only paths whose latest time holds two different
    contents are re-read to compare the bytes themselves.
    """
    keyed = listing.select("path", "modification_time", "length", F.sha2("content", 256).alias("content_sha256"))
    per_time = keyed.groupBy("path", "modification_time").agg(
        F.min("content_sha256").alias("_d_lo"),
        F.max(F.struct("content_sha256", "length")).alias("_top"),
    )
    per_path = per_time.groupBy("path").agg(
        F.max_by(F.struct("modification_time", "_d_lo", "_top"), "modification_time").alias("_r")
    ).select(
        "path",
        F.col("_r.modification_time").alias("modification_time"),
        F.col("_r._d_lo").alias("_d_lo"),
        F.col("_r._top.content_sha256").alias("content_sha256"),
        F.col("_r._top.length").alias("length"),
    )
    # written once, as both the test for ties and the result would read all bytes again
    per_path = saved(per_path, "digests")
    settled = per_path.where(F.col("_d_lo") == F.col("content_sha256")).drop("_d_lo")
    ambiguous = per_path.where(F.col("_d_lo") != F.col("content_sha256")).select("path", "modification_time")
    if ambiguous.isEmpty():
        return settled
    tied_rows = listing.join(ambiguous, ["path", "modification_time"], "left_semi")
    resolved = current_rows(tied_rows).select(
        "path", "modification_time", "length", F.sha2("content", 256).alias("content_sha256")
    )
    return settled.unionByName(resolved)


def image_name_rule(path: Column | str, root: str) -> Column:
    """The path half of the image-file rule: ``*.jpg`` and nothing hidden."""
    return matches_image_name(path) & ~has_hidden_part(path, root)


def image_files(listing: DataFrame, root: str, with_content: bool | str = False) -> DataFrame:
    """Current rows of the image files, one per path.

    ``with_content=False`` gives ``path, modification_time, length`` without
    reading the bytes; ``"digest"`` adds ``content_sha256`` (bytes hashed where
    read, never shuffled); ``True`` adds ``content`` itself.
    """
    named = listing.where(image_name_rule("path", root))
    if with_content == "digest":
        cur = current_digests(named)
    elif with_content:
        cur = current_rows(named)
    else:
        cur = current_metadata(named)
    return cur.where(F.col("length") > 0)


def labelled(df: DataFrame, path: str = "path") -> DataFrame:
    """Add ``label`` (the folder above the file) to a DataFrame with a path column."""
    return df.withColumn("label", label_from_path(path))


def rejection_reason(path: Column | str, length: Column | str, root: str) -> Column:
    """First failed rule for a current row, or null when the name rules all pass.

    ``name`` (not ``*.jpg``), then ``hidden`` (a segment below the root starts
    with ``.`` or ``_``), then ``empty`` (zero bytes).
    """
    ln = F.col(length) if isinstance(length, str) else length
    return (
        F.when(~matches_image_name(path), F.lit("name"))
        .when(has_hidden_part(path, root), F.lit("hidden"))
        .when(ln == 0, F.lit("empty"))
    )


def rewritten_paths(listing: DataFrame) -> DataFrame:
    """Paths listed with two or more distinct contents, with their time span.

    Contents are compared by SHA-256 digest computed in the scan stage, so the
    shuffle carries 32 bytes per row instead of the file.
    """
    digests = listing.select("path", "modification_time", content_digest().alias("_d"))
    return (
        digests.groupBy("path")
        .agg(
            F.count_distinct("_d").alias("n_versions"),
            F.min("modification_time").alias("first_time"),
            F.max("modification_time").alias("last_time"),
        )
        .where(F.col("n_versions") >= 2)
    )
