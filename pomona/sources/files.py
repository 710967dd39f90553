"""File-tree sources and the listing materialiser.

``scan_files`` is the extraction job's binary scan (one row of raw bytes per
file); ``scan_images`` is the same walk through Spark's image reader, which
decodes PNG, BMP, JPEG and GIF in the JVM during the scan and marks files that
do not decode with height -1.  Both use Spark's recursive file listing, whose
name filter is case-sensitive and which skips names starting with ``.`` or
``_`` and zero-byte files.

``materialize_listing`` does the reverse: it writes a listing table's bytes
back out as a folder tree, one file per row, from the executors.
"""

from __future__ import annotations

import re
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from pomona.functions.paths import relative_path
from pomona.session import ship_package


def scan_files(
    spark: SparkSession, root: str, glob: str | None = "*.jpg", recursive: bool = True
) -> DataFrame:
    """Binary scan: ``path, modification_time, length, content`` per matching file."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).withColumnRenamed("modificationTime", "modification_time")


#: The next JPEG marker in compressed data; stuffed zeros, restarts and fill bytes are no markers.
_JPEG_MARKER = re.compile(rb"\xff+([^\x00\xd0-\xd7\xff])", re.S)


def _png_ends(data: bytes) -> bool:
    at = 8
    while at + 12 <= len(data):
        if data[at + 4 : at + 8] == b"IEND":
            return True
        at += 12 + int.from_bytes(data[at : at + 4], "big")
    return False


def _jpeg_ends(data: bytes) -> bool:
    at = 2
    while marker := _JPEG_MARKER.search(data, at):
        kind, at = marker[1][0], marker.end()
        if kind == 0xD9:
            return True
        if kind != 0x01:  # every other marker but this one has a length
            if at + 2 > len(data):
                return False
            at += int.from_bytes(data[at : at + 2], "big")
    return False


def _gif_ends(data: bytes) -> bool:
    def after_table(at: int, flags: int) -> int:
        return at + (3 << (flags & 7) + 1 if flags & 0x80 else 0)

    at = after_table(13, data[10]) if len(data) > 13 else len(data)
    while at < len(data):
        kind = data[at]
        if kind == 0x3B:
            return True
        if kind == 0x2C and at + 10 < len(data):
            at = after_table(at + 10, data[at + 9]) + 1
        elif kind == 0x21:
            at += 2
        else:
            return False
        while at < len(data) and data[at]:
            at += data[at] + 1
        at += 1
    return False


def is_complete_image(data: bytes) -> bool:
    """Whether a file is a PNG, JPEG, GIF or BMP that does not break off.

    Decoders fill the missing part of a cut file with grey, so its parts are
    followed to the end mark.  Bytes after that mark, as cameras and phones write
    them, are allowed.
    """
    if data.startswith(b"\x89PNG\r\n\x1a\n"):
        return _png_ends(data)
    if data.startswith(b"\xff\xd8\xff"):
        return _jpeg_ends(data)
    if data.startswith((b"GIF87a", b"GIF89a")):
        return _gif_ends(data)
    if data.startswith(b"BM") and len(data) >= 54:
        number = lambda at, size, signed=False: int.from_bytes(data[at : at + size], "little", signed=signed)
        if number(30, 4):  # compressed: the header says how long the file is
            return len(data) >= number(2, 4)
        row = (number(18, 4, True) * number(28, 2) + 31) // 32 * 4
        return len(data) >= number(10, 4) + row * abs(number(22, 4, True))
    return False


@F.pandas_udf(BooleanType())
def complete_file(locations: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Whether the image file at each location (an origin or a path) is complete."""
    from urllib.parse import unquote, urlsplit

    fs = None

    def check(location: str) -> bool:
        nonlocal fs
        if location.startswith("file:///") and "%" in location:
            location = "file:" + unquote(urlsplit(location).path)
        if location.startswith("file:"):
            base = "/" + location[5:].lstrip("/")
            fs = fs or _fs_and_base("/")[0]
        else:
            fs, base = _fs_and_base(location)
        with fs.open_input_file(base) as f:
            return is_complete_image(f.read())

    for part in locations:
        yield part.map(check).astype(bool)


# Spark copies a deterministic function into every filter and projection that uses its result
complete_file = complete_file.asNondeterministic()


def scan_images(
    spark: SparkSession, root: str, glob: str | None = "*.jpg", recursive: bool = True, max_tasks: int | None = None
) -> DataFrame:
    """Decoded scan: one ``image`` struct per matching file, failed decodes kept.

    A file that breaks off counts as a failed decode.  Spark reads at most 32 files
    in a task; ``max_tasks`` joins such tasks, which pays for small files.

    A ``count()`` over this scan does not decode anything (the reader skips
    decoding when no column is needed), so counting before embedding is cheap.
    """
    reader = (
        spark.read.format("image")
        .option("dropInvalid", "false")
        .option("recursiveFileLookup", str(recursive).lower())
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    ship_package(spark)
    image, none = F.col("image"), F.lit(-1)
    failed = F.struct(
        image["origin"].alias("origin"), none.alias("height"), none.alias("width"), none.alias("nChannels"),
        none.alias("mode"), F.lit(b"").alias("data"),
    )
    images = reader.load(root)
    if max_tasks:
        images = images.coalesce(max_tasks)
    return images.select(F.when(complete_file(image["origin"]), image).otherwise(failed).alias("image"))


def _fs_and_base(uri: str):
    import pyarrow.fs as pafs

    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        uri = "file://" + uri
    return pafs.FileSystem.from_uri(uri)


def materialize_listing(current: DataFrame, listing_root: str, target_root: str) -> DataFrame:
    """Write every row's ``content`` to ``target_root/<path below listing_root>``.

    ``current`` should hold one row per path (see ``operators.listing.current_rows``).
    Files are written by the executors through Arrow's filesystem layer (local
    disk, HDFS or an object store); a retried task simply rewrites its files.
    Returns a one-row DataFrame ``n_files, n_bytes`` whose evaluation performs
    the writes (call an action on it).
    """
    ship_package(current.sparkSession)
    target = target_root.rstrip("/")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = _fs_and_base(target)
        made: set = set()
        n = size = 0
        for part in batches:
            for rel, content in zip(part["rel"].to_numpy(), part["content"].to_numpy()):
                full = f"{base}/{rel}"
                parent = full.rsplit("/", 1)[0]
                if parent not in made:
                    fs.create_dir(parent, recursive=True)
                    made.add(parent)
                data = bytes(content) if content is not None else b""
                with fs.open_output_stream(full) as fh:
                    fh.write(data)
                n += 1
                size += len(data)
        yield pd.DataFrame({"n_files": [n], "n_bytes": [size]})

    staged = current.select(relative_path("path", listing_root).alias("rel"), "content")
    return staged.mapInPandas(write, "n_files long, n_bytes long").agg(
        F.sum("n_files").alias("n_files"), F.sum("n_bytes").alias("n_bytes")
    )


def copy_files(paths: DataFrame, root: str, target_root: str) -> None:
    """Copy the files in the ``path`` column, from below ``root`` to the same place below ``target_root``."""
    ship_package(paths.sparkSession)

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, source_base = _fs_and_base(root)
        target, target_base = _fs_and_base(target_root)
        n = 0
        for part in batches:
            for rel in part["rel"]:
                goal = f"{target_base}/{rel}"
                target.create_dir(goal.rsplit("/", 1)[0], recursive=True)
                with source.open_input_stream(f"{source_base}/{rel}") as old, target.open_output_stream(goal) as new:
                    while block := old.read(1 << 22):
                        new.write(block)
                n += 1
        yield pd.DataFrame({"n": [n]})

    from pomona.functions.paths import as_file_uri

    paths.select(relative_path("path", as_file_uri(root)).alias("rel")).mapInPandas(copy, "n long").agg(F.sum("n")).collect()


def table_exists(location: str) -> bool:
    """Whether anything is stored at a folder."""
    from pyarrow.fs import FileType

    fs, base = _fs_and_base(location)
    return fs.get_file_info(base).type == FileType.Directory


def discard_staged(location: str) -> None:
    """Remove a scratch folder that the calling job made earlier in the same run."""
    if table_exists(location):
        fs, base = _fs_and_base(location)
        fs.delete_dir(base)


#: Files, and their bytes, that one task decodes when there are more than a few tasks for each core.
_TASK_FILES, _TASK_BYTES = 256, 16 << 20


def decode_bytes(spark: SparkSession, rows: DataFrame, listing_root: str, stage_root: str) -> DataFrame:
    """Decode ``path, content`` rows with Spark's image reader: ``path, label, image``.

    The reader decodes files, so the bytes are first written below
    ``stage_root`` (one file per row, at the path relative to ``listing_root``)
    and read back; paths are mapped back to ``listing_root``.  Use it for bytes
    that arrive in a table or a stream rather than as files.
    """
    from pomona.functions.paths import as_file_uri, label_from_path, origin_to_path, relocate

    written = materialize_listing(rows, listing_root, stage_root).first()
    schema = "path string, label string, image struct<origin:string,height:int,width:int,nChannels:int,mode:int,data:binary>"
    if not written or not written["n_files"]:
        return spark.createDataFrame([], schema)
    tasks = max(
        4 * spark.sparkContext.defaultParallelism,
        written["n_files"] // _TASK_FILES,
        written["n_bytes"] // _TASK_BYTES,
    )
    images = scan_images(spark, stage_root, glob=None, max_tasks=tasks)
    path = relocate(origin_to_path(F.col("image.origin")), as_file_uri(stage_root), listing_root)
    return images.select(path.alias("path"), label_from_path(path).alias("label"), "image")
