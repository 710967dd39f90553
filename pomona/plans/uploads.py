"""Take photos that arrive as bytes in a table into the collection.

Uploads are judged by what they show: two files are the same photo when their
size and every pixel agree, whatever their format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.operators import listing as L
from pomona.operators.components import saved
from pomona.operators.images import pixel_rows
from pomona.plans.collection import COLLECTION_ROOT
from pomona.session import fresh_path
from pomona.sources.files import decode_bytes, discard_staged, table_exists
from pomona.sources.tables import read_listing


def photo_digests(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``path, photo``: a digest of size and RGB pixels for each file that is a whole image.

    ``files`` has ``path`` and ``content``.  Bytes are staged under digests of
    their paths, as the image reader would skip some names.
    """
    staged = F.concat(F.lit("/"), F.sha2("path", 256))
    folder = fresh_path(spark, "photos")
    images = decode_bytes(spark, files.select(staged.alias("path"), "content"), "/", folder)
    size = F.concat_ws("x", "width", "height").cast("binary")
    photos = pixel_rows(images).select(F.col("path").alias("staged"), F.sha2(F.concat(size, "rgb"), 256).alias("photo"))
    photos = saved(photos, "photo-digests")
    discard_staged(folder)
    return files.select("path", staged.alias("staged")).join(photos, "staged").select("path", "photo")


def import_photos(
    spark: SparkSession, uploads: DataFrame, collection: DataFrame, added_table: str, quarantine_table: str
) -> DataFrame:
    """Judge each uploaded path; add new photos to the collection and set broken files aside.

    ``collection`` has the ``path`` and ``content`` of the photos held so far;
    photos added by earlier runs are read from ``added_table``, so running again
    adds nothing.  Returns ``path, status, match_path``: ``broken``; ``known``
    with the first path that holds the photo; ``added``; or ``repeat`` with the
    added path.  Added rows keep their bytes; broken ones go to
    ``quarantine_table``, which is replaced.
    """
    current = L.current_rows(uploads)
    held = collection.select("path", "content")
    if table_exists(added_table):
        held = held.unionByName(spark.read.parquet(added_table).select("path", "content"))
    known = photo_digests(spark, held).groupBy("photo").agg(F.min("path").alias("known_path"))
    photos = photo_digests(spark, current)
    first = photos.groupBy("photo").agg(F.min("path").alias("first_path"))
    judged = (
        current.select("path")
        .join(photos, "path", "left")
        .join(known, "photo", "left")
        .join(first, "photo", "left")
    )
    status = (
        F.when(F.col("photo").isNull(), "broken")
        .when(F.col("known_path").isNotNull(), "known")
        .when(F.col("path") == F.col("first_path"), "added")
        .otherwise("repeat")
    )
    match = F.when(status == "known", F.col("known_path")).when(status == "repeat", F.col("first_path"))
    result = saved(judged.select("path", status.alias("status"), match.alias("match_path")), "uploads")
    pick = lambda kind: current.join(result.where(F.col("status") == kind), "path", "left_semi")
    new = saved(pick("added"), "added")
    if not new.isEmpty():
        new.write.mode("append").parquet(added_table)
    pick("broken").write.mode("overwrite").parquet(quarantine_table)
    return result


def import_photo_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the ``photo_uploads`` table into the collection listed in ``image_files``."""
    held = L.image_files(read_listing(spark, tables_dir), COLLECTION_ROOT, with_content=True)
    out = fresh_path(spark, "imported")
    return import_photos(spark, read_listing(spark, tables_dir, "photo_uploads"), held, f"{out}/added", f"{out}/broken")
