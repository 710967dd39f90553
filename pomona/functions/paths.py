"""Column expressions over file paths: labels, names, extensions and hidden parts.

Every function returns a JVM-side Column, so filters built from them stay inside
whole-stage code generation and, where they touch scan columns only, run before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_from_path(path: Column | str) -> Column:
    """The class label: the path segment directly above the file name.

    Taken byte for byte (no trimming, case folding or Unicode normalisation).
    ``a/b/x.jpg`` gives ``b``; a file directly under the collection root gets the
    root folder's name; a path without ``/`` gives null instead of failing.
    """
    return F.try_element_at(F.split(_col(path), "/"), F.lit(-2))


def file_name(path: Column | str) -> Column:
    """The last path segment."""
    return F.substring_index(_col(path), "/", -1)


def extension(path: Column | str) -> Column:
    """Text after the last ``.`` of the file name, case kept; empty when there is none."""
    name = file_name(path)
    return F.when(F.instr(name, ".") > 0, F.substring_index(name, ".", -1)).otherwise(F.lit(""))


def relative_path(path: Column | str, root: str) -> Column:
    """The path below ``root`` (without a leading slash); the whole path if outside it."""
    prefix = root.rstrip("/") + "/"
    p = _col(path)
    return F.when(
        p.startswith(prefix), p.substr(F.lit(len(prefix) + 1), F.lit(1 << 30))
    ).otherwise(p)


def has_hidden_part(path: Column | str, root: str) -> Column:
    """True when a segment below ``root`` starts with ``.`` or ``_``.

    Those are the names Hadoop-style file listings treat as hidden (``.DS_Store``,
    ``_temporary``, ``.thumbs/``); the extraction scan never reads them.
    """
    return relative_path(path, root).rlike(r"(^|/)[._]")


def matches_image_name(path: Column | str, suffix: str = ".jpg") -> Column:
    """The scan's name filter ``*.jpg``: case-sensitive, on the last segment."""
    return file_name(path).endswith(suffix)


def origin_to_path(origin: Column | str) -> Column:
    """Turn an image reader's percent-encoded ``file:///`` origin into a plain path.

    ``file:///a/Red%20Plum/x.jpg`` becomes ``file:/a/Red Plum/x.jpg``.  ``+`` is kept
    as it is (a plain URL decode would turn it into a blank), and escapes are
    decoded as UTF-8.  An origin with a malformed escape is kept undecoded.
    """
    o = _col(origin)
    decoded = F.try_url_decode(F.replace(o, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(F.coalesce(decoded, o), r"^file:///", "file:/")


def relocate(path: Column | str, from_root: str, to_root: str) -> Column:
    """Swap a path's root prefix, for tables staged or copied to another place."""
    p = _col(path)
    src = from_root.rstrip("/")
    dst = to_root.rstrip("/")
    return F.when(
        p.startswith(src + "/") | (p == F.lit(src)),
        F.concat(F.lit(dst), p.substr(F.lit(len(src) + 1), F.lit(1 << 30))),
    ).otherwise(p)


def as_file_uri(location: str) -> str:
    """A folder as Spark's file listing writes it: ``/a/b`` and ``file:///a/b`` become ``file:/a/b``."""
    loc = location.rstrip("/")
    if loc.startswith("/"):
        return "file:" + loc
    if loc.startswith("file:///"):
        return "file:/" + loc[len("file:///"):]
    return loc
