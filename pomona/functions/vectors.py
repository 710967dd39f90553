"""Column expressions over embedding arrays and ML vectors.

All are built-in expressions (no Python per row): validity checks use the
higher-order ``forall``, conversions use ``array_to_vector`` / ``vector_to_array``
and text rendering uses Spark's double-to-string cast, which writes the same
digits as Java's ``Double.toString``.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Length of a MobileNetV2 pooled embedding, the width the feature tables carry.
EMBEDDING_DIM = 1280


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_finite(arr: Column | str) -> Column:
    """True when every element is non-null, not NaN and not infinite."""
    return F.forall(
        _col(arr),
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))),
    )


def is_valid_embedding(arr: Column | str, dim: int = EMBEDDING_DIM) -> Column:
    """A usable embedding: non-null, exactly ``dim`` elements, all finite.

    Evaluates to false (never null) so it can be summed or filtered on directly.
    """
    a = _col(arr)
    return F.coalesce(a.isNotNull() & (F.size(a) == dim) & all_finite(a), F.lit(False))


def to_float_array(arr: Column | str) -> Column:
    """Coerce every element to 32-bit float."""
    return _col(arr).cast("array<float>")


def to_vector(arr: Column | str) -> Column:
    """Dense ML vector of the array, each float widened exactly to double.

    Null stays null and an empty array gives an empty vector, where a bare
    ``array_to_vector`` would fail on null.
    """
    a = _col(arr)
    return F.when(a.isNotNull(), array_to_vector(a.cast("array<double>")))


def to_array(vec: Column | str, dtype: str = "float64") -> Column:
    """ML vector back to an array (``float64`` or ``float32``)."""
    return vector_to_array(_col(vec), dtype)


def array_to_text(arr: Column | str) -> Column:
    """``[v0,v1,...]`` with each element widened to double; null stays null.

    Plain decimals for 0.001 <= |v| < 1e7 (``0.10000000149011612``), exponent form
    otherwise (``1.0E-5``), ``NaN`` for NaN, ``[]`` for an empty array.
    """
    a = _col(arr)
    body = F.array_join(F.transform(a, lambda x: x.cast("double").cast("string")), ",")
    return F.when(a.isNotNull(), F.concat(F.lit("["), body, F.lit("]")))


def vector_to_text(vec: Column | str) -> Column:
    """The same text form for an ML vector column (how the CSV export writes it)."""
    return array_to_text(to_array(vec))


def l2_norm(arr: Column | str) -> Column:
    """Euclidean norm of a numeric array, in double."""
    return F.sqrt(
        F.aggregate(_col(arr), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x)
    )
