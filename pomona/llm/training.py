"""Bounded, repeatable samples of labelled rows to fit small classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.session import collect_bounded

#: Classes a classifier may have.
MAX_CLASSES = 1000


def sample_per_class(rows: DataFrame, label: str, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of each class, or all of a smaller class.

    Rows are chosen by a hash of ``key``, so a run can be repeated.  Rows without
    a label are left out.
    """
    labelled = rows.where(F.col(label).isNotNull())
    sizes = collect_bounded(labelled.groupBy(label).count(), MAX_CLASSES, "classes of a classifier")
    share = F.lit(0.0)
    for value, n in sizes:
        share = F.when(F.col(label) == F.lit(value), min(1.0, max_rows / n)).otherwise(share)
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 24)) / float(1 << 24)
    return labelled.where(place < share)
