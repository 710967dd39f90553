"""Session helpers: the shared scratch folder and size-checked driver collection."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and job outputs.

    This is ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory), which every executor can reach.  When neither is set, a local
    session gets a fresh local folder, registered as the checkpoint directory so
    that ``checkpoint()`` works too; on a cluster the executors could not share
    one, so that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="pomona-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location below the scratch root, for one job's output."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a result that is small by construction, refusing if it is not.

    Used for per-label centroids, PCA loadings and similar model-sized results.
    The check reads at most ``max_rows + 1`` rows, so a mistake never floods the
    driver.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"{what}: more than {max_rows} rows; too large to hold on the driver"
        )
    return rows


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used by iterative jobs (k-means, PCA sketches) so that lost executors
    recompute from the checkpoint instead of replaying the whole lineage, and
    for small aggregates read more than once, so their input is scanned once.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``pomona`` importable in executor Python workers (once per application).

    Operators that run Python UDFs call this before planning.  The package's
    sources are zipped on the driver and registered with ``addPyFile``, which is
    how Spark distributes Python code to executors, exactly like ``--py-files``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import os
    import zipfile

    import pomona

    pkg_dir = os.path.dirname(os.path.abspath(pomona.__file__))
    parent = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="pomona-code-"), "pomona.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
