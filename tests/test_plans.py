"""Physical plans: what the scans read, where Python runs, and where the shuffles are."""

import contextlib
import io

from pomona.plans import collection as C


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_count_reports_never_read_content(spark, sf001):
    for query in (C.count_images, C.label_file_counts, C.label_balance_report, C.folder_size_report):
        plan = _plan(query(spark, sf001))
        schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
        assert schemas and all("content" not in line for line in schemas), query.__name__


def test_current_metadata_is_one_shuffle(spark, sf001):
    plan = _plan(C.count_images(spark, sf001))
    # one exchange for the per-path version, one for the final count
    assert plan.count("Arguments: hashpartitioning(path") == 1


def test_hash_reports_shuffle_digests_not_bytes(spark, sf001):
    plan = _plan(C.content_duplicate_groups(spark, sf001))
    for block in plan.split("\n\n"):
        if block.lstrip().startswith("(") and ") Exchange" in block.splitlines()[0]:
            assert "content#" not in block.split("Input", 1)[-1].split("\n")[0]
