"""Listing reports against their reference SQL, on the regular and the odd tables."""

import pytest

from pomona.plans import collection as C
from pomona.plans import collection_sql as S
from tests.oracle import assert_same

CASES = [
    (C.count_images, S.COUNT_IMAGES_SQL),
    (C.filter_image_glob, S.FILTER_IMAGE_GLOB_SQL),
    (C.label_image_paths, S.LABEL_IMAGE_PATHS_SQL),
    (C.label_file_counts, S.LABEL_FILE_COUNTS_SQL),
    (C.label_balance_report, S.LABEL_BALANCE_REPORT_SQL),
    (C.largest_labels, S.LARGEST_LABELS_SQL),
    (C.listing_by_extension, S.LISTING_BY_EXTENSION_SQL),
    (C.daily_new_files, S.DAILY_NEW_FILES_SQL),
    (C.current_file_versions, S.CURRENT_FILE_VERSIONS_SQL),
    (C.rewritten_files, S.REWRITTEN_FILES_SQL),
    (C.files_changed_since, S.FILES_CHANGED_SINCE_SQL),
    (C.content_duplicate_groups, S.CONTENT_DUPLICATE_GROUPS_SQL),
    (C.folder_size_report, S.FOLDER_SIZE_REPORT_SQL),
    (C.content_hash_index, S.CONTENT_HASH_INDEX_SQL),
    (C.label_name_variants, S.LABEL_NAME_VARIANTS_SQL),
    (C.stage_and_scan_image_tree, S.STAGE_AND_SCAN_IMAGE_TREE_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, which, query, sql):
    tables = f"{data_root}/{which}"
    assert_same(query(spark, tables), sql, tables)


def test_label_key_folds_case_blanks_and_normalisation(spark):
    from pomona.operators.profile import label_key

    # Made-up folder names: decomposed vs composed accent, case, trailing blank, dotted capital I.
    names = ["Pe\u0301che", "P\u00e9che", "PÊCHE ", "\u0130ce", "ΟΔΟΣ"]
    df = spark.createDataFrame([(n,) for n in names], "label string")
    keys = [r[0] for r in df.select(label_key("label")).collect()]
    assert keys[0] == keys[1] == "p\u00e9che"
    assert keys[2] == "p\u00eache"
    assert keys[3] == "ice"
    assert keys[4] == "οδοσ"


def test_approx_distinct_and_heavy_labels_within_bounds(spark, sf001):
    from tests.oracle import duck

    est = C.approx_distinct_contents(spark, sf001).collect()[0]["n_distinct"]
    exact = duck(S._IMAGE_FILES + "SELECT count(DISTINCT content) AS n FROM img", sf001)["n"][0]
    assert abs(est - exact) <= max(0.02 * exact, 2)
    counts = duck(S._IMAGE_FILES + "SELECT label, count(*) AS c FROM img GROUP BY label", sf001)
    total = counts["c"].sum()
    got = {r["label"]: r["n_files_approx"] for r in C.heavy_labels_approx(spark, sf001).collect()}
    for label, c in zip(counts["label"], counts["c"]):
        if c >= 0.05 * total:
            assert label in got and abs(got[label] - c) <= 0.005 * total
        if c < 0.04 * total:
            assert label not in got
