"""Reference SQL (DuckDB dialect) for the listing reports in ``collection.py``.

Each constant restates one report over a view named ``image_files``; the tests
run both and compare.  They are written for clarity, not speed.
"""

# Current row per path, then the image-file rule; label is the folder above.
_IMAGE_FILES = """
WITH cur AS (
  SELECT * FROM image_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, content DESC) = 1
), img AS (
  SELECT *, string_split(path, '/')[-2] AS label FROM cur
  WHERE ends_with(path, '.jpg') AND length > 0
    AND NOT regexp_matches(
      CASE WHEN starts_with(path, 'file:/data/produce/Test/') THEN substr(path, 25) ELSE path END,
      '(^|/)[._]')
)
"""

COUNT_IMAGES_SQL = _IMAGE_FILES + """
SELECT count(*)::BIGINT AS n_images, coalesce(sum(length), 0)::BIGINT AS n_bytes FROM img
"""

FILTER_IMAGE_GLOB_SQL = """
SELECT path, modification_time, length, content FROM image_files
WHERE ends_with(path, '.jpg') AND length > 0
  AND NOT regexp_matches(
    CASE WHEN starts_with(path, 'file:/data/produce/Test/') THEN substr(path, 25) ELSE path END,
    '(^|/)[._]')
"""

LABEL_IMAGE_PATHS_SQL = """
SELECT path, string_split(path, '/')[-2] AS label FROM image_files
"""

LABEL_FILE_COUNTS_SQL = _IMAGE_FILES + """
SELECT label, count(*)::BIGINT AS n_files FROM img GROUP BY label
"""

LABEL_BALANCE_REPORT_SQL = _IMAGE_FILES + """
SELECT label, n_files, avg(n_files) OVER () AS mean_files
FROM (SELECT label, count(*)::BIGINT AS n_files FROM img GROUP BY label)
"""

LARGEST_LABELS_SQL = _IMAGE_FILES + """
SELECT (row_number() OVER (ORDER BY n_files DESC, label))::INTEGER AS rank, label, n_files
FROM (SELECT label, count(*)::BIGINT AS n_files FROM img GROUP BY label)
ORDER BY n_files DESC, label LIMIT 10
"""

LISTING_BY_EXTENSION_SQL = """
WITH cur AS (
  SELECT * FROM image_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, content DESC) = 1
)
SELECT CASE WHEN contains(string_split(path, '/')[-1], '.')
            THEN string_split(string_split(path, '/')[-1], '.')[-1] ELSE '' END AS extension,
       count(*)::BIGINT AS n_paths, sum(length)::BIGINT AS n_bytes,
       count(*) FILTER (WHERE length = 0)::BIGINT AS n_empty
FROM cur GROUP BY 1
"""

DAILY_NEW_FILES_SQL = _IMAGE_FILES + """
SELECT CAST(timezone('UTC', modification_time) AS DATE) AS day,
       count(*)::BIGINT AS n_files, sum(length)::BIGINT AS n_bytes
FROM img GROUP BY 1
"""

CURRENT_FILE_VERSIONS_SQL = """
SELECT path, modification_time, length, content FROM image_files
QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, content DESC) = 1
"""

REWRITTEN_FILES_SQL = """
SELECT path, count(DISTINCT content)::BIGINT AS n_versions,
       min(modification_time) AS first_time, max(modification_time) AS last_time
FROM image_files GROUP BY path HAVING count(DISTINCT content) >= 2
"""

FILES_CHANGED_SINCE_SQL = _IMAGE_FILES + """
SELECT path, label, modification_time FROM img
WHERE modification_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""

CONTENT_DUPLICATE_GROUPS_SQL = _IMAGE_FILES + """
SELECT sha256(content) AS content_sha256, count(DISTINCT path)::BIGINT AS n_paths,
       list_sort(list_distinct(list(label))) AS labels
FROM img GROUP BY 1 HAVING count(DISTINCT path) >= 2
"""

CONTENT_HASH_INDEX_SQL = _IMAGE_FILES + """
SELECT path, label, length, sha256(content) AS content_sha256, modification_time FROM img
"""

FOLDER_SIZE_REPORT_SQL = _IMAGE_FILES + """
SELECT label, count(*)::BIGINT AS n_files, sum(length)::BIGINT AS total_bytes,
       min(length) AS min_bytes, max(length) AS max_bytes
FROM img GROUP BY label
"""

LABEL_NAME_VARIANTS_SQL = _IMAGE_FILES + """
SELECT lower(trim(nfc_normalize(label), ' ')) AS label_key,
       list_sort(list_distinct(list(label))) AS variants, count(*)::BIGINT AS n_files
FROM img GROUP BY 1 HAVING count(DISTINCT label) >= 2
"""

STAGE_AND_SCAN_IMAGE_TREE_SQL = _IMAGE_FILES + """
SELECT substr(path, 25) AS rel_path, label, length, content FROM img
"""
