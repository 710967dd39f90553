"""Reference SQL (DuckDB dialect) for the counting reports in ``decoded.py``."""

from pomona.plans.collection_sql import _IMAGE_FILES

# Distinct decoder rows with a plain path and label taken from the origin.
_KEYS = """
WITH k AS (
  SELECT DISTINCT image.origin AS origin, image.height AS height, image.width AS width,
         image.nChannels AS n_channels, image.mode AS mode, sha256(image.data) AS digest
  FROM decoded_images
), p AS (
  SELECT *, regexp_replace(url_decode(replace(origin, '+', '%2B')), '^file:///', 'file:/') AS path
  FROM k
), kl AS (SELECT *, string_split(path, '/')[-2] AS label FROM p)
"""

IMAGE_SHAPE_PROFILE_SQL = _KEYS + """
SELECT height, width, n_channels, count(*)::BIGINT AS n_images FROM kl GROUP BY 1, 2, 3
"""

UNDECODABLE_IMAGES_BY_LABEL_SQL = _KEYS + """
SELECT label, count(*) FILTER (WHERE height < 0)::BIGINT AS n_failed, count(*)::BIGINT AS n_total
FROM kl GROUP BY label HAVING count(*) FILTER (WHERE height < 0) > 0
"""

TRAINING_LABEL_COUNTS_SQL = _KEYS + """
SELECT label, count(*)::BIGINT AS n_images FROM kl WHERE height > 0 GROUP BY label
"""

SPLIT_LABEL_OVERLAP_SQL = _IMAGE_FILES + """
, test AS (SELECT label, count(*)::BIGINT AS n FROM img GROUP BY label),
k AS (
  SELECT DISTINCT image.origin AS origin, image.height AS height, image.width AS width,
         image.nChannels AS n_channels, image.mode AS mode, sha256(image.data) AS digest
  FROM decoded_images
), train AS (
  SELECT string_split(regexp_replace(url_decode(replace(origin, '+', '%2B')), '^file:///', 'file:/'), '/')[-2]
           AS label, count(*)::BIGINT AS n
  FROM k WHERE height > 0 GROUP BY 1
)
SELECT coalesce(test.label, train.label) AS label, test.label IS NOT NULL AS in_test,
       train.label IS NOT NULL AS in_training, coalesce(test.n, 0)::BIGINT AS n_test,
       coalesce(train.n, 0)::BIGINT AS n_training
FROM test FULL OUTER JOIN train ON test.label = train.label
"""
