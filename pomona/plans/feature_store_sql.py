"""Reference SQL (DuckDB dialect) for the feature-table reports in ``feature_store.py``."""

from pomona.plans.collection_sql import _IMAGE_FILES

# A usable embedding: non-null, 1,280 values, every one finite.
_VALID = (
    "features IS NOT NULL AND len(features) = 1280 AND "
    "list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))"
)

VALIDATE_FEATURE_TABLE_SQL = f"""
SELECT count(*)::BIGINT AS n_rows, 3::INTEGER AS n_columns,
       count(*) FILTER (WHERE features IS NULL)::BIGINT AS n_null,
       min(len(features))::INTEGER AS min_length, max(len(features))::INTEGER AS max_length,
       count(*) FILTER (WHERE features IS NOT NULL AND len(features) <> 1280)::BIGINT AS n_wrong_length,
       count(*) FILTER (WHERE features IS NOT NULL AND NOT coalesce(
           list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x))), true))::BIGINT
         AS n_non_finite,
       count(*) FILTER (WHERE {_VALID})::BIGINT AS n_valid,
       count(DISTINCT path)::BIGINT AS n_paths
FROM image_features
"""

FEATURE_TABLE_ROUND_TRIP_SQL = "SELECT path, label, features FROM image_features"

DEDUPE_FEATURE_TABLE_SQL = "SELECT DISTINCT path, label, features FROM image_features"

FEATURE_CONFLICTS_SQL = f"""
WITH d AS (SELECT path, features, count(*) AS n FROM image_features GROUP BY path, features),
p AS (SELECT path, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct
      FROM d GROUP BY path HAVING count(*) >= 2),
v AS (SELECT d.path, d.features FROM d JOIN p USING (path) WHERE {_VALID}),
e AS (SELECT path, i, max(f::DOUBLE) - min(f::DOUBLE) AS diff, count(*) AS k
      FROM (SELECT path, unnest(features) AS f, generate_subscripts(features, 1) AS i FROM v)
      GROUP BY path, i)
SELECT p.path, p.n_rows, p.n_distinct,
       CASE WHEN max(e.k) >= 2 THEN max(e.diff) END AS max_abs_diff
FROM p LEFT JOIN e USING (path) GROUP BY p.path, p.n_rows, p.n_distinct
"""

FEATURE_DIMENSION_STATS_SQL = f"""
WITH e AS (
  SELECT (i - 1)::INTEGER AS dim, f::DOUBLE AS x
  FROM (SELECT unnest(features) AS f, generate_subscripts(features, 1) AS i
        FROM image_features WHERE {_VALID})
)
SELECT dim, count(*)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min_value, max(x) AS max_value,
       avg(CASE WHEN x = 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS zero_fraction
FROM e GROUP BY dim
"""

LABEL_CENTROIDS_SQL = f"""
WITH e AS (
  SELECT label, i, avg(f::DOUBLE) AS m, count(*) AS c
  FROM (SELECT label, unnest(features) AS f, generate_subscripts(features, 1) AS i
        FROM image_features WHERE {_VALID})
  GROUP BY label, i
)
SELECT label, max(c)::BIGINT AS n_rows, list(m ORDER BY i) AS centroid FROM e GROUP BY label
"""

_VALID_PATHS = f"SELECT DISTINCT path FROM image_features WHERE {_VALID}"

EXTRACTION_COVERAGE_BY_LABEL_SQL = _IMAGE_FILES + f"""
SELECT label, count(*)::BIGINT AS n_images, count(v.path)::BIGINT AS n_with_features,
       count(v.path) / count(*) AS coverage
FROM img LEFT JOIN ({_VALID_PATHS}) v USING (path) GROUP BY label
"""

PENDING_EXTRACTION_SQL = _IMAGE_FILES + f"""
SELECT path, label, modification_time FROM img
WHERE path NOT IN ({_VALID_PATHS})
"""

ORPHAN_FEATURES_SQL = _IMAGE_FILES + """
SELECT path, min(label) AS label, count(*)::BIGINT AS n_rows FROM image_features
WHERE path NOT IN (SELECT path FROM img) GROUP BY path
"""

COLLECTION_HEALTH_REPORT_SQL = f"""
WITH cur AS (
  SELECT * FROM image_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, content DESC) = 1
), c AS (
  SELECT path, CASE
    WHEN NOT ends_with(path, '.jpg') THEN 'name'
    WHEN regexp_matches(CASE WHEN starts_with(path, 'file:/data/produce/Test/')
                             THEN substr(path, 25) ELSE path END, '(^|/)[._]') THEN 'hidden'
    WHEN length = 0 THEN 'empty' END AS reason
  FROM cur
), v AS ({_VALID_PATHS})
SELECT (SELECT count(*) FROM image_files)::BIGINT AS n_rows,
       (SELECT count(*) FROM c)::BIGINT AS n_paths,
       (SELECT count(*) FROM c WHERE reason IS NULL)::BIGINT AS n_image_files,
       (SELECT count(*) FROM c WHERE reason = 'name')::BIGINT AS n_rejected_name,
       (SELECT count(*) FROM c WHERE reason = 'hidden')::BIGINT AS n_rejected_hidden,
       (SELECT count(*) FROM c WHERE reason = 'empty')::BIGINT AS n_rejected_empty,
       (SELECT count(*) FROM (SELECT path FROM image_files GROUP BY path
                              HAVING count(DISTINCT content) >= 2))::BIGINT AS n_rewritten,
       (SELECT count(*) FROM c JOIN v USING (path) WHERE reason IS NULL)::BIGINT AS n_embedded,
       (SELECT count(DISTINCT path) FROM image_features
        WHERE path NOT IN (SELECT path FROM c WHERE reason IS NULL))::BIGINT AS n_orphan_paths
"""

FEATURE_DRIFT_BY_DAY_SQL = f"""
WITH t AS (
  SELECT path, CAST(timezone('UTC', max(modification_time)) AS DATE) AS day
  FROM image_files GROUP BY path
),
e AS (
  SELECT path, unnest(features)::DOUBLE AS x, generate_subscripts(features, 1) AS i
  FROM image_features WHERE {_VALID}
),
pm AS (SELECT t.day, e.path, e.i, avg(e.x) AS m FROM e JOIN t USING (path) GROUP BY t.day, e.path, e.i),
dm AS (SELECT day, i, avg(m) AS m, count(*) AS n FROM pm GROUP BY day, i),
d AS (SELECT day, max(n)::BIGINT AS n_paths, list(m ORDER BY i) AS mean_features FROM dm GROUP BY day),
o AS (SELECT day, lag(day) OVER (ORDER BY day) AS previous_day FROM d),
s AS (
  SELECT o.day, sum((a.m - b.m) * (a.m - b.m)) AS sq, sum(a.m * b.m) AS dot,
         sum(a.m * a.m) AS aa, sum(b.m * b.m) AS bb
  FROM o JOIN dm a ON a.day = o.day JOIN dm b ON b.day = o.previous_day AND b.i = a.i
  GROUP BY o.day
)
SELECT d.day, d.n_paths, d.mean_features, o.previous_day, sqrt(s.sq) AS l2_shift,
       CASE WHEN s.aa > 0 AND s.bb > 0 THEN 1 - s.dot / (sqrt(s.aa) * sqrt(s.bb)) END AS cosine_shift
FROM d JOIN o USING (day) LEFT JOIN s USING (day)
"""
