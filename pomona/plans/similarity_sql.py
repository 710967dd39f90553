"""Reference SQL (DuckDB dialect) for the deterministic reports in ``similarity.py``.

Items are paths with a valid embedding; an item's vector is the element-wise
mean of its valid rows and its label the least of their labels; all-zero
vectors are left out.  Similarity is cosine.  Brute force, for small tables.
"""

from pomona.plans.feature_store_sql import _VALID

_ITEMS = f"""
WITH v AS (SELECT path, label, features FROM image_features WHERE {_VALID}),
e AS (SELECT path, generate_subscripts(features, 1) AS i, unnest(features)::DOUBLE AS x FROM v),
m AS (SELECT path, i, avg(x) AS x FROM e GROUP BY path, i),
it0 AS (SELECT path, list(x ORDER BY i) AS vec FROM m GROUP BY path),
lab AS (SELECT path, min(label) AS label FROM v GROUP BY path),
it AS (
  SELECT it0.path, lab.label, it0.vec FROM it0 JOIN lab USING (path)
  WHERE list_sum(list_transform(it0.vec, lambda x: x * x)) > 0
),
ce AS (SELECT label, generate_subscripts(vec, 1) AS i, unnest(vec) AS x FROM it),
cent AS (
  SELECT label, list(x ORDER BY i) AS centroid
  FROM (SELECT label, i, avg(x) AS x FROM ce GROUP BY label, i) GROUP BY label
)
"""

NEAREST_NEIGHBORS_EXACT_SQL = _ITEMS + """
SELECT path, rank::INTEGER AS rank, neighbor_path, similarity FROM (
  SELECT a.path, b.path AS neighbor_path, list_cosine_similarity(a.vec, b.vec) AS similarity,
         row_number() OVER (PARTITION BY a.path
                            ORDER BY list_cosine_similarity(a.vec, b.vec) DESC, b.path) AS rank
  FROM it a JOIN it b ON a.path <> b.path
) WHERE rank <= 5
"""

NEAR_DUPLICATE_FEATURE_PAIRS_SQL = _ITEMS + """
SELECT a.path AS path_a, b.path AS path_b, list_cosine_similarity(a.vec, b.vec) AS similarity,
       a.label = b.label AS same_label
FROM it a JOIN it b ON a.path < b.path
WHERE list_cosine_similarity(a.vec, b.vec) >= 0.995
"""

NEAREST_CENTROID_LABELS_SQL = _ITEMS + """
SELECT path, label, predicted, similarity, predicted = label AS agrees FROM (
  SELECT it.path, it.label, cent.label AS predicted,
         list_cosine_similarity(it.vec, cent.centroid) AS similarity,
         row_number() OVER (PARTITION BY it.path
                            ORDER BY list_cosine_similarity(it.vec, cent.centroid) DESC, cent.label) AS r
  FROM it, cent
) WHERE r = 1
"""

LABEL_CENTROID_CONFUSION_SQL = _ITEMS + """
SELECT label, nearest_label, similarity FROM (
  SELECT a.label, b.label AS nearest_label, list_cosine_similarity(a.centroid, b.centroid) AS similarity,
         row_number() OVER (PARTITION BY a.label
                            ORDER BY list_cosine_similarity(a.centroid, b.centroid) DESC, b.label) AS r
  FROM cent a JOIN cent b ON a.label <> b.label
) WHERE r = 1
"""

LABEL_OUTLIERS_SQL = _ITEMS + """
SELECT label, rank::INTEGER AS rank, path, similarity FROM (
  SELECT it.label, it.path, list_cosine_similarity(it.vec, cent.centroid) AS similarity,
         row_number() OVER (PARTITION BY it.label
                            ORDER BY list_cosine_similarity(it.vec, cent.centroid), it.path) AS rank
  FROM it JOIN cent USING (label)
) WHERE rank <= 3
"""
