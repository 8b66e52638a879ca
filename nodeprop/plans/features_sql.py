"""DuckDB reference queries for the `features` jobs."""

from nodeprop.plans.common_sql import is_usable_sql

STANDARDIZED_FEATURES = f"""
WITH cells AS (
    SELECT node_idx, unnest(range(300)) AS position, unnest(feat)::DOUBLE AS number
    FROM paper_features WHERE {is_usable_sql("feat", 300)}
),
moments AS (
    SELECT position, avg(number) AS mean, stddev_pop(number) AS deviation,
        min(number) = max(number) AS is_constant
    FROM cells GROUP BY position
)
SELECT node_idx,
    list(CASE WHEN is_constant THEN 0 ELSE (number - mean) / deviation END ORDER BY position) AS x
FROM cells JOIN moments USING (position) GROUP BY node_idx
"""

CHOSEN_EMBEDDINGS = f"""
WITH wanted AS (
    SELECT node_idx, unnest([1, 2, 3, 4, 5]) AS choice,
        unnest(['walk_1', 'walk_2', 'walk_3', 'walk_4', 'walk_cite']) AS variant
    FROM papers
),
stored AS (SELECT * FROM paper_embeddings WHERE {is_usable_sql("emb", 64)})
SELECT choice, node_idx, variant, emb IS NOT NULL AS found,
    coalesce(emb, repeat([0::FLOAT], 64)) AS emb
FROM wanted LEFT JOIN stored USING (node_idx, variant)
"""
