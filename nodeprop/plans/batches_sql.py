"""DuckDB reference queries for the `batches` jobs."""

from nodeprop.plans.common_sql import GRAPH_CTES, is_labelled_in_sql, is_usable_sql

SPLIT_MASKS = f"""
SELECT node_idx, {is_labelled_in_sql("train")}::INT AS train_mask, {is_labelled_in_sql("val")}::INT AS val_mask,
    coalesce(split = 'test', false)::INT AS test_mask,
    {is_labelled_in_sql("train", "val")}::INT AS trainval_mask
FROM papers
"""

INPUT_LABEL_CODES = f"""
SELECT node_idx,
    CASE WHEN {is_labelled_in_sql("train")} THEN label + 1 ELSE 1 END AS val_code,
    CASE WHEN {is_labelled_in_sql("train", "val")} THEN label + 1 ELSE 1 END AS test_code
FROM papers
"""

EVAL_BATCHES = f"""
WITH numbered AS (
    SELECT node_idx, split, CASE split WHEN 'val' THEN 32 ELSE 600 END AS size,
        row_number() OVER (PARTITION BY split ORDER BY node_idx) - 1 AS number
    FROM papers WHERE split = 'test' OR {is_labelled_in_sql("val")}
)
SELECT node_idx, split, number // size AS batch_id, (number % size)::INT AS slot FROM numbered
"""

REPLICA_SLICES = f"""
WITH numbered AS (
    SELECT node_idx, row_number() OVER (ORDER BY node_idx) - 1 AS number,
        count(*) OVER () // 8 AS size
    FROM papers WHERE {is_labelled_in_sql("train")}
)
SELECT node_idx, CASE WHEN number < 8 * size THEN (number // size)::INT END AS shard FROM numbered
"""

BATCH_INPUTS = f"""
WITH {GRAPH_CTES},
seeds AS (
    SELECT node_idx, label, (row_number() OVER (ORDER BY node_idx) - 1) // 256 AS own_batch
    FROM papers WHERE {is_labelled_in_sql("train")}
),
members AS (
    SELECT DISTINCT own_batch AS batch_id, src AS node_idx
    FROM seeds JOIN training ON dst = seeds.node_idx
),
featured AS (SELECT * FROM paper_features WHERE {is_usable_sql("feat", 300)})
SELECT batch_id, node_idx, coalesce(feat, repeat([0::FLOAT], 300)) AS x,
    CASE WHEN own_batch = batch_id THEN label END AS target,
    CASE WHEN own_batch <> batch_id THEN 1 ELSE 0 END AS label_mask,
    CASE WHEN own_batch <> batch_id THEN label + 1 ELSE 1 END AS code
FROM members LEFT JOIN seeds USING (node_idx) LEFT JOIN featured USING (node_idx)
"""
