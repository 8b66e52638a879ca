"""DuckDB reference queries for the `inputs` jobs."""

from nodeprop.plans.common_sql import GRAPH_CTES, IS_LABELLED, is_usable_sql

DATASET_SUMMARY = f"""
WITH {GRAPH_CTES},
described AS (
    SELECT node_idx, out_deg, CASE WHEN {IS_LABELLED} THEN label END AS class,
        node_idx IN (SELECT node_idx FROM paper_features WHERE {is_usable_sql("feat", 300)}) AS featured,
        unnest([CASE WHEN split IN ('train', 'val', 'test') THEN split ELSE 'none' END, 'all'])
            AS scope
    FROM papers JOIN degrees USING (node_idx)
)
SELECT scope, count(node_idx) AS n_papers, count(class) AS n_labelled,
    count(DISTINCT class) AS n_classes, count(*) FILTER (featured) AS n_with_features,
    coalesce(sum(out_deg), 0)::BIGINT AS n_citations
FROM (SELECT unnest(['train', 'val', 'test', 'none', 'all']) AS scope)
LEFT JOIN described USING (scope)
GROUP BY scope
"""


def _vector_problems_sql(source: str, table: str, is_valid: str) -> str:
    return f"""
UNION ALL SELECT '{source}', 'unknown_paper', count(*) FROM {table} ANTI JOIN papers USING (node_idx)
UNION ALL SELECT '{source}', 'missing', count(*) FROM papers ANTI JOIN {table} USING (node_idx)
UNION ALL SELECT '{source}', 'unusable', count(*) FROM {table} SEMI JOIN papers USING (node_idx)
    WHERE NOT {is_valid}"""


INPUT_PROBLEMS = f"""
WITH {GRAPH_CTES},
embedding AS (SELECT * FROM paper_embeddings WHERE variant = 'walk_1'),
id_counts AS (
    SELECT count(DISTINCT nullif(paper_id, '')) AS n_ids
    FROM papers LEFT JOIN paper_ids USING (node_idx) GROUP BY node_idx
)
SELECT 'citations' AS source, 'null_end' AS problem, count(*) AS n
    FROM citations WHERE src IS NULL OR dst IS NULL
UNION ALL SELECT 'citations', 'unknown_paper', count(*) - (SELECT count(*) FROM cited)
    FROM citations WHERE src IS NOT NULL AND dst IS NOT NULL
UNION ALL SELECT 'papers', 'unlabelled', count(*)
    FROM papers WHERE split IN ('train', 'val') AND NOT {IS_LABELLED}
{_vector_problems_sql("paper_features", "paper_features", is_usable_sql("feat", 300))}
{_vector_problems_sql("paper_embeddings", "embedding", is_usable_sql("emb", 64))}
UNION ALL SELECT 'paper_ids', 'missing', count(*) FROM id_counts WHERE n_ids = 0
UNION ALL SELECT 'paper_ids', 'ambiguous', count(*) FROM id_counts WHERE n_ids > 1
"""

ID_MAP_RECORDS = """
SELECT node_idx, paper_id, count(*) AS n_records
FROM paper_ids WHERE node_idx IS NOT NULL AND paper_id <> ''
GROUP BY node_idx, paper_id
"""
