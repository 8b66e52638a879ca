"""DuckDB reference queries for the `graph` jobs."""

from nodeprop.plans.common_sql import GRAPH_CTES, is_labelled_in_sql

TRAINING_GRAPH = f"WITH {GRAPH_CTES} SELECT src, dst FROM training"

WALK_GRAPH = (
    f"WITH {GRAPH_CTES} SELECT src, dst FROM cited UNION ALL SELECT src, dst FROM loops"
)

NODE_DEGREES = f"WITH {GRAPH_CTES} SELECT node_idx, out_deg, in_deg FROM degrees"

TYPED_RELATIONS = f"""
WITH {GRAPH_CTES}
SELECT 'cite' AS rel, src, dst FROM cited
UNION SELECT 'cite_by', dst, src FROM cited
UNION SELECT 'self_loop', src, dst FROM loops
"""

DEGREE_SUMMARY = f"""
WITH {GRAPH_CTES},
edges AS (
    SELECT 'given' AS graph, * FROM cited
    UNION ALL SELECT 'walk', * FROM cited
    UNION ALL SELECT 'walk', * FROM loops
    UNION ALL SELECT 'training', * FROM training
),
nodes AS (SELECT node_idx, unnest(['given', 'walk', 'training']) AS graph FROM papers),
counted AS (
    SELECT graph,
        (SELECT count(*) FROM edges e WHERE e.graph = n.graph AND dst = node_idx) AS n_in,
        (SELECT count(*) FROM edges e WHERE e.graph = n.graph AND src = node_idx) AS n_out
    FROM nodes n
)
SELECT graph, sum(n_in)::BIGINT AS n_edges, avg(n_in) AS mean_in, avg(n_out) AS mean_out,
    max(n_in) AS max_in, max(n_out) AS max_out,
    count(*) FILTER (n_in = 0) AS n_no_in, count(*) FILTER (n_out = 0) AS n_no_out
FROM counted GROUP BY graph
"""

NEIGHBOR_LABEL_COUNTS = f"""
WITH {GRAPH_CTES},
heard AS (
    SELECT 'cite' AS rel, dst AS node_idx, src FROM cited WHERE src <> dst
    UNION SELECT 'cite_by', src, dst FROM cited WHERE src <> dst
),
known AS (SELECT node_idx AS src, label FROM papers WHERE {is_labelled_in_sql("train")})
SELECT node_idx, rel, count(src) AS n_neighbors,
    [{", ".join(f"count(*) FILTER (label = {label})" for label in range(23))}] AS class_counts
FROM (SELECT node_idx, unnest(['cite', 'cite_by']) AS rel FROM papers)
LEFT JOIN heard USING (node_idx, rel)
LEFT JOIN known USING (src)
GROUP BY node_idx, rel
"""
