"""DuckDB reference queries for the `predictions` jobs."""

from nodeprop.plans.common_sql import GRAPH_CTES, is_labelled_in_sql, is_usable_sql

LATEST_SCORES_CTES = f"""
latest AS (
    SELECT run_name, node_idx, logits, written_at,
        (list_position(logits, list_max(logits)) - 1)::INT AS predicted
    FROM run_logits WHERE {is_usable_sql("logits", 23)}
    QUALIFY row_number() OVER (PARTITION BY run_name, node_idx ORDER BY written_at DESC) = 1
),
graded AS (SELECT * FROM latest JOIN papers USING (node_idx) WHERE {is_labelled_in_sql("val")}),
tested AS (SELECT latest.* FROM latest JOIN papers USING (node_idx) WHERE split = 'test')"""

PREDICTED_CLASSES = f"""
WITH {LATEST_SCORES_CTES} SELECT run_name, node_idx, predicted, chr(65 + predicted) AS letter FROM latest
"""

VALIDATION_METRICS = f"""
WITH {LATEST_SCORES_CTES},
peaked AS (SELECT *, list_max(logits)::DOUBLE AS peak FROM graded),
measured AS (
    SELECT run_name, predicted = label AS is_correct,
        ln(list_sum(list_transform(logits, lambda logit: exp(logit - peak))))
            + (peak - logits[label + 1]) AS entropy
    FROM peaked
)
SELECT run_name, count(*) AS n_papers, count(*) FILTER (is_correct) AS n_correct,
    avg(is_correct::INT) AS accuracy, avg(entropy) AS cross_entropy,
    avg(ln(1 + entropy / (1 - ln(2)))) AS damped_loss
FROM measured GROUP BY run_name
"""

BATCH_ACCURACY = f"""
WITH {LATEST_SCORES_CTES},
batched AS (
    SELECT *, (row_number() OVER (PARTITION BY run_name ORDER BY node_idx) - 1) // 32 AS batch_id
    FROM graded
)
SELECT run_name, batch_id, count(*) AS n_papers, avg((predicted = label)::INT) AS accuracy
FROM batched GROUP BY run_name, batch_id
"""

CONFUSION_COUNTS = f"""
WITH {LATEST_SCORES_CTES},
counts AS (SELECT run_name, label, predicted AS guess, count(*) AS n FROM graded GROUP BY ALL)
SELECT run_name, chr(65 + label) AS actual, chr(65 + guess) AS predicted, n,
    n / sum(n) OVER (PARTITION BY run_name, label) AS share
FROM counts
"""

ACCURACY_BY_DEGREE = f"""
WITH {GRAPH_CTES}, {LATEST_SCORES_CTES},
bands AS (
    SELECT dst AS node_idx,
        CASE WHEN count(*) = 1 THEN '1' WHEN count(*) <= 20 THEN '2-20'
            WHEN count(*) <= 50 THEN '21-50' ELSE '51+' END AS band
    FROM training GROUP BY dst
)
SELECT run_name, band, count(*) AS n_papers, avg((predicted = label)::INT) AS accuracy
FROM graded JOIN bands USING (node_idx) GROUP BY run_name, band
"""

ENSEMBLE = f"""
WITH {LATEST_SCORES_CTES},
averaged AS (
    SELECT node_idx, count(*) AS n_runs,
        [{", ".join(f"avg(logits[{label + 1}]::DOUBLE)" for label in range(23))}] AS logits
    FROM tested GROUP BY node_idx
)
SELECT *, chr(64 + list_position(logits, list_max(logits))) AS letter FROM averaged
"""

SUBMISSION = f"""
WITH {LATEST_SCORES_CTES},
ids AS (SELECT DISTINCT node_idx, paper_id AS id FROM paper_ids WHERE paper_id <> '')
SELECT id, chr(65 + predicted) AS label
FROM tested LEFT JOIN ids USING (node_idx) WHERE run_name = 'sage_a'
"""

TEMPLATE_SUBMISSION = f"{SUBMISSION} AND id IN (SELECT id FROM submission_template)"

LOGIT_COLUMNS = f"""
WITH {LATEST_SCORES_CTES}
SELECT run_name, node_idx,
    {", ".join(f"logits[{label + 1}] AS logit_{label}" for label in range(23))}
FROM latest
"""
