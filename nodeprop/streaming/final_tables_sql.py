"""DuckDB reference queries for the streaming output tables after all input is processed."""

from nodeprop.plans.common_sql import GRAPH_CTES
from nodeprop.plans.monitoring_sql import EPOCH_CTES, early_stopping_ctes
from nodeprop.plans.predictions_sql import LATEST_SCORES_CTES

NODE_DEGREES = f"WITH {GRAPH_CTES} SELECT node_idx, out_deg, in_deg FROM degrees"

TRAINING_GRAPH = f"""
WITH {GRAPH_CTES}
SELECT src, dst, false AS added_loop FROM two_way UNION ALL SELECT src, dst, true FROM loops
"""

EPOCH_METRICS = f"WITH {EPOCH_CTES} SELECT * FROM epochs"

STOPPING_DECISIONS = f"""
WITH {early_stopping_ctes("accuracy")}
SELECT run_id, epoch, accuracy, strikes,
    CASE strikes WHEN 0 THEN 'save' WHEN 10 THEN 'stop' ELSE 'wait' END AS action
FROM decided
"""

LATEST_PREDICTIONS = f"""
WITH {LATEST_SCORES_CTES} SELECT run_name, node_idx, written_at, chr(65 + predicted) AS letter FROM tested
"""

TRAINING_PROGRESS = f"""
WITH sizes AS (
    SELECT run_id, phase, epoch, sum(n_papers)::BIGINT AS n_papers
    FROM (SELECT DISTINCT run_id, phase, epoch, step, n_papers FROM batch_log) GROUP BY ALL
), actions AS (
    SELECT run_id, 'val' AS phase, epoch, action FROM ({STOPPING_DECISIONS})
)
SELECT run_id, phase, epoch, n_batches, n_papers, mean_loss, accuracy, action
FROM ({EPOCH_METRICS})
JOIN sizes USING (run_id, phase, epoch) LEFT JOIN actions USING (run_id, phase, epoch)
"""
