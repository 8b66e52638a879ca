"""DuckDB reference queries for the `monitoring` jobs."""

EPOCH_CTES = """
batches AS (
    SELECT DISTINCT run_id, phase, epoch, step, n_correct, n_papers,
        CASE WHEN isfinite(loss) THEN loss::DOUBLE END AS loss
    FROM batch_log
),
epochs AS (
    SELECT run_id, phase, epoch, count(*) AS n_batches, sum(loss) / count(loss) AS mean_loss,
        sum(n_correct)::DOUBLE / sum(n_papers) FILTER (n_correct IS NOT NULL) AS accuracy
    FROM batches GROUP BY run_id, phase, epoch
)"""


def early_stopping_ctes(metric: str) -> str:
    """Build the `decided` CTE: each run's epochs up to its early stop, maximizing `metric`."""
    return f"""{EPOCH_CTES},
ranked AS (
    SELECT *, row_number() OVER so_far AS number, {metric} = max({metric}) OVER so_far AS is_best
    FROM epochs WHERE phase = 'val' AND epoch >= 10 AND {metric} IS NOT NULL
    WINDOW so_far AS (PARTITION BY run_id ORDER BY epoch)
),
struck AS (
    SELECT *, (number - max(number) FILTER (is_best) OVER so_far)::INT AS strikes
    FROM ranked WINDOW so_far AS (PARTITION BY run_id ORDER BY epoch)
),
decided AS (
    SELECT * FROM struck
    QUALIFY coalesce(epoch <= min(epoch) FILTER (strikes = 10) OVER (PARTITION BY run_id), true)
)"""


RUNNING_TRAIN_LOSS = f"""
WITH {EPOCH_CTES}
SELECT run_id, epoch, step,
    avg(loss) OVER (PARTITION BY run_id, epoch ORDER BY step) AS running_loss,
    n_correct::DOUBLE / n_papers AS accuracy
FROM batches WHERE phase = 'train' QUALIFY step % 10 = 0
"""

STOP_ON_ACCURACY = f"""
WITH {early_stopping_ctes("accuracy")}
SELECT run_id, max(epoch) FILTER (is_best) AS best_epoch, max(accuracy) AS best_accuracy,
    max(epoch) FILTER (strikes = 10) AS stop_epoch
FROM decided GROUP BY run_id
"""

STOP_ON_LOSS = f"""
WITH {early_stopping_ctes("-mean_loss")}
SELECT run_id, max(epoch) FILTER (is_best) AS best_epoch, min(mean_loss) AS best_loss,
    max(epoch) FILTER (strikes = 10) AS stop_epoch
FROM decided GROUP BY run_id
"""
