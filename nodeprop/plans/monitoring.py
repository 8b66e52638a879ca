"""Jobs that analyze the batch log of training runs."""

from pyspark.sql import DataFrame, SparkSession

from nodeprop.domain import EARLY_STOPPING_PATIENCE
from nodeprop.operators import progress
from nodeprop.sources.tables import Tables


def _load_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.epoch_metrics(
        progress.validation_rows(Tables(spark, data_dir).batch_log)
    )


def running_train_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch's running mean loss and the batch accuracy at every tenth training batch."""
    return progress.running_loss(Tables(spark, data_dir).batch_log)


def early_stop_on_accuracy(
    spark: SparkSession, data_dir: str, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Return each run's best epoch and early stopping epoch by validation accuracy."""
    epoch_metrics = _load_validation_metrics(spark, data_dir)
    decisions = progress.stopping_decisions(
        epoch_metrics, "accuracy", patience=patience
    )
    return progress.stopping_summary(decisions, "accuracy")


def early_stop_on_loss(
    spark: SparkSession,
    data_dir: str,
    patience: int = EARLY_STOPPING_PATIENCE,
    delta: float = 0.0,
) -> DataFrame:
    """Return each run's best epoch and early stopping epoch by validation loss.

    The loss must decrease by at least `delta` to count as an improvement.
    """
    epoch_metrics = _load_validation_metrics(spark, data_dir).withColumnRenamed(
        "mean_loss", "loss"
    )
    decisions = progress.stopping_decisions(
        epoch_metrics, "loss", False, patience, delta
    )
    return progress.stopping_summary(decisions, "loss")
