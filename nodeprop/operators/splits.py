"""Split masks, cross-validation folds, batches and replica shards for papers."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when

from nodeprop.domain import N_CLASSES
from nodeprop.functions.draws import random_int_below, random_bits, random_uniform
from nodeprop.functions.integers import floor_div
from nodeprop.functions.labels import in_split, is_labelled_in_split
from nodeprop.operators.numbering import with_shuffled_position, with_sorted_position

N_FOLDS = 10
FOLD_SEED = 367
LABEL_NOISE = 0.15


def mask_columns() -> dict[str, Column]:
    """Return a 0/1 mask per split. The train and val masks include only labelled papers."""
    return {
        "train_mask": is_labelled_in_split("train").cast("int"),
        "val_mask": is_labelled_in_split("val").cast("int"),
        "test_mask": in_split("test").cast("int"),
    }


def assign_folds(
    labelled: DataFrame, n_folds: int = N_FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Add a stratified `fold`. Fold sizes differ by at most one, within each class and overall.

    Rows are ordered by class, shuffled within each class and assigned to folds round-robin.
    """
    class_sizes = dict(labelled.groupBy("label").count().collect())
    offsets = list(
        accumulate((class_sizes.get(label, 0) for label in range(N_CLASSES)), initial=0)
    )
    shuffled = with_shuffled_position(
        labelled, random_bits("fold", seed, "node_idx"), ["label"]
    )
    fold = (lit(offsets)[col("label")] + col("position")) % n_folds
    return shuffled.withColumn("fold", fold.cast("int")).select(
        *labelled.columns, "fold"
    )


def _assign_batch_slots(numbered: DataFrame, batch_size: Column | int) -> DataFrame:
    position = col("position")
    batch_columns = {
        "batch_id": floor_div(position, batch_size),
        "slot": (position % batch_size).cast("int"),
    }
    return numbered.withColumns(batch_columns).drop("position")


def assign_ordered_batches(
    papers: DataFrame, batch_size: Column | int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `batch_id` and `slot`, batching each group in ascending node_idx order."""
    return _assign_batch_slots(
        with_sorted_position(papers, ["node_idx"], group_cols), batch_size
    )


def assign_shuffled_batches(
    papers: DataFrame,
    batch_size: int,
    epochs: range,
    seed: int = 0,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per paper and `epoch`, with `batch_id` and `slot` reshuffled each epoch."""
    all_epochs = explode(sequence(lit(epochs[0]), lit(epochs[-1])))
    sort_key = random_bits("shuffle", seed, "epoch", "node_idx")
    shuffled = with_shuffled_position(
        papers.withColumn("epoch", all_epochs), sort_key, ["epoch", *group_cols]
    )
    return _assign_batch_slots(shuffled, batch_size)


def assign_shards(papers: DataFrame, n_shards: int) -> DataFrame:
    """Add `shard`, splitting papers into equal-sized node_idx ranges; the remainder gets null."""
    numbered = with_sorted_position(papers, ["node_idx"])
    shard_size = papers.count() // n_shards
    position = col("position")
    shard = when(
        position < shard_size * n_shards,
        floor_div(position, max(shard_size, 1)).cast("int"),
    )
    return numbered.withColumn("shard", shard).drop("position")


def add_label_noise(
    encoded: DataFrame, rate: float = LABEL_NOISE, seed: int = 0
) -> DataFrame:
    """Add `perturbed`, true with probability `rate`, and `noisy_code`.

    `noisy_code` is a uniformly random class code for perturbed rows and `code` otherwise.
    """
    perturbed = random_uniform("perturb", seed, "node_idx") < rate
    replacement = (random_int_below(N_CLASSES, "noise", seed, "node_idx") + 1).cast(
        "int"
    )
    noisy_code = when(perturbed, replacement).otherwise(col("code"))
    return encoded.withColumns({"perturbed": perturbed, "noisy_code": noisy_code})
