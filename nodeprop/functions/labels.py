"""Expressions over the `label` and `split` columns of the papers table."""

from pyspark.sql import Column
from pyspark.sql.functions import char, col, when

from nodeprop.domain import HIDDEN_LABEL_CODE, N_CLASSES


def is_labelled() -> Column:
    """Check whether `label` is a valid class index. Never returns null."""
    return col("label").isNotNull() & col("label").between(0, N_CLASSES - 1)


def in_split(*splits: str) -> Column:
    """Check whether `split` exactly matches one of `splits`. Never returns null."""
    return col("split").isNotNull() & col("split").isin(*splits)


def is_labelled_in_split(*splits: str) -> Column:
    return is_labelled() & in_split(*splits)


def encode_label(is_visible: Column, hidden_code: int = HIDDEN_LABEL_CODE) -> Column:
    """Encode `label` as a model input. `hidden_code=0` distinguishes hidden labels from class 0."""
    return when(is_visible, col("label") + 1).otherwise(hidden_code)


def label_to_letter(label: Column) -> Column:
    """Map a class index to a letter: 0 to A, 1 to B, and so on."""
    return char(label + ord("A"))
