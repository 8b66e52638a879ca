"""Expressions over array columns: feature vectors and class scores."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    exp,
    get,
    lit,
    log,
    log1p,
    size,
    struct,
)

from nodeprop.domain import LOSS_DAMPING


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. False for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_valid_vector(vector: Column, width: int) -> Column:
    """Check whether a float vector has exactly `width` elements, all finite. Never returns null.

    Avoids higher-order functions to stay in whole-stage codegen: `array_max` detects NaN and
    infinity, and `array_contains` returns null instead of false when an element is null.
    """
    has_negative_infinity = array_contains(vector, lit(-math.inf).cast("float"))
    is_valid = (
        (size(vector) == width) & is_finite(array_max(vector)) & ~has_negative_infinity
    )
    return coalesce(is_valid, lit(False))


def coalesce_to_zeros(vector: Column, width: int) -> Column:
    return coalesce(vector, array_repeat(lit(0).cast("float"), width))


def empty_long_array() -> Column:
    """Return an empty long array. Spark's Arrow writer is very slow on long runs of null arrays."""
    return array().cast("array<bigint>")


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the largest score. Ties resolve to the lowest index."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def cross_entropy(logits: Column, label: Column) -> Column:
    """Return logsumexp(logits) - logits[label], numerically stable for logits of any magnitude."""
    initial = struct(
        array_max(logits).cast("double").alias("peak"), lit(0.0).alias("total")
    )
    log_sum_exp = aggregate(
        logits,
        initial,
        lambda acc, logit: acc.withField(
            "total", acc["total"] + exp(logit - acc["peak"])
        ),
        lambda acc: log(acc["total"]),
    )
    return log_sum_exp + (array_max(logits).cast("double") - get(logits, label))


def damped_loss(cross_entropy_loss: Column) -> Column:
    """Compute a paper's training loss from its cross-entropy."""
    return log1p(cross_entropy_loss / LOSS_DAMPING)
