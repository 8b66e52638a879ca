"""Mix data sources to target weights using balanced sampling.

A source's sampling rate (target divided by size) is the expected number of copies of each of its
documents. The integer part of the rate is applied deterministically. The fractional part is sampled
with the cube method, so each source's word and document counts match their expected values in every
sample, not just on average.

The flight phase runs in parallel on random groups of bounded size. The few units left undecided are
regrouped and processed again until each source has one group, which then runs the landing phase.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from nodeprop.functions.draws import random_bits
from nodeprop.functions.integers import ceil_div
from nodeprop.llm.cube import MAX_LANDING_UNITS, run_flight_phase, run_landing_phase
from nodeprop.llm.frames import materialize, unwrap_row, wrap_row
from nodeprop.llm.words import count_words
from nodeprop.operators.numbering import with_sorted_position
from nodeprop.operators.skew import skew_join

_UNIT_SCHEMA = "key string, unit long, size long, chance double"


def _source_key() -> Column:
    """Return a non-null join key for `source` that sorts by code point, with null sources last."""
    return coalesce(concat(lit("0"), "source"), lit("1"))


def _unit_id() -> Column:
    return xxhash64("doc_id", "text")


def cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return source and weight, assigning weights round-robin in code point order (nulls last)."""
    sources = materialize(docs.select("source", _source_key().alias("key")).distinct())
    cycle_index = (col("position") % len(weight_cycle)).cast("int")
    weight = array(*(lit(float(weight)) for weight in weight_cycle))[cycle_index]
    return with_sorted_position(sources, ["key"]).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    group_units: int = 2000,
) -> DataFrame:
    """Compute how many copies of each row of `docs` to include in the mix.

    `budget` times the total word count is allocated to the sources in proportion to `weights`
    (source, weight). Each target is capped at `max_epochs` times the source size, and the excess is
    redistributed to the other sources. Returns doc_id, source, size (words), source_size, target,
    copies and the join keys for `apply_mix`. The result is deterministic and independent of
    partitioning.

    A null source is treated like any other. Sources with no weight or no words get no copies. A
    null text has size 0 and is sampled like the rest of its source. Rows with the same doc_id, text
    and source form one sampling unit and get the same number of copies. Other columns are ignored.
    """
    if group_units < 4 * MAX_LANDING_UNITS:
        raise ValueError(
            f"groups need at least {4 * MAX_LANDING_UNITS} units to make progress"
        )
    key = _source_key()
    unit = _unit_id()
    size = count_words(col("text"))
    doc_sizes = materialize(
        docs.select(
            "doc_id", "source", key.alias("key"), unit.alias("unit"), size.alias("size")
        )
    )
    targets = materialize(
        _compute_source_targets(doc_sizes, weights, budget, max_epochs)
    )
    units = doc_sizes.groupBy("key", "unit").agg(F.sum("size").alias("size"))
    inclusion_probs = targets.select("key", (col("rate") % 1).alias("chance")).filter(
        "chance > 0"
    )
    sampled = _balanced_sample(
        skew_join(units, inclusion_probs, ["key"], profile=doc_sizes), seed, group_units
    )

    extra_copies = sampled.select("key", "unit", lit(1).alias("extra"))
    plan = skew_join(
        doc_sizes.join(extra_copies, ["key", "unit"], "left"),
        targets,
        ["key"],
        profile=doc_sizes,
    )
    copies = (floor("rate") + coalesce("extra", lit(0))).cast("int").alias("copies")
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", copies, "key", "unit"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of `docs` unchanged, repeated the number of times given by `plan_mix`."""
    copy_counts = (
        plan.filter(col("copies") > 0).select("key", "unit", "copies").distinct()
    )
    keyed = wrap_row(docs, key=_source_key(), unit=_unit_id())
    joined = keyed.join(copy_counts.hint("shuffle_hash"), ["key", "unit"])
    return unwrap_row(joined.withColumn("copy", explode(sequence(lit(1), "copies"))))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Return key, source_size, target and rate for each source.

    Uses water-filling: the allocation per unit of weight increases as sources reach their caps.
    """
    # Decimal sums are order-independent, so every run computes identical rates.
    exact_weight = (
        F.max(greatest("weight", lit(0))).cast("decimal(28, 12)").alias("weight")
    )
    source_weights = weights.groupBy(_source_key().alias("key")).agg(exact_weight)
    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(source_weights, "key", "left").fillna({"weight": 0})
    )
    size = col("source_size")
    weight = col("weight")

    level, next_level = -1.0, 0.0
    while level < next_level:
        level = next_level
        is_capped = (weight > 0) & (level * weight >= max_epochs * size)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if uncapped_weight:
            next_level = (budget * total_size - max_epochs * capped_size) / float(
                uncapped_weight
            )

    target = least(level * weight, max_epochs * size).cast("double")
    rate = coalesce(try_divide(target, size), lit(0.0))
    return sources.select(
        "key", "source_size", target.alias("target"), rate.alias("rate")
    )


def _balanced_sample(units: DataFrame, seed: int, group_units: int) -> DataFrame:
    """Sample `units` (key, unit, size, chance) with the cube method, balanced within each key."""
    undecided = materialize(units)
    sampled = undecided.limit(0)
    for iteration in count():
        n_groups = ceil_div(F.count("*"), group_units).alias("n_groups")
        group_counts = materialize(undecided.groupBy("key").agg(n_groups))
        randomized = skew_join(
            undecided, group_counts, ["key"], profile=undecided
        ).withColumn("draw", random_bits(f"mix/{iteration}", seed, "unit"))
        assigned = randomized.withColumn("group", col("draw") % col("n_groups"))
        groups = assigned.repartition("key", "group").groupBy("key", "group")
        updated = materialize(
            groups.applyInArrow(_run_group_flight_phase, _UNIT_SCHEMA)
        )
        sampled = sampled.unionByName(updated.filter("chance = 1"))
        undecided = updated.filter("chance > 0 AND chance < 1")
        if undecided.isEmpty():
            return sampled


def _run_group_flight_phase(group: pa.Table) -> pa.Table:
    units = group.sort_by([("draw", "ascending"), ("unit", "ascending")])
    sizes = units["size"].to_numpy()
    rng = np.random.default_rng(units["draw"][0].as_py())
    inclusion_probs = run_flight_phase(units["chance"].to_numpy(), sizes, rng)
    if units["n_groups"][0].as_py() == 1:
        inclusion_probs = run_landing_phase(inclusion_probs, sizes)
    return units.select(["key", "unit", "size"]).append_column(
        "chance", pa.array(inclusion_probs)
    )
