"""Find and mask personal data by weak supervision, with SQL functions only.

A first pass learns given names for the gazetteer. A second counts how often each pattern of votes
and shape occurs in the whole corpus. That table has a fixed bound (finders x 3 ** labelers x
shapes), so the labelers' reliabilities and the final span classifier are fitted on it directly. A
third pass applies the classifier as a column expression. No Python runs on the executors, and texts
are shuffled only for a very large gazetteer.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, inline, lit, struct, transform

from nodeprop.llm.frames import unwrap_row
from nodeprop.llm.gazetteer import build_gazetteer, with_name_predicate
from nodeprop.llm.label_model import PRIOR_RELIABILITY, PRIOR_SHARE, LabelModel
from nodeprop.llm.labelers import (
    DETECTORS,
    LABELERS,
    SHAPE_CARDINALITIES,
    candidate_spans,
)
from nodeprop.llm.logistic import fit_ridge, logit
from nodeprop.llm.spans import let, mask_spans, prefix_scan, sort_spans

logger = logging.getLogger(__name__)

PII_KINDS = tuple(dict.fromkeys(finder.kind for finder in DETECTORS))


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights for a candidate's finder, its votes and its shape."""

    reliabilities: dict[str, float]
    finder_weights: list[float]
    vote_weights: list[float]
    shape_weights: list[list[float]]

    @classmethod
    def fit(cls, docs: DataFrame, names: DataFrame | None = None) -> "SpanClassifier":
        """Learn from all candidates in `docs`, without labels. With none, the priors remain."""
        return cls._fit(*_with_candidates(docs, names))

    @classmethod
    def _fit(cls, docs: DataFrame, candidates: Column) -> "SpanClassifier":
        patterns = (
            docs.select(inline(candidates)).groupBy("finder", "votes", "shape").count()
        )
        rows = sorted(
            [n, by, *votes, *shape] for by, votes, shape, n in patterns.collect()
        )
        table = np.array(rows, np.int64).reshape(
            -1, 2 + len(LABELERS) + len(SHAPE_CARDINALITIES)
        )
        counts, finders = table[:, :2].T
        votes, shapes = np.split(table[:, 2:], [len(LABELERS)], axis=1)

        # Only a second opinion tells whether a vote is right. Lone votes would wear a labeler's
        # reliability down as the corpus grows, because shares are bounded.
        is_compared = np.count_nonzero(votes, axis=1) > 1
        model = LabelModel.fit(finders, votes, counts * is_compared, len(DETECTORS))
        reliabilities = dict(zip(LABELERS, model.reliabilities.tolist()))
        logger.info(
            "reliabilities from %d candidate spans: %s", counts.sum(), reliabilities
        )

        blocks = [np.eye(len(DETECTORS))[finders], votes]
        blocks += [
            np.eye(size)[values] for size, values in zip(SHAPE_CARDINALITIES, shapes.T)
        ]
        widths = [block.shape[1] for block in blocks]
        priors = [logit(PRIOR_SHARE), logit(PRIOR_RELIABILITY)] + [0] * len(
            SHAPE_CARDINALITIES
        )
        start = np.repeat(priors, widths)
        weights = fit_ridge(
            np.hstack(blocks), model.posterior(finders, votes), counts, start
        )
        parts = np.split(weights, np.cumsum(widths)[:-1])
        of_finder, of_vote, *of_shape = (part.tolist() for part in parts)
        return cls(reliabilities, of_finder, of_vote, of_shape)

    def chance(self, candidate: Column) -> Column:
        odds = lit(self.finder_weights)[candidate["finder"]]
        for number, weight in enumerate(self.vote_weights):
            odds += weight * candidate["votes"][number]
        for number, weights in enumerate(self.shape_weights):
            odds += lit(weights)[candidate["shape"][number]]
        return 1 / (1 + exp(-odds))


def _with_candidates(
    docs: DataFrame, names: DataFrame | None
) -> tuple[DataFrame, Column]:
    """The wrapped `docs`, and the expression for their candidate spans."""
    rows, has_name = with_name_predicate(
        docs, build_gazetteer(docs) if names is None else names
    )
    return rows, candidate_spans(col("text"), has_name)


def _select_pii_spans(
    rows: DataFrame,
    candidates: Column,
    classifier: SpanClassifier | None,
    threshold: float,
) -> Column:
    classifier = classifier or SpanClassifier._fit(rows, candidates)

    def judge(candidate: Column) -> Column:
        finder = candidate["finder"]
        well_formed = candidate["votes"][LABELERS.index("format")] > 0
        return struct(
            lit([each.kind for each in DETECTORS])[finder].alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            (lit([each.base for each in DETECTORS])[finder] & well_formed).alias(
                "base"
            ),
            classifier.chance(candidate).alias("chance"),
        )

    def without_nested(spans: Column) -> Column:
        return let(
            prefix_scan(spans["end"], greatest),
            lambda reach: F.filter(
                spans, lambda s, at: s["base"] | (s["end"] > reach[at])
            ),
        )

    judged = transform(candidates, judge)
    accepted = F.filter(
        judged, lambda span: span["base"] | (span["chance"] > threshold)
    )
    ordered = sort_spans(
        accepted, lambda s: s["start"], lambda s: -s["end"], lambda s: ~s["base"]
    )
    return let(ordered, without_nested)


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = 0.5,
    names: DataFrame | None = None,
) -> DataFrame:
    """Add or replace `spans`: kind, start, end (code points), base and chance, ordered by start.

    Base spans always count: mail addresses, IPv4 addresses, card numbers of 16 to 19 digits that
    pass Luhn's test, and international phone numbers of 8 to 15 digits. Other candidates count if
    their chance exceeds `threshold` and they lie within no other span. Without a `classifier`, one
    is fitted on `docs`. `names` is the gazetteer, by default `gazetteer.given_names` of `docs`.

    Null and empty texts have no spans, and a text of any length is searched whole. Only `text` is
    read, so nulls elsewhere and repeated rows pass through. An empty table gives an empty result.
    """
    rows, candidates = _with_candidates(docs, names)
    return unwrap_row(
        rows, spans=_select_pii_spans(rows, candidates, classifier, threshold)
    )


def mask_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = 0.5,
    names: DataFrame | None = None,
) -> DataFrame:
    """Replace the spans of `find_personal_data` in `text` by their kind, as in [EMAIL].

    Overlapping spans become one mask, named after the first. A null text stays null.
    """
    rows, candidates = _with_candidates(docs, names)
    spans = _select_pii_spans(rows, candidates, classifier, threshold)
    masked = let(spans, lambda found: mask_spans(col("text"), found))
    columns = (
        masked if name.lower() == "text" else col("row")[name] for name in docs.columns
    )
    return rows.select(
        *(column.alias(name) for column, name in zip(columns, docs.columns))
    )
