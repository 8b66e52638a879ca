"""Scan for secrets using an inverted trigram index.

The index is partitioned by document, as in search engines: a *segment* holds up to 256 documents
and the posting lists of all their trigrams. A rule's Boolean trigram query is evaluated by
intersection and union of posting lists, and its regex runs only on the resulting candidates. A rule
without required trigrams runs on every document. There is no shuffle, so frequent trigrams cannot
become hot keys.

`find_secrets` indexes and searches in one pass. `index_documents` returns the index, which can be
persisted and queried later with new rules using `search_index`.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nodeprop.llm.arrays import (
    Batches,
    list_array,
    pack_arrays,
    to_python_list,
    get_string_buffers,
    rebatch_by_size,
    unpack_arrays,
)
from nodeprop.llm.frames import select_id_and_text
from nodeprop.llm.trigram_queries import AllOf, AnyOf, Query, trigram_query

# A document's index within its segment must fit in one byte.
DOCUMENTS_PER_SEGMENT = 256

_FINDINGS_SCHEMA = """
    doc_id long,
    spans array<struct<kind: string, start: int, end: int, secret_start: int, secret_end: int>>
"""
_SPAN_OFFSET_FIELDS = dict.fromkeys(
    ("start", "end", "secret_start", "secret_end"), pa.int32()
)
_SPANS_TYPE = pa.list_(pa.struct({"kind": pa.string(), **_SPAN_OFFSET_FIELDS}))


@dataclass(frozen=True)
class Rule:
    """A secret detection rule.

    Matches are leftmost and non-overlapping. A match is reported if its secret, capture group
    `group`, has at least `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
# The base rules plus other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]*+-----END [A-Z ]+-----",
    ),
    Rule("github_token", "gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", "AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)@", group=1, min_length=3),
)


@dataclass(frozen=True)
class Segment:
    """Documents and their index. Trigram i's posting list is postings[offsets[i] : offsets[i + 1]]."""

    doc_ids: pa.Array
    texts: pa.Array
    trigrams: np.ndarray
    offsets: np.ndarray
    postings: np.ndarray

    @classmethod
    def build(cls, doc_ids: pa.Array, texts: pa.Array) -> "Segment":
        data, text_offsets = get_string_buffers(pc.ascii_lower(texts))
        doc_indices = np.repeat(
            np.arange(len(texts), dtype=np.uint8), np.diff(text_offsets)
        )
        entries = np.stack(
            [doc_indices[2:], data[2:], data[1:-1], data[:-2]], axis=1
        ).view("<u4")
        entries = np.sort(entries.ravel()[doc_indices[2:] == doc_indices[:-2]])
        entries = entries[_find_run_starts(entries)]
        run_starts = _find_run_starts(entries >> 8)
        offsets = np.append(run_starts, len(entries)).astype(np.int32)
        return cls(
            doc_ids, texts, entries[run_starts] >> 8, offsets, entries.astype(np.uint8)
        )

    def candidates(self, query: Query) -> set[int]:
        """Return the segment-local indices of the documents that match the query."""
        if isinstance(query, AllOf):
            return set(range(len(self.texts))).intersection(
                *map(self.candidates, query.parts)
            )
        if isinstance(query, AnyOf):
            return set().union(*map(self.candidates, query.parts))
        trigram = np.uint32(int.from_bytes(query))
        start, stop = self.offsets[self.trigrams.searchsorted([trigram, trigram + 1])]
        return set(self.postings[start:stop].tolist())


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.append(len(sorted_values) > 0, sorted_values[1:] != sorted_values[:-1])
    )


def _build_segments(batches: Batches) -> Iterator[Segment]:
    for batch in rebatch_by_size(batches, n_rows=DOCUMENTS_PER_SEGMENT):
        yield Segment.build(batch["doc_id"], batch["text"])


def _search_segments(
    segments: Iterator[Segment], searches: list[tuple[Rule, re.Pattern, Query]]
) -> Batches:
    for segment in segments:
        encoded = to_python_list(segment.texts.cast(pa.binary()))
        texts = [text.decode(errors="replace") for text in encoded]
        spans_by_doc = [[] for _ in texts]
        for rule, pattern, query in searches:
            for doc_idx in segment.candidates(query):
                spans_by_doc[doc_idx] += [
                    (rule.kind, *match.span(), *match.span(rule.group))
                    for match in pattern.finditer(texts[doc_idx])
                    if len(match[rule.group] or "") >= rule.min_length
                ]
        sorted_spans = [
            sorted(spans, key=lambda span: span[1]) for spans in spans_by_doc
        ]
        yield pa.record_batch(
            {"doc_id": segment.doc_ids, "spans": pa.array(sorted_spans, _SPANS_TYPE)}
        )


def _make_search_fn(rules: Sequence[Rule]):
    patterns = [re.compile(rule.pattern) for rule in rules]
    return partial(
        _search_segments,
        searches=list(zip(rules, patterns, map(trigram_query, patterns))),
    )


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return doc_id and the matched spans for each row of `docs`, with spans sorted by start, then rule.

    Each span has a `kind`, the `start` and `end` of the full match in code points, and the offsets
    of the secret within it. Texts are scanned in full regardless of length; null and empty texts
    have no spans. Rows are scanned independently, so null and duplicate doc_ids pass through, and
    empty input produces no rows. Other columns are ignored.
    """
    search = _make_search_fn(rules)
    return select_id_and_text(docs).mapInArrow(
        lambda batches: search(_build_segments(batches)), _FINDINGS_SCHEMA
    )


def index_documents(docs: DataFrame) -> DataFrame:
    """Build a rule-independent index with one row per segment: doc_ids, texts and postings."""

    def serialize_segments(batches: Batches) -> Batches:
        for segment in _build_segments(batches):
            index = pack_arrays(
                trigrams=segment.trigrams,
                offsets=segment.offsets,
                postings=segment.postings,
            )
            yield pa.record_batch(
                {
                    "doc_ids": list_array([0, len(segment.texts)], segment.doc_ids),
                    "texts": list_array([0, len(segment.texts)], segment.texts),
                    "postings": [index],
                }
            )

    return select_id_and_text(docs).mapInArrow(
        serialize_segments, "doc_ids array<long>, texts array<string>, postings binary"
    )


def search_index(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Search an index built by `index_documents`, returning the same output as `find_secrets`."""

    def deserialize_segments(batches: Batches) -> Iterator[Segment]:
        for batch in batches:
            for ids, texts, postings in zip(
                batch["doc_ids"], batch["texts"], batch["postings"]
            ):
                yield Segment(
                    ids.values, texts.values, **unpack_arrays(postings.as_py())
                )

    search = _make_search_fn(rules)
    return index.mapInArrow(
        lambda batches: search(deserialize_segments(batches)), _FINDINGS_SCHEMA
    )
