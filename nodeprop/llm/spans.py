"""Column expressions for arrays of spans: structs with a 0-based `start` and an exclusive `end`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often or where `body` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running aggregate of an integer array under `combine`.

    Appending copies the array, so the result is built in chunks.
    """

    def append_next(acc: Column, x: Column) -> Column:
        return concat(acc, array(combine(element_at(acc, -1), x)))

    def scan(values: Column) -> Column:
        def append_chunk(chunks: Column, start: Column) -> Column:
            carry = F.slice(element_at(chunks, -1), -1, 1)
            results = aggregate(F.slice(values, start, _CHUNK_SIZE), carry, append_next)
            return concat(chunks, array(F.slice(results, 2, _CHUNK_SIZE)))

        chunk_starts = sequence(
            lit(1), greatest(F.size(values), lit(1)), lit(_CHUNK_SIZE)
        )
        initial = array(array(lit(0))).cast("array<array<int>>")
        return flatten(aggregate(chunk_starts, initial, append_chunk))

    return let(numbers, scan)


def merge_overlaps(spans: Column) -> Column:
    """Merge overlapping spans, given sorted by start. Other fields come from each group's first span."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        def merge_groups(group_starts: Column) -> Column:
            def merge_group(group_start: Column, group_idx: Column) -> Column:
                group_end = coalesce(
                    get(group_starts, group_idx + 1), F.size(sorted_spans)
                )
                return sorted_spans[group_start].withField("end", max_ends[group_end])

            return transform(group_starts, merge_group)

        start_markers = transform(
            sorted_spans, lambda span, i: when(span["start"] >= max_ends[i], i)
        )
        return let(F.filter(start_markers, lambda i: i.isNotNull()), merge_groups)

    return let(
        spans,
        lambda bound: let(
            prefix_scan(bound["end"], greatest), lambda ends: merge(bound, ends)
        ),
    )


def map_span_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(start, size)` to the gap before each disjoint span and the gap after the last."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length))
    return zip_with(starts, ends, lambda start, end: func(start, end - start))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with their `kind`, e.g. [EMAIL]. Spans are in code points and sorted by start."""
    # UTF-32 is fixed-width, so a substring can be located without scanning from the start of the
    # text. Prepending a byte order mark keeps the decoder from stripping a substring's own.
    byte_order_mark = lit(b"\x00\x00\xfe\xff")

    def apply_masks(utf32: Column, merged: Column) -> Column:
        def decode_slice(start: Column, size: Column) -> Column:
            code_points = substring(utf32, 4 * start + 1, 4 * size)
            return decode(concat(byte_order_mark, code_points), "UTF-32")

        def append_mask(gap_text: Column, kind: Column) -> Column:
            return concat_ws("", gap_text, concat(lit("["), upper(kind), lit("]")))

        gap_texts = map_span_gaps(merged, F.length(text), decode_slice)
        return array_join(zip_with(gap_texts, merged["kind"], append_mask), "")

    masked_text = let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            merge_overlaps(spans), lambda merged: apply_masks(utf32, merged)
        ),
    )
    return when(F.size(spans) > 0, masked_text).otherwise(text)


def sort_spans(spans: Column, *keys: Callable[[Column], Column]) -> Column:
    """Sort spans in ascending order by the given key functions."""

    def add_sort_keys(span: Column) -> Column:
        key_columns = (key(span).alias(f"key{i}") for i, key in enumerate(keys))
        return struct(*key_columns, span.alias("span"))

    return sort_array(transform(spans, add_sort_keys))["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of kind:start:end entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
