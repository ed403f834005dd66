"""Column expressions for locating regex matches and replacing spans in text.

A span is a struct with ``kind``, ``start`` and ``end``, in code points with the end exclusive.
All expressions operate on a single row and run in roughly linear time in the text length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

CONTEXT_CHARS = 40

_MARK = "\x01"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers, doubling the stride at each step."""
    strides = transform(
        sequence(lit(0), log2(size(values) + 1).cast("int")),
        lambda power: call_function("shiftleft", lit(1), power),
    )

    def apply_stride(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return aggregate(strides, values, apply_stride)


def split_at_matches(text: Column, pattern: str) -> Column:
    """Split text into segments alternating between unmatched text and matches.

    Matches are leftmost and non-overlapping. The pattern must treat the control characters U+0001
    and U+0002 alike.
    """
    sanitized = replace(text, lit(_MARK), lit("\x02"))
    return split(regexp_replace(sanitized, pattern, f"{_MARK}$0{_MARK}"), _MARK)


def locate_matches(segments: Column, kind: Column) -> Column:
    """Convert the matches in ``segments`` to spans, with their ``value`` and context.

    The ``before`` and ``after`` context never extends into neighbouring matches.
    """

    def build_spans(end_offsets: Column) -> Column:
        match_indices = F.filter(
            sequence(lit(0), size(segments) - 1), lambda i: i % 2 == 1
        )
        return transform(
            match_indices,
            lambda i: struct(
                kind.alias("kind"),
                end_offsets[i - 1].alias("start"),
                end_offsets[i].alias("end"),
                segments[i].alias("value"),
                right(segments[i - 1], lit(CONTEXT_CHARS)).alias("before"),
                left(segments[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    end_offsets = bind_once(
        transform(segments, length),
        lambda sizes: prefix_scan(sizes, lambda a, b: a + b),
    )
    return bind_once(end_offsets, build_spans)


def with_running_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(spans, max_ends)``, where ``max_ends[i]`` is the maximum end before index ``i``.

    Spans must be sorted by start.
    """

    def apply_with_max_ends(bound_spans: Column) -> Column:
        max_ends = prefix_scan(array_prepend(bound_spans["end"], 0), greatest)
        return bind_once(
            max_ends, lambda bound_max_ends: func(bound_spans, bound_max_ends)
        )

    return bind_once(spans, apply_with_max_ends)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``, merging overlaps. Spans must be sorted by start."""

    def rewrite(characters: Column, bound_spans: Column, max_ends: Column) -> Column:
        def build_segment(start: Column, i: Column) -> Column:
            span = get(bound_spans, i)
            gap_length = coalesce(span["start"], size(characters)) - start
            label = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                gap_length >= 0,
                concat_ws("", F.slice(characters, start + 1, gap_length), label),
            )

        return array_join(transform(max_ends, build_segment), "")

    rewritten = bind_once(
        split(text, ""),
        lambda chars: with_running_max_end(
            spans, lambda s, ends: rewrite(chars, s, ends)
        ),
    )
    return when(size(spans) > 0, rewritten).otherwise(text)
