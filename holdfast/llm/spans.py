"""Find, extract and replace text spans using only built-in Spark functions.

A span is a struct with a ``start`` and an exclusive ``end``, measured in code points. All functions operate on
arrays within a single row, in near-linear time in the text length and the number of spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The decoder strips a leading byte order mark, so prepend this one to preserve any BOM in the text itself.
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost non-overlapping matches of a Java regex, optionally filtered by the ``accepts`` predicate.

    ``needs`` is a cheaper prefilter regex that must match every text ``pattern`` matches. Other texts are skipped.
    """

    kind: str
    pattern: str
    needs: str | None = None
    accepts: Callable[[Column], Column] | None = None

    def find(self, text: Column) -> Column:
        """Return an array of ``kind``, ``start``, ``end`` and ``value`` structs. ``text`` must not be null."""

        def to_spans(matches: Column) -> Column:
            gaps = F.when(F.size(matches) > 0, F.split(text, self.pattern)).otherwise(
                matches
            )
            ends = prefix_scan(
                F.zip_with(
                    gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
                )
            )
            return F.zip_with(matches, F.slice(ends, 1, F.size(matches)), self._span)

        matches = F.regexp_extract_all(text, F.lit(self.pattern), 0)
        spans = let(
            (
                F.when(text.rlike(self.needs), matches).otherwise(F.array())
                if self.needs
                else matches
            ),
            to_spans,
        )
        return (
            F.filter(spans, lambda span: self.accepts(span["value"]))
            if self.accepts
            else spans
        )

    def _span(self, value: Column, end: Column) -> Column:
        return make_struct(
            kind=F.lit(self.kind), start=end - F.length(value), end=end, value=value
        )


def make_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute running sums or maxima of non-negative numbers, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return let(numbers, scan)


def find_all(text: Column, detectors: Sequence[Detector]) -> Column:
    """Concatenate the spans found by each detector, in detector order."""
    return F.concat(*(detector.find(text) for detector in detectors))


def sort_spans(
    spans: Column,
    key: Callable[[Column], Sequence[Column]] = lambda span: [span["start"]],
) -> Column:
    keyed = F.transform(
        spans, lambda span: make_struct(key=F.array(*key(span)), span=span)
    )
    return F.sort_array(keyed)["span"]


def describe_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so ``text_between`` can slice it without scanning from the start."""
    return F.encode(F.make_valid_utf8(text), "UTF-32")


def text_between(utf32: Column, start: Column, end: Column) -> Column:
    start = F.greatest(start, F.lit(0))
    return F.decode(
        F.concat(
            F.lit(_UTF32_BOM), F.substring(utf32, 4 * start + 1, 4 * (end - start))
        ),
        "UTF-32",
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement(span, prev_end)``.

    Spans may overlap; ``prev_end`` is the maximum end offset of the preceding spans.
    """

    def rebuild(sorted_spans: Column, utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.concat(
                text_between(utf32, prev_end, span["start"]),
                replacement(span, prev_end),
            )

        suffix = text_between(utf32, F.array_max(max_ends), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def replace(sorted_spans: Column) -> Column:
        bindings = make_struct(
            points=code_points(text),
            reached=prefix_scan(sorted_spans["end"], F.greatest),
        )
        rebuilt = let(
            bindings,
            lambda bound: rebuild(sorted_spans, bound["points"], bound["reached"]),
        )
        return F.when(F.size(sorted_spans) > 0, rebuilt).otherwise(text)

    return let(sort_spans(spans), replace)
