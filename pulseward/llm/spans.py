"""Text spans and the regex rules that find them. Offsets are in code points, and end offsets are exclusive."""

import re
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: int, end: int>>"
ARROW_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Rule(NamedTuple):
    """Regex rule that extracts ``group`` from each leftmost, non-overlapping match that passes ``accepts``.

    ``hint`` is an RE2 prefilter that must match every text with a finding. It lets most texts skip the slower search.
    """

    kind: str
    pattern: re.Pattern
    accepts: Callable[[re.Match], object]
    hint: str
    group: int = 0


def find_spans(texts: pa.Array, rules: Sequence[Rule]) -> list[list[Span]]:
    """Return the matching spans for each text, ordered by rule and then by start offset."""
    spans_per_text = [[] for _ in range(len(texts))]
    for rule in rules:
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.hint)
        ).to_pylist():
            matches = filter(rule.accepts, rule.pattern.finditer(texts[index].as_py()))
            spans_per_text[index] += [
                Span(rule.kind, *match.span(rule.group)) for match in matches
            ]
    return spans_per_text


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans and merge those that overlap, keeping the kind of the first span in each group."""
    merged = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(span.end, merged[-1].end))
        else:
            merged.append(span)
    return merged


def coverage_fractions(
    spans: Sequence[Span], covering_spans: Sequence[Span]
) -> list[float]:
    """Return the fraction of each span that is covered by ``covering_spans``."""
    is_covered = bytearray(max((span.end for span in covering_spans), default=0))
    for span in covering_spans:
        is_covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return [
        is_covered.count(1, span.start, span.end) / (span.end - span.start)
        for span in spans
    ]


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Filter an array of spans to the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format an array of spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in Span._fields))
        ),
        ",",
    )
