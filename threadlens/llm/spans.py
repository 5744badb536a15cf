"""Find, format and replace text spans.

A span is a struct with ``kind``, ``start`` and ``end``. Offsets are zero-based code point
positions, and ``end`` is exclusive.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat_ws,
    size,
    transform,
    when,
)

from threadlens.llm.batches import arrow_type, map_texts, sanitize_text
from threadlens.support.workers import ship_package


class Span(NamedTuple):
    """Python representation of a span struct."""

    kind: str
    start: int
    end: int


class SpanFinder(NamedTuple):
    """A function that finds spans in a text, with its prefilter ``hint`` (see :func:`search`)."""

    hint: str
    find: Callable[[str], Iterable[NamedTuple]]


def search(
    text: Column | str, hint: str, find: Callable[[str], list], span_schema: str
) -> Column:
    """Apply ``find`` to each text and return an array of spans of type ``span_schema``.

    ``hint`` is an RE2 prefilter pattern that must match every text containing a span. Other texts
    are skipped in linear time, without being converted to Python strings.
    """
    layout = f"array<{span_schema}>"
    return map_texts(_search, layout, text, hint, find, arrow_type(layout))


def _search(
    texts: pa.Array, hint: str, find: Callable, layout: pa.DataType
) -> pa.Array:
    hits = pc.match_substring_regex(texts, hint).to_pylist()
    return pa.array(
        [find(text.as_py()) if hit else [] for text, hit in zip(texts, hits)], layout
    )


def coverage_mask(length: int, bounds: Iterable[tuple[int, int]]) -> np.ndarray:
    """Return a boolean mask of the text positions within any of the (start, end) ``bounds``."""
    covered = np.zeros(length, bool)
    for start, end in bounds:
        covered[start:end] = True
    return covered


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Keep the ``spans`` whose kind is in ``kinds``, preserving order."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format ``spans`` as a comma-separated list of ``kind:start:end``."""
    parts = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(parts, ",")


def replace(
    text: Column,
    spans: Column,
    template: str,
    hint: str | None = None,
    find: Callable[[str], Iterable[NamedTuple]] = lambda _: (),
) -> Column:
    """Replace each span in ``text`` with ``template``, which may contain a ``{kind}`` placeholder.

    Given a prefilter ``hint`` (see :func:`search`), the spans returned by ``find`` are replaced
    too. Overlapping spans are merged and take the kind of the earliest, with ties going to the
    longest. A text with no spans and no ``hint`` match, including null, is returned unchanged and
    is not sent to Python.
    """
    ship_package(SparkSession.active())

    def rewrite_text(
        original: str | None, input_spans: list[dict] | None
    ) -> str | None:
        all_spans = (
            [*(input_spans or ()), *(span._asdict() for span in find(original))]
            if original
            else []
        )
        return _replace_spans(original, all_spans, template) if all_spans else None

    @arrow_udf("string")
    def rewrite(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists)
        return pa.array(
            [rewrite_text(t.as_py(), s.as_py()) for t, s in pairs], pa.string()
        )

    needs_rewrite = (size(spans) > 0) | (text.rlike(hint) if hint else False)
    return coalesce(rewrite(when(needs_rewrite, sanitize_text(text)), spans), text)


def _replace_spans(text: str, spans: list[dict], template: str) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], template.format_map(span)]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
