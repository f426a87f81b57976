"""Column expressions for finding and replacing text spans.

Positions are zero-based code point offsets, and a span's ``end`` is exclusive. Runtime is roughly
linear in the length of the text, regardless of the number of spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from macrotide.llm.columns import let, prefix_scan

Slicer = Callable[[Column, Column], Column]

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each leftmost match of ``pattern``.

    The pattern must never produce an empty match.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(matches, prefix_scan(lengths, operator.add), build_span)

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        return F.struct(start.alias("start"), end.alias("end"), match.alias("value"))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def with_slicer(text: Column, body: Callable[[Slicer], Column]) -> Column:
    """Evaluate ``body(slicer)``, where ``slicer(start, end)`` returns a substring of ``text``.

    ``substring`` would scan from the start of the text for every slice. Encoding the text as
    fixed-width UTF-32 allows random access instead.
    """

    def apply_body(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = F.substring(
                utf32_bytes, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), part), "UTF-32")

        return body(slice_text)

    return let(F.encode(F.make_valid_utf8(text), "UTF-32"), apply_body)


def rewrite(
    text: Column, spans: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    """Replace each of the sorted ``spans`` in ``text`` with ``replace(span, length)``.

    When spans overlap, ``length`` counts only the part not covered by earlier spans. Fully
    covered spans are skipped.
    """

    def join_segments(slicer: Slicer, ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            length = span["end"] - F.greatest(span["start"], ends[i])
            return F.when(
                length > 0,
                F.concat(slicer(ends[i], span["start"]), replace(span, length)),
            )

        tail = slicer(F.element_at(ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    running_max_ends = prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)
    rewritten = with_slicer(
        text,
        lambda slicer: let(running_max_ends, lambda ends: join_segments(slicer, ends)),
    )
    return F.when(F.size(spans) == 0, text).otherwise(rewritten)
