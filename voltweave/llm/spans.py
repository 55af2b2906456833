"""Find and replace text spans using built-in Spark functions.

A span has a ``start`` and an exclusive ``end`` in code points. All functions run in time roughly
linear in the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running results of ``combine`` over an array of integers.

    Results are accumulated in chunks because each append copies the array.
    """

    def scan_step(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    def scan_in_chunks(numbers: Column) -> Column:
        def append_chunk(acc: Column, start: Column) -> Column:
            chunk = F.aggregate(
                F.slice(numbers, start, _CHUNK_SIZE), F.slice(acc, -1, 1), scan_step
            )
            return F.concat(acc, F.slice(chunk, 2, _CHUNK_SIZE))

        chunk_starts = F.sequence(F.lit(1), F.size(numbers) + 1, F.lit(_CHUNK_SIZE))
        return F.aggregate(
            chunk_starts, F.array(F.lit(0)).cast("array<int>"), append_chunk
        )

    return let(values, scan_in_chunks)


def find_regex_spans(text: Column, pattern: str) -> Column:
    """Return (start, end, value) for each leftmost non-overlapping match."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, pattern)).otherwise(matches)
        strides = F.zip_with(
            F.slice(gaps, 1, F.size(matches)),
            matches,
            lambda a, b: F.length(a) + F.length(b),
        )

        def build_span(value: Column, end: Column) -> Column:
            start = end - F.length(value)
            return F.struct(
                start.alias("start"), end.alias("end"), value.alias("value")
            )

        ends = F.slice(prefix_scan(strides, lambda a, b: a + b), 2, F.size(matches))
        return F.zip_with(matches, ends, build_span)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def encode_utf32(text: Column) -> Column:
    """Encode text at four bytes per code point so ``slice_utf32`` can slice without scanning."""
    return F.encode(text, "UTF-32")


def slice_utf32(encoded_text: Column, start: Column, end: Column) -> Column:
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
    bom = F.lit(b"\x00\x00\xfe\xff")
    segment = F.substring(encoded_text, 4 * start + 1, 4 * (end - start))
    return F.decode(F.concat(bom, segment), "UTF-32")


def running_max_end(spans: Column) -> Column:
    """Return the running maximum ``end`` before each of the sorted ``spans`` and after the last."""
    return prefix_scan(spans["end"], F.greatest)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted ``spans`` with its ``replacement``. Nested spans are dropped."""

    def rebuild_text(encoded: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, idx: Column) -> Column:
            replacement = F.when(span["end"] > max_ends[idx], span["replacement"])
            return F.concat(
                slice_utf32(encoded, max_ends[idx], span["start"]), replacement
            )

        tail = slice_utf32(encoded, F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    replaced = let(
        encode_utf32(text),
        lambda encoded: let(
            running_max_end(spans), lambda ends: rebuild_text(encoded, ends)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
