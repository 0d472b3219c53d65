"""Column expressions for text and text spans. All are evaluated in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtally.functions.basics import ColumnOrName, as_column

# Words are split on ASCII whitespace. Terms are also split on ASCII punctuation and control codes.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Use a positive character class: Java is several times slower with a negated class of three ranges.
TERM_PATTERN = "[a-z0-9\x80-\U0010ffff]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    Spark re-evaluates an expression inside a higher-order function for every array element, which
    makes the cost quadratic on long texts.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text into words without normalising them. Null returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    return F.size(words(text)).cast("long")


def terms(text: ColumnOrName) -> Column:
    """Split text into terms, lowercasing ASCII letters. Null returns an empty array."""
    return F.regexp_extract_all(
        _ascii_lower(null_to_empty(text)), F.lit(TERM_PATTERN), 0
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged.

    ``translate`` allocates a string per character. ``lower`` is fast but also changes non-ASCII
    letters, so it is applied only to ASCII segments that start with an uppercase letter.
    """

    def lower_segment(segment: Column) -> Column:
        starts_uppercase = F.ascii(segment).between(ord("A"), ord("Z"))
        return F.when(starts_uppercase, F.lower(segment)).otherwise(segment)

    segments = F.regexp_extract_all(text, F.lit(r"[A-Z]\p{ASCII}*|[^A-Z]+"), 0)
    return F.array_join(F.transform(segments, lower_segment), "")


def array_sum(values: Column, dtype: str = "long") -> Column:
    return F.aggregate(values, F.lit(0).cast(dtype), lambda acc, x: acc + x)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open interval ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent intervals into sorted, disjoint spans.

    With starts and ends sorted independently, there is a gap wherever ``starts[i]`` is greater
    than ``ends[i - 1]``.
    """

    def merge(starts: Column, ends: Column) -> Column:
        new_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        last = F.size(ends) - 1
        new_ends = F.filter(
            ends, lambda end, i: (i == last) | (F.get(starts, i + 1) > end)
        )
        return F.zip_with(new_starts, new_ends, span)

    return let(
        F.sort_array(starts), lambda s: let(F.sort_array(ends), lambda e: merge(s, e))
    )


def total_span_length(spans: ColumnOrName) -> Column:
    """Return the total length of already merged spans."""
    return array_sum(F.transform(spans, lambda s: s["end"] - s["start"]))


def slices_inside_spans(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Extract the substring at each UTF-8 byte span. A span may split a multibyte character."""

    def slice_bytes(content: Column, s: Column) -> Column:
        return content.substr(s["start"] + 1, s["end"] - s["start"]).cast("string")

    utf8 = null_to_empty(text).cast("binary")
    return let(
        utf8, lambda content: F.transform(spans, lambda s: slice_bytes(content, s))
    )


def slices_outside_spans(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Extract the substrings before, between and after merged UTF-8 byte spans."""
    spans = as_column(spans)
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(null_to_empty(text))))
    return slices_inside_spans(text, F.zip_with(starts, ends, span))


def remove_spans(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Remove merged byte spans, which must align with character boundaries. Preserves nulls."""
    return F.when(
        as_column(text).isNotNull(), F.array_join(slices_outside_spans(text, spans), "")
    )
