"""Extract regex matches and their offsets using only built-in column functions.

Offsets are zero-based code point positions, and end offsets are exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding re-evaluation per array element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def regex_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Return the leftmost non-overlapping matches, or an empty array for null text.

    `pattern` must not produce zero-length matches. Each match has `start`, `end` and `value`, plus
    up to `context_chars` characters of context in `before` and `after`. Context stops at the
    adjacent matches.
    """

    def build_structs(matches: Column, gaps: Column) -> Column:
        end_deltas = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            _prefix_sums(end_deltas),
            lambda end, i: F.struct(
                (end - F.length(matches[i])).cast("long").alias("start"),
                end.cast("long").alias("end"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_structs(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def span_list(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling; appending one at a time would be quadratic."""

    def add_shifted(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: x + F.when(i >= stride, acc[i - stride]).otherwise(0)
        )

    levels = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
    return F.aggregate(levels, values, add_shifted)
