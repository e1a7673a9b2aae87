"""Array expressions missing from Spark, designed to run in near-linear time in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUM_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array, computed in blocks."""

    def combine_blocks(values: Column, block_totals: Column) -> Column:
        def prefix_sum(_: Column, index: Column) -> Column:
            offset = index % _SUM_BLOCK
            prior_totals = F.slice(
                block_totals, 1, F.floor(index / _SUM_BLOCK).cast("int")
            )
            return total(prior_totals) + total(
                F.slice(values, index - offset + 1, offset + 1)
            )

        return F.transform(values, prefix_sum)

    def accumulate(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_SUM_BLOCK))
        block_totals = F.transform(
            starts, lambda start: total(F.slice(values, start, _SUM_BLOCK))
        )
        return let(block_totals, lambda totals: combine_blocks(values, totals))

    return let(numbers, accumulate)


def split_between(
    items: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split an array between each pair of adjacent elements that satisfies ``is_boundary``."""

    def slice_at(values: Column, bounds: Column) -> Column:
        ends = F.slice(bounds, 2, F.size(bounds) - 1)
        return F.transform(
            ends, lambda end, i: F.slice(values, bounds[i] + 1, end - bounds[i])
        )

    def split_array(values: Column) -> Column:
        size = F.size(values)
        bounds = F.filter(
            F.sequence(F.lit(0), size),
            lambda i: (i == 0)
            | (i == size)
            | is_boundary(F.get(values, i - 1), F.get(values, i)),
        )
        return let(bounds, lambda indices: slice_at(values, indices))

    return let(items, split_array)


def find_all(text: Column, pattern: str, context: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as an array of structs.

    ``start`` and ``end`` are zero-based code point offsets, with ``end`` exclusive. ``value`` is
    the matched text. ``before`` and ``after`` hold up to ``context`` surrounding characters,
    stopping at adjacent matches.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            running_totals(lengths),
            lambda end, i: F.struct(
                (end - F.length(values[i])).cast("int").alias("start"),
                end.cast("int").alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(context)).alias("before"),
                F.left(gaps[i + 1], F.lit(context)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
