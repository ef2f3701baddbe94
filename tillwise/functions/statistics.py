"""Column expressions for exact statistical tests and deterministic random sampling."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    get,
    least,
    lit,
    log,
    log1p,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

_STIRLING_THRESHOLD = 16
# Upper bound on the error of Gosper's approximation of ``ln n!``, which is largest at n = 0.
_GOSPER_ERROR = 0.024
# Truncate the geometric series once its terms fall below exp(-50) times the first term.
_TAIL_LOG_PRECISION = 50


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in (0, 1) that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def fisher_log10_p(joint: Column, left: Column, right: Column, total: int) -> Column:
    """Return log10 of the one-sided Fisher exact p-value for co-occurrence in at least ``joint`` baskets.

    Only defined when ``joint`` exceeds its expected value. The tail terms then decay at least
    geometrically, which bounds the number of terms needed for double precision.
    """
    joint, left, right = (count.cast("double") for count in (joint, left, right))

    def next_term_ratio(overlap: Column) -> Column:
        return (
            (left - overlap)
            * (right - overlap)
            / ((overlap + 1) * (total - left - right + overlap + 1))
        )

    terms_needed = try_divide(lit(_TAIL_LOG_PRECISION), -log(next_term_ratio(joint)))
    num_terms = ceil(least(left - joint, right - joint, terms_needed))
    normalised_tail = aggregate(
        sequence(num_terms, lit(0)),
        lit(0.0),
        lambda acc, step: 1 + next_term_ratio(joint + step) * acc,
    )
    divergence, margins, cells = _table(joint, left, right, total)
    log_pmf = (
        divergence
        + _sum_stirling_remainders(*margins)
        - _sum_stirling_remainders(lit(float(total)), *cells)
    )
    return (log_pmf + log(normalised_tail)) / math.log(10)


def fisher_log10_lower_bound(
    joint: Column, left: Column, right: Column, total: int
) -> Column:
    """Return a cheap lower bound on ``fisher_log10_p``: Gosper's estimate of the first tail term minus its error."""
    divergence, margins, cells = _table(
        *(count.cast("double") for count in (joint, left, right)), total
    )
    numerator, denominator = (
        math.prod(math.pi * (2 * n + 1 / 3) for n in counts)
        for counts in (margins, [total, *cells])
    )
    return (
        divergence + log(numerator / denominator) / 2 - _GOSPER_ERROR * 9
    ) / math.log(10)


def _table(
    joint: Column, left: Column, right: Column, total: int
) -> tuple[Column, list[Column], list[Column]]:
    """Return the leading log-probability term, margins and cells of a 2x2 contingency table.

    The term uses deviations from the expected counts to avoid catastrophic cancellation between huge factorials.
    """
    excess = joint - left * right / total
    cells = [joint, left - joint, right - joint, total - left - right + joint]
    row_totals = [left, total - left]
    col_totals = [right, total - right]
    expected = [
        row_total * col_total / total
        for row_total in row_totals
        for col_total in col_totals
    ]

    def cell_term(cell: Column, mean: Column, deviation: Column) -> Column:
        log_ratio = when(mean < cell / 2, log(mean / cell)).otherwise(
            log1p(deviation / cell)
        )
        return when(cell > 0, cell * log_ratio).otherwise(0.0)

    return (
        sum(map(cell_term, cells, expected, [-excess, excess, excess, -excess])),
        row_totals + col_totals,
        cells,
    )


def _sum_stirling_remainders(*counts: Column) -> Column:
    """Sum ``ln n! - (n ln n - n)`` over the counts."""
    exact = [0.0] + [
        math.lgamma(n + 1) - n * math.log(n) + n for n in range(1, _STIRLING_THRESHOLD)
    ]

    def remainder(n: Column) -> Column:
        series = (
            1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / (n * n)) / (n * n)) / (n * n)
        ) / n
        return when(n < _STIRLING_THRESHOLD, get(lit(exact), n.cast("int"))).otherwise(
            log(2 * math.pi * n) / 2 + series
        )

    return aggregate(array(*counts), lit(0.0), lambda acc, n: acc + remainder(n))
