"""Support thresholds and interest measures for association rules."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, try_divide, when

# Rule measures, in the column order of the rule files.
RULE_MEASURES = (
    "antecedent_support",
    "consequent_support",
    "support",
    "confidence",
    "lift",
    "representativity",
    "leverage",
    "conviction",
    "zhangs_metric",
    "jaccard",
    "certainty",
    "kulczynski",
)


def count_threshold(min_support: float, total: int, min_count: int = 1) -> int:
    """Return the smallest count that is at least ``min_count`` and at least ``min_support * total``.

    ``min_support`` is treated as an exact decimal to avoid rounding errors: 0.07 of 100 gives 7, whereas
    ``0.07 * 100`` is slightly above 7 in floating point.
    """
    if not 0 <= min_support <= 1:
        raise ValueError(f"a minimum support lies between 0 and 1, got {min_support}")
    return max(min_count, math.ceil(Fraction(str(min_support)) * total))


def lift(
    joint_count: Column, left_count: Column, right_count: Column, total: Column | int
) -> Column:
    """Compute observed / expected count. A single division keeps a lift equal to a threshold from rounding below it."""
    return (
        joint_count.cast("double") * total / (left_count.cast("double") * right_count)
    )


def relative_change(current: Column, previous: Column) -> Column:
    """Return ``current / previous - 1``, or null if ``previous`` is null or 0."""
    return try_divide(current, previous) - 1


def rule_measures(
    joint_count: Column,
    antecedent_count: Column,
    consequent_count: Column,
    total: Column,
    valid_count: Column | None = None,
) -> dict[str, Column]:
    """Compute all ``RULE_MEASURES`` from the joint, antecedent and consequent basket counts.

    ``valid_count`` is the number of baskets with no missing values in the attributes the rule references. If given,
    the three rule counts must cover only those baskets, and representativity is ``valid_count / total``.
    """
    valid_count = total if valid_count is None else valid_count
    support = joint_count / valid_count
    lhs_support = antecedent_count / valid_count
    rhs_support = consequent_count / valid_count
    confidence = joint_count / antecedent_count
    leverage = support - lhs_support * rhs_support
    zhang_denominator = greatest(
        support * (1 - lhs_support), lhs_support * (rhs_support - support)
    )
    return {
        "antecedent_support": lhs_support,
        "consequent_support": rhs_support,
        "support": support,
        "confidence": confidence,
        "lift": lift(joint_count, antecedent_count, consequent_count, valid_count),
        "representativity": valid_count / total,
        "leverage": leverage,
        "conviction": coalesce(
            try_divide(1 - rhs_support, 1 - confidence), lit(math.inf)
        ),
        "zhangs_metric": coalesce(try_divide(leverage, zhang_denominator), lit(0.0)),
        "jaccard": try_divide(
            joint_count, antecedent_count + consequent_count - joint_count
        ),
        "certainty": try_divide(
            confidence - rhs_support,
            when(confidence > rhs_support, 1 - rhs_support).otherwise(rhs_support),
        ),
        "kulczynski": (confidence + joint_count / consequent_count) / 2,
    }
