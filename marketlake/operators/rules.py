"""Row validation with named rules. Each rule is a condition that is true for invalid rows."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "reject_reason"

Rules = Mapping[str, Column]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    return any_of(F.col(name).isNull() for name in columns)


def any_exceeds_length(max_lengths: Mapping[str, int]) -> Column:
    return any_of(F.length(name) > limit for name, limit in max_lengths.items())


def apply_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Set `reject_reason` to the name of the first rule a row fails, or null if it is valid."""
    reasons = [F.when(is_invalid, name) for name, is_invalid in rules.items()]
    return df.withColumn(REASON, F.coalesce(*reasons)).withMetadata(
        REASON, {"rules": [*rules]}
    )


def get_rule_names(validated_df: DataFrame) -> list[str]:
    return validated_df.schema[REASON].metadata["rules"]


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col(REASON).isNull()).drop(REASON)


def rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col(REASON).isNotNull())


def broken_rules(rules: Rules) -> Column:
    """Return an array column with the names of all rules a row fails."""
    # `array_compact` would be shorter, but it disables codegen for all the rule expressions.
    names = [
        F.when(is_invalid, name).otherwise("") for name, is_invalid in rules.items()
    ]
    return F.array_remove(F.array(*names), "")
