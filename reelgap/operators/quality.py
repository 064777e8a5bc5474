"""Data-quality rules that count violations, and a runner that evaluates a suite of them in one query."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from reelgap.functions.numeric import sum_or_zero
from reelgap.operators.reshape import create_small_dataframe, row_count


@dataclass(frozen=True, eq=False)
class Rule:
    """An aggregate expression that counts violations in ``rows``."""

    rows: DataFrame
    violations: Column

    @property
    def fingerprint(self) -> str:
        """A hash of the rule's expression, including its thresholds and accepted values."""
        return sha256(str(self.violations).encode()).hexdigest()


class Check:
    """A numbered, named data-quality check whose violation count is the sum over its rules."""

    def __init__(self, number: int, name: str, *rules: Rule):
        self.number = number
        self.name = name
        self.rules = rules


def in_range(column: str, low, high=None, nullable: bool = True) -> Column:
    """Test whether a value is within inclusive bounds, which may be columns. Null passes if ``nullable``."""
    value = col(column)
    in_bounds = value >= low if high is None else value.between(low, high)
    return in_bounds if nullable else value.isNotNull() & in_bounds


def in_accepted_values(column: str, values: Sequence, nullable: bool = True) -> Column:
    """Test whether a value is in ``values``. Null passes if ``nullable``."""
    return coalesce(col(column).isin(*values), lit(nullable))


def check_invariant(df: DataFrame, *conditions: Column) -> Rule:
    """Count rows where at least one condition is false. A condition that evaluates to null passes."""
    return Rule(df, count_if(~reduce(and_, conditions)))


def check_row_count(
    df: DataFrame, *, at_least: int | None = None, exactly: int | None = None
) -> Rule:
    """Report one violation if the row count is below ``at_least``, or its absolute difference from ``exactly``."""
    if (at_least is None) == (exactly is None):
        raise ValueError("Give either at_least or exactly")
    n_rows = count("*")
    return Rule(
        df,
        (
            F.abs(n_rows - exactly)
            if at_least is None
            else (n_rows < at_least).cast("bigint")
        ),
    )


def check_unique(df: DataFrame, key: Sequence[str]) -> Rule:
    """Count duplicate rows beyond the first for each key. Keys are compared null-safely."""
    return Rule(df, count("*") - count_distinct(struct(*key)))


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> Rule:
    """Count child rows whose key is missing from the parent."""
    return Rule(
        child.groupBy(key).count().join(parent, key, "left_anti"), F.sum("count")
    )


def check_key_parity(left: DataFrame, right: DataFrame, key: str) -> Rule:
    """Count keys that do not occur exactly twice across two tables that should each contain them once."""
    key_counts = left.select(key).unionByName(right.select(key)).groupBy(key).count()
    return Rule(key_counts, count_if(col("count") != 2))


def check_total(
    summary: DataFrame, total: Column, detail: DataFrame, count_col: str | None = None
) -> Rule:
    """Report the absolute difference between an aggregate of ``summary`` and the row count of ``detail``.

    If ``detail`` is pre-aggregated, ``count_col`` names its row count column.
    """
    n_rows = (
        detail.agg(sum_or_zero(count_col)).scalar() if count_col else row_count(detail)
    )
    return Rule(summary, F.abs(total - n_rows))


def check_reconciles(
    summary: DataFrame, recomputed: DataFrame, key: str, defaults: Mapping[str, object]
) -> Rule:
    """Count summary rows that differ from ``recomputed``. ``defaults`` gives each column's value for a missing key."""
    expected = recomputed.select(
        key, *[col(name).alias(f"expected_{name}") for name in defaults]
    )
    mismatches = [
        col(name) != coalesce(f"expected_{name}", lit(default))
        for name, default in defaults.items()
    ]
    return Rule(summary.join(expected, key, "left"), count_if(reduce(or_, mismatches)))


def run_checks(
    checks: Sequence[Check],
    observed: Mapping[DataFrame, Mapping[str, int]] | None = None,
) -> DataFrame:
    """Run the checks and return one row each with its violations, status and the overall result in ``all_passed``.

    Rules on the same DataFrame share one scan. A failing check does not stop the others. ``observed`` holds violation
    counts collected at write time, keyed by DataFrame and rule fingerprint; those rules need no scan.
    """
    exprs_by_table: dict[DataFrame, list[Column]] = {}
    precomputed = []
    for check in checks:
        for rule in check.rules:
            if observed and rule.fingerprint in observed.get(rule.rows, {}):
                precomputed.append(
                    (check.number, check.name, observed[rule.rows][rule.fingerprint])
                )
                continue
            result_expr = struct(
                lit(check.number).alias("check_no"),
                lit(check.name).alias("check_name"),
                coalesce(rule.violations, lit(0)).cast("bigint").alias("violations"),
            )
            exprs_by_table.setdefault(rule.rows, []).append(result_expr)

    per_table = [
        df.agg(array(*exprs).alias("outcomes")) for df, exprs in exprs_by_table.items()
    ]
    per_rule = [df.select(inline("outcomes")) for df in per_table]
    if precomputed:
        spark = next(iter(observed)).sparkSession
        per_rule.append(
            create_small_dataframe(
                spark, precomputed, "check_no int, check_name string, violations bigint"
            )
        )
    per_check = reduce(DataFrame.unionByName, per_rule).groupBy(
        "check_no", "check_name"
    )
    results = per_check.agg(F.sum("violations").alias("violations")).withColumn(
        "passed", col("violations") == 0
    )
    # The unpartitioned window is safe because there is only one row per check.
    return results.withColumn(
        "all_passed", bool_and("passed").over(Window.partitionBy())
    ).orderBy("check_no")


def compare_measures(
    stored: DataFrame,
    recomputed: DataFrame,
    key: Sequence[str],
    measures: Sequence[str],
    by: Sequence[str] = (),
    tolerance: float = 1e-9,
) -> DataFrame:
    """Reconcile a stored table against its recomputation, overall or grouped by a subset of the key columns.

    Rows are counted as matched, missing from ``stored`` or extra in it. A matched row is different if any non-key
    column (all must be numeric) differs by more than ``tolerance`` or is null on only one side. The maximum absolute
    difference is reported for each measure.
    """
    value_cols = [name for name in recomputed.columns if name not in key]
    actual = col("stored")
    expected = col("recomputed")
    joined = stored.select(*key, struct(*value_cols).alias("stored")).join(
        recomputed.select(*key, struct(*value_cols).alias("recomputed")),
        list(key),
        "full",
    )
    is_matched = actual.isNotNull() & expected.isNotNull()
    diffs = {name: F.abs(actual[name] - expected[name]) for name in value_cols}
    mismatches = [
        (diffs[name] > tolerance) | (actual[name].isNull() != expected[name].isNull())
        for name in value_cols
    ]
    return joined.groupBy(*by).agg(
        count_if(is_matched).alias("n_matched"),
        count_if(actual.isNull()).alias("n_missing"),
        count_if(expected.isNull()).alias("n_extra"),
        count_if(is_matched & reduce(or_, mismatches)).alias("n_different"),
        *[F.max(diffs[name]).alias(f"max_{name}_difference") for name in measures],
    )
