"""Data quality checks that count duplicates, orphaned keys and implausible values in the raw sources.

Each check returns rows of ``rule``, ``n_checked`` and ``violations``, computed in one pass over the table's values.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from reelgap.functions.numeric import sum_or_zero
from reelgap.operators.calibration import FIRST_PLAUSIBLE_YEAR, LAST_PLAUSIBLE_YEAR
from reelgap.operators.reshape import alias_columns

# Approximate upper bound on the number of user-film pairs held by one task.
PAIRS_PER_TASK = 1_000_000


def _aggregate_violations(
    rows: DataFrame, n_checked: Column, violations: Mapping[str, Column]
) -> DataFrame:
    rule_results = [
        struct(
            lit(rule).alias("rule"),
            n_checked.alias("n_checked"),
            count.alias("violations"),
        )
        for rule, count in violations.items()
    ]
    return rows.agg(array(*rule_results).alias("findings")).select(inline("findings"))


def _with_parent_flag(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    return rows.join(parent.select(key, lit(True).alias("has_parent")), key, "left")


def audit_ratings(
    ratings: DataFrame,
    parent: DataFrame,
    *,
    key: str,
    other_key: str,
    repeat_rule: str,
    orphan_rule: str,
    row_rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count duplicate user-film pairs, rows whose ``key`` is not in ``parent``, and rows matching each of ``row_rules``."""
    row_rules, is_other_key_null = row_rules or {}, col(other_key).isNull()
    n_partitions = max(
        ratings.count() // PAIRS_PER_TASK + 1,
        ratings.sparkSession.sparkContext.defaultParallelism,
    )
    # Repartition first: nearly all pairs are distinct, so map-side aggregation would only buffer each split in memory.
    # Rows with a null ``other_key`` can be skewed, so salt them by input partition ID. They count as one pair per key.
    salt = when(is_other_key_null, spark_partition_id()).alias("origin")
    salted = ratings.select(
        key, other_key, salt, *alias_columns(row_rules)
    ).repartition(n_partitions, key, other_key, "origin")
    pair_counts = salted.groupBy(key, other_key, "origin").agg(
        F.count("*").alias("n"), *[count_if(rule).alias(rule) for rule in row_rules]
    )
    n_pairs = F.count(other_key) + F.max(is_other_key_null.cast("int"))
    key_counts = pair_counts.groupBy(key).agg(
        n_pairs.alias("n_pairs"), *[F.sum(c).alias(c) for c in ("n", *row_rules)]
    )
    violations = {
        repeat_rule: sum_or_zero(col("n") - col("n_pairs")),
        orphan_rule: sum_or_zero(when(col("has_parent").isNull(), col("n"))),
        **{rule: sum_or_zero(rule) for rule in row_rules},
    }
    return _aggregate_violations(
        _with_parent_flag(key_counts, parent, key), sum_or_zero("n"), violations
    )


def audit_votes(votes: DataFrame, basics: DataFrame) -> DataFrame:
    """Count orphaned vote rows, whose title is no longer in ``basics``."""
    violations = {"imdb_no_title": count_if(col("has_parent").isNull())}
    return _aggregate_violations(
        _with_parent_flag(votes, basics, "title_id"), F.count("*"), violations
    )


def audit_movies(movies: DataFrame) -> DataFrame:
    """Count movies with a missing or implausible year, and movies flagged as adult."""
    year = col("start_year")
    rules = {
        "no_year": year.isNull(),
        "early_year": year < FIRST_PLAUSIBLE_YEAR,
        "future_year": year > LAST_PLAUSIBLE_YEAR,
        "adult": col("is_adult"),
    }
    return _aggregate_violations(
        movies,
        F.count("*"),
        {rule: count_if(condition) for rule, condition in rules.items()},
    )
