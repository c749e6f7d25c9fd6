"""Validate rows against a feed's data quality rules, recording every rule a row violates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.feeds import DUPLICATE_RULE, Feed, Rule
from towerlake.functions.labels import first_label, label_list
from towerlake.operators.skew import with_key_count

_REPEATED = Rule(DUPLICATE_RULE, "copies > 1")

# Size of the duplicate-key bitmap in 64-bit words, independent of the row count.
_BITMAP_WORDS = 2**19


def violates_any(rules: Sequence[Rule]) -> Column:
    conditions = " OR ".join(f"({rule.broken_when})" for rule in rules) or "false"
    return F.expr(f"coalesce({conditions}, false)")


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Return an array of violated rule names, short-circuiting for rows with no violations."""
    names = label_list({rule.name: F.expr(rule.broken_when) for rule in rules})
    return F.when(violates_any(rules), names).otherwise(F.array())


def with_quality_status(
    rows: DataFrame, errors: Sequence[Rule], warnings: Sequence[Rule]
) -> DataFrame:
    """Add ``quality_errors``, ``quality_warnings`` and ``quality_status``."""
    statuses = {
        "INVALID": violates_any(errors),
        "VALID_WITH_WARNING": violates_any(warnings),
    }
    return rows.withColumns(
        {
            "quality_errors": broken_rules(errors),
            "quality_warnings": broken_rules(warnings),
            "quality_status": first_label(statuses, "VALID"),
        }
    )


def validate(
    rows: DataFrame, feed: Feed, *, check_duplicates: bool = True, is_even: bool = False
) -> DataFrame:
    """Standardise rows and add the quality columns, without dropping any rows.

    Without the duplicate check this is a plain projection, which also works on a stream. Set
    ``is_even`` to skip the hot key detection pass when the keys are known not to be skewed.
    """
    rows = feed.standardise(rows)
    if not check_duplicates:
        return with_quality_status(rows, feed.errors, feed.warnings)
    rows_with_counts = with_key_count(rows, (*feed.key, "run_id"), is_even)
    return with_quality_status(
        rows_with_counts, (*feed.errors, _REPEATED), feed.warnings
    ).drop("copies")


def prefilter_invalid_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return every row that ``validate`` would reject, plus a few false positives.

    Only key hashes are shuffled. All rows of a duplicated key are kept, so validating this subset
    gives its rows the same statuses as validating the full input.
    """

    def word_index(key_hash: Column) -> Column:
        return F.pmod(F.shiftright(key_hash, 6), _BITMAP_WORDS)

    def bit_mask(key_hash: Column) -> Column:
        return F.call_function(
            "shiftleft", F.expr("1L"), F.pmod(key_hash, 64).cast("int")
        )

    standardised = feed.standardise(rows)
    key_hash = F.xxhash64(*feed.key, "run_id")
    bitmap = (
        standardised.groupBy(key_hash.alias("fingerprint"))
        .count()
        .filter("count > 1")
        .groupBy(word_index(F.col("fingerprint")).alias("bitmap_word"))
        .agg(F.bit_or(bit_mask(F.col("fingerprint"))).alias("bitmap_bits"))
    )
    is_possible_duplicate = F.col("bitmap_bits").bitwiseAND(bit_mask(key_hash)) != 0
    return (
        standardised.join(
            F.broadcast(bitmap), word_index(key_hash) == F.col("bitmap_word"), "left"
        )
        .filter(violates_any(feed.errors) | is_possible_duplicate)
        .select(*rows.columns)
    )


def filter_invalid_rows(validated: DataFrame) -> DataFrame:
    return validated.filter("quality_status = 'INVALID'")


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter("quality_status <> 'INVALID'")


def count_statuses_by_key(rows: DataFrame, feed: Feed) -> DataFrame:
    """Count validation results per run and key, for reports that don't need row-level detail.

    Computes ``input_rows``, ``invalid_rows``, ``warning_rows``, ``sound_rows`` (rows that pass all
    row-level error rules) and one count named after each rule, in one scan and one shuffle.
    Counts that a report doesn't select are pruned from the plan.
    """
    rules = (*feed.errors, *feed.warnings)
    counts = (
        feed.standardise(rows)
        .groupBy(*feed.key, "run_id")
        .agg(
            F.count("*").alias("input_rows"),
            F.count_if(~violates_any(feed.errors)).alias("sound_rows"),
            F.count_if(violates_any(feed.warnings)).alias("warning_rows"),
            *(F.expr(f"count_if({rule.broken_when}) AS {rule.name}") for rule in rules),
        )
    )
    return counts.selectExpr(
        "*",
        f"if(input_rows > 1, input_rows, 0) AS {DUPLICATE_RULE}",
        "if(input_rows > 1, input_rows, input_rows - sound_rows) AS invalid_rows",
    )
