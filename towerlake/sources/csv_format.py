"""CSV format for delivered readings and the parser shared by all ingestion paths.

Spark's CSV reader drops tab-only lines, splits lines on a bare CR, parses ``12f`` as a number and
fails on very wide lines. Files are therefore read as text and parsed with built-in expressions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.functions.labels import first_label
from towerlake.layers import READING_COLUMNS

# Source file columns, in the order required in the header.
HEADER_NAMES = ("tower_id", "region", "timestamp", "signal_strength", "data_volume_mb")
HEADER = ",".join(HEADER_NAMES)

_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_TYPE_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]++\z",
    "double": r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Inf)\z",
}


def file_name(file_date: date, prefix: str = "readings") -> str:
    return f"{prefix}_{file_date.isoformat().replace('-', '')}.csv"


def _split_fields(line: Column) -> Column:
    """Split a line on unquoted commas. Extra fields may be left unsplit in the last element."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, ",", len(READING_COLUMNS) + 1)
    )


def _unquote_field(field: str) -> Column:
    unquoted_expr = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return F.expr(f"""if({field} LIKE '"%"', {unquoted_expr}, {field})""")


def _cast_field(field: str, dtype: str) -> Column:
    is_parseable = (
        F.col(field).rlike(_TYPE_PATTERNS[dtype])
        if dtype in _TYPE_PATTERNS
        else F.col(field) != ""
    )
    return F.when(is_parseable, F.col(field).try_cast(dtype))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into the reading columns, ``corrupt_record`` and its ``cause``.

    One trailing CR is stripped, and lines containing only spaces are skipped. Empty, missing and
    unparseable fields become null. Malformed lines are preserved in full, regardless of length.
    """
    raw_columns = {name: f"raw_{name}" for name in READING_COLUMNS}
    error_conditions = {
        "too_few_fields": F.size("fields") < len(READING_COLUMNS),
        "too_many_fields": F.size("fields") > len(READING_COLUMNS),
    } | {
        f"bad_{header_name}": F.expr(f"{name} IS NULL AND {raw_columns[name]} <> ''")
        for name, header_name in zip(READING_COLUMNS, HEADER_NAMES, strict=True)
    }
    strip_cr_expr = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    return (
        lines_df.filter(r"ltrim(line_text) NOT IN ('', '\r')")
        .withColumn("line_text", F.expr(strip_cr_expr))
        .withColumn("fields", _split_fields(F.col("line_text")))
        .withColumns(
            {
                name: _unquote_field(f"get(fields, {i})")
                for i, name in enumerate(raw_columns.values())
            }
        )
        .withColumns(
            {
                name: _cast_field(raw_columns[name], dtype)
                for name, dtype in READING_COLUMNS.items()
            }
        )
        .withColumn("cause", first_label(error_conditions))
        .withColumn("corrupt_record", F.when(F.isnotnull("cause"), F.col("line_text")))
        .drop("line_text", "fields", *raw_columns.values())
    )
