"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.sources.archive import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def row_key() -> Column:
    """Build a document key that tolerates null or non-unique ids; duplicate rows share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same names."""
    names = df.select(struct_col).schema[0].dataType.names
    temp_col = names[0]
    return df.withColumn(temp_col, struct_col).withColumns(
        {n: F.col(temp_col)[n] for n in names}
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark could inline a named column into a loop over words and re-evaluate it for each one.
    """
    return F.transform(F.array(value), body)[0]
