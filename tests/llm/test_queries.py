"""Tests for corpus queries on sample tables against reference SQL, held-out labels and page HTML."""

from __future__ import annotations

import hashlib
import html
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tests.support import get_archive_path, assert_same_rows, run_duckdb_query, values
from towerlake.llm import queries, queries_sql
from towerlake.llm.tables import read_corpus_table


@pytest.fixture(scope="module")
def data_dir():
    return get_archive_path("sf0.01")


def join_query_with_table(spark, data_dir, query, table):
    return query(spark, data_dir).join(
        read_corpus_table(spark, data_dir, table), "doc_id"
    )


def fraction_matching(df, condition: str) -> float:
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.document_quality, queries_sql.BASE_QUALITY_COUNTS),
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    ],
    ids=["quality", "near duplicates", "urls", "benchmark"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    expected = run_duckdb_query(data_dir, statement)
    assert_same_rows(query(spark, data_dir).select(*expected.column_names), expected)


def test_quality_filter_agrees_with_labels(spark, data_dir):
    labelled_df = join_query_with_table(
        spark, data_dir, queries.document_quality, "labels"
    )
    assert (
        fraction_matching(labelled_df.filter("quality = 1 AND NOT base_failed"), "kept")
        > 0.98
    )
    assert fraction_matching(labelled_df.filter("quality = 0"), "kept") < 0.05


def test_language_id_accuracy_on_held_out_set(spark, data_dir):
    predictions_df = join_query_with_table(
        spark, data_dir, queries.document_languages, "documents"
    )
    held_out_ids = [n for n in range(1_000) if zlib.crc32(str(n).encode()) % 5 == 0]
    assert values(predictions_df.filter("held_out"), "doc_id") == held_out_ids
    assert (
        fraction_matching(
            predictions_df.filter("held_out AND lang_pred <> 'und'"), "lang_pred = lang"
        )
        > 0.98
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(spark):
    held_out_df = join_query_with_table(
        spark, get_archive_path("sf0.1"), queries.toxicity_scores, "labels"
    ).filter("held_out")
    assert fraction_matching(held_out_df.filter("toxic = 1"), "predicted = 1") > 0.9
    assert fraction_matching(held_out_df.filter("toxic = 0"), "predicted = 1") < 0.02


def test_shard_sizes_differ_by_less_than_twice_max_document_size(spark, data_dir):
    rows = join_query_with_table(
        spark, data_dir, queries.document_shards, "documents"
    ).collect()
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(40)]
    assert (
        sum(sizes) == sum(len(row.text.encode()) + 16 for row in rows)
        and len(rows) == 1_000
    )
    assert max(sizes) - min(sizes) < 2 * max(row.size for row in rows)
    assert all(row.text_crc32 == zlib.crc32(row.text.encode()) for row in rows)


def test_pii_digest_and_counts_match_base_spans(spark, data_dir):
    rows = queries.personal_data_spans(spark, data_dir).collect()
    for row in rows:
        base_spans = [
            span
            for span in row.spans.split(",")
            if re.match("email|ip|card|phone", span)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
    assert all(
        any(row[f"n_{pii_type}"] for row in rows)
        for pii_type in ("email", "ip", "card", "phone")
    )


def test_extracted_page_text_matches_article_blocks(spark, data_dir):
    html_by_page_id = dict(
        values(read_corpus_table(spark, data_dir, "pages"), "page_id", "html")
    )
    rows = queries.page_texts(spark, data_dir).collect()
    assert len(rows) == len(html_by_page_id)
    for row in rows:
        article = re.search(
            "<article>(.*)</article>", html_by_page_id[row.page_id], re.DOTALL
        )[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        assert (row.text, row.n_chars) == (
            "\n".join(filter(None, blocks)),
            len(row.text),
        )
