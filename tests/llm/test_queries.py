"""Tests that corpus queries match DuckDB and the tokenizers library on sample data."""

import hashlib

import duckdb
import pytest
import tokenizers

from tallyroad.llm import queries
from tests.support import to_multiset


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.passage_removals, queries.PASSAGE_REMOVALS_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.exact_duplicate_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
    ],
    ids=["passages", "near", "exact"],
)
def test_query_matches_sql(spark, data_root, query, sql):
    actual = query(spark, f"{data_root}/sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_root}/sf0.01/documents.parquet'"
        )
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert to_multiset(actual) == to_multiset(expected.fetchall())


def test_byte_level_queries_match_tokenizers_library(spark, data_root):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    hf_tokenizer = tokenizers.Tokenizer.from_file(
        queries.tokenizer_file("byte_bpe_50k.json")
    )
    docs = queries.read_table(spark, f"{data_root}/sf0.01", "documents").collect()
    encoded = [
        (row.doc_id, row.text, hf_tokenizer.encode(row.text).ids) for row in docs
    ]
    assert to_multiset(
        queries.byte_pair_digests(spark, f"{data_root}/sf0.01")
    ) == to_multiset(
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    )
    assert to_multiset(
        queries.document_token_counts(spark, f"{data_root}/sf0.01")
    ) == to_multiset(
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids in encoded
    )
