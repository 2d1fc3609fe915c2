"""Test anti-joining documents against a key list, with and without broadcasting the keys."""

import pytest
from pyspark.sql import functions as F

from chattally.llm.documents import row_key, anti_join_keys
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
)
from tests.support import collect_multiset

ROWS = EDGE_CASE_ROWS + [(n, prose(n, 5), "site") for n in range(100, 600)]


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_anti_join_drops_only_matching_rows(spark, max_broadcast):
    docs_df = create_documents_df(spark, ROWS)
    excluded_keys_df = docs_df.filter(
        F.col("doc_id").isNull() | (F.col("doc_id") % 7 == 0)
    ).select(row_key())
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in ROWS
        if row[0] is not None and row[0] % 7
    ]
    assert collect_multiset(
        anti_join_keys(docs_df, row_key(), excluded_keys_df, max_broadcast)
    ) == collect_multiset(expected)
