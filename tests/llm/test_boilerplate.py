"""Test cross-site boilerplate removal against an exact-count reference."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chattally.llm.boilerplate import (
    line_sketches,
    merge_line_sketches,
    remove_boilerplate,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, create_documents_df
from tests.support import collect_multiset, collect_dict, collect_rows

PAGES = [
    (10, "menu\nfirst\n\n menu\r\nrare", "a"),
    (11, "menu\n\nrare\nown site", "b"),
    (11, "own site\nmenu", "b"),
    (12, "own site\nown site", "b"),
    (13, "menu\n", "c"),
    (13, "menu\n", "c"),
    (14, "menu", None),
    (None, "rare\nmenu\n\nMenu", None),
]


def reference_remove_boilerplate(rows: list[tuple], min_sites: int) -> list[tuple]:
    sites_by_line, cleaned_rows = defaultdict(set), []
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(" \t\r")] |= {site} - {None}
    sites_by_line[""].clear()
    for doc_id, text, site in rows:
        lines = text.split("\n") if text else []
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(" \t\r")]) < min_sites
        ]
        counts = len(lines), len(lines) - len(retained_lines)
        cleaned_rows.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                site,
                *CONFLICTING_COLUMNS,
                *counts,
            )
        )
    return cleaned_rows


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + PAGES, []], ids=["odd rows", "no rows"]
)
def test_removes_only_lines_reaching_min_sites(spark, rows):
    result_df = remove_boilerplate(
        create_documents_df(spark, rows), min_sites=3, report=True
    )
    assert collect_multiset(result_df) == collect_multiset(
        reference_remove_boilerplate(rows, 3)
    )


def test_removal_is_exact_with_low_precision_sketches(spark):
    site_counts = [*range(190, 211), 20, 1500]
    rows = [
        (
            site,
            "\n".join(f"line {n}" for n in site_counts if (site + 7 * n) % 1500 < n),
            f"site {site}",
        )
        for site in range(1500)
    ]
    docs_df = create_documents_df(spark, rows).repartition(4)
    estimates_df = line_sketches(docs_df, precision=7).select(
        F.hll_sketch_estimate("sites")
    )
    assert collect_multiset(estimates_df) != collect_multiset(
        [(site_count,) for site_count in site_counts]
    )
    result_df = remove_boilerplate(docs_df, min_sites=200, precision=7, report=True)
    assert collect_multiset(result_df) == collect_multiset(
        reference_remove_boilerplate(rows, 200)
    )


def test_keep_first_retains_shared_line_in_first_document(spark):
    docs_df = create_documents_df(
        spark, [(n, f"shared\nown {n}", f"site {n}") for n in range(5)]
    )
    result_df = remove_boilerplate(docs_df, keep_first=True)
    assert result_df.dtypes == docs_df.dtypes
    expected = {n: f"own {n}" for n in range(5)} | {0: "shared\nown 0"}
    assert collect_dict(result_df["doc_id", "text"]) == expected


def test_merges_sketches_across_crawls(spark):
    crawls = [
        [(1, "menu", "a"), (2, "menu", "b")],
        [(3, "menu", "b"), (4, "menu", "c")],
    ]
    merged_df = merge_line_sketches(
        *(line_sketches(create_documents_df(spark, rows)) for rows in crawls)
    )
    assert collect_rows(
        merged_df.select(F.hll_sketch_estimate("sites"), "first_doc_id")
    ) == [(3, 1)]
