"""Tests that source mixing meets per-source targets without sampling any document too often."""

import math
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_documents, table
from tests.support import assert_same_rows, to_records
from tickerloom.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix

SOURCES = ["hot"] * 6 + ["Z", "a", "a", "é", "", "😀", "\uffff", None, None]
RECORDS = [
    {"doc_id": n, "source": SOURCES[n % len(SOURCES)], "text": "word\t" * (n % 47)}
    for n in range(3000)
]


def test_each_source_is_within_one_document_of_target(spark, as_if_large):
    docs_df = table(spark, [*RECORDS, {"doc_id": -1, "source": "empty"}])

    plan = to_records(plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1))))

    source_sizes = Counter({"empty": 0})
    for record in RECORDS:
        source_sizes[record["source"]] += len(record["text"].split())
    for source, target in brute_force.compute_mix_targets(source_sizes).items():
        source_rows = [row for row in plan if row["source"] == source]
        sampling_rate = target / (source_sizes[source] or 1)
        assert {row["source_size"] for row in source_rows} == {source_sizes[source]}
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert {row["copies"] for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row["copies"] for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert abs(
            sum(row["copies"] * row["size"] for row in source_rows) - target
        ) <= max(row["size"] for row in source_rows)


def test_sampling_depends_on_seed_not_row_order(spark):
    weights_df = spark.createDataFrame(
        [("hot", 1.0), ("a", 0.0), ("absent", 9.0)], "source string, weight double"
    )

    baseline_df, reordered_df, reseeded_df = (
        mix_sources(table(spark, records), weights_df, budget=0.1, seed=seed)
        for records, seed in ((RECORDS, 1), (RECORDS[::-1], 1), (RECORDS, 2))
    )

    assert_same_rows(baseline_df, reordered_df)
    assert {row.source for row in baseline_df.collect()} == {
        "hot"
    } and not baseline_df.exceptAll(reseeded_df).isEmpty()


def test_handles_edge_cases(spark):
    docs_df = make_edge_case_documents(spark)
    empty_df = documents(spark, {})

    mixed_df = mix_sources(docs_df, assign_cyclic_weights(docs_df, [1]), budget=9)

    assert sorted(mixed_df.select("doc_id", "copy").collect()) == [
        (n, copy) for n in sorted(EDGE_CASE_TEXTS) for copy in (1, 2)
    ]
    assert mix_sources(empty_df, assign_cyclic_weights(empty_df, [1])).isEmpty()
