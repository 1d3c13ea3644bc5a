"""Tests that benchmark contamination detection matches a brute-force sliding-window scan."""

from fractions import Fraction

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_fuzz_texts,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, column
from tickerloom.llm import decontamination
from tickerloom.llm.decontamination import decontaminate, find_contamination


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize(
    "filter_bits", [2**28, 64], ids=["roomy filter", "saturated filter"]
)
def test_repetitive_texts_match_brute_force(
    spark, as_if_large, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    fragments = ["a ", "a ", "A,", "a_", "a-", "b ", "b\n", "a b ", "É ", "é "]
    texts = generate_fuzz_texts(fragments, 150, longest=80)
    items = [(i, texts[i][5:]) for i in range(12)] + [
        (10, "b b"),
        (100, "é É a"),
        (20, "a b " * 9),
        (21, "a " * 13),
    ]

    result_df = find_contamination(documents(spark, texts), benchmark(spark, items))

    assert_same_rows(
        result_df.drop("spans"), brute_force.compute_contamination(texts, items)
    )


def test_merges_hits_into_spans_and_flags_documents_at_five_percent_overlap(spark):
    item_words = generate_text(1, 30).split()
    texts = {
        1: " ".join([generate_text(2, 247), *item_words[:13]]),
        2: " ".join([generate_text(3, 248), *item_words[:13]]),
        3: " ".join([*item_words[:12], "gap", *item_words[13:]]).upper(),
        4: " ".join([*item_words[:20], "gap", *item_words[5:20]]),
    }
    benchmark_df = benchmark(spark, [(7, " ".join(item_words))])

    rows = (
        find_contamination(documents(spark, texts), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )

    assert [row.spans for row in rows] == [
        [(247, 260)],
        [(248, 261)],
        [(13, 30)],
        [(0, 20), (21, 36)],
    ]
    assert column(
        decontaminate(documents(spark, texts), benchmark_df), "doc_id", "doc_id"
    ) == [2]


def test_detects_edited_items_by_containment_within_item_length_window(spark):
    items = [(i, generate_text(i, 24 + 10 * i)) for i in range(4)]
    texts = {
        n: f"{generate_text(50 + n, 30)} {mutate_text(items[n % 4][1], n, n % 5)} {generate_text(90 + n, n)}"
        for n in range(40)
    }
    item_words = items[3][1].split()
    texts[40] = " ".join([*item_words[:29], generate_text(99, 100), *item_words[25:]])

    result_df = find_contamination(
        documents(spark, texts),
        benchmark(spark, items),
        window_words=None,
        containment=0.75,
    )

    expected = [
        [
            str(i)
            for i, item in items
            if brute_force.compute_max_containment(text, item, 5) >= Fraction(3, 4)
        ]
        for text in texts.values()
    ]
    assert column(result_df, "item_ids", "doc_id") == expected
    assert 10 < expected.count([]) < 30 and expected[40] == []


def test_handles_edge_case_rows_and_empty_inputs(spark):
    items = [
        (1, None),
        (2, "?!"),
        (None, "12"),
        (3, EDGE_CASE_TEXTS[6]),
        (3, EDGE_CASE_TEXTS[6]),
        (10, EDGE_CASE_TEXTS[5][-300:]),
    ]

    result_df = find_contamination(
        make_edge_case_documents(spark), benchmark(spark, items)
    )

    assert_same_rows(
        result_df.drop("spans"),
        brute_force.compute_contamination(EDGE_CASE_TEXTS, items),
    )
    clean_df = decontaminate(make_edge_case_documents(spark), benchmark(spark, []))
    assert column(clean_df, "doc_id", "doc_id") == sorted(EDGE_CASE_TEXTS) and set(
        CONFLICTING_COLUMN_NAMES
    ) < set(clean_df.columns)
    assert find_contamination(documents(spark, {}), benchmark(spark, items)).isEmpty()
