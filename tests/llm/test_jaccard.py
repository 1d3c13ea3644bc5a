"""Tests that the Jaccard similarity join has no false negatives or false positives."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_fuzz_texts,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, column
from tickerloom.llm import jaccard, shingle_sets
from tickerloom.llm.components import connected_components, find_spanning_edges
from tickerloom.llm.jaccard import near_duplicate_groups, find_similar_pairs


def families() -> dict[int, str]:
    """Generate variants above and below the threshold, similarity chains, exact duplicates and a common passage."""
    shared_passage = generate_text(0, 40)
    texts = [
        mutate_text(f"{generate_text(n % 3 + 1, 90)} {shared_passage}", n, n % 5)
        for n in range(90)
    ]
    chain_words = generate_text(9, 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 9)]
    texts += [f"{shared_passage} {generate_text(200 + n, n)}" for n in range(30)]
    random.Random(1).shuffle(texts)
    return dict(enumerate(texts))


def test_groups_match_brute_force_with_hot_keys_and_small_tiles(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_DOCUMENTS", 4)
    texts = families()

    assert_same_rows(
        near_duplicate_groups(documents(spark, texts)),
        brute_force.find_near_duplicate_groups(texts),
    )


@pytest.mark.parametrize(
    ("texts", "threshold", "width"),
    [
        (families(), Fraction(4, 5), 5),
        (
            generate_fuzz_texts(["a ", "b ", "C\t", "c\n", "d "], 300, 14),
            Fraction(2, 3),
            2,
        ),
    ],
    ids=["families", "tiny vocabulary"],
)
def test_pairs_match_brute_force(spark, texts, threshold, width):
    members_df, pairs_df = find_similar_pairs(
        documents(spark, texts), float(threshold), width
    )

    similarities = brute_force.find_jaccard_pairs(texts, threshold, width)
    representatives = brute_force.label_components(
        texts, [pair for pair, similarity in similarities.items() if similarity == 1]
    )
    assert (
        dict(members_df.select("doc_id", "representative").collect()) == representatives
    )
    expected_pairs = {
        (a, b): similarity
        for (a, b), similarity in similarities.items()
        if (representatives[a], representatives[b]) == (a, b)
    }
    assert {
        (a, b): similarity for a, b, similarity in pairs_df.collect()
    } == expected_pairs


def test_threshold_is_inclusive_and_normalisation_is_ascii_only(spark):
    words = generate_text(1, 14).split()
    texts = [
        *map(" ".join, (words, words[:12], words[3:])),
        "Ab  cd",
        "aB\vcd",
        "É",
        "é",
        "a\u00a0b",
        "a b",
    ]

    groups_df = near_duplicate_groups(documents(spark, dict(enumerate(texts))))

    assert column(groups_df, "component_id", "doc_id") == [0, 0, 2, 3, 3, 5, 6, 7, 8]


def test_prefixes_extend_beyond_minimum_length_when_cheaper(spark):
    texts = generate_fuzz_texts(
        [f"word{n} " for n in range(1, 200) for _ in range(200 // n)], 200, longest=150
    )

    _, sets_df = jaccard._prepare_shingle_sets(
        documents(spark, texts), Fraction(4, 5), 1
    )

    extended_rows = [
        row for row in sets_df.collect() if row.matches > row.weight[row.prefix - 1]
    ]
    assert len({row.matches for row in extended_rows}) > 3


def test_near_duplicates_and_templated_texts_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    pair_counts = []
    apply_in_tiles = jaccard.apply_in_tiles

    def count_pairs(probe_df, indexed_df, join_key, *args):
        left_counts, right_counts = (
            Counter(row[0] for row in df.select(join_key).collect())
            for df in (probe_df, indexed_df)
        )
        pair_counts.extend(
            count * right_counts[value] for value, count in left_counts.items()
        )
        return apply_in_tiles(probe_df, indexed_df, join_key, *args)

    monkeypatch.setattr(jaccard, "apply_in_tiles", count_pairs)
    original = generate_text(1, 150)
    template = generate_text(2, 100)
    texts = {
        n: (
            mutate_text(original, n, 1)
            if n < 3000
            else f"{template} {generate_text(n, 18)}"
        )
        for n in range(6000)
    }

    groups_df = near_duplicate_groups(documents(spark, texts))

    assert column(groups_df, "component_id", "doc_id") == [0] * 3000 + list(
        range(3000, 6000)
    )
    assert sum(pair_counts) < 2 * len(texts)


def test_near_duplicates_with_shared_edit_get_same_leader(spark):
    tokens_by_doc = {1: [10], 2: [10, 20], 3: [20], 4: [10, 30], 5: [30]}
    rows = [
        (doc_id, tokens, len(tokens), doc_id / 10)
        for doc_id, tokens in tokens_by_doc.items()
    ]

    leaders_df = jaccard._assign_leaders(
        spark.createDataFrame(
            rows, "doc_id long, token array<long>, prefix int, rarity double"
        )
    )

    assert column(leaders_df, "leader", "doc_id") == [1] * 5


@pytest.mark.parametrize("weight", [8, 2**24 + 1])
def test_rare_tokens_are_counted_exactly_without_widening_matrices(monkeypatch, weight):
    widths, add_products = [], jaccard._add_products
    monkeypatch.setattr(
        jaccard,
        "_add_products",
        lambda *args: widths.append(len(args[-1])) or add_products(*args),
    )
    monkeypatch.setattr(jaccard, "_PAIRS_PER_STEP", 50)
    common_fields = {
        "size": weight + 1,
        "weight": [1, weight],
        "prefix": 2,
        "matches": 1,
    }
    sets = pa.Table.from_pylist(
        [{"doc_id": n, "token": [n // 2, -1], **common_fields} for n in range(200)]
    )

    edges = jaccard._compute_all_edges(sets, sets, Fraction(4, 5)).to_pylist()

    assert widths == [1, 1]
    assert len(edges) == 200 * 199
    assert all(
        edge["jaccard"]
        == (1 if edge["a"] // 2 == edge["b"] // 2 else weight / (weight + 2))
        for edge in edges
    )


def test_shingle_blocks_do_not_fragment_with_many_buckets(spark):
    batches = [
        pa.record_batch({"doc_id": [n], "text": [generate_text(n, 104)]})
        for n in range(200)
    ]
    empty_hot_keys = spark.sparkContext.broadcast(np.zeros(0, np.uint64))

    blocks = pa.Table.from_batches(
        shingle_sets._pack_shingle_blocks(batches, 5, 100, empty_hot_keys)
    )

    assert len(blocks) == 100
    expected_hash_count = sum(
        len(hashes) for _, _, hashes in shingle_sets._iter_shingle_sets(batches, 5)
    )
    assert sum(map(len, blocks["shingles"].to_pylist())) == 8 * expected_hash_count


def test_handles_edge_cases(spark):
    assert_same_rows(
        near_duplicate_groups(make_edge_case_documents(spark)),
        brute_force.find_near_duplicate_groups(EDGE_CASE_TEXTS),
    )
    assert near_duplicate_groups(documents(spark, {})).isEmpty()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(100)] + [(200, n) for n in range(200, 300)]
    edges += [(rng.randrange(400, 600), rng.randrange(600, 800)) for _ in range(200)]
    expected = brute_force.label_components(
        {node for edge in edges for node in edge}, edges
    )

    labels = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()

    assert len({label for _, label in labels}) == len(set(expected.values()))
    assert brute_force.label_components(expected, labels) == expected
    roots = {node: root for node, root in expected.items() if node != root}
    assert dict(zip(*find_spanning_edges(*np.array(edges).T))) == roots
