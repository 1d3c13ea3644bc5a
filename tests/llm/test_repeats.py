"""Tests that line and sentence deduplication remove repeated runs and keep the first occurrence."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, column, run_sql
from tickerloom.llm import jobs, jobs_sql
from tickerloom.llm.lines import remove_repeated_lines
from tickerloom.llm.sentences import SpanRule, remove_repeated_spans, split_sentences

LINE_DEDUP_COLUMNS = ["doc_id", "text", "n_removed_lines"]


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_line_dedup_matches_brute_force(spark, as_if_large, min_run):
    texts = generate_fuzz_texts(
        ["a\n", "b\n", " b\r\n", "c\n", "d\n", "\n", "e"], 300, longest=30
    )

    result_df = remove_repeated_lines(documents(spark, texts), min_run)

    assert_same_rows(
        result_df[LINE_DEDUP_COLUMNS], brute_force.deduplicate_lines(texts, min_run)
    )


def test_detects_repeated_run_when_lines_first_occur_separately(spark):
    texts = {
        1: "a\nx\nb\ny\nc\nz\nd",
        2: "p\na\nb\nc\nd",
        3: "q\na\nb\n\nc\nd\nr",
        4: "s\na\nb\nt",
    }

    result_df = remove_repeated_lines(documents(spark, texts), min_run=3)

    assert column(result_df, "text", "doc_id") == [texts[1], texts[2], "q\nr", texts[4]]
    assert column(remove_repeated_lines(documents(spark, texts)), "text", "doc_id") == [
        texts[1],
        "p",
        "q\nr",
        "s\nt",
    ]


def test_removes_one_and_two_line_duplicates(spark, tmp_path):
    paragraph = generate_text(1, 60)
    with_blank_lines = "a\n\nb\n \n\nc"
    texts = [
        paragraph,
        paragraph,
        f"p\n{paragraph}\nq",
        with_blank_lines,
        with_blank_lines,
        "r\na\nb\ns",
        "t\nc\n\na\nu\nt",
    ]
    documents(spark, dict(enumerate(texts))).toPandas().to_parquet(
        tmp_path / "documents.parquet"
    )

    result_df = jobs.line_dedup(spark, tmp_path)

    assert column(result_df, "text", "doc_id") == [
        paragraph,
        "",
        "p\nq",
        with_blank_lines,
        "",
        "r\ns",
        "t\n\nu",
    ]
    assert_same_rows(result_df, run_sql(str(tmp_path), jobs_sql.LINE_DEDUP_SQL))


@pytest.mark.parametrize("min_run", [1, 3])
def test_line_dedup_handles_edge_cases(spark, min_run):
    result_df = remove_repeated_lines(make_edge_case_documents(spark), min_run)

    assert_same_rows(
        result_df[LINE_DEDUP_COLUMNS],
        brute_force.deduplicate_lines(EDGE_CASE_TEXTS, min_run),
    )
    assert (
        len(result_df.columns) == len(make_edge_case_documents(spark).columns)
        and result_df.first().deleted == "mine"
    )
    assert remove_repeated_lines(documents(spark, {})).isEmpty()


def test_splits_sentences_on_terminal_punctuation_and_line_breaks():
    text = ' Pi is 3.14, e.g.so. "Really?!" Yes\n\n第一句。第二句 ... end'
    assert split_sentences(text) == [
        "Pi is 3.14, e.g.so. ",
        '"Really?!" ',
        "Yes\n\n",
        "第一句。",
        "第二句 ... ",
        "end",
    ]
    for text in generate_fuzz_texts(
        [*'.!?"」)。 \n\u00a0\x1c', "a"], 3000, longest=12
    ).values():
        assert "".join(split_sentences(text)) == text.lstrip()


@pytest.mark.parametrize(
    "rule", [SpanRule(3, 0, 999), SpanRule(3, 12, 20)], ids=["by count", "by length"]
)
def test_span_dedup_matches_brute_force(spark, as_if_large, rule):
    fragments = [
        "A. ",
        "B! ",
        "B!\n",
        "C c. ",
        "C  c. ",
        "Dd dd d? ",
        "A long one at that. ",
        "E\n",
    ]
    texts = generate_fuzz_texts(fragments, 200, longest=16)
    sentences = {doc_id: split_sentences(text) for doc_id, text in texts.items()}
    removed_indices = brute_force.find_repeated_sentences(sentences, *rule)

    result_rows = remove_repeated_spans(documents(spark, texts), rule).collect()

    for row in result_rows:
        retained_sentences = (
            sentence
            for n, sentence in enumerate(sentences[row.doc_id])
            if n not in removed_indices[row.doc_id]
        )
        assert row[1:] == (
            "".join(retained_sentences),
            len(removed_indices[row.doc_id]),
            len(texts[row.doc_id]) - len(row.text),
        )
    assert len(result_rows) == len(texts)


def test_removes_long_repeated_passages_and_keeps_short_common_phrases(spark):
    passages = [generate_text(n, 51) + "." for n in range(60)]
    texts = {
        n: f"Yes. No. Maybe.\n{generate_text(100 + n, 30)}\n{passages[n % 60]}\n{generate_text(300 + n, 30)}"
        for n in range(120)
    }

    deduplicated_texts = column(
        remove_repeated_spans(documents(spark, texts)), "text", "doc_id"
    )

    assert deduplicated_texts == [
        text.replace(passages[n % 60] + "\n", "") if n >= 60 else text
        for n, text in texts.items()
    ]


def test_detects_repeated_passages_within_sentences_and_in_unpunctuated_text(spark):
    texts = {
        n: f"{generate_text(100 + n, 30)} {generate_text(n % 40, 55)} {generate_text(300 + n, 30)}"
        for n in range(80)
    }
    texts |= {n: text.replace(".", "") for n, text in texts.items() if n % 2}

    result_rows = sorted(remove_repeated_spans(documents(spark, texts)).collect())

    assert [row.n_removed_chars > 0 for row in result_rows] == [False] * 40 + [
        True
    ] * 40
    assert all(
        row.text.split()[:30] == texts[row.doc_id].split()[:30] for row in result_rows
    )


def test_removes_entire_repeated_passage_at_any_sentence_offset(spark):
    rng, texts, expected = random.Random(0), {}, {}
    for n in range(500):
        sentence_length = rng.randint(10, 60)
        passage = " ".join(
            rng.choice("abcdefgh") * rng.randint(1, 5)
            + "." * (i % sentence_length == 9)
            for i in range(51)
        )
        for doc_id in (n, 500 + n):
            prefix = f"p{doc_id} " * rng.randint(1, 25)
            suffix = f"q{doc_id} " * rng.randint(1, 25)
            texts[doc_id] = f"{prefix}{passage} {suffix}"
            expected[doc_id] = texts[doc_id] if doc_id == n else prefix + suffix

    result_df = remove_repeated_spans(documents(spark, texts))

    assert {row.doc_id: row.text for row in result_df.collect()} == expected


def test_ngram_dedup_matches_brute_force(spark, as_if_large):
    texts = generate_fuzz_texts(
        ["a ", "a\n", " a\u00a0", "é. ", "é.  ", "A "], 400, longest=80
    )
    texts |= {400: "z " * 500, 401: "x y z " * 90 + "w " + "x y z " * 90}

    result_rows = remove_repeated_spans(
        documents(spark, texts), SpanRule(10**6, 0, 10**6), enough_words=9
    ).collect()

    assert {
        row.doc_id: row.text for row in result_rows
    } == brute_force.remove_repeated_ngrams(texts, 9)
    assert all(
        row.n_removed_chars == len(texts[row.doc_id]) - len(row.text)
        for row in result_rows
    )


def test_span_dedup_handles_edge_cases(spark):
    result_df = remove_repeated_spans(make_edge_case_documents(spark))

    assert {row.doc_id: row.text for row in result_df.collect()} == EDGE_CASE_TEXTS | {
        2**62: ""
    }
    assert (
        result_df.count() == len(EDGE_CASE_TEXTS)
        and remove_repeated_spans(documents(spark, {})).isEmpty()
    )
