"""Tests for redacting PII and quasi-identifiers. All names, addresses and numbers are fictional."""

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    make_edge_case_documents,
    generate_text,
)
from tests.support import column
from tickerloom.llm.pii import sanitize


def test_pii_spans_match_reference_patterns_on_fuzzed_text(spark):
    fragments = [
        "a",
        "b@c.d",
        "@",
        "%",
        "_",
        "-",
        ".",
        ".",
        " ",
        "+",
        "(",
        ")",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "é",
        "😀",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (555) 010-",
        "\n",
        "\ufeff",
    ]
    texts = generate_fuzz_texts(fragments, 4000, longest=14)

    for doc_id, text, spans in sanitize(
        documents(spark, texts), min_support=10**6
    ).collect():
        expected = brute_force.find_pii_spans(texts[doc_id])
        assert spans == expected
        redacted_offsets = {
            offset for _, start, end in expected for offset in range(start, end)
        }
        for kind in ("EMAIL", "IP", "CARD", "PHONE"):
            text = text.replace(f"[{kind}]", "")
        assert text == "".join(
            character
            for offset, character in enumerate(texts[doc_id])
            if offset not in redacted_offsets
        )


def test_quasi_identifiers_are_generalised_or_removed(spark, as_if_large):
    texts = {
        n: f"write to the harbour office {generate_text(n, 5)}" for n in range(200)
    }
    texts |= {
        200
        + n: f"{n} 😀 write to Zyx of Harrowby at Q.Zyx@example.org, {'7 ' * 60}harrowby"
        for n in range(3)
    }
    texts |= {300 + n: "Quimby has copies only: 10.0.0.1" for n in range(5)}
    texts[400] = "A trip to Harrowby"

    sanitized_rows = {
        row.doc_id: row for row in sanitize(documents(spark, texts)).collect()
    }

    assert (
        sanitized_rows[201].text
        == f"1 😀 write to [REMOVED] [REMOVED] har* [REMOVED] [EMAIL], {'7 ' * 60}har*"
    )
    assert [texts[201][start:end] for _, start, end in sanitized_rows[201].spans] == [
        "Q.Zyx@example.org",
        "Zyx",
        "of",
        "Harrowby",
        "at",
        "harrowby",
    ]
    assert sanitized_rows[300].text == "Quimby has copies only: [IP]"
    assert all(
        (sanitized_rows[n].text, sanitized_rows[n].spans) == (texts[n], [])
        for n in [*range(200), 400]
    )
    high_threshold_row = (
        sanitize(documents(spark, texts), max_disclosure=1)
        .where("doc_id = 201")
        .first()
    )
    assert (
        "Harrowby" in high_threshold_row.text and "Zyx" not in high_threshold_row.text
    )


def test_quasi_identifiers_are_redacted_at_any_distance_from_entity(spark):
    filler = "and so on " * 40
    texts = {n: f"{n} {filler}" for n in range(300)}
    texts |= {300 + n: f"Zyx {n} {filler}q@example.org 10.0.0.1" for n in range(3)}
    texts |= {
        400 + n: f"{n} {filler}Vex 10.0.0.2" if n < 4 else f"Vex {n} {filler}10.0.0.2"
        for n in range(10)
    }
    texts |= {
        500 + n: f"{n} {filler}Wub 10.0.0.3" if n < 9 else f"Wub {n} {filler}10.0.0.3"
        for n in range(10)
    }
    texts[600] = f"Wub alone {filler}"

    sanitized_texts = {
        row.doc_id: row.text for row in sanitize(documents(spark, texts)).collect()
    }

    assert sanitized_texts[300] == f"[REMOVED] 0 {filler}[EMAIL] [IP]"
    assert [
        n
        for n, text in sanitized_texts.items()
        if {"Zyx", "Vex", "Wub"} & set(text.split())
    ] == [600]
    assert all(filler in text for text in sanitized_texts.values())


def test_redacts_document_with_many_entities(spark):
    text = " ".join(f"é{n}@example.org" for n in range(30_000))

    assert sanitize(documents(spark, {1: text})).first().text == " ".join(
        ["é[EMAIL]"] * 30_000
    )


def test_handles_edge_cases(spark):
    sanitized_df = sanitize(make_edge_case_documents(spark))

    assert column(sanitized_df, "text", "doc_id") == [
        EDGE_CASE_TEXTS[doc_id] for doc_id in sorted(EDGE_CASE_TEXTS)
    ]
    assert column(sanitized_df, "spans", "doc_id") == [[]] * len(EDGE_CASE_TEXTS)
    assert sanitize(documents(spark, {})).isEmpty()
