"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    mutate_text,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import to_records

BENCHMARK_TEXT = generate_text(900, 40)
FOOTER = "\n".join(generate_text(901 + n, 6) for n in range(3))


@pytest.fixture
def folder(spark, tmp_path) -> str:
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_remove_injected_defects_and_keep_clean_documents(spark, folder):
    clean_docs = {
        n: (generate_text(n, 120, lang), lang)
        for n, lang in enumerate(["en", "de"] * 30)
    }
    injected_texts = {
        100: "0123 4567",
        101: f"{generate_text(101, 90)}\n{FOOTER}",
        102: f"{generate_text(102, 90)}\n{FOOTER}",
        103: FOOTER,
        104: mutate_text(clean_docs[0][0], 1, 1),
        105: clean_docs[2][0],
        106: f"{generate_text(106, 90)} {BENCHMARK_TEXT}",
    }
    input_docs = clean_docs | {
        doc_id: (text, "en") for doc_id, text in injected_texts.items()
    }
    records = [
        {
            "doc_id": n,
            "text": text,
            "lang": lang,
            "source": f"site{n % 3}",
            "n_chars": len(text),
        }
        for n, (text, lang) in input_docs.items()
    ]
    table(spark, records).write.parquet(f"{folder}/documents.parquet")

    mixed_df = corpus_pipeline.run(spark, folder)

    output_dir = mixed_df.inputFiles()[0].rsplit("/", 2)[0]
    stage_outputs = [
        to_records(spark.read.parquet(f"{output_dir}/{name}"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    dropped_ids = [
        sorted(set(input_docs) - {row["doc_id"] for row in stage_rows})
        for stage_rows in stage_outputs
    ]
    assert dropped_ids == [
        [100],
        [100, 103, 105],
        [100, 103, 104, 105],
        [100, 103, 104, 105, 106],
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs[-1])
    assert [row["doc_id"] for row in stage_outputs[-1] if FOOTER in row["text"]] == [
        101
    ]
    assert all(row in stage_outputs[-1] for row in to_records(mixed_df.drop("copy")))
    assert mixed_df.count() == pytest.approx(1.5 * len(stage_outputs[-1]), abs=3)


def test_line_dedup_removes_single_line_duplicate_and_repeated_paragraph(spark, folder):
    paragraph = generate_text(1, 60)
    docs_df = documents(
        spark, {1: paragraph, 2: paragraph, 3: f"before\n{paragraph}\nafter"}
    )

    result_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, folder)

    assert {row.doc_id: row.text for row in result_df.collect()} == {
        1: paragraph,
        3: "before\nafter",
    }


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    expected_ids_by_stage = {
        "language_id": {2, 3, 4, 5, 6, 2**62, None},
        "line_dedup": set(EDGE_CASE_TEXTS) - {2**62},
        "jaccard_join": set(EDGE_CASE_TEXTS) - {2**62},
        "decontamination": set(EDGE_CASE_TEXTS),
    }

    result_df = stage(spark, make_edge_case_documents(spark), folder)
    empty_result_df = stage(spark, documents(spark, {}), folder)

    retained_ids = {row.doc_id for row in result_df.collect()}
    assert retained_ids == expected_ids_by_stage.get(name, set(EDGE_CASE_TEXTS))
    assert empty_result_df.isEmpty() and result_df.dtypes == empty_result_df.dtypes
    assert result_df.columns == SCHEMA.names + ["copy"] * (name == "source_mix")
