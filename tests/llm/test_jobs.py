"""Tests for the corpus jobs on the sample tables."""

import hashlib
import re
import runpy
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter

from tests.llm import brute_force
from tests.support import assert_same_rows, read_records, run_sql
from tickerloom.llm import jobs, jobs_sql

REFERENCE_SQL_BY_JOB = {
    jobs.benchmark_contamination: jobs_sql.CONTAMINATION_SQL,
    jobs.jaccard_join: jobs_sql.NEAR_DUPLICATE_GROUPS_SQL,
    jobs.line_dedup: jobs_sql.LINE_DEDUP_SQL,
}


@pytest.fixture
def folder(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture
def corpus(folder) -> pd.DataFrame:
    return pd.DataFrame(read_records(folder, "documents"))


def assign_folds(doc_ids: pd.Series, num_folds: int) -> pd.Series:
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, folder, job):
    actual = job(spark, folder).toArrow()
    expected = run_sql(folder, REFERENCE_SQL_BY_JOB[job])

    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_language_id_accuracy_on_held_out_set(spark, folder, corpus):
    result_pdf = jobs.language_id(spark, folder).toPandas().merge(corpus)

    assert len(result_pdf) == len(corpus) and result_pdf.held_out.equals(
        assign_folds(result_pdf.doc_id, 3) == 1
    )
    assert (result_pdf.lang == result_pdf.lang_pred)[result_pdf.held_out].mean() > 0.98


def test_quality_per_class_recall_on_held_out_set(spark, folder, corpus):
    scored_pdf = jobs.quality_scores(spark, folder).toPandas()

    assert len(scored_pdf) == len(corpus) and scored_pdf.held_out.equals(
        assign_folds(scored_pdf.doc_id, 4) == 2
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        pd.DataFrame(read_records(folder, "labels"))
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.9


def test_nearest_neighbours_meets_recall_target(spark, folder):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_records(folder, "embeddings")
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 20 == 0
        for vec_id in sorted(
            set(vectors) - {query_id},
            key=lambda vec_id: -vectors[query_id] @ vectors[vec_id],
        )[:20]
    }

    result_df = jobs.nearest_neighbours(spark, folder)

    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    pairs = result_df.select("query_id", "vec_id").collect()
    assert len(pairs) == len(ground_truth) and len(
        ground_truth.intersection(pairs)
    ) >= 0.9 * len(ground_truth)


def test_pii_spans_are_listed_by_kind_and_start_offset(spark, folder, corpus):
    result_pdf = jobs.personal_data(spark, folder).toPandas().merge(corpus)

    assert len(result_pdf) == len(corpus) and result_pdf.n_card.any()
    for row in result_pdf.itertuples():
        expected_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in brute_force.find_pii_spans(row.text)
        )
        assert row.base_sha256 == hashlib.sha256(
            expected_spans.encode()
        ).hexdigest() and row.spans.startswith(expected_spans)
        assert all(
            getattr(row, f"n_{kind}") == expected_spans.count(kind)
            for kind in ("email", "ip", "card", "phone")
        )


def test_substring_dedup_empties_later_duplicates(spark, folder, corpus):
    deduplicated_texts = (
        jobs.substring_dedup(spark, folder).toPandas().set_index("doc_id").text
    )

    duplicates_pdf = corpus.sort_values("doc_id").loc[
        lambda pdf: pdf.text.duplicated() & (pdf.text.str.len() > 300)
    ]
    assert len(duplicates_pdf) > 0 and set(
        deduplicated_texts[duplicates_pdf.doc_id]
    ) == {""}


def test_source_mix_meets_expected_targets(spark, folder, corpus):
    plan_by_source = jobs.source_mix(spark, folder).toPandas().groupby("source")

    source_sizes = (
        corpus.text.map(brute_force.words).map(len).groupby(corpus.source).sum()
    )
    targets = brute_force.compute_mix_targets(source_sizes.to_dict())
    assert plan_by_source.target.first().to_dict() == pytest.approx(
        {source: float(word_count) for source, word_count in targets.items()}
    )
    assert (
        (plan_by_source.taken.sum() - plan_by_source.target.first()).abs()
        < plan_by_source["size"].max()
    ).all()


def test_license_scan_detects_license_notices(spark, folder, corpus):
    result_pdf = jobs.license_scan(spark, folder).toPandas().merge(corpus)

    assert (result_pdf.category != "none").tolist() == result_pdf.text.str.contains(
        "(?i)licensed? |license\\.|reserved"
    ).tolist()


@pytest.mark.parametrize(
    "job",
    [jobs.line_dedup, jobs.personal_data, jobs.license_scan],
    ids=lambda job: job.__name__,
)
def test_native_jobs_avoid_python_udfs_and_cross_joins(
    spark, sample_data, monkeypatch, job
):
    captured_dfs = []
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: captured_dfs.append(writer._df)
        or write_parquet(writer, path),
    )

    captured_dfs.append(job(spark, sample_data / "sf0.001"))

    for df in captured_dfs:
        assert not re.search(
            "Python|InArrow|InPandas|Cartesian|NestedLoop",
            df._jdf.queryExecution().toString(),
        )


def test_job_runs_from_command_line(spark, folder, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        ["llm", "line_dedup", folder, "--output", f"{tmp_path}/lines.parquet"],
    )

    runpy.run_module("tickerloom.llm", run_name="__main__")

    assert len(read_records(tmp_path, "lines")) == len(corpus)
