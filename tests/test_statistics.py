"""Tests that compare quantiles, least squares and sketches with NumPy and exact counts."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.brute_force.fitting import fit_least_squares
from tests.support import read_records, to_records
from tickerloom.operators import sketches
from tickerloom.operators.least_squares import (
    SINGLE_TASK_MAX_CELLS,
    RegressionSpec,
    fit_all,
)
from tickerloom.operators.quantiles import BUCKET_BUDGET, exact_quantiles
from tickerloom.plans import reports


@pytest.mark.parametrize(
    "budget", [BUCKET_BUDGET, 200], ids=["two passes", "many passes"]
)
def test_quantiles_are_exact(spark, budget):
    rng, num_rows = np.random.default_rng(5), 20_000
    pdf = pd.DataFrame(
        {
            "both_signs": rng.standard_cauchy(num_rows),
            "crowded": 1 + rng.random(num_rows) * 1e-9,
            "tied": rng.choice([-0.0, 0.0, 0.0, 7.0, 7.000001], num_rows),
            "tiny": rng.normal(size=num_rows) * 1e-200,
            "huge": rng.normal(size=num_rows) * 1e200,
            "holes": rng.choice([np.nan, np.inf, -np.inf, *rng.random(50)], num_rows),
            "single": [3.0] + [np.nan] * (num_rows - 1),
            "empty": np.nan,
        }
    )
    probabilities = [0, 0.25, 0.5, 0.75, 1]

    actual = exact_quantiles(
        spark.createDataFrame(pa.Table.from_pandas(pdf)),
        list(pdf),
        probabilities,
        budget,
    )

    assert actual == {
        name: pytest.approx(
            np.quantile(values[np.isfinite(values)], probabilities), rel=1e-15, abs=0
        )
        for name, values in pdf.drop(columns="empty").items()
    }


@pytest.mark.parametrize(
    "cells",
    [SINGLE_TASK_MAX_CELLS, 600, 0],
    ids=["one task", "merged first", "across tasks"],
)
def test_chained_regressions_handle_singular_design_matrix(spark, cells):
    rng, num_rows = np.random.default_rng(9), 30_000
    signal = rng.normal(100, 30, num_rows)
    flag = rng.integers(0, 2, num_rows)
    pdf = pd.DataFrame(
        {
            "a": signal + rng.normal(size=num_rows),
            "b": signal,
            "volume": rng.random(num_rows) * 1e10,
        }
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.1).assign(
        flag=flag, other_flag=1 - flag, year=2020 + flag, same=7
    )
    regressions = [
        RegressionSpec(target, list(pdf.columns.drop(target)))
        for target in ("a", "b", "volume")
    ]
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))

    models = fit_all(df, regressions, chained=True, one_task_cells=cells)

    for regression, model in zip(regressions, models, strict=True):
        target, predictors = regression.target, regression.predictors
        expected = fit_least_squares(pdf.dropna(subset=target), predictors, target)(pdf)
        predicted = model.intercept + pdf[predictors].fillna(0) @ pd.Series(
            model.weights
        )
        np.testing.assert_allclose(predicted, expected, rtol=1e-11)
        pdf[target] = pdf[target].fillna(expected)


def test_approx_distinct_counts_per_period_are_within_tolerance(spark, data_dir):
    dated_pdf = pd.DataFrame(read_records(data_dir, "archive_news")).dropna(
        subset="date"
    )
    periods = {"all": dated_pdf}
    for prefix_length in (4, 7):
        periods |= dict(
            list(dated_pdf.groupby(dated_pdf.date.astype(str).str[:prefix_length]))
        )

    estimates = to_records(reports.approx_archive_coverage(spark, data_dir))

    assert {row["period"]: row["row_count"] for row in estimates} == {
        name: len(pdf) for name, pdf in periods.items()
    }
    for row in estimates:
        for name in ("url", "ticker", "source"):
            assert row[f"approx_{name}s"] == pytest.approx(
                periods[row["period"]][name].nunique(), rel=0.05, abs=2
            )


def assert_top_tickers(actual, headlines: pd.DataFrame):
    valid_pdf = headlines.dropna(subset=["date", "ticker"])
    for year, year_pdf in valid_pdf.groupby(pd.to_datetime(valid_pdf.date).dt.year):
        counts, reported = year_pdf.ticker.value_counts(), [
            row for row in actual if row.year == year
        ]
        required, allowed = (
            set(counts.index[counts >= threshold * len(year_pdf)])
            for threshold in (0.01, 0.008)
        )
        assert required <= {row.ticker for row in reported} <= allowed
        for row in reported:
            assert row.year_rows == len(year_pdf)
            assert abs(row.approx_count - counts[row.ticker]) <= 0.002 * len(year_pdf)


def test_approx_top_tickers_finds_heavy_hitters(spark, data_dir):
    actual = reports.approx_top_tickers(spark, data_dir).collect()
    assert_top_tickers(actual, pd.DataFrame(read_records(data_dir, "archive_news")))


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    ticker_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 IN (1, 2, 4) THEN 'edge' ELSE string(id) END"
    headlines_df = spark.range(300_000).selectExpr(
        "DATE '2020-01-01' AS date", f"{ticker_expr} AS ticker"
    )
    assert_top_tickers(
        sketches.find_frequent_tickers(headlines_df).collect(),
        headlines_df.toArrow().to_pandas(),
    )
