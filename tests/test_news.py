"""Tests for news reports, encodings and sentiment not covered by the reference SQL."""

import json

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    to_dataframe,
    assert_same_rows,
    column,
    day,
    append_to_tables,
    run_sql,
    to_records,
)
from tickerloom.operators.sentiment import add_model_sentiment, add_word_sentiment
from tickerloom.plans import news, preprocess, reports, research
from tickerloom.plans.common_sql import daily_bars
from tickerloom.sources.store import Store


def make_headline_records(*headlines):
    return [
        {"id": i, "date": day("2021-01-01"), "headline": text}
        for i, text in enumerate(headlines)
    ]


def test_keyword_filter_matches_given_keywords_literally(spark, tmp_path):
    input_dir = append_to_tables(
        tmp_path,
        news_articles=make_headline_records("Rain", "AI now", "C++ tips", "cxx"),
    )

    assert column(news.keyword_filter(spark, input_dir, ["AI", "c++"]), "id") == [
        0,
        1,
        2,
    ]
    assert column(
        news.keyword_filter(spark, input_dir, ["AI", "c++"], whole_word=True), "id"
    ) == [1, 2]
    assert news.keyword_filter(spark, input_dir, []).isEmpty()


@pytest.mark.parametrize(
    "tables", [{}, {"news_articles": [{"id": 1}]}], ids=["missing", "undated"]
)
def test_no_reports_are_written_without_dated_articles(spark, tmp_path, tables):
    assert reports.news_reports(
        spark, append_to_tables(tmp_path, **tables), tmp_path / "store"
    ).isEmpty()
    assert not (tmp_path / "store").exists()


def test_written_timeline_has_one_column_per_source_beyond_pivot_limit(
    spark, awkward_data, tmp_path, configure
):
    configure("spark.sql.pivotMaxValues", 3)
    long_pdf = reports.source_timeline(spark, awkward_data, tmp_path).toPandas()

    wide_pdf = (
        Store(spark, awkward_data, tmp_path)
        .read_whole("source_timeline")
        .toArrow()
        .to_pandas()
    )
    expected = long_pdf.pivot(index="date", columns="source", values="article_count")
    assert {"Main Wire", "main wire_2", "a.b`c", "date_2"} < set(wide_pdf)
    np.testing.assert_array_equal(wide_pdf.set_index("date").sort_index(), expected)


def test_written_one_hot_encoding_matches_hot_index(
    spark, awkward_data, tmp_path, configure
):
    configure("spark.sql.pivotMaxValues", 3)
    indexed_df = preprocess.one_hot_fitted(spark, awkward_data, tmp_path)

    width = indexed_df.first().width
    hot_indices = column(indexed_df, "hot_index")
    written_pdf = (
        Store(spark, awkward_data, tmp_path)
        .read_whole("encoded_articles")
        .toArrow()
        .to_pandas()
    )
    assert None in hot_indices
    expected = [
        [int(i == hot_index) for i in range(width)] for hot_index in hot_indices
    ]
    assert written_pdf.sort_values("id").iloc[:, -width:].values.tolist() == expected
    vocabulary_df = Store(spark, awkward_data, tmp_path).read_whole("source_vocabulary")
    train_sources = written_pdf[written_pdf.split == "train"].source.fillna("unknown")
    assert column(vocabulary_df, "category", "hot_index") == sorted(set(train_sources))


def test_word_list_sentiment(spark, tmp_path):
    articles = make_headline_records(
        "Acme BEATS forecasts, shares soar", "Acme does not win", "Acme meets", "", None
    )
    input_dir = append_to_tables(
        tmp_path,
        news_articles=articles,
        archive_news=[{"id": 9, "headline": "Gains, then losses"}],
    )

    scored_df = news.headline_word_sentiment(spark, input_dir)

    assert column(scored_df, "sentiment") == pytest.approx([2 / 3, -0.5, 0, 0, None, 0])
    assert column(scored_df, "label") == [
        "positive",
        "negative",
        "neutral",
        "neutral",
        None,
        "neutral",
    ]


def test_word_list_sentiment_matches_manual_labels(spark):
    # Synthetic headlines.
    headlines_by_label = {
        "positive": [
            "Acme shares rallied",
            "Acme stock rising",
            "Acme winning new orders",
            "Acme narrows its loss",
            "Acme cuts costs",
            "Acme didn’t miss its target",
            "Acme soars as costs fall",
            "Record profit at Acme",
        ],
        "negative": [
            "Acme shares dropped 20%",
            "Acme stock plunging",
            "Acme doesn't beat forecasts",
            "Acme profit slips",
            "Acme losses double to a record",
            "Acme posts record loss",
            "Acme cancelled its plant",
            "Acme fails to win the order",
            "Acme sinks on higher debt",
            "Acme won't be able to; talks halted",
        ],
        "neutral": [
            "Acme names a director",
            "Acme won't comment",
            "Acme rises but Beta falls",
        ],
    }
    df = to_dataframe(
        spark,
        "news_articles",
        make_headline_records(
            *(text for texts in headlines_by_label.values() for text in texts)
        ),
    )

    actual = {row.headline: row.label for row in add_word_sentiment(df).collect()}

    assert actual == {
        text: label for label, texts in headlines_by_label.items() for text in texts
    }


def test_model_sentiment_raises_without_model(spark, awkward_data):
    with pytest.raises(ValueError, match="pretrained classifier"):
        news.headline_sentiment(spark, awkward_data)


def test_sentiment_return_correlation_matches_pandas(spark, data_dir):
    scored_pdf = pd.DataFrame(to_records(news.headline_word_sentiment(spark, data_dir)))
    scored_pdf = scored_pdf.dropna(subset=["date", "sentiment"])
    expected = []
    for ticker, bars in (
        run_sql(data_dir, f"FROM {daily_bars()} ORDER BY date")
        .to_pandas()
        .groupby("ticker")
    ):
        bars = bars.reset_index()
        ticker_news = scored_pdf[
            (scored_pdf.ticker == ticker) & (scored_pdf.date >= bars.date[0])
        ]
        mean_sentiment = ticker_news.groupby(
            bars.date.searchsorted(ticker_news.date)
        ).sentiment.mean()
        for lag in (0, 1, 2, 3, 5, 10):
            pairs = pd.DataFrame(
                {"x": mean_sentiment, "y": bars.daily_return.shift(-lag)}
            ).dropna()
            row = {
                "ticker": ticker,
                "lag_bars": lag,
                "pair_count": len(pairs),
                "scorer": "word_list",
            }
            for name, y in (
                ("return_corr", pairs.y),
                ("abs_return_corr", pairs.y.abs()),
            ):
                row[name] = (
                    pairs.x.corr(y)
                    if len(pairs) >= 3 and min(pairs.x.nunique(), y.nunique()) > 1
                    else None
                )
            expected.append(row)
    assert_same_rows(research.sentiment_return_correlation(spark, data_dir), expected)


def encode_protobuf(*fields) -> bytes:
    """Encode (field number, value) pairs as a protobuf message. Values may be int, str or bytes."""

    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number & 127 | 128]) + encode_varint(number >> 7)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        data = value.encode() if isinstance(value, str) else value
        return encode_varint(field_number << 3 | 2) + encode_varint(len(data)) + data

    return b"".join(encode_field(*field) for field in fields)


@pytest.fixture
def model_dir(tmp_path):
    """Write a minimal ONNX classifier that max-pools each label's logit over the tokens."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "up": 1, "down": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    config = {
        "id2label": {"0": "Positive", "1": "Negative", "2": "Neutral"},
        "max_position_embeddings": 4,
    }
    (tmp_path / "config.json").write_text(json.dumps(config))

    def encode_tensor_info(name, element_type):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    logits = np.array([[0, 0, 20], [40, 0, 0], [0, 40, 0]], np.float32).tobytes()
    reduce_attrs = [
        (5, encode_protobuf((1, "axes"), (8, 1), (20, 7))),
        (5, encode_protobuf((1, "keepdims"), (3, 0), (20, 2))),
    ]
    graph = encode_protobuf(
        (
            1,
            encode_protobuf(
                (1, "table"), (1, "input_ids"), (2, "per_token"), (4, "Gather")
            ),
        ),
        (
            1,
            encode_protobuf(
                (1, "per_token"), (2, "logits"), (4, "ReduceMax"), *reduce_attrs
            ),
        ),
        (2, "classifier"),
        (5, encode_protobuf((1, 3), (1, 3), (2, 1), (8, "table"), (9, logits))),
        (11, encode_tensor_info("input_ids", 7)),
        (12, encode_tensor_info("logits", 1)),
    )
    (tmp_path / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )
    return tmp_path


def test_model_sentiment_scores_headlines_without_truncation(spark, model_dir):
    df = to_dataframe(
        spark,
        "news_articles",
        make_headline_records(
            "up", "way down", "flat", "a b c d e f g down", "up", "", None
        ),
    )

    scored_df = add_model_sentiment(df, model_dir)

    assert column(scored_df, "sentiment") == pytest.approx(
        [1, -1, 0, -0.5, 1, 0, None], abs=1e-6
    )
    assert column(scored_df, "label")[:3] == ["positive", "negative", "neutral"]
