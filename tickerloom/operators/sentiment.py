"""Score the financial sentiment of headlines from -1 (negative) to 1 (positive).

There are two scorers: a pretrained classifier supplied by the caller, and a lexicon-based scorer
that needs no model but covers only common business vocabulary.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lower,
    regexp_replace,
    split,
    transform,
    when,
)

from tickerloom.functions.text import words
from tickerloom.operators.joins import lookup_join
from tickerloom.runtime import materialize, get_parallelism, register_pickle_by_value

register_pickle_by_value(__name__)

MODEL_DIR_CONFIG_KEY = "spark.tickerloom.sentimentModelDir"
# Scores with an absolute value at or below this threshold are neutral.
NEUTRAL_BAND = 0.2
INFERENCE_BATCH_SIZE = 64

# Words whose polarity does not depend on the subject.
_POSITIVE_VERBS = (
    "approve",
    "beat",
    "fund",
    "improve",
    "launch",
    "outperform",
    "recover",
    "reopen",
    "unveil",
    "upgrade",
    "win",
)
_NEGATIVE_VERBS = (
    "cancel",
    "delay",
    "downgrade",
    "fail",
    "halt",
    "lose",
    "miss",
    "recall",
    "shelve",
    "sue",
    "suspend",
    "warn",
)
_POSITIVE_OTHER = ("approval", "bullish", "won")
_NEGATIVE_OTHER = ("bankruptcy", "bearish", "fraud", "lawsuit", "lost")
# Directional words: up is positive and down is negative, reversed if the clause contains a negative noun.
_UP_VERBS = (
    "boost",
    "climb",
    "double",
    "expand",
    "gain",
    "grow",
    "jump",
    "raise",
    "rally",
    "rebound",
    "rise",
    "soar",
    "surge",
    "widen",
)
_DOWN_VERBS = (
    "cut",
    "decline",
    "drop",
    "fall",
    "lower",
    "narrow",
    "plunge",
    "shrink",
    "sink",
    "slide",
    "slip",
    "slump",
    "tumble",
    "weaken",
)
_UP_OTHER = ("grew", "grown", "growth", "higher", "risen", "rose", "strong")
_DOWN_OTHER = ("fallen", "fell", "sank", "shrank", "slid", "weak")
NEGATIVE_NOUNS = (
    "cost",
    "costs",
    "debt",
    "deficit",
    "layoffs",
    "loss",
    "losses",
    "outage",
    "shortage",
)
POSITIVE_NOUNS = ("profit", "profits", "record")
NEGATIONS = ("cannot", "never", "no", "not", "without")
NEGATION_WINDOW = 3
_CLAUSE_BREAK = r"[,;:.!?](?!\S)|\b(?:after|amid|and|as|but|despite|on|while)\b"


def inflect_verbs(verbs: tuple[str, ...]) -> tuple[str, ...]:
    """Return the regular inflections of each verb, including variants such as "canceled" and "cancelled"."""
    forms = []
    for verb in verbs:
        stem = (
            verb[:-1] + "i" if re.search("[^aeiou]y$", verb) else verb.removesuffix("e")
        )
        forms += [
            verb,
            verb + "s",
            stem + "es",
            stem + "ed",
            verb.removesuffix("e") + "ing",
        ]
        if re.search("[^aeiou][aeiou][^aeiouwy]$", verb):
            forms += [verb + verb[-1] + "ed", verb + verb[-1] + "ing"]
    return tuple(dict.fromkeys(forms))


POSITIVE_WORDS = (*inflect_verbs(_POSITIVE_VERBS), *_POSITIVE_OTHER)
NEGATIVE_WORDS = (*inflect_verbs(_NEGATIVE_VERBS), *_NEGATIVE_OTHER)
UP_WORDS = (*inflect_verbs(_UP_VERBS), *_UP_OTHER)
DOWN_WORDS = (*inflect_verbs(_DOWN_VERBS), *_DOWN_OTHER)


def add_model_sentiment(df: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Add ``sentiment`` and ``label`` from a pretrained classifier. Both are null without a headline.

    ``model_dir``, or the session setting, names a folder that every executor can open, holding an
    exported sequence classifier: ``model.onnx``, ``tokenizer.json`` and ``config.json``.
    """
    model_dir = model_dir or df.sparkSession.conf.get(MODEL_DIR_CONFIG_KEY, None)
    if not model_dir:
        raise ValueError(
            f"A pretrained classifier is needed: pass model_dir or set {MODEL_DIR_CONFIG_KEY}."
        )
    return _score_by_model(df, str(model_dir)).select(
        *df.columns, "sentiment", _label().alias("label")
    )


def add_word_sentiment(df: DataFrame) -> DataFrame:
    """Add ``sentiment`` and ``label`` using the lexicon. Both are null if the headline is null.

    The score is ``(positive - negative) / (positive + negative + 1)`` over the matched words. Within a
    clause, a negation flips the next few words, and positive or negative nouns are scored on their own
    only if there is no directional word.
    """
    preceding_words = f"slice(words, greatest(i - {NEGATION_WINDOW}, 0) + 1, least(i, {NEGATION_WINDOW}))"
    is_negated = f"arrays_overlap({preceding_words}, array{NEGATIONS})"
    up_polarity = f"if(arrays_overlap(words, array{NEGATIVE_NOUNS}), -1, 1)"
    has_no_direction = f"NOT arrays_overlap(words, array{UP_WORDS + DOWN_WORDS})"
    polarities_expr = f"""array_compact(flatten(transform(_clauses, words -> transform(words, (word, i) -> CASE
        WHEN word IN {POSITIVE_WORDS} THEN 1
        WHEN word IN {NEGATIVE_WORDS} THEN -1
        WHEN word IN {UP_WORDS} THEN {up_polarity}
        WHEN word IN {DOWN_WORDS} THEN -{up_polarity}
        WHEN word IN {POSITIVE_NOUNS} AND {has_no_direction} THEN {up_polarity}
        WHEN word IN {NEGATIVE_NOUNS} AND {has_no_direction} THEN -1
    END * if({is_negated}, -1, 1)))))"""
    score_expr = (
        "aggregate(_signs, 0, (total, sign) -> total + sign) / (array_size(_signs) + 1)"
    )
    normalized_text = regexp_replace(
        lower("headline"), r"n['’]t\b|\bfail(?:s|ed|ing)? to\b", " not"
    )
    clauses = transform(
        split(normalized_text, _CLAUSE_BREAK), lambda clause: words(clause)
    )
    polarity_df = df.withColumn("_clauses", clauses).withColumn(
        "_signs", expr(polarities_expr)
    )
    return polarity_df.withColumn("sentiment", expr(score_expr)).select(
        *df.columns, "sentiment", _label().alias("label")
    )


def _label() -> Column:
    score = col("sentiment")
    label = when(score > NEUTRAL_BAND, "positive").when(
        score < -NEUTRAL_BAND, "negative"
    )
    return label.when(score.isNotNull(), "neutral")


def _score_by_model(df: DataFrame, model_dir: str) -> DataFrame:
    """Score deduplicated headlines and join the scores back, as inference costs far more than a shuffle."""
    headlines_df = (
        df.select("headline")
        .dropna()
        .distinct()
        .repartition(get_parallelism(df.sparkSession))
    )
    scores_df = headlines_df.mapInArrow(
        partial(_classify, model_dir), "headline string, sentiment double"
    )
    return lookup_join(df, materialize(scores_df), ["headline"])


def _classify(
    model_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    classifier = _Classifier(Path(model_dir))
    for batch in batches:
        yield batch.append_column(
            "sentiment", pa.array(classifier.score(batch["headline"].to_pylist()))
        )


class _Classifier:
    """An ONNX sentiment classifier, loaded once per task."""

    def __init__(self, model_dir: Path):
        import onnxruntime
        import tokenizers

        config = json.loads((model_dir / "config.json").read_text())
        labels = [
            config["id2label"][str(i)].lower() for i in range(len(config["id2label"]))
        ]
        self.signs = np.array(
            [{"positive": 1, "negative": -1}.get(label, 0) for label in labels]
        )
        self.pad_id = config.get("pad_token_id", 0)
        self.tokenizer = tokenizers.Tokenizer.from_file(
            str(model_dir / "tokenizer.json")
        )
        self.tokenizer.no_padding()
        self.tokenizer.enable_truncation(config.get("max_position_embeddings", 512))
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(
            str(model_dir / "model.onnx"), options
        )

    def score(self, texts: list[str]) -> np.ndarray:
        """Score each text. Texts over the token limit are split into windows, with scores weighted by length."""
        windows = [
            (i, window.ids)
            for i, encoding in enumerate(self.tokenizer.encode_batch(texts))
            for window in (encoding, *encoding.overflowing)
            if window.ids
        ]
        windows.sort(key=lambda window: len(window[1]))
        weighted_sums = np.zeros(len(texts))
        token_counts = np.zeros(len(texts))
        for start in range(0, len(windows), INFERENCE_BATCH_SIZE):
            text_indices, token_ids = zip(
                *windows[start : start + INFERENCE_BATCH_SIZE]
            )
            lengths = np.array([len(ids) for ids in token_ids])
            np.add.at(
                weighted_sums,
                list(text_indices),
                self._score_windows(token_ids, lengths) * lengths,
            )
            np.add.at(token_counts, list(text_indices), lengths)
        return weighted_sums / np.maximum(token_counts, 1)

    def _score_windows(
        self, token_ids: tuple[list[int], ...], lengths: np.ndarray
    ) -> np.ndarray:
        mask = np.arange(lengths.max()) < lengths[:, None]
        input_ids = np.full(mask.shape, self.pad_id, np.int64)
        input_ids[mask] = np.concatenate(token_ids)
        inputs = {
            "input_ids": input_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": 0 * input_ids,
        }
        logits = self.session.run(
            None, {i.name: inputs[i.name] for i in self.session.get_inputs()}
        )[0]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits @ self.signs / exp_logits.sum(axis=1)
