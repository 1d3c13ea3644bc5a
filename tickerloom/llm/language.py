"""Language identification using averaged hashed subword embeddings and a softmax (Joulin et al., 2017)."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tickerloom.llm.words import slice_text_batches
from tickerloom.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
SUBWORD_LENGTHS = (2, 3, 4)
BUCKET_BITS = 17
EMBEDDING_DIM = 16
MAX_LANGUAGES = 500

_SUBWORDS_PER_EXAMPLE = 512
_SUBWORDS_PER_STEP = 32
_BATCH_ROWS = 32
_MIN_STEPS = 1000
_CALIBRATION_SHARE = 5
_SAMPLING_HASH_RANGE = 2**40
_LABEL_SORT_KEYS = [("label", "ascending"), ("lot", "ascending")]
_CALIBRATION_SCHEMA = "label string, lot long, logits array<double>, letters double"
_CHUNK_SIZE = 2**18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


class LanguageModel(NamedTuple):
    """A linear classifier: the mean of a text's subword ``embeddings``, times ``output``, gives one logit per language.

    Calibration scales the logits by up to ``sharpness``, reaching half of it at ``half_length`` letters.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_length: float = 8.0

    def probabilities(
        self, logits: np.ndarray, letter_counts: np.ndarray
    ) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * letter_counts / (letter_counts + self.half_length))[
                :, None
            ]
        )


def fit_language_model(
    examples: DataFrame,
    max_rows: int = 10_000,
    epochs: int = 5,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_rows`` examples, with an equal quota per language.

    Rows with a null or no letters are skipped, and duplicates count once. Every fifth example of each
    language is held out to calibrate the scores. The rest are downsampled to a fixed number of
    subwords from across their text, so the training set's size is bounded too.
    """
    sample = _sample_balanced_examples(examples, max_rows, seed)
    features = sample.mapInArrow(
        _sample_subwords, "label string, lot long, subwords array<int>"
    )
    features = (
        features.orderBy("lot", "label")
        .limit(max_rows)
        .toArrow()
        .sort_by(_LABEL_SORT_KEYS)
    )
    label_names = np.array(features["label"].to_pylist(), object)
    languages, first_rows, labels = np.unique(
        label_names, return_index=True, return_inverse=True
    )
    held_out = (
        np.arange(len(labels)) - first_rows[labels]
    ) % _CALIBRATION_SHARE == _CALIBRATION_SHARE - 1

    subwords = (
        pc.list_flatten(features["subwords"])
        .to_numpy()
        .reshape(-1, _SUBWORDS_PER_EXAMPLE)
    )
    weights = _train_sgd(
        subwords[~held_out],
        labels[~held_out],
        len(languages),
        epochs,
        learning_rate,
        seed,
    )
    model = LanguageModel(languages.tolist(), *weights)
    if len(languages) < 2 or not held_out.any():
        return model
    calibration_keys = examples.sparkSession.createDataFrame(
        features.select(["label", "lot"]).filter(held_out)
    )
    return _calibrate(model, sample.join(broadcast(calibration_keys), ["label", "lot"]))


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected`` if that is below ``min_score``.

    Each row is scored independently on its full text, regardless of its id. A text that is null or has no
    letters is labelled "und", scores 0 and is rejected. Ties are broken by language name. A model with
    no languages labels all texts "und" and, having no evidence, rejects only those without letters.
    """
    predictions = documents.select(
        struct("*").alias("row"), _predict_language(model, min_score).alias("found")
    )
    row = col("row")
    for name in ("lang_pred", "score", "rejected"):
        row = row.withField(name, col("found")[name])
    return predictions.select(row.alias("row")).select("row.*")


def _sample_balanced_examples(
    examples: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return a stratified sample of distinct ``text`` and ``label`` pairs, selected by the text hash ``lot``."""
    text_hash = pmod(xxhash64("text", lit(seed)), lit(_SAMPLING_HASH_RANGE))
    df = examples.select(
        col("text").cast("string"),
        col("lang").cast("string").alias("label"),
        text_hash.alias("lot"),
    )
    df = df.where(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    label_counts = materialize(
        df.groupBy("label").agg(count_distinct("lot").alias("texts"))
    )
    if (n_languages := label_counts.count()) > MAX_LANGUAGES:
        raise ValueError(f"The examples have more than {MAX_LANGUAGES} languages")
    sample_rate = max_rows / (col("texts") * max(n_languages, 1))
    sample = df.join(broadcast(label_counts), "label").where(
        col("lot") < sample_rate * _SAMPLING_HASH_RANGE
    )
    n_partitions = examples.sparkSession.sparkContext.defaultParallelism
    return materialize(sample.drop("texts").distinct().repartition(n_partitions))


def _predict_language(model: LanguageModel, min_score: float) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        logits, letter_counts = _compute_logits(texts, model)
        # Prepend a zero column for "und"; argmax selects it only when all other probabilities are zero.
        probabilities = np.pad(
            model.probabilities(logits, letter_counts) * (letter_counts > 0)[:, None],
            [(0, 0), (1, 0)],
        )
        scores = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [
                pa.array([UNDETERMINED, *model.languages]).take(
                    probabilities.argmax(axis=1)
                ),
                scores,
                (letter_counts == 0) | ((scores < min_score) & bool(model.languages)),
            ],
            ["lang_pred", "score", "rejected"],
        )

    return arrow_udf(predict, "lang_pred string, score double, rejected boolean")(
        col("text").cast("string")
    )


def _iter_subword_chunks(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices and :func:`_hash_subwords` output in small batches, splitting long texts into chunks."""
    for batch in slice_text_batches(
        [pa.record_batch({"row": np.arange(len(texts)), "text": texts})]
    ):
        rows, chunks = zip(
            *(
                (row, text[start : start + _CHUNK_SIZE])
                for row, text in zip(
                    batch["row"].to_pylist(), batch["text"].fill_null("").to_pylist()
                )
                for start in range(0, len(text) + 1, _CHUNK_SIZE)
            )
        )
        for chunk_batch in slice_text_batches(
            [pa.record_batch({"row": rows, "text": chunks})], _CHUNK_SIZE
        ):
            yield chunk_batch["row"].to_numpy(), *_hash_subwords(chunk_batch["text"])


def _hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the character n-grams of each word, padded with a space on both sides.

    Returns a bucket per n-gram length and position, where 0 means no subword; each text's start offset;
    and its letter count.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    starts = np.cumsum([0, *map(len, padded)])
    codepoints = np.frombuffer(
        ("".join(padded) + " " * max(SUBWORD_LENGTHS)).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(codepoints))
    char_map = np.full(alphabet[-1] + 1, _SPACE, np.uint32)
    is_letter = np.zeros(alphabet[-1] + 1, np.int32)
    for codepoint in alphabet.tolist():
        if (category := unicodedata.category(chr(codepoint))[0]) in "LM":
            char_map[codepoint], is_letter[codepoint] = (
                ord(chr(codepoint).lower()[0]),
                category == "L",
            )
    normalised = char_map[codepoints]
    size = starts[-1]
    in_word = normalised != _SPACE

    buckets = []
    hashes = normalised[:size] * _HASH_MULTIPLIER
    interior_in_word = np.ones(size, bool)
    for offset in range(1, max(SUBWORD_LENGTHS)):
        hashes = (
            (hashes ^ (hashes >> 15)) + normalised[offset : offset + size]
        ) * _HASH_MULTIPLIER
        if offset + 1 in SUBWORD_LENGTHS:
            buckets.append(
                (hashes >> (32 - BUCKET_BITS))
                * (interior_in_word & (in_word[:size] | in_word[1 : size + 1]))
            )
        interior_in_word &= in_word[offset : offset + size]
    return (
        np.array(buckets, np.intp),
        starts[:-1],
        np.add.reduceat(is_letter[codepoints], starts[:-1]),
    )


def _compute_logits(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's logits and letter count, applying the output layer first when that needs fewer sums."""
    table, output = model.embeddings.T, model.output
    if len(model.languages) < EMBEDDING_DIM:
        table = output.T @ table
        output = np.eye(len(model.languages))
    table = np.ascontiguousarray(table, np.float64)
    sums, (subword_counts, letter_counts) = np.zeros(
        (len(table), len(texts))
    ), np.zeros((2, len(texts)))
    for rows, buckets, starts, chunk_letter_counts in _iter_subword_chunks(texts):
        for total, values in zip(sums, table):
            np.add.at(
                total,
                rows,
                np.add.reduceat(values[buckets], starts, axis=1).sum(axis=0),
            )
        np.add.at(
            subword_counts,
            rows,
            np.add.reduceat(np.count_nonzero(buckets, axis=0), starts),
        )
        np.add.at(letter_counts, rows, chunk_letter_counts)
    return (sums / np.maximum(subword_counts, 1)).T @ output, letter_counts


def _sample_subwords(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sample subwords uniformly from each text: every chunk replaces a proportional share of the reservoir."""
    for batch in slice_text_batches(batches):
        reservoir = np.zeros((len(batch), _SUBWORDS_PER_EXAMPLE), np.int32)
        n_seen = np.zeros(len(batch))
        rngs = [np.random.default_rng(seed) for seed in batch["lot"].to_pylist()]
        for rows, buckets, starts, _ in _iter_subword_chunks(batch["text"]):
            for row, chunk in zip(rows, np.split(buckets, starts[1:], axis=1)):
                subwords = chunk[chunk > 0]
                n_seen[row] += len(subwords)
                replace_mask = rngs[row].random(_SUBWORDS_PER_EXAMPLE) * n_seen[
                    row
                ] < len(subwords)
                reservoir[row, replace_mask] = rngs[row].choice(
                    subwords, replace_mask.sum()
                )
        yield pa.record_batch(
            {"label": batch["label"], "lot": batch["lot"], "subwords": list(reservoir)}
        )


def _train_sgd(
    subwords: np.ndarray,
    labels: np.ndarray,
    n_languages: int,
    epochs: int,
    learning_rate: float,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with stochastic gradient descent. Embeddings of unseen subwords stay at zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**BUCKET_BITS, EMBEDDING_DIM), np.float32)
    output = rng.normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, n_languages)).astype(
        np.float32
    )
    steps = (
        max(_MIN_STEPS, epochs * len(labels) // _BATCH_ROWS) if n_languages > 1 else 0
    )
    for step in range(steps):
        rows = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = subwords[
            rows[:, None],
            rng.integers(subwords.shape[1], size=(_BATCH_ROWS, _SUBWORDS_PER_STEP)),
        ]
        hidden = embeddings[batch].mean(axis=1)
        error = _softmax(hidden @ output)
        error[np.arange(_BATCH_ROWS), labels[rows]] -= 1
        error *= learning_rate * (1 - step / steps)
        np.subtract.at(
            embeddings, batch, (error @ output.T / _SUBWORDS_PER_STEP)[:, None]
        )
        output -= hidden.T @ error / _BATCH_ROWS
    embeddings[0] = 0
    return embeddings, output


def _calibrate(model: LanguageModel, examples: DataFrame) -> LanguageModel:
    """Fit length-dependent temperature scaling to Platt's smoothed targets on full texts."""

    def compute_batch_logits(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits, letter_counts = _compute_logits(batch["text"], model)
            yield batch.drop_columns("text").append_column(
                "logits", list(logits)
            ).append_column("letters", letter_counts)

    scored = examples.mapInArrow(compute_batch_logits, _CALIBRATION_SCHEMA).toArrow()
    scored = scored.sort_by(_LABEL_SORT_KEYS)
    logits = np.array(scored["logits"].to_pylist())
    letter_counts = scored["letters"].to_numpy()
    smoothing = 1 / (len(scored) + 2)
    one_hot = np.array(
        [
            [label == language for language in model.languages]
            for label in scored["label"].to_pylist()
        ]
    )
    targets = np.where(one_hot, 1 - smoothing, smoothing / (len(model.languages) - 1))

    def compute_loss(candidate: LanguageModel) -> float:
        return -(
            targets * np.log(candidate.probabilities(logits, letter_counts) + 1e-300)
        ).sum()

    grid = product(
        np.geomspace(1 / 16, 16, 33).tolist(), (2.0, 4.0, 8.0, 16.0, 32.0, 64.0)
    )
    return min(
        (
            model._replace(sharpness=sharpness, half_length=length)
            for sharpness, length in grid
        ),
        key=compute_loss,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
