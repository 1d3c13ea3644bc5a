"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": ("th", "ing", "ed", "wh", "ly", "ea", "ou", "st", "an"),
    "de": ("sch", "ung", "ein", "keit", "ü", "ge", "tz", "er", "an"),
    "es": ("ción", "ña", "que", "ado", "ll", "os", "í", "ra", "an"),
}
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "id",
    "row",
    "key",
    "size",
    "weight",
    "label",
    "score",
    "rejected",
    "copy",
    "copies",
    "spans",
    "hash",
    "fingerprint",
    "deleted",
    "N_Removed_Lines",
    "component_id",
    "contaminated",
    "lot",
    "found",
    "a.b`c",
)


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate random words with occasional periods. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        + "." * (rng.random() < 0.1)
        for _ in range(n_words)
    )


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def generate_fuzz_texts(
    fragments: list[str], count: int, longest: int
) -> dict[int, str]:
    rng = random.Random(count)
    return {
        i: "".join(rng.choices(fragments, k=rng.randrange(longest)))
        for i in range(count)
    }


def table(spark, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(3)


def documents(spark, texts: dict) -> DataFrame:
    return table(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    )


EDGE_CASE_TEXTS = {
    -(2**62): None,
    0: "",
    1: " \t\r\n\n",
    2: "12 + 3",
    3: "İSTANBUL Straße 😀 \x00 \ufeff 日本語。",
    4: "x" * 300_000 + " @ " + "1" * 100_000,
    5: generate_text(5, 60_000).replace(". ", ".\n"),
    6: generate_text(6, 80).replace(". ", ".\n"),
    2**62: generate_text(6, 80).replace(". ", ".\n"),
}


def make_edge_case_documents(spark) -> DataFrame:
    """Build a DataFrame from ``EDGE_CASE_TEXTS`` plus rows that operators should drop.

    The extra rows are an exact duplicate, two duplicate IDs that lose the tie-break, and a row with a null ID.
    """
    records = [
        {"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    records[-1] |= {"lang": "en", "source": "web"}
    records += [
        records[-1],
        {"doc_id": 2, "text": "zzz"},
        {"doc_id": 3},
        {"text": generate_text(7, 20)},
    ]
    return table(spark, records).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))
    )
