"""Detect and redact PII, along with terms that could re-identify it after masking. Built-in functions only.

Entities are detected with regular expressions. A term's disclosure risk is estimated from the corpus as its
pointwise mutual information with an entity, divided by the entity's information content (Sánchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization", 2016).
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    decode,
    encode,
    explode,
    forall,
    format_string,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract_all,
    repeat,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tickerloom.llm.arrays import index_range, let, prefix_scan
from tickerloom.llm.documents import (
    select_id_and_text,
    join_document_results,
    deduplicate_by_id,
)
from tickerloom.operators.joins import lookup_join
from tickerloom.runtime import materialize, materialize_with_cleanup

ENTITY_KINDS = ("email", "ip", "card", "phone")
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"
STEM_LENGTH = 3

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long inputs.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
_LETTER_PATTERN = r"[\p{L}\p{M}]"
_TERM_PATTERN = _LETTER_PATTERN + "+"
_SPAN_ARRAY_TYPE = "array<struct<start int, end int, kind string, value string>>"


def sanitize(
    documents: DataFrame, max_disclosure: float = 0.9, min_support: int = 2
) -> DataFrame:
    """Mask email addresses, IP addresses, card and phone numbers, and the terms that disclose them.

    A term and an entity co-occur if they appear anywhere in the same document. The term discloses the
    entity if they co-occur in at least ``min_support`` distinct texts and it carries at least
    ``max_disclosure`` of the entity's information; at 1 it never appears without the entity.
    Where they co-occur, every occurrence of the term is generalised to its stem, or redacted if the
    stem is also disclosing. Documents without an entity are neither changed nor shuffled.

    Returns one row per id: doc_id, the sanitised ``text`` (null stays null), and ``spans`` with kind,
    start and end as code point offsets into the original, ordered by kind and then start. Spans of
    different kinds may overlap; the mask comes from the earliest span, or the shorter one on a tie.
    """
    texts = select_id_and_text(deduplicate_by_id(documents))
    text = col("text")
    has_entities = size(find_entity_spans(text)) > 0
    pii_texts = materialize(texts.where(has_entities))
    mentions = _extract_entity_mentions(pii_texts)
    disclosing_terms = materialize_with_cleanup(
        lambda: _find_disclosing_terms(
            texts, pii_texts, materialize(mentions), max_disclosure, min_support
        )
    )

    def build_redaction_spans(entity_spans: Column) -> Column:
        masked_spans = transform(
            entity_spans,
            lambda e: e.withField("value", format_string("[%s]", upper(e["kind"]))),
        )
        term_spans = _find_term_spans(text, entity_spans, col("replacements"))
        return when(col("replacements").isNull(), masked_spans).otherwise(
            concat(masked_spans, term_spans)
        )

    def drop_value_field(span: Column) -> Column:
        return struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    annotated_texts = join_document_results(
        pii_texts, disclosing_terms, "left"
    ).withColumn("spans", let(find_entity_spans(text), build_redaction_spans))
    masked_texts = annotated_texts.select(
        "doc_id",
        _replace_spans(text, col("spans")).alias("text"),
        transform("spans", drop_value_field).alias("spans"),
    )
    return masked_texts.unionByName(
        texts.where(~has_entities).withColumn("spans", array())
    )


def find_entity_spans(text: Column) -> Column:
    """Return the leftmost non-overlapping matches of each kind that pass validation, with the matched ``value``."""

    def find_valid_spans(
        kind: str, pattern: str, validator: Callable[[Column], Column]
    ) -> Column:
        return F.filter(
            _find_regex_spans(text, pattern, kind),
            lambda span: validator(span["value"]),
        )

    numeric_spans = concat(
        find_valid_spans("ip", _IP_PATTERN, _is_ip),
        find_valid_spans("card", _CARD_PATTERN, _is_card),
        find_valid_spans("phone", _PHONE_PATTERN, _is_phone),
    )
    empty_spans = array().cast(_SPAN_ARRAY_TYPE)
    return concat(
        when(
            text.contains("@"), _find_regex_spans(text, _EMAIL_PATTERN, "email")
        ).otherwise(empty_spans),
        when(text.rlike("[0-9]"), numeric_spans).otherwise(empty_spans),
    )


def _find_disclosing_terms(
    texts: DataFrame,
    pii_texts: DataFrame,
    mentions: DataFrame,
    max_disclosure: float,
    min_support: int,
) -> DataFrame:
    """Return a map from disclosing terms to their ``replacements`` for each document that has any."""
    count_aggs = [
        count("*").alias("documents"),
        count_distinct("digest").alias("support"),
    ]
    has_min_support = col("support") >= min_support
    exploded_forms = explode(
        let(_extract_terms(col("text")), _expand_with_stems)
    ).alias("form")
    information_content = log(float(texts.count()) / col("with_entity"))

    def is_disclosing(count_column: str) -> Column:
        mutual_information = information_content + log(
            col(count_column) / col("with_form")
        )
        return (information_content > 0) & (
            mutual_information >= max_disclosure * information_content
        )

    # Entities that occur in exactly the same documents have the same disclosing terms, so keep one per group.
    entities = mentions.groupBy("entity").agg(
        *count_aggs, bit_xor(xxhash64("doc_id")).alias("holders")
    )
    entities = entities.where(has_min_support).groupBy(
        "holders", col("documents").alias("with_entity")
    )
    entities = materialize(
        entities.agg(F.min("entity").alias("entity")).drop("holders")
    )
    candidate_mentions = materialize(
        lookup_join(mentions, entities, ["entity"], "inner")
    )

    form_counts = (
        texts.select(exploded_forms).groupBy("form").agg(count("*").alias("with_form"))
    )
    form_counts = materialize(form_counts.where(f"with_form >= {min_support}"))
    document_forms = materialize(
        join_document_results(
            pii_texts, candidate_mentions.select("doc_id"), "semi"
        ).select("doc_id", exploded_forms)
    )

    # Prune forms too common to disclose an entity even if they appeared in every document that mentions it.
    pairs = join_document_results(
        lookup_join(document_forms, form_counts, ["form"], "inner"),
        candidate_mentions,
        "inner",
    )
    pairs = materialize(pairs.where(is_disclosing("with_entity")))
    cooccurrences = pairs.groupBy("entity", "with_entity", "form", "with_form").agg(
        *count_aggs
    )
    disclosing_pairs = cooccurrences.where(has_min_support & is_disclosing("documents"))

    def build_replacement_map(disclosing_forms: Column) -> Column:
        def build_entry(term: Column) -> Column:
            is_stem_safe = (length(term) > STEM_LENGTH) & ~array_contains(
                disclosing_forms, _stem(term)
            )
            return struct(
                term, when(is_stem_safe, _stem(term)).otherwise(REDACTION_PLACEHOLDER)
            )

        return map_from_entries(
            transform(
                F.filter(disclosing_forms, lambda form: ~form.endswith("*")),
                build_entry,
            )
        )

    disclosures = lookup_join(
        pairs,
        materialize(disclosing_pairs.select("entity", "form")),
        ["entity", "form"],
        "inner",
    )
    disclosures_by_document = disclosures.groupBy("doc_id").agg(
        collect_set("form").alias("forms")
    )
    return disclosures_by_document.select(
        "doc_id", build_replacement_map(col("forms")).alias("replacements")
    )


def _extract_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per document and entity, with a ``digest`` that identifies duplicate texts."""

    def build_entity_key(span: Column) -> Column:
        value = when(
            span["kind"].isin("card", "phone"), _extract_digits(span["value"])
        ).otherwise(lower(span["value"]))
        return concat_ws(":", span["kind"], value)

    entity_keys = array_distinct(
        transform(find_entity_spans(col("text")), build_entity_key)
    )

    def build_mentions(digest: Column) -> Column:
        return transform(
            entity_keys, lambda key: struct(digest.alias("digest"), key.alias("entity"))
        )

    return texts.select("doc_id", inline(let(xxhash64("text"), build_mentions)))


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0))


def _stem(term: Column) -> Column:
    return concat(left(term, lit(STEM_LENGTH)), lit("*"))


def _expand_with_stems(terms: Column) -> Column:
    """Return the terms followed by their distinct stems."""
    return concat(terms, array_distinct(transform(terms, _stem)))


def _find_term_spans(
    text: Column, entity_spans: Column, replacements: Column
) -> Column:
    """Find the spans of terms to replace, outside email addresses, with the replacement as their ``value``."""

    def blank_span(span: Column) -> Column:
        return span.withField("value", repeat(lit(" "), span["end"] - span["start"]))

    text_without_emails = _replace_spans(
        text,
        transform(
            F.filter(entity_spans, lambda span: span["kind"] == "email"), blank_span
        ),
    )
    term_spans = let(
        text_without_emails,
        lambda blanked_text: _find_regex_spans(blanked_text, _TERM_PATTERN, TERM_KIND),
    )
    replacement_spans = transform(
        term_spans,
        lambda span: span.withField(
            "value", try_element_at(replacements, lower(span["value"]))
        ),
    )
    return F.filter(replacement_spans, lambda span: span["value"].isNotNull())


def _find_regex_spans(text: Column, pattern: str, kind: str) -> Column:
    """Return all matches as spans. End offsets are the cumulative sum of gap and match lengths."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value)),
            lambda a, b: a + b,
        )

        def build_span(value: Column, end: Column) -> Column:
            return struct(end - length(value), end, lit(kind), value)

        return when(
            size(matches) > 0,
            zip_with(matches, ends, build_span).cast(_SPAN_ARRAY_TYPE),
        ).otherwise(array().cast(_SPAN_ARRAY_TYPE))

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``value``. A span that starts inside another only extends the replaced range."""

    def concat_segments(
        sorted_spans: Column, utf32_text: Column, running_max_ends: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(running_max_ends, i - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(
                    _substring_utf32(utf32_text, prev_end, span["start"]), span["value"]
                ),
            )

        return concat_ws(
            "",
            transform(sorted_spans, build_segment),
            _substring_utf32(utf32_text, array_max(running_max_ends), length(text)),
        )

    def rewrite_text(sorted_spans: Column) -> Column:
        precomputed = struct(
            _encode_utf32(text).alias("wide"),
            prefix_scan(sorted_spans["end"], greatest).alias("reached"),
        )
        rewritten = let(
            precomputed,
            lambda fields: concat_segments(
                sorted_spans, fields["wide"], fields["reached"]
            ),
        )
        return when(size(sorted_spans) > 0, rewritten).otherwise(text)

    return let(sort_array(spans), rewrite_text)


def _encode_utf32(text: Column) -> Column:
    """Encode as fixed-width UTF-32, so that taking a substring does not scan from the start of the text."""
    return encode(text, "UTF-32")


def _substring_utf32(utf32_text: Column, start: Column, end: Column) -> Column:
    return decode(
        concat(
            lit(codecs.BOM_UTF32_BE),
            substring(utf32_text, 4 * start + 1, 4 * (end - start)),
        ),
        "UTF-32",
    )


def _extract_digits(value: Column) -> Column:
    return translate(value, "+ ().-", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


def _is_card(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, i: Column) -> Column:
            weighted_digit = substring(reversed_digits, i + 1, 1).cast("int") * (
                1 + i % 2
            )
            return acc + when(weighted_digit > 9, weighted_digit - 9).otherwise(
                weighted_digit
            )

        checksum = aggregate(index_range(length(reversed_digits)), lit(0), add_digit)
        return length(reversed_digits).between(16, 19) & (checksum % 10 == 0)

    return let(reverse(_extract_digits(value)), passes_luhn)
