"""Brute-force reference implementations of the corpus operators. Input texts are keyed by document ID."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text, pattern=r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def tokenize_alphanumeric(text) -> list[str]:
    return words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def make_ngrams(tokens: list, n: int) -> list[tuple]:
    """Return all n-grams. A non-empty sequence shorter than ``n`` is returned as a single n-gram."""
    return (
        [tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n, 0) + 1)]
        if tokens
        else []
    )


def compute_contamination(texts: dict, benchmark_items: list[tuple]) -> list[dict]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in make_ngrams(tokenize_alphanumeric(text), 13):
            item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    rows = []
    for doc_id, text in texts.items():
        tokens, hit_positions, matched_item_ids = (
            tokenize_alphanumeric(text),
            set(),
            set(),
        )
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_item_ids.update(item_ids)
        rows.append(
            {
                "doc_id": doc_id,
                "n_words": len(tokens),
                "n_hit": len(hit_positions),
                "item_ids": sorted(
                    str(item_id) for item_id in matched_item_ids - {None}
                ),
                "contaminated": bool(hit_positions)
                and 20 * len(hit_positions) >= len(tokens),
            }
        )
    return rows


def compute_max_containment(text: str, item_text: str, width: int) -> Fraction:
    """Return the maximum fraction of the item's shingles found in any item-length window of ``text``."""
    doc_tokens = tokenize_alphanumeric(text)
    item_tokens = tokenize_alphanumeric(item_text)
    item_shingles = set(make_ngrams(item_tokens, width))
    scores = (
        Fraction(
            len(item_shingles & set(make_ngrams(list(window), width))),
            len(item_shingles),
        )
        for window in make_ngrams(doc_tokens, len(item_tokens))
    )
    return max(scores, default=Fraction(0))


def find_jaccard_pairs(
    texts: dict, threshold=Fraction(4, 5), width: int = 5
) -> dict[tuple, float]:
    shingle_sets = {
        doc_id: set(make_ngrams(words(text), width))
        for doc_id, text in sorted(texts.items())
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, n_shingles in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(doc_ids, 2):
            overlaps[pair] += n_shingles
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - count
        for (a, b), count in overlaps.items()
    }
    return {
        pair: overlaps[pair] / size
        for pair, size in union_sizes.items()
        if overlaps[pair] >= threshold * size
    }


def label_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_near_duplicate_groups(
    texts: dict, threshold=Fraction(4, 5), width: int = 5
) -> list[dict]:
    component_ids = label_components(texts, find_jaccard_pairs(texts, threshold, width))
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(set(make_ngrams(words(text), width))),
            "component_id": component_ids[doc_id],
        }
        for doc_id, text in texts.items()
    ]


def deduplicate_lines(texts: dict, min_run_length: int) -> list[dict]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank_lines = [
            (i, content)
            for i, line in enumerate(lines)
            if (content := line.strip(" \t\r\v\f"))
        ]
        for length in (min_run_length, min_run_length + 1):
            for start in range(len(non_blank_lines) - length + 1):
                indices, run = zip(*non_blank_lines[start : start + length])
                if run in seen:
                    removed_indices.update(range(indices[0], indices[-1] + 1))
                seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        rows.append(
            {
                "doc_id": doc_id,
                "text": deduped_text if removed_indices else text,
                "n_removed_lines": len(removed_indices),
            }
        )
    return rows


def find_repeated_sentences(
    sentences_by_doc: dict, min_sentences: int, min_chars: int, long_run_chars: int
) -> dict:
    """Map each document ID to the indices of sentences in previously seen runs that meet the length thresholds."""
    seen, duplicate_indices = set(), defaultdict(set)
    for doc_id, sentences in sorted(sentences_by_doc.items()):
        sentences = [" ".join(sentence.split()) for sentence in sentences]
        for start, end in combinations(range(len(sentences) + 1), 2):
            run = tuple(sentences[start:end])
            n_chars = sum(map(len, run))
            if run in seen and (
                n_chars >= long_run_chars
                or (len(run) >= min_sentences and n_chars >= min_chars)
            ):
                duplicate_indices[doc_id].update(range(start, end))
            seen.add(run)
    return duplicate_indices


def remove_repeated_ngrams(texts: dict, width: int) -> dict:
    """Map each document ID to its text with all previously seen n-grams of ``width`` words removed."""
    seen, deduped_texts = set(), {}
    for doc_id, text in sorted(texts.items()):
        tokens, removed_indices = text.split(), set()
        for start in range(len(tokens) - width + 1):
            ngram = tuple(tokens[start : start + width])
            if ngram in seen:
                removed_indices.update(range(start, start + width))
            seen.add(ngram)
        remaining_words = (
            word
            for i, word in enumerate(re.findall(r"\S+\s*", text))
            if i not in removed_indices
        )
        deduped_texts[doc_id] = re.match(r"\s*", text)[0] + "".join(remaining_words)
    return deduped_texts


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_pii_spans(text) -> list[tuple]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def compute_mix_targets(
    source_sizes: dict, weight_cycle=(5, 2, 1), budget=Fraction(3, 2), max_epochs=2
) -> dict:
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    weights = {
        source: weight_cycle[rank % len(weight_cycle)]
        for rank, source in enumerate(sorted_sources)
    }
    remaining_budget, targets = budget * sum(source_sizes.values()), {}
    while weights:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > max_epochs * source_sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = max_epochs * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets
