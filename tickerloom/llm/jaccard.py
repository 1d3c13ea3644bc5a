"""An exact Jaccard self-join on word shingles, with adaptive prefix filtering (Wang, Li and Feng, 2012).

All sets are sorted in a global order, rarest shingle first. If a similar pair requires ``n`` common
shingles, then ``m`` of them lie in the prefix that excludes only the last ``n - m``. A longer prefix
has more postings to scan but requires more matches, so fewer candidates are left to verify. Each
document uses the prefix length with the lowest estimated cost.

Documents are partitioned into cells by *leader*, the lowest-rarity document found through their prefix
tokens. Candidate pairs are counted and verified within tiles of those cells and are never shuffled.
Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tickerloom.llm.components import connected_components, relabel, find_spanning_edges
from tickerloom.llm.documents import select_id_and_text, deduplicate_by_id
from tickerloom.llm.shingle_sets import summarise_shingle_sets, find_shared_tokens
from tickerloom.llm.tiles import apply_in_tiles
from tickerloom.llm.words import concat_ranges, find_run_starts
from tickerloom.operators.joins import lookup_join
from tickerloom.runtime import fits_broadcast, materialize, register_pickle_by_value

register_pickle_by_value(__name__)

TILE_DOCUMENTS = 1000
TILE_TOKENS = 500_000
_TOKENS_PER_PRODUCT = 1024
# A token shared by at most this fraction of a tile's pairs is too sparse to justify a matrix column.
_RARE_TOKEN_FRACTION = 0.001
_PAIRS_PER_STEP = 500_000
# Cell kinds. A document probes another cell only if that cell sorts after its own.
_LOOSE, _OTHERS, _FOLLOWERS = range(3)


class SimilarPairs(NamedTuple):
    """``members`` has doc_id, n_shingles and ``representative``, the smallest doc_id with the same
    shingle set. ``pairs`` has the edges between representatives: a, b and jaccard, with a < b.
    """

    members: DataFrame
    pairs: DataFrame


class _Postings(NamedTuple):
    """Flattened postings for ``height`` sets, with one entry per token of each set."""

    height: int
    rows: np.ndarray
    tokens: np.ndarray
    weights: np.ndarray
    in_prefix: np.ndarray

    def where(self, selector: np.ndarray) -> _Postings:
        return _Postings(self.height, *(column[selector] for column in self[1:]))


def find_similar_pairs(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets; see :func:`near_duplicate_groups` for the criteria.

    The output is quadratic in the size of a near-duplicate group, so prefer that function if groups suffice.
    """
    ratio = _to_fraction(threshold)
    members, sets = _prepare_shingle_sets(documents, ratio, shingle_words)
    assigned = materialize(_assign_leaders(sets).withColumn("follows", lit(False)))
    edges = _find_cross_cell_edges(
        assigned,
        partial(_compute_all_edges, ratio=ratio),
        "a long, b long, jaccard double",
    )
    pairs = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b"), "jaccard"
    ).distinct()
    return SimilarPairs(members.withColumnRenamed("size", "n_shingles"), pairs)


def near_duplicate_groups(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return doc_id, n_shingles and component_id, the smallest id in the document's connected component.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as
    one shingle, and a null or empty text matches nothing. Rows without an id are dropped and
    duplicate rows count once.

    Documents are first verified against their leader. Two that both match it are already connected,
    so they are not compared, which keeps the cost linear for a large group of near-duplicates.
    """
    ratio = _to_fraction(threshold)
    members, sets = _prepare_shingle_sets(documents, ratio, shingle_words)
    with_leaders = materialize(_assign_leaders(sets))
    is_leader = col("doc_id") == col("leader")
    followers = apply_in_tiles(
        with_leaders.where(~is_leader),
        with_leaders.withColumn("leader", col("doc_id")),
        "leader",
        "doc_id",
        partial(_compute_all_edges, ratio=ratio),
        "a long, b long, jaccard double",
    )
    assigned = with_leaders.join(
        followers.select(col("a").alias("doc_id"), "jaccard"), "doc_id", "left"
    )
    assigned = assigned.withColumn(
        "follows", is_leader | col("jaccard").isNotNull()
    ).drop("jaccard")
    assigned = materialize(
        assigned.withColumn("label", expr("if(follows, leader, doc_id)"))
    )

    edges = _find_cross_cell_edges(
        assigned, partial(_compute_spanning_edges, ratio=ratio), "a long, b long"
    )
    leaders = assigned.select(col("leader").alias("doc_id")).distinct()
    leader_edges = assigned.join(leaders, "doc_id").select(
        col("doc_id").alias("a"), col("label").alias("b")
    )
    components = connected_components(edges.unionByName(leader_edges))

    labelled = materialize(
        relabel(
            assigned.select(col("doc_id").alias("node"), "label"), "label", components
        )
    )
    min_ids = labelled.groupBy("label").agg(F.min("node")).toDF("node", "label")
    grouped = relabel(
        members, "representative", materialize(relabel(labelled, "label", min_ids))
    )
    return grouped.select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("representative").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`near_duplicate_groups`, with all its columns."""
    duplicates = near_duplicate_groups(documents, threshold, shingle_words).where(
        "doc_id != component_id"
    )
    return deduplicate_by_id(documents).join(
        materialize(duplicates.select("doc_id")), "doc_id", "left_anti"
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _prepare_shingle_sets(
    documents: DataFrame, ratio: Fraction, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document with its representative, and the sorted sets of the representatives that may match."""
    texts = select_id_and_text(deduplicate_by_id(documents))
    summaries = materialize(summarise_shingle_sets(texts, width))
    digests = (
        summaries.where("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
    )
    members = lookup_join(summaries, materialize(digests.where("n > 1")), ["digest"])
    members = materialize(
        members.select(
            "doc_id", "size", coalesce("first", "doc_id").alias("representative")
        )
    )

    min_overlap = expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )
    representatives = members.where("doc_id = representative").select(
        "doc_id", "size", min_overlap.alias("needed")
    )
    # Duplicate sets are redundant, but filtering them out is not worth shuffling the texts.
    if fits_broadcast(
        duplicate_ids := materialize(
            members.where("doc_id != representative").select("doc_id")
        )
    ):
        texts = texts.join(duplicate_ids, "doc_id", "left_anti")
    tokens = find_shared_tokens(
        texts, width, summaries.agg(F.sum("size")).first()[0] or 0
    )
    tokens = materialize(
        _filter_by_shared_prefix(tokens.join(representatives, "doc_id"))
    )
    token_counts = (
        tokens.groupBy("token")
        .agg((count("*") - 1).alias("others"))
        .where("others > 0")
    )
    tokens = _filter_by_shared_prefix(
        lookup_join(tokens, materialize(token_counts), ["token"], "inner")
    )
    # The smaller set of a matching pair shares at least 2t / (1 + t) of its shingles, so two sets below that never match.
    is_loose = col("shared") * (
        ratio.numerator + ratio.denominator
    ) < 2 * ratio.numerator * col("size")
    return members, materialize(_choose_prefixes(tokens).withColumn("loose", is_loose))


def _filter_by_shared_prefix(tokens: DataFrame) -> DataFrame:
    """Drop documents whose shortest prefix contains only shingles unique to that document."""
    shared_count = F.sum("weight").over(Window.partitionBy("doc_id"))
    return tokens.withColumn("shared", shared_count).where("shared >= needed")


def _choose_prefixes(tokens: DataFrame) -> DataFrame:
    """Return one row per document with its sorted tokens and weights, ``prefix`` length and required ``matches``."""
    prefix_window = (
        Window.partitionBy("doc_id")
        .orderBy("others", "token")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_stats = tokens.withColumns(
        {
            "length": count("*").over(Window.partitionBy("doc_id")),
            "prefix": count("*").over(prefix_window).cast("int"),
            "matches": col("needed")
            - col("shared")
            + F.sum("weight").over(prefix_window),
            "postings": F.sum("others").over(prefix_window),
            "shingle_hits": F.sum(col("weight").cast("double") * col("others")).over(
                prefix_window
            ),
        }
    )
    # Upper bound on the number of candidates, since each needs at least ``matches`` shingle hits.
    max_candidates = least(col("postings"), floor(col("shingle_hits") / col("matches")))
    cost = col("postings") + max_candidates * col("length")
    sets = prefix_stats.groupBy("doc_id", "size", "shared").agg(
        F.min(when(col("matches") > 0, struct(cost, "prefix", "matches"))).alias(
            "best"
        ),
        sort_array(collect_list(struct("others", "token", "weight"))).alias("set"),
        expr("(size - shared + sum(weight / (others + 1))) / size AS rarity"),
    )
    tile_load = greatest(lit(1 / TILE_DOCUMENTS), size("set") / TILE_TOKENS)
    return sets.select(
        "doc_id",
        "size",
        "shared",
        "rarity",
        "set.token",
        "set.weight",
        "best.prefix",
        "best.matches",
        tile_load.alias("load"),
    )


def _explode_prefix_tokens(sets: DataFrame, *columns: Column | str) -> DataFrame:
    return sets.select(
        explode(F.slice("token", 1, col("prefix"))).alias("token"), *columns
    )


def _assign_leaders(sets: DataFrame) -> DataFrame:
    """Add ``leader``: the parent's parent, where a parent is the lowest-rarity document sharing a prefix token.

    ``rarity`` is the mean of 1 / document frequency over a document's shingles. The second hop
    prevents near-duplicates that share an edit from splitting into separate cells, each of which
    their whole group would have to probe.
    """
    postings = _explode_prefix_tokens(sets, "doc_id", "rarity")
    best = materialize(
        postings.groupBy("token").agg(F.min(struct("rarity", "doc_id")).alias("best"))
    )
    parents = (
        lookup_join(postings, best, ["token"])
        .groupBy("doc_id")
        .agg(F.min("best")["doc_id"].alias("leader"))
    )
    parents = materialize(parents)
    return sets.join(
        relabel(parents, "leader", parents.toDF("node", "label")), "doc_id"
    )


def _find_cross_cell_edges(
    assigned: DataFrame, compute_edges: partial, schema: str
) -> DataFrame:
    """Compare each document with the cells that overlap its prefix enough, probing each cell pair in one direction.

    A leader has up to three cells. Followers are already connected, and loose documents need not be
    indexed, so only the ``_OTHERS`` cell is self-joined.
    """
    kind = (
        when(col("follows"), _FOLLOWERS).when(col("loose"), _LOOSE).otherwise(_OTHERS)
    )
    assigned = assigned.withColumn("cell", struct(kind.alias("kind"), "leader"))
    indexed = assigned.where(col("cell.kind") != _LOOSE)
    cell_index = (
        _explode_prefix_tokens(indexed, "cell", "matches")
        .groupBy("token", "cell")
        .agg(F.min("matches").alias("least"))
    )
    prefix = F.slice(arrays_zip("token", "weight"), 1, col("prefix"))
    probe_tokens = assigned.select(
        "doc_id", "matches", col("cell").alias("home"), inline(prefix)
    )
    candidate_cells = (
        lookup_join(
            probe_tokens, materialize(cell_index), ["token"], "inner", unique=False
        )
        .where(f"home < cell OR (home = cell AND cell.kind = {_OTHERS})")
        .groupBy("doc_id", "cell")
        .agg((F.sum("weight") >= F.min(least("matches", "least"))).alias("promising"))
    )
    probes = materialize(candidate_cells.where("promising").drop("promising")).join(
        assigned.drop("cell"), "doc_id"
    )
    return apply_in_tiles(probes, indexed, "cell", "doc_id", compute_edges, schema)


def _compute_all_edges(
    probes: pa.Table, indexed: pa.Table, ratio: Fraction
) -> pa.Table:
    i, j, jaccard = _find_verified_pairs(probes, indexed, ratio, "doc_id")
    return pa.table(
        {
            "a": probes["doc_id"].take(i),
            "b": indexed["doc_id"].take(j),
            "jaccard": jaccard,
        }
    )


def _compute_spanning_edges(
    probes: pa.Table, indexed: pa.Table, ratio: Fraction
) -> pa.Table:
    i, j, _ = _find_verified_pairs(probes, indexed, ratio, "label")
    return pa.table(
        find_spanning_edges(
            probes["label"].to_numpy()[i], indexed["label"].to_numpy()[j]
        ),
        names=["a", "b"],
    )


def _find_verified_pairs(
    probes: pa.Table, indexed: pa.Table, ratio: Fraction, key_column: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and similarity of a tile's matching pairs, skipping those with equal ``key_column``."""
    left, right = _build_postings(probes, indexed)
    a = probes["size"].to_numpy()[:, None]
    b = indexed["size"].to_numpy()
    matches = _count_overlaps(left.where(left.in_prefix), right.where(right.in_prefix))
    candidates = (matches >= probes["matches"].to_numpy()[:, None]) | (
        matches >= indexed["matches"].to_numpy()
    )
    candidates &= (ratio.denominator * a >= ratio.numerator * b) & (
        ratio.denominator * b >= ratio.numerator * a
    )
    candidates &= (
        probes[key_column].to_numpy()[:, None] != indexed[key_column].to_numpy()
    )

    overlaps = _count_overlaps(
        left.where(candidates.any(axis=1)[left.rows]),
        right.where(candidates.any(axis=0)[right.rows]),
    )
    i, j = np.nonzero(
        candidates
        & (
            (ratio.numerator + ratio.denominator) * overlaps
            >= ratio.numerator * (a + b)
        )
    )
    return i, j, overlaps[i, j] / (a[i, 0] + b[j] - overlaps[i, j])


def _build_postings(*sides: pa.Table) -> list[_Postings]:
    """Build the postings for each side, dictionary-encoding tokens to zero-based ids shared by all sides."""
    tokens = [pc.list_flatten(sets["token"]).combine_chunks() for sets in sides]
    all_token_ids = (
        pa.concat_arrays(tokens).dictionary_encode().indices.to_numpy().astype(np.intp)
    )
    postings = []
    for sets, token_ids in zip(
        sides, np.split(all_token_ids, np.cumsum([len(part) for part in tokens]))
    ):
        lengths = pc.list_value_length(sets["token"]).to_numpy()
        rows = np.repeat(np.arange(len(sets)), lengths)
        in_prefix = concat_ranges(-sets["prefix"].to_numpy(), lengths) < 0
        postings.append(
            _Postings(
                len(sets),
                rows,
                token_ids,
                pc.list_flatten(sets["weight"]).to_numpy(),
                in_prefix,
            )
        )
    return postings


def _count_overlaps(left: _Postings, right: _Postings) -> np.ndarray:
    """Count the shingles that each left set shares with each right set.

    Tokens shared by many pairs are counted by matrix multiplication. As a near-duplicate group grows,
    more edits are shared by a few members by chance, and these rare tokens are accumulated pairwise.
    """
    overlaps = np.zeros((left.height, right.height), np.int64)
    vocab_size = 1 + max(side.tokens.max(initial=0) for side in (left, right))
    left_counts, right_counts = (
        np.bincount(side.tokens, minlength=vocab_size) for side in (left, right)
    )
    is_common = left_counts * right_counts > _RARE_TOKEN_FRACTION * overlaps.size
    if is_common.any():
        _add_products(overlaps, left, right, np.flatnonzero(is_common))
    if (is_rare := (left_counts * right_counts > 0) & ~is_common).any():
        _accumulate_pair_overlaps(
            overlaps,
            left.where(is_rare[left.tokens]),
            right.where(is_rare[right.tokens]),
        )
    return overlaps


def _add_products(
    overlaps: np.ndarray, left: _Postings, right: _Postings, tokens: np.ndarray
) -> None:
    # float32 represents integers exactly up to 2^24.
    dtype = (
        np.float32 if left.weights.max() * _TOKENS_PER_PRODUCT <= 2**24 else np.float64
    )
    for start in range(0, len(tokens), _TOKENS_PER_PRODUCT):
        block = tokens[start : start + _TOKENS_PER_PRODUCT]
        # Map tokens outside this block to an extra column that is excluded from the product.
        columns = np.full(1 + max(left.tokens.max(), right.tokens.max()), len(block))
        columns[block] = np.arange(len(block))
        left_matrix, right_matrix = (
            np.zeros((side.height, len(block) + 1), dtype) for side in (left, right)
        )
        left_matrix[left.rows, columns[left.tokens]] = left.weights
        right_matrix[right.rows, columns[right.tokens]] = 1
        overlaps += (left_matrix[:, :-1] @ right_matrix[:, :-1].T).astype(np.int64)


def _accumulate_pair_overlaps(
    overlaps: np.ndarray, left: _Postings, right: _Postings
) -> None:
    right = right.where(np.argsort(right.tokens))
    starts = np.searchsorted(right.tokens, left.tokens)
    counts = np.searchsorted(right.tokens, left.tokens, "right") - starts
    for chunk in np.split(
        np.arange(len(counts)),
        find_run_starts(np.cumsum(counts) // _PAIRS_PER_STEP)[1:],
    ):
        left_idx = np.repeat(chunk, counts[chunk])
        right_idx = concat_ranges(starts[chunk], counts[chunk])
        np.add.at(
            overlaps.reshape(-1),
            left.rows[left_idx] * right.height + right.rows[right_idx],
            left.weights[left_idx],
        )
