"""An exact Jaccard self-join of documents on word shingles, with set-relation skipping.

1. Compute each shingle's document frequency. Shingles unique to one document are dropped and only
   count towards its set size; documents with too many of them are pruned here.
2. Group documents with the same size and shared shingles into an equivalence *class*, joined once.
3. Group highly similar classes around a pivot into bounded-size *clusters* (``Family`` objects).
4. Build a prefix index of each cluster's rarest shingles. Probes skip posting list blocks by position.
5. For each candidate cluster pair, derive the member overlaps from the pivot overlap. Each task
   counts links locally and emits only enough edges to span each connected component.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import arrays, counting, set_relations
from meterhouse.llm.counting import Block
from meterhouse.llm.expressions import (
    ROW_KEY,
    dedup_sort_key,
    pack_input_columns,
    text_key,
)
from meterhouse.llm.set_relations import Family, Postings
from meterhouse.llm.tasks import Columns, checkpoint, map_batches, map_groups
from meterhouse.operators.components import connected_components
from meterhouse.operators.joins import broadcast_if_small, join_null_safe
from meterhouse.sources.scratch import Stored

# Larger groups are split to roughly these sizes. Matches are still found across splits, so results are unaffected.
FAMILY_MEMBERS = 1024
CLUSTER_TOKENS = 1_000_000
LIST_ENTRIES = 256

# Number of hash bits used to count shingles. A collision only overestimates a shingle's frequency.
_COUNT_KEY_BITS = 48
_MEMBERS_SCHEMA = "members array<long>, copies array<long>, sizes array<long>"
_CLUSTER_SCHEMA = "pivot binary, changes binary, n_changes array<long>"
_PREFIX_SCHEMA = "token array<long>, size array<long>, reach array<long>"


def find_similar_documents(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Shingles are runs of ``width`` consecutive words in ``text``, with ASCII letters lowercased; a
    shorter text forms a single shingle. Shingles are compared by a 64-bit hash.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component,
    including the row's own) and ``n_links`` (the number of other rows linked to it) for each row.
    Other columns are ignored. Texts that are null or have no words are never linked. Repeated rows
    count as duplicates of each other. A null id is never the smallest. Empty input gives empty output.
    """
    return _link_similar_rows(docs, width, percent).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each component from :func:`find_similar_documents`, with all its columns.

    Unlinked rows are kept, including all empty texts. If ids tie, one of the tied rows is kept.
    """
    linked = checkpoint(
        _link_similar_rows(docs, width, percent)
        .filter("n_links > 0")
        .select(*ROW_KEY, "group")
    ).rows
    canonical = linked.groupBy("group").agg(F.min(dedup_sort_key()).alias("first"))
    duplicate_keys = checkpoint(
        linked.groupBy(*ROW_KEY, "group")
        .count()
        .join(canonical, "group")
        .select(
            *ROW_KEY,
            (dedup_sort_key() == F.col("first")).alias("stays"),
            (F.col("count") > 1).alias("is_repeated"),
        )
        .filter("is_repeated OR NOT stays"),
        n_repeated=F.count_if("stays"),
    )
    keyed = docs.select(pack_input_columns(), "doc_id", text_key())
    deduplicated = join_null_safe(
        keyed, broadcast_if_small(duplicate_keys), ROW_KEY, "left_anti"
    )
    if duplicate_keys.metrics["n_repeated"]:
        repeated = join_null_safe(
            keyed,
            broadcast_if_small(duplicate_keys).filter("stays"),
            ROW_KEY,
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(repeated.dropDuplicates(list(ROW_KEY)))
    return deduplicated.select("document.*")


def _link_similar_rows(docs: DataFrame, width: int, percent: int) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "The width must be at least 1, and the percentage between 1 and 100"
        )
    shingle_sets = _build_shingle_sets(docs, width, percent)
    classes = checkpoint(
        shingle_sets.rows.filter("class IS NOT NULL")
        .groupBy("class", "route", "n_shingles")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.first("shared", True).alias("shared"),
        )
        .withColumn("member", F.monotonically_increasing_id())
    )
    clusters = _build_clusters(classes.rows, percent)
    links = checkpoint(
        _compute_links(clusters.rows, _find_candidate_pairs(clusters.rows), percent)
    )
    clusters.release()

    spanning_edges = links.rows.filter("member != root").select(
        F.col("member").alias("a"), F.col("root").alias("b")
    )
    labels = connected_components(spanning_edges.distinct()).rows.toDF(
        "member", "group"
    )
    grouped = checkpoint(
        links.rows.groupBy("member")
        .agg(F.sum("n_links").alias("n_links"))
        .filter("n_links > 0")
        .join(classes.rows.select("member", "class", "first_id"), "member")
        .join(labels, "member", "left")
        .select(
            "class", "first_id", "n_links", F.coalesce("group", "member").alias("group")
        )
    ).rows
    classes.release()
    components = grouped.join(
        grouped.groupBy("group").agg(F.min("first_id").alias("component_id")), "group"
    )
    rows = shingle_sets.rows.select(*ROW_KEY, "n_shingles", "class")
    candidate_rows = rows.filter("class IS NOT NULL").join(components, "class", "left")
    return candidate_rows.unionByName(
        rows.filter("class IS NULL"), allowMissingColumns=True
    ).select(
        *ROW_KEY,
        "n_shingles",
        "group",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _build_shingle_sets(docs: DataFrame, width: int, percent: int) -> Stored:
    """Compute ``n_shingles`` for every row, plus ``class`` and ``route`` for rows that could have a match.

    At least one row per class carries its ``shared`` shingles, ordered by ascending frequency.
    """
    blocks = counting.build_word_blocks(
        docs.select(F.col("doc_id").cast("long"), text_key(), "text")
    )
    totals = counting.aggregate_corpus_counts(
        blocks, partial(_count_document_frequencies, width)
    )
    schema = "doc_id long, text_key long, n_shingles long, class binary, route long, shared binary"
    shingle_sets = checkpoint(
        counting.map_with_totals(
            blocks, totals, partial(_summarise_shingle_sets, width, percent), schema
        )
    )
    blocks.release()
    totals.release()
    return shingle_sets


@dataclass(frozen=True)
class _Shingles:
    """A block's sorted, distinct shingle ``hashes``, and the distinct (``doc``, ``shingle``) index pairs that occur."""

    hashes: np.ndarray
    doc: np.ndarray
    shingle: np.ndarray

    @classmethod
    def of(cls, block: Block, width: int) -> "_Shingles":
        padding = np.where(block.lengths > 0, np.maximum(width - block.lengths, 0), 0)
        words = np.insert(block.words, np.repeat(np.cumsum(block.lengths), padding), 0)
        hashes = words
        for step in range(1, width):
            hashes = arrays.combine_hashes(hashes[:-1], words[step:])
        n_windows = np.maximum(block.lengths + padding - width + 1, 0)
        hashes = hashes[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(block.lengths + padding)[:-1], n_windows
            )
        ]
        hashes, shingle_ids = np.unique(hashes, return_inverse=True)
        pairs = arrays.distinct(
            arrays.lengths_to_segment_ids(n_windows) << 32 | shingle_ids
        )
        return cls(hashes, pairs >> 32, pairs & 0xFFFFFFFF)


def _count_document_frequencies(
    width: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    shingles = _Shingles.of(block, width)
    return counting.hashes_to_keys(shingles.hashes, bits=_COUNT_KEY_BITS), np.bincount(
        shingles.shingle
    )


def _summarise_shingle_sets(
    width: int, percent: int, block: Block, frequencies: np.ndarray
) -> Iterator[Columns]:
    shingles = _Shingles.of(block, width)
    n_docs = len(block.lengths)
    is_shared = frequencies[shingles.shingle] > 1
    sizes = np.bincount(shingles.doc, minlength=n_docs)
    n_shared = np.bincount(shingles.doc[is_shared], minlength=n_docs)
    shared_shingles = shingles.shingle[is_shared]
    offsets = arrays.lengths_to_offsets(n_shared)
    classes = [None] * n_docs
    routing_keys = [None] * n_docs
    shared = [None] * n_docs
    seen_classes = set()
    for doc in np.flatnonzero((sizes > 0) & (100 * n_shared >= percent * sizes)):
        doc_shingles = shared_shingles[offsets[doc] : offsets[doc + 1]]
        tokens = shingles.hashes[
            doc_shingles[np.argsort(frequencies[doc_shingles], kind="stable")]
        ].view(np.int64)
        classes[doc] = xxhash.xxh3_128_digest(tokens, seed=int(sizes[doc]))
        # Similar sets tend to share a MinHash. Use only the rarer half of the shingles to exclude boilerplate.
        routing_keys[doc] = tokens[: len(tokens) // 2 + 1].min()
        shared[doc] = None if classes[doc] in seen_classes else tokens.tobytes()
        seen_classes.add(classes[doc])
    keys = {name: block.docs.field(name) for name in ROW_KEY}
    yield keys | {
        "n_shingles": sizes,
        "class": classes,
        "route": routing_keys,
        "shared": shared,
    }


def _build_clusters(classes: DataFrame, percent: int) -> Stored:
    """Return one row per cluster, keyed by ``family``, with its prefix index entries."""
    n_parts = F.ceil(
        F.greatest(F.count("*") / FAMILY_MEMBERS, F.sum("n_shingles") / CLUSTER_TOKENS)
    )
    skewed_keys = checkpoint(
        classes.groupBy("route").agg(n_parts.alias("n_parts")).filter("n_parts > 1")
    )
    salted_key = F.xxhash64(
        "route", F.pmod(F.xxhash64("class"), F.coalesce("n_parts", F.lit(1)))
    )
    salted = classes.join(broadcast_if_small(skewed_keys), "route", "left").select(
        salted_key.alias("part"), "member", "copies", "n_shingles", "shared"
    )
    clusters = map_groups(
        salted,
        "part",
        partial(_cluster_classes, percent),
        f"{_MEMBERS_SCHEMA}, {_CLUSTER_SCHEMA}, {_PREFIX_SCHEMA}",
    )
    return checkpoint(clusters.withColumn("family", F.monotonically_increasing_id()))


def _cluster_classes(percent: int, classes: pa.Table) -> Iterator[Columns]:
    tokens, offsets = arrays.from_binary_column(classes["shared"], np.int64)
    members, copies, sizes = (
        classes[name].to_numpy() for name in ("member", "copies", "n_shingles")
    )
    n_unshared = sizes - np.diff(offsets)
    n_prefix = set_relations.prefix_length(sizes, percent) - n_unshared
    clusters = []
    for group_rows in np.split(
        np.arange(len(classes)), arrays.run_starts(classes["part"].to_numpy())
    )[1:]:
        for indices, cluster in set_relations.cluster_sets(
            [tokens[offsets[row] : offsets[row + 1]] for row in group_rows]
        ):
            rows = group_rows[indices]
            prefix = tokens[arrays.concat_ranges(offsets[rows], n_prefix[rows])]
            size = np.repeat(sizes[rows], n_prefix[rows])
            max_match_size = set_relations.reach(
                size, arrays.concat_ranges(n_unshared[rows], n_prefix[rows]), percent
            )
            # For each token, the cluster's index entry uses the loosest size bounds across its members.
            order = np.argsort(prefix)
            starts = arrays.run_starts(prefix[order])
            clusters.append(
                {
                    "members": members[rows],
                    "copies": copies[rows],
                    "sizes": sizes[rows],
                    "n_changes": cluster.n_changes,
                    "pivot": cluster.pivot.tobytes(),
                    "changes": cluster.changes.tobytes(),
                    "token": prefix[order[starts]],
                    "size": np.minimum.reduceat(size[order], starts),
                    "reach": np.maximum.reduceat(max_match_size[order], starts),
                }
            )
    yield {name: [row[name] for row in clusters] for name in clusters[0]}


def _find_candidate_pairs(clusters: DataFrame) -> DataFrame:
    """Return the cluster pairs ``a`` < ``b`` that pass the prefix, size and position filters.

    Probes look up the smaller set of each pair, so only postings with ``reach >= size`` are indexed.
    Long posting lists are split into entry tiles and probe tiles, with one cell per pair of tiles.
    """
    postings = clusters.select(
        "family", F.inline(F.arrays_zip("token", "size", "reach"))
    )
    is_indexed = F.col("reach") >= F.col("size")
    posting_counts = (
        postings.groupBy("token")
        .agg(F.count("*").alias("n_probes"), F.count_if(is_indexed).alias("n_entries"))
        .filter("n_probes > 1 AND n_entries > 0")
    )
    probe_tiles, entry_tiles = (
        F.ceil(F.col(n) / LIST_ENTRIES) for n in ("n_probes", "n_entries")
    )

    def assign_cells(is_probe: bool) -> Column:
        tile = F.pmod(F.xxhash64("family"), probe_tiles if is_probe else entry_tiles)
        return F.transform(
            F.sequence(
                F.lit(0).cast("long"), (entry_tiles if is_probe else probe_tiles) - 1
            ),
            lambda other_tile: F.struct(
                F.xxhash64(
                    "token", *((tile, other_tile) if is_probe else (other_tile, tile))
                ).alias("cell"),
                F.lit(is_probe).alias("is_probe"),
            ),
        )

    cells = F.when(
        is_indexed, F.concat(assign_cells(True), assign_cells(False))
    ).otherwise(assign_cells(True))
    replicated = postings.join(posting_counts, "token").select(
        "family", "size", "reach", F.inline(cells)
    )
    return map_groups(
        replicated, "cell", _probe_prefix_index, "a long, b long"
    ).distinct()


def _probe_prefix_index(cells: pa.Table) -> Iterator[Columns]:
    cell, cluster, size, max_match_size, is_probe = (
        cells[n].to_numpy() for n in ("cell", "family", "size", "reach", "is_probe")
    )
    postings = Postings(np.cumsum(arrays.run_start_mask(cell)), size, max_match_size)
    probe, entry = set_relations.probe_with_skipping(
        postings[~is_probe], postings[is_probe]
    )
    cluster_ids, cluster_indices = np.unique(cluster, return_inverse=True)
    a = cluster_indices[is_probe][probe]
    b = cluster_indices[~is_probe][entry]
    pairs = arrays.distinct((np.minimum(a, b) << 32 | np.maximum(a, b))[a != b])
    yield {"a": cluster_ids[pairs >> 32], "b": cluster_ids[pairs & 0xFFFFFFFF]}


def _compute_links(clusters: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """For each class and each cluster it links to, return the linked row count and a ``root`` to connect it to."""
    content = F.struct("members", "copies", "sizes", "n_changes", "pivot", "changes")
    cross_cluster_pairs = (
        pairs.join(
            clusters.select(F.col("family").alias("a"), content.alias("left")), "a"
        )
        .join(clusters.select(F.col("family").alias("b"), content.alias("right")), "b")
        .select("left", "right")
    )
    all_pairs = cross_cluster_pairs.unionByName(
        clusters.select(content.alias("left")), allowMissingColumns=True
    )
    return map_batches(
        all_pairs,
        partial(_verify_pairs, percent),
        "member long, n_links long, root long",
    )


def _read_cluster(
    content: pa.StructScalar,
) -> tuple[Family, np.ndarray, np.ndarray, np.ndarray]:
    pivot, changes = (
        np.frombuffer(content[name].as_py(), np.int64) for name in ("pivot", "changes")
    )
    n_changes, *rest = (
        content[name].values.to_numpy()
        for name in ("n_changes", "members", "copies", "sizes")
    )
    return Family(pivot, changes, n_changes), *rest


def _verify_pairs(percent: int, pairs: pa.RecordBatch) -> Iterator[Columns]:
    results = []
    for left_content, right_content in zip(pairs["left"], pairs["right"]):
        left_data = _read_cluster(left_content)
        right_data = (
            _read_cluster(right_content) if right_content.is_valid else left_data
        )
        (left, left_members, left_copies, left_sizes), (
            right,
            right_members,
            right_copies,
            right_sizes,
        ) = (left_data, right_data)
        adjacency = (100 + percent) * left.overlaps(right) >= percent * (
            left_sizes[:, None] + right_sizes
        )
        left_links = adjacency @ right_copies
        right_links = left_copies @ adjacency
        if right_data is left_data:
            # The diagonal indicates whether rows of the same class are linked. Exclude self-links from the count.
            left_links -= adjacency.diagonal()
            np.fill_diagonal(adjacency, True)
        for rows, columns in set_relations.find_bipartite_components(adjacency):
            root = min(left_members[rows].min(), right_members[columns].min())
            results.append(
                (left_members[rows], left_links[rows], np.full(rows.sum(), root))
            )
            if right_data is not left_data:
                results.append(
                    (
                        right_members[columns],
                        right_links[columns],
                        np.full(columns.sum(), root),
                    )
                )
    if results:
        yield dict(
            zip(("member", "n_links", "root"), map(np.concatenate, zip(*results)))
        )
