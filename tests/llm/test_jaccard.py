"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import counting, jaccard
from meterhouse.llm.set_relations import Postings, cluster_sets, probe_with_skipping
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    random_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_rows_equal


def build_similarity_graph(rows, width=5, percent=80):
    """Return each row's shingle set, neighbors and connected component."""
    tokenized = [split_words(text, lower=True) for _, text in rows]
    shingles = [
        (
            {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))}
            if w
            else set()
        )
        for w in tokenized
    ]
    neighbors = [
        [
            j
            for j, b in enumerate(shingles)
            if i != j
            and a
            and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
        ]
        for i, a in enumerate(shingles)
    ]
    components = {}
    for start in range(len(rows)):
        component = [] if start in components else [start]
        for node in component:
            component += set(neighbors[node]) - set(component)
            components[node] = component
    return shingles, neighbors, components


def brute_force(rows, **kwargs):
    shingles, neighbors, components = build_similarity_graph(rows, **kwargs)
    min_doc_ids = [
        min((rows[j][0] for j in components[i] if rows[j][0] is not None), default=None)
        for i in range(len(rows))
    ]
    return [
        (doc_id, len(shingles[i]), min_doc_ids[i], len(neighbors[i]))
        for i, (doc_id, _) in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(1, 120)) for _ in range(30)]
    texts += [
        apply_random_edits(rng, text, rng.randint(0, 3))
        for text in texts
        for _ in range(3)
    ]
    frequent_text = random_text(rng, 100)
    template = random_text(rng, 60)
    texts += [
        apply_random_edits(rng, frequent_text, rng.randint(0, 4)) for _ in range(120)
    ]
    texts += [f"{template} {random_text(rng, rng.randint(5, 10))}" for _ in range(40)]
    sliding_window_words = random_text(rng, 400).split()
    texts += [
        " ".join(sliding_window_words[start : start + 100])
        for start in range(0, 300, 10)
    ]
    long_text = random_text(rng, 60_000)
    texts += [long_text, apply_random_edits(rng, long_text, 50)]
    return with_edge_case_rows(
        [*texts, "A b C", "a B c", "É b c", "é b c", "a a a a a a", "a " * 9]
    )


def test_components_and_neighbor_counts_match_brute_force(spark, rows):
    assert_rows_equal(
        jaccard.find_similar_documents(documents(spark, rows)), brute_force(rows)
    )


def test_splitting_clusters_posting_lists_and_shards_preserves_results(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(jaccard, "FAMILY_MEMBERS", 4)
    monkeypatch.setattr(jaccard, "LIST_ENTRIES", 5)
    monkeypatch.setattr(counting, "KEYS_PER_SHARD", 20_000)
    actual = jaccard.find_similar_documents(documents(spark, rows), width=3, percent=87)
    assert_rows_equal(actual, brute_force(rows, width=3, percent=87))


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d"), (2, "a b c d e"), (3, "u v w"), (4, "u v w x")]
    actual = jaccard.find_similar_documents(documents(spark, rows), width=1)
    assert_rows_equal(actual, [(1, 4, 1, 1), (2, 5, 1, 1), (3, 3, 3, 0), (4, 4, 4, 0)])


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark, rows):
    docs = documents(spark, rows)
    deduplicated = jaccard.drop_near_duplicates(docs)
    _, _, components = build_similarity_graph(rows)
    expected = [
        (row[2],)
        for index, row in enumerate(brute_force(rows))
        if components[index][0] == index
    ]
    assert deduplicated.columns == docs.columns
    assert_rows_equal(deduplicated.select("doc_id"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " ")]])
def test_null_and_blank_texts_have_no_matches(spark, rows):
    assert_rows_equal(
        jaccard.find_similar_documents(documents(spark, rows)),
        [(doc_id, 0, doc_id, 0) for doc_id, _ in rows],
    )


POSTINGS = st.lists(
    st.tuples(st.integers(0, 2), st.integers(1, 12), st.integers(1, 15)), max_size=40
)


@settings(deadline=None, database=None)
@given(POSTINGS, POSTINGS)
def test_probe_with_skipping_returns_exactly_the_entries_within_size_bounds(
    entries, probes
):
    matches = probe_with_skipping(
        *(Postings(*np.array(rows, int).reshape(-1, 3).T) for rows in (entries, probes))
    )
    assert sorted(zip(*matches)) == [
        (i, j)
        for i, (list_id, size, max_match_size) in enumerate(probes)
        for j, entry in enumerate(entries)
        if entry[0] == list_id and entry[1] <= max_match_size and size <= entry[2]
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12))
def test_pivot_based_overlaps_match_intersection_sizes(token_sets):
    clusters = list(cluster_sets([np.array(list(tokens)) for tokens in token_sets]))
    assert sorted(np.concatenate([members for members, _ in clusters])) == list(
        range(len(token_sets))
    )
    for members, cluster in clusters:
        for other_members, other_cluster in clusters:
            assert cluster.overlaps(other_cluster).tolist() == [
                [len(token_sets[i] & token_sets[j]) for j in other_members]
                for i in members
            ]
