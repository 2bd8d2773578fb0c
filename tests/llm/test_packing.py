"""Test that sequence packing round-trips token IDs exactly and that BM25 scores match the formula."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterhouse.llm import bm25, lanes
from meterhouse.llm.bm25 import InvertedIndex, Statistics, TermBags
from meterhouse.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
    retrieval_order,
)
from meterhouse.llm.tables import get_tokenizer_path
from meterhouse.llm.tasks import checkpoint
from meterhouse.llm.tokenizing import Encoder
from tests.llm.corpus import documents, random_text, with_edge_case_rows, make_word


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


@pytest.mark.parametrize(
    "vocabulary, packing",
    [
        ("word_bpe_49k.json", PackingConfig()),
        ("byte_bpe_50k.json", PackingConfig(window=64, shard_words=5_000)),
    ],
)
def test_packs_each_token_exactly_once_into_full_sequences(spark, vocabulary, packing):
    rng = random.Random(12)
    rows = with_edge_case_rows(
        [
            *(random_text(rng, rng.randint(1, 300)) for _ in range(80)),
            random_text(rng, 30_000),
        ]
    )
    packed_df = pack_documents(
        documents(spark, rows), get_tokenizer_path(vocabulary), packing
    )
    chunks = packed_df.collect()

    ids_by_row = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = ids_by_row[chunk.doc_id, chunk.row_id, chunk.doc_tokens]
        assert (chunk.start, 4 * chunk.length) == (len(ids), len(chunk.ids))
        ids += np.frombuffer(chunk.ids, "<u4").tolist()
    assert all(len(ids) == doc_tokens for (_, _, doc_tokens), ids in ids_by_row.items())
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    expected = Counter(
        (
            doc_id,
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        )
        for doc_id, text in rows
    )
    assert Counter((key[0], *ids) for key, ids in ids_by_row.items()) == expected

    sequences = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert 4 * chunk.offset == len(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id] += chunk.ids
    assert all(
        len(ids) == 4 * packing.window or sequence_id + 1 not in sequences
        for sequence_id, ids in sequences.items()
    )
    assert max(map(len, sequences.values())) == 4 * packing.window
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_sequences_group_documents_by_topic(spark):
    rng = random.Random(13)
    rows = [
        (n, " ".join(make_word(100 * (n % 6) + rng.randrange(100)) for _ in range(15)))
        for n in range(360)
    ]
    packed_df = pack_documents(
        documents(spark, rows), get_tokenizer_path(), PackingConfig(window=256)
    )
    topics_per_sequence = [
        {doc_id % 6 for doc_id in row.doc_ids}
        for row in assemble_sequences(packed_df).collect()
    ]
    assert (
        sum(len(topics) == 1 for topics in topics_per_sequence)
        / len(topics_per_sequence)
        > 0.85
    )


def test_neighbour_search_covers_all_shards(spark):
    rng = random.Random(21)
    docs = documents(spark, [(n, random_text(rng, 20, 300)) for n in range(150)])

    def collect_chunks(shard_words):
        packed_df = pack_documents(
            docs, get_tokenizer_path(), PackingConfig(shard_words=shard_words)
        )
        return packed_df.drop("row_id").orderBy("sequence_id", "offset").collect()

    assert collect_chunks(200) == collect_chunks(1_000_000)


def test_documents_are_packed_once_under_lane_contention(spark):
    rows = [(n, "one and the same" if n % 3 else None) for n in range(1_200)]
    chunks = pack_documents(
        documents(spark, rows),
        get_tokenizer_path(),
        PackingConfig(window=128, shard_words=500),
    ).collect()
    assert sorted(chunk.doc_id for chunk in chunks if chunk.start == 0) == list(
        range(1_200)
    )
    n_tokens = sum(chunk.length for chunk in chunks)
    assert len({chunk.sequence_id for chunk in chunks}) == math.ceil(n_tokens / 128)


def test_corpus_is_not_checkpointed_per_window(spark, monkeypatch):
    checkpoint_sizes = []

    def checkpoint_spy(df):
        checkpointed = checkpoint(df)
        checkpoint_sizes.append(checkpointed.size if "terms" in df.columns else 0)
        return checkpointed

    monkeypatch.setattr(lanes, "checkpoint", checkpoint_spy)
    docs = documents(spark, [(n, random_text(random.Random(n), 20)) for n in range(10)])
    packed_df = pack_documents(
        docs, get_tokenizer_path(), PackingConfig(window=16, shard_words=100)
    )
    assert packed_df.filter("start = 0").count() == 10
    assert sum(checkpoint_sizes) <= 3 * 10


def test_query_index_scores_match_inverted_index():
    rng = random.Random(23)
    bags = TermBags.of(
        pa.array(
            [
                "",
                *(
                    f"{random_text(rng, 10, 30)} {random_text(rng, 40, 600)}"
                    for _ in range(299)
                ),
            ]
        )
    )
    statistics = Statistics(
        np.bincount(bags.terms, minlength=1 << bm25.TERM_BITS),
        300,
        int(bags.lengths.sum()),
    )
    queries = [
        entries.tobytes() for entries in np.split(bags.entries, bags.offsets[1:-1])
    ]
    expected = list(map(InvertedIndex(bags, statistics).more_like, range(300)))
    assert np.array_equal(bm25.QueryIndex(queries, statistics).scores(bags).T, expected)
    assert not bm25.QueryIndex([b""], statistics).scores(bags).any()


def test_scoring_skips_terms_absent_from_all_queries():
    bags = TermBags.of(
        pa.array(
            [
                "rare",
                *(random_text(random.Random(n), 500) for n in range(40)),
                "rare too",
            ]
        )
    )
    statistics = Statistics(
        np.bincount(bags.terms, minlength=1 << bm25.TERM_BITS),
        42,
        int(bags.lengths.sum()),
    )
    index = bm25.QueryIndex([bags.entries[:1].tobytes()], statistics)
    tracemalloc.start()
    scores = index.scores(bags)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(scores[:, 0], InvertedIndex(bags, statistics).more_like(0))
    assert peak < 5 * bags.entries.nbytes


@pytest.mark.parametrize(
    "n_shards, n_tasks", [(0, 6), (260, 6), (400, 12), (19_300, 600)]
)
def test_search_task_count_is_multiple_of_core_count(n_shards, n_tasks):
    assert lanes._n_tasks(n_shards, n_cores=6) == n_tasks


def assign_doc_ids(row_ids):
    docs = np.zeros(len(row_ids), lanes._NEIGHBOUR_DTYPE)
    docs["row"] = row_ids
    return docs


def test_collector_prunes_documents_outside_shard_top_k():
    scores = np.random.default_rng(25).random((1_000, 200))
    collector = lanes._TopKCollector(200, 8)
    tracemalloc.start()
    collector.offer(assign_doc_ids(range(1_000)), scores)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2 * scores.nbytes


@pytest.mark.parametrize("n_docs", [3, 60, 900])
@pytest.mark.parametrize("n_different_scores", [1, 4, 10**6])
def test_collector_keeps_top_k_and_breaks_ties_by_lowest_row_id(
    n_docs, n_different_scores
):
    rng = np.random.default_rng(26)
    collector = lanes._TopKCollector(9, 5)
    row_ids = rng.permutation(n_docs)
    scores = rng.integers(n_different_scores, size=(n_docs, 9)).astype(float)
    for start in range(0, n_docs, 4):
        collector.offer(
            assign_doc_ids(row_ids[start : start + 4]), scores[start : start + 4]
        )
    expected = [
        sorted(row_ids[np.lexsort((row_ids, -query_scores))[:5]])
        for query_scores in scores.T
    ]
    assert [sorted(neighbours["row"]) for neighbours in collector.lists()] == expected


def test_retrieval_order_puts_best_unused_neighbours_first_and_duplicates_last():
    scores = np.array(
        [[9, 1, 5, 9, 3], [0] * 5, [0] * 5, [0] * 5, [0, 2, 8, 1, 9]], float
    )
    order = retrieval_order(
        np.array([4, 4, 4, 4, 4]),
        np.array([0, 1, 2, 0, 3]),
        10,
        lambda doc: scores[doc].copy(),
    )
    assert order == [0, 2, 4, 1, 3]


def test_scores_match_bm25_with_corpus_wide_statistics(spark):
    shard = [
        "Red fish, blue fish.",
        "red RED wine",
        "",
        "one blue moon and one red sun",
    ]
    corpus = [
        text.lower().replace(",", "").replace(".", "").split()
        for text in [*shard, "fish soup", "red"]
    ]
    statistics = Statistics.of(
        documents(spark, list(enumerate([*shard, "fish soup", "red"])))
    )

    def score_term(term, words):
        doc_freq = sum(term in doc for doc in corpus)
        length_norm = 1.2 * (
            0.25 + 0.75 * len(words) * len(corpus) / sum(map(len, corpus))
        )
        idf = math.log(1 + (len(corpus) - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * words.count(term) * 2.2 / (words.count(term) + length_norm)

    actual = InvertedIndex(TermBags.of(pa.array(shard)), statistics).more_like(0)
    expected = [
        sum(score_term(term, words) for term in set(corpus[0])) for words in corpus[:4]
    ]
    assert actual == pytest.approx(expected, rel=1e-5)


def test_lowest_weight_term_of_long_seed_document_retrieves_neighbour(spark):
    rare_terms = " ".join(f"term{n}" for n in range(100))
    texts = [f"{rare_terms} common", rare_terms, "unrelated", "common", "common too"]
    packed_df = pack_documents(
        documents(spark, list(enumerate(texts))), get_tokenizer_path()
    )
    assert [chunk.doc_id for chunk in packed_df.orderBy("offset").collect()] == [
        0,
        1,
        3,
        4,
        2,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_documents_produce_only_eos_tokens(spark, rows):
    chunks = (
        pack_documents(documents(spark, rows), get_tokenizer_path())
        .orderBy("offset")
        .collect()
    )
    assert [(chunk.doc_id, chunk.ids) for chunk in chunks] == [
        (doc_id, b"\1\0\0\0") for doc_id, _ in rows
    ]


EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    " ",
    "́",
    "̌",
    "J",
    "'s",
    "'",
    "ΟΣ",
    "İ",
    "12",
    "e",
    "<|endoftext|>",
    "!",
    ",",
    ".",
]
TEXT_FRAGMENTS = (
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.text(max_size=9)
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
