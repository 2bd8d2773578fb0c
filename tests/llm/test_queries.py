"""Test the built-in queries and the pipeline end to end on full tables."""

import hashlib
import random
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from meterhouse.llm import queries, statements
from meterhouse.llm.pii_spans import BASE_KINDS
from meterhouse.llm.tables import get_tokenizer_path
from meterhouse.llm.tasks import checkpoint
from tests.llm import test_pii, test_repeats
from tests.support import assert_rows_equal, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def small_dir(sample_dir):
    return sample_dir.replace("sf0.01", "sf0.001")


@pytest.fixture(scope="module")
def texts(small_dir):
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
        (queries.nearest_vectors, statements.NEAREST_VECTORS_SQL),
    ],
    ids=["near_duplicates", "nearest_vectors"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(statement).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual, expected)


def test_personal_data_digests(spark, small_dir, texts):
    rows = queries.personal_data(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = sorted(
            test_pii.brute_force_find_pii(texts[row.doc_id]),
            key=lambda span: (span[1], BASE_KINDS.index(span[0])),
        )
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(BASE_KINDS)
        ] == serialized_spans


def test_repeated_passage_digests(spark, small_dir, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            spans.count("-"),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in test_repeats.brute_force_remove_repeats(
            list(texts.items()), 400
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, small_dir), expected)


def test_packed_chunk_checksums(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    ids = {
        i: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for i, text in texts.items()
    }
    chunks = queries.packed_sequences(spark, small_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids.values()))
    assert all(
        c.ids_crc32 == zlib.crc32(ids[c.doc_id][c.start : c.start + c.length])
        for c in chunks
    )
