"""Queries that run each corpus operator on a full table from a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm import (
    chat,
    jaccard,
    language_model,
    lines,
    mixing,
    packing,
    pii,
    quality,
    repeats,
    topk,
)
from meterhouse.llm.pii_spans import BASE_KINDS
from meterhouse.llm.tables import read_table, get_tokenizer_path


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard.find_similar_documents(read_table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a quality model on the labels and return each document's counts, base rule result and prediction."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.classify_quality(docs, model).drop("text")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii.redact(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping duplicates and prefixes of other conversations."""
    return chat.format_chats(read_table(spark, sf_dir, "conversations"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained on 80% of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_documents(
        read_table(spark, sf_dir, "documents"), held_out
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 400-byte substrings, and a digest of the rest."""
    return repeats.remove_repeated_substrings(
        read_table(spark, sf_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 neighbours by integer inner product for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return topk.top_k(embeddings.filter(F.col("vec_id") % 100 == 0), embeddings, k=10)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates of earlier lines, returning each document's text and dropped line count."""
    return lines.drop_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and token id checksum."""
    chunks = packing.pack_documents(
        read_table(spark, sf_dir, "documents"), get_tokenizer_path()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
