"""Queries that run the corpus operators on the tables in a data directory, reducing large outputs to digests.

Tokenizer files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    format_string,
    get,
    sha2,
    size,
    transform,
)

from tailrace.llm import sentence_pieces
from tailrace.llm.embedding_dedup import cluster_similar_vectors
from tailrace.llm.exact_dedup import find_exact_duplicates
from tailrace.llm.frames import is_held_out
from tailrace.llm.jaccard_join import cluster_near_duplicates
from tailrace.llm.language_id import identify_languages, train_language_model
from tailrace.llm.license_scan import find_licenses
from tailrace.llm.packing import tokenize_into_pieces, pack_pieces
from tailrace.llm.quality import score_quality
from tailrace.llm.secret_scan import ENTROPY_KIND, SECRET_PATTERNS, find_secrets
from tailrace.llm.substring_dedup import remove_duplicate_substrings

SEQUENCE_TOKENS = 2048


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per secret pattern, a digest of those matches' spans, and all spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_spans(pattern.kind) for pattern in SECRET_PATTERNS],
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != ENTROPY_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    model_path = _get_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")

    # Hash in the same Python worker as the decoder to avoid sending all ids and texts back to the JVM.
    @arrow_udf("string")
    def ids_digest(rows: pa.Array) -> pa.Array:
        return pa.array(
            [sha256(ids.values.to_numpy().astype("<u4")).hexdigest() for ids in rows],
            pa.string(),
        )

    @arrow_udf("string")
    def text_digest(rows: pa.Array) -> pa.Array:
        return pa.array(
            [sha256(text.as_buffer()).hexdigest() for text in rows], pa.string()
        )

    return sentence_pieces.encode(
        _table(spark, data_dir, "documents"), model_path
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        ids_digest("ids").alias("ids_sha256"),
        text_digest(sentence_pieces.decode("ids", model_path)).alias("decoded_sha256"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's token id checksum and its position in the training sequences."""
    return packing_report(_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(
        docs,
        _get_tokenizer_path(tokenizer_dir, "word_bpe_49k.json"),
        SEQUENCE_TOKENS,
        end_id=0,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges to same-label vectors with cosine similarity of at least 0.98, and its cluster."""
    return cluster_similar_vectors(
        _table(spark, data_dir, "embeddings"), threshold=0.98, within=["label"]
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mixture, excluding held-out documents from training."""
    docs = _table(spark, data_dir, "documents")
    shares = transform(
        "mixture", lambda entry: format_string("%s:%.3f", entry["lang"], entry["share"])
    )
    return identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        array_join(shares, ",").alias("mixture"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match and Dice coefficient (null if none), and all detected licenses."""
    best_match = get("licenses", 0)
    return find_licenses(_table(spark, data_dir, "documents")).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses.license", ",").alias("licenses"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count and its cluster at a Jaccard similarity threshold of 0.85."""
    return cluster_near_duplicates(
        _table(spark, data_dir, "documents"), shingle_words=4, similarity=0.85
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in previously seen 20-word windows, and a digest of the remaining text."""
    deduplicated_df = remove_duplicate_substrings(
        _table(spark, data_dir, "documents"), window=20
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined quality probabilities, and whether to keep it."""
    return score_quality(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each group as kept."""
    return find_exact_duplicates(_table(spark, data_dir, "documents"), keep="largest")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
