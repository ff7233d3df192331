"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns, including any extra ones. Empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tailrace.llm.exact_dedup import drop_exact_duplicates
from tailrace.llm.frames import scratch_space
from tailrace.llm.jaccard_join import drop_near_duplicates
from tailrace.llm.language_id import filter_by_language_score, train_language_model
from tailrace.llm.queries import packing_report
from tailrace.llm.secret_scan import mask_secrets
from tailrace.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on rows with a ``lang`` label, then drop texts that are null, have no letters or match no language.

    Rows with a null ``lang`` are excluded from training only. If no text is labelled, the result is empty.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id, even on ties. Null text is treated as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on 5-word shingles).

    Rows with no words or no id are retained.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and set ``n_chars`` to the text length. No rows are dropped, and null text stays null."""
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 2048-token sequence.

    Null or empty text produces only the EOS token.
    """
    return packing_report(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", hide_secrets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with scratch_space(spark, "corpus-pipeline") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        # Packing materializes the chunks its result depends on, so the intermediate tables can be deleted.
        return packing_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the placed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
