"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tailrace.functions.columns import all_of
from tailrace.session import new_work_dir
from tailrace.storage.staging import Staging

SIEVE_WORDS = 1 << 21


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce("text", lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized, non-null ``text``."""
    return docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))


def is_held_out() -> Column:
    """Flag a deterministic 25% of documents as held out from training, by ``doc_id`` checksum. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def scratch_space(spark: SparkSession, name: str) -> Staging:
    """Create a shared staging area whose tables survive executor loss and are deleted when the ``with`` block exits."""
    return Staging(spark, new_work_dir(spark, name))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def split_by_possible_match(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in the first column of ``keys_df`` and rows whose key is not.

    ``df`` is not shuffled, and only the candidates need to carry their large texts through a join.
    The filter is a broadcast bitmap of at most ``SIEVE_WORDS`` 64-bit words. Its false positive rate
    grows with the number of keys, but it has no false negatives.
    """
    key_field, (word_col, bits_col) = keys_df.schema[0], _make_temp_column_names(df, 2)

    def get_bitmap_position(value: Column) -> tuple[Column, Column]:
        hashed = xxhash64(value.cast(key_field.dataType))
        mask = call_function(
            "shiftleft", lit(1).cast("long"), shiftrightunsigned(hashed, 58).cast("int")
        )
        return pmod(hashed, lit(SIEVE_WORDS)), mask

    build_word, build_mask = get_bitmap_position(col(key_field.name))
    bitmap = keys_df.groupBy(build_word.alias(word_col)).agg(
        bit_or(build_mask).alias(bits_col)
    )
    probe_word, probe_mask = get_bitmap_position(key)
    joined = df.join(broadcast(bitmap), probe_word == col(word_col), "left")
    is_candidate = coalesce(col(bits_col).bitwiseAND(probe_mask) != 0, lit(False))
    return joined.filter(is_candidate).drop(word_col, bits_col), joined.filter(
        ~is_candidate
    ).drop(word_col, bits_col)


def filter_by_keys(
    df: DataFrame, keys: Sequence[Column], keys_df: DataFrame, how: str
) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``keys_df``, avoiding column name collisions."""
    temp_names = _make_temp_column_names(df, len(keys))
    candidates, unmatched = split_by_possible_match(df, keys[0], keys_df)
    join_condition = all_of(
        key.eqNullSafe(col(name)) for key, name in zip(keys, temp_names)
    )
    joined = candidates.join(keys_df.toDF(*temp_names), join_condition, how)
    return joined.union(unmatched) if how == "left_anti" else joined


def _make_temp_column_names(df: DataFrame, count: int) -> list[str]:
    max_name_length = max(map(len, df.columns))
    return [f"{'_' * max_name_length}{i}" for i in range(count)]
