"""Export account changes to topics, external stores and custom writers."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    from_json,
    inline,
    json_object_keys,
    lit,
    sort_array,
    substring_index,
)
from pyspark.sql.types import StructType

from tailrace.functions.keys import KeyPart, KeyPattern, build_storage_key
from tailrace.functions.schemas import as_struct, conform_to_schema
from tailrace.model import (
    ACTIVE_COL,
    BEFORE,
    BODY_COL,
    CHANGE_COLUMNS,
    EVENT_TIME_COL,
    KEY,
    POSITION_COL,
    VERSION_COL,
)
from tailrace.operators.changes import has_op, with_active_flag
from tailrace.operators.lookups import lookup
from tailrace.operators.projection import union_sources
from tailrace.queries.lender import (
    ACCOUNT_COLUMNS,
    ACCOUNT_FIELDS,
    ACCOUNT_KEY,
    LIMITS_KEY,
    STORED_FIELDS,
    read_change_log,
    read_latest_changes,
    read,
)
from tailrace.session import run_concurrently, new_work_dir
from tailrace.sinks.base import SinkWriter
from tailrace.sinks.chunk_files import write_chunk_file
from tailrace.sinks.custom import ChunkWriter, CustomSink
from tailrace.sinks.encoding import key_stem, nest_rows, to_flat_json, to_nested_json
from tailrace.sinks.stores import (
    KEYED_STORES,
    DocumentStore,
    KeyedStore,
    SearchIndex,
    WideColumnStore,
)
from tailrace.storage.folders import Folder, read_files, write_and_reload

JSON_FEED = "kafka.relay.account_json.account.*.*.*"
ACCOUNT_MESSAGE = (
    "account_id bigint, ums_id_ bigint, ums_active_ int, owner struct<holder_id: bigint, branch: string>, "
    "state struct<status: string, balance: decimal(18,4)>, limits struct<daily: bigint, mode: string>"
)
ACCOUNT_DOCUMENT = (
    "owner struct<holder_id: bigint, branch: string>, "
    f"state struct<status: string, balance: decimal(18,4), note: string>, {STORED_FIELDS}"
)
ACCOUNT_ROW_KEY = (
    KeyPart("account_id", ["md5", ("sub", 4)]),
    "_",
    KeyPart("account_id"),
)


def _members(document: str) -> Column:
    return array_join(sort_array(json_object_keys(document)), ",").alias("members")


def flat_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each change as a flat JSON message, once without its system fields and once with them."""
    changes_df = read(spark, data_dir, "account_changes").select(
        *ACCOUNT_KEY, *ACCOUNT_COLUMNS, *CHANGE_COLUMNS
    )
    variant_dfs = [
        to_flat_json(changes_df, JSON_FEED, keep_system=variant == "system").withColumn(
            "variant", lit(variant)
        )
        for variant in ("plain", "system")
    ]
    messages_df = write_and_reload(
        union_sources(variant_dfs), new_work_dir(spark, "flat_json")
    )
    parsed_body = from_json(
        BODY_COL,
        "account_id bigint, balance decimal(18,4), note string, ums_id_ bigint, ums_op_ string",
    )
    key_prefix = key_stem(col(KEY)).alias("key_stem")
    return messages_df.select(
        "variant",
        key_prefix,
        KEY,
        BODY_COL,
        _members(BODY_COL),
        inline(array(parsed_body)),
    )


def nested_json_messages(
    spark: SparkSession, data_dir: str, schema: str = ACCOUNT_MESSAGE
) -> DataFrame:
    """Write each change as a nested JSON document, enriched with limits parsed from cached JSON."""
    changes_df = read(spark, data_dir, "account_changes").filter(~has_op(BEFORE))
    # Parse the JSON before the join, so it is parsed once per cache entry rather than once per change.
    cache_df = read(spark, data_dir, "cache_entries").filter(
        col("cache_key").startswith(LIMITS_KEY[0])
    )
    limits_schema = StructType(
        [field for field in as_struct(schema) if field.name == "limits"]
    )
    limits_df = nest_rows(
        cache_df.withColumnRenamed("cache_value", "limits"),
        limits_schema,
        ["cache_key"],
    )
    enriched_df = lookup(
        with_active_flag(changes_df),
        limits_df,
        {"cache_key": build_storage_key(LIMITS_KEY)},
        unique=True,
    )
    path = new_work_dir(spark, "nested_json")
    to_nested_json(enriched_df, JSON_FEED, schema).select(BODY_COL).write.text(path)
    messages_df = spark.read.text(path).select(
        col("value").alias("doc"), inline(array(from_json("value", schema)))
    )
    return messages_df.selectExpr(
        "doc",
        "account_id",
        VERSION_COL,
        ACTIVE_COL,
        "owner.*",
        "state.*",
        "limits IS NOT NULL AS has_limits",
        "limits.*",
    )


def search_index_actions(
    spark: SparkSession,
    data_dir: str,
    id_columns: Sequence[str] = ACCOUNT_KEY,
    index: str = "accounts_%Y-%m-%d",
    clock: date = date(2025, 3, 9),
) -> DataFrame:
    """Write the actions that upsert the latest account changes into a date-based search index."""
    existing_df = read(spark, data_dir, "account_store")
    actions_df = SearchIndex(index, clock).mutations(
        read_latest_changes(spark, data_dir), existing_df, id_columns
    )
    path = new_work_dir(spark, "index_actions")
    actions_df.write.json(path)
    parsed_doc = from_json(
        "doc", "ums_id_ bigint, ums_active_ int, status string, balance decimal(18,4)"
    )
    return (
        spark.read.schema(actions_df.schema)
        .json(path)
        .select("*", _members("doc"), inline(array(parsed_doc)))
    )


def document_store_upserts(
    spark: SparkSession,
    data_dir: str,
    id_columns: Sequence[str] = ACCOUNT_KEY,
    schema: str = ACCOUNT_DOCUMENT,
) -> DataFrame:
    """Write the inserts and replacements that upsert the latest account changes into a document collection."""
    existing_df = read(spark, data_dir, "account_store")
    mutations_df = DocumentStore(schema).mutations(
        read_latest_changes(spark, data_dir), existing_df, id_columns
    )
    return write_and_reload(mutations_df, new_work_dir(spark, "document_upserts"))


def wide_column_cells(
    spark: SparkSession,
    data_dir: str,
    row_key: KeyPattern = ACCOUNT_ROW_KEY,
    family: str = "cf",
) -> DataFrame:
    """Write the cells that upsert the latest account changes into a wide-column table."""
    existing_df = read(spark, data_dir, "account_store")
    cells_df = WideColumnStore(row_key, family).mutations(
        read_latest_changes(spark, data_dir), existing_df, ACCOUNT_KEY
    )
    return write_and_reload(cells_df, new_work_dir(spark, "cells"))


def keyed_store_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changes once, write the row mutations for each keyed store profile, and return their union."""
    work_dir = new_work_dir(spark, "store_mutations")
    existing_df = read(spark, data_dir, "account_store")
    latest_df = write_and_reload(
        read_latest_changes(spark, data_dir), f"{work_dir}/newest"
    )
    output_schema = as_struct(
        f"profile string, action string, {ACCOUNT_FIELDS}, ums_id_ bigint, ums_ts_ timestamp, ums_ts_ms bigint, "
        "ums_active_ int"
    )

    def write_mutations(profile: str, store: KeyedStore) -> DataFrame:
        mutations_df = write_and_reload(
            store.mutations(latest_df, existing_df, ACCOUNT_KEY),
            f"{work_dir}/{profile}",
        )
        mutations_df = mutations_df.toDF(
            *map(str.lower, mutations_df.columns)
        ).withColumn("profile", lit(profile))
        if store.times_as_millis:
            mutations_df = mutations_df.withColumnRenamed(EVENT_TIME_COL, "ums_ts_ms")
        return conform_to_schema(mutations_df, output_schema)

    combined_df = union_sources(
        run_concurrently(
            spark, [partial(write_mutations, *entry) for entry in KEYED_STORES.items()]
        )
    )
    return combined_df.selectExpr(
        "profile", "account_id", "* EXCEPT (profile, account_id)"
    )


def custom_sink_writer(
    spark: SparkSession,
    data_dir: str,
    writer: ChunkWriter = write_chunk_file,
    settings: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Pass the latest changes in chunks to a writer that saves each chunk as a file in ``settings["folder"]``."""
    work_dir = new_work_dir(spark, "custom_sink")
    settings = {
        "folder": Folder(spark, f"{work_dir}/chunks").create(),
        **(settings or {}),
    }
    changes_df = read_change_log(spark, data_dir).select(
        "account_id", *CHANGE_COLUMNS, "status", "balance", "note", POSITION_COL
    )
    SinkWriter(spark, CustomSink(writer, settings, ACCOUNT_KEY), work_dir)(changes_df)

    written_df = read_files(
        spark, changes_df.drop(POSITION_COL).schema, settings["folder"]
    )
    chunked_df = written_df.withColumn(
        "chunk_id", substring_index("_metadata.file_name", ".parquet", 1)
    )
    return chunked_df.withColumn(
        "chunk_rows", count("*").over(Window.partitionBy("chunk_id")).cast("int")
    )
