import json
from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tailrace.functions.columns import create_literal_df
from tailrace.functions.keys import KeyPart
from tailrace.operators import envelopes
from tailrace.plans.steps import DatabaseLookup
from tailrace.sinks.base import SinkWriter
from tailrace.sinks.custom import CustomSink
from tailrace.sinks.encoding import nest_rows, pack_envelopes
from tailrace.sinks.stores import (
    KEYED_STORES,
    Connector,
    DocumentStore,
    SearchIndex,
    StoreSink,
    WideColumnStore,
)
from tailrace.sinks.tables import ParquetFolder, TableAppend, TableUpsert
from tailrace.sinks.topics import FileTopics, Publish
from tests.support import NOON, TARGET_SCHEMA, changes, listed, get_query_plan, values

KEY = ["k"]
OUTPUT_NAMESPACE = "kafka.relay.out.item.*.*.*"
JVM_ERRORS = (Py4JJavaError, PySparkException)

# An update (odd keys) and a delete (even keys) for each case: key in neither table, in the data table only,
# in both, or in the ledger only. The changes for keys 9 and 10 are stale.
SPLIT_CHANGES = [(6, "u" if k % 2 else "d", k, "new") for k in range(1, 11)]
SPLIT_ROWS = ("k int, v string", [(k, "old") for k in (3, 4, 5, 6, 9)])
SPLIT_LEDGER = (
    "k int, ums_id_ bigint, ums_active_ int",
    [(k, 5 if k < 9 else 6, 1) for k in range(5, 11)],
)
EXPECTED_ROWS = {1: "new", 3: "new", 5: "new", 7: "new", 9: "old"}
EXPECTED_LEDGER = {k: k % 2 for k in range(1, 10)} | {10: 1}


def test_null_key_rows_are_quarantined(spark, home):
    sink = TableUpsert(f"{home}/target", KEY)
    writer = SinkWriter(spark, sink, home)
    writer(changes(spark, [(1, "i", 1, "A"), (2, "u", None, "B")]))
    assert listed(sink.read(spark, TARGET_SCHEMA)) == [(1, "A", 1, 1)]
    assert listed(writer.null_keys.read(), "v", "_reason") == [("B", "null_key")]
    with pytest.raises(ValueError, match="keyed sink"):
        writer(changes(spark, []).drop("k"))


def test_parquet_sink_does_not_overwrite_job_directory(spark, home):
    write = ParquetFolder(home).open(spark)
    write(spark.range(2), None)
    with pytest.raises(JVM_ERRORS, match="already exists"):
        write(spark.range(2), None)


def test_envelope_packing_round_trips_without_shuffle(spark):
    strings = [None, "", "_NULL_", 'quote " slash \\ break \n nul \x00', "😀 "] * 3
    changes_df = (
        changes(spark, [(n, "u", n or None, text) for n, text in enumerate(strings)])
        .drop("ums_position_")
        .coalesce(1)
    )
    packed_df = pack_envelopes(changes_df, OUTPUT_NAMESPACE, size=4)
    assert "Exchange" not in get_query_plan(packed_df)
    assert [
        len(json.loads(body)["payload"]) for body in values(packed_df, "msg_value")
    ] == [4, 4, 4, 3]
    decoded_df = envelopes.cast_strict(
        envelopes.explode_tuples(envelopes.parse_envelopes(packed_df)),
        changes_df.schema,
    )
    assert listed(decoded_df) == listed(changes_df)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"layout": "flat"}, {"k": 1}),
        (
            {"layout": "nested", "document": "ums_op_ string, o struct<k: int>"},
            {"ums_op_": "u", "o": {"k": 1}},
        ),
        (
            {"layout": "flat_with_system"},
            {
                "ums_id_": 2,
                "ums_ts_": "2025-03-01 12:00:00.000000",
                "ums_op_": "u",
                "k": 1,
            }
            | {"namespace": OUTPUT_NAMESPACE, "protocol": "data_increment_data"},
        ),
    ],
)
def test_json_layouts(spark, home, options, expected):
    topics = FileTopics(f"{home}/topics")
    writer = SinkWriter(
        spark, Publish(topics, OUTPUT_NAMESPACE, keys=KEY, **options), home
    )
    writer(changes(spark, [(1, "i", 1, "A"), (2, "u", 1, " _NULL_")]))
    ((topic, body),) = listed(topics.table(spark).read(), "topic", "msg_value")
    assert (topic, json.loads(body)) == ("out", expected)


def test_json_string_columns_are_parsed_into_structs_and_arrays(spark):
    input_rows = [
        ('{"d":12345678901234567.89,"other":1}', '[{"n":"1"},{"n":"x"},null]'),
        ("{", "{}"),
        (None, "[]"),
    ]
    df = create_literal_df(spark, "o string, items string", input_rows)
    nested_df = nest_rows(
        df, "outer struct<o: struct<d: decimal(19,2)>>, items array<struct<n: int>>"
    )
    assert listed(nested_df, "outer.o", "items") == [
        ((Decimal("12345678901234567.89"),), ((1,), (None,), None)),
        (None, None),
        (None, ()),
    ]
    with pytest.raises(ValueError, match="unknown column"):
        nest_rows(df, "absent int")


def test_version_checked_store_reloads_versions_every_batch(spark, home):
    versions_sink = TableUpsert(f"{home}/versions", KEY)
    actions_sink = TableAppend(f"{home}/actions")
    index = SearchIndex("items_%Y", NOON.date(), "item struct<v: string>")
    writer = SinkWriter(spark, StoreSink(index, actions_sink, KEY, versions_sink), home)
    for stored_rows in ([], [(1, "A", 1, 1)], [(1, "B", 2, 1)]):
        versions_sink.table(spark).merge(
            create_literal_df(spark, TARGET_SCHEMA, stored_rows)
        )
        writer(changes(spark, [(2, "u", 1, "B")]))
    expected = [
        ("1", "items_2025", action, '{"item":{"v":"B"}}')
        for action in ("create", "update")
    ]
    assert sorted(listed(actions_sink.read(spark))) == expected
    with pytest.raises(ValueError, match="stored versions"):
        SinkWriter(spark, StoreSink(index, actions_sink, KEY), home)(changes(spark, []))


def test_connector_sink_writes_unguarded_mutations(spark, home):
    sink = StoreSink(
        KEYED_STORES["unguarded"], Connector("json", {"path": f"{home}/out"}), KEY
    )
    SinkWriter(spark, sink, home)(
        changes(spark, [(1, "i", 1, "A"), (2, "d", 1, " B ")])
    )
    written_row = spark.read.json(f"{home}/out").drop("UMS_TS_").first()
    assert written_row.asDict() == {
        "ACTION": "upsert",
        "K": 1,
        "UMS_ACTIVE_": 0,
        "UMS_ID_": 2,
        "V": "B",
    }


def test_custom_writer_error_fails_job(spark, home):
    def failing_writer(chunk_id, rows, settings):
        raise OSError(settings["message"])

    with pytest.raises(JVM_ERRORS, match="store is full"):
        SinkWriter(
            spark, CustomSink(failing_writer, {"message": "store is full"}), home
        )(spark.range(1))


def test_store_without_id_columns_generates_unique_id_per_row(spark):
    changes_df = changes(spark, [(1, "i", 1, "A")] * 2).drop("ums_position_")
    actions = listed(
        SearchIndex("items").mutations(changes_df, None, []), "action", "doc_id"
    )
    assert len(set(actions)) == 2 and {action for action, _ in actions} == {"create"}


def test_document_and_wide_column_stores_skip_stale_changes(spark):
    latest_df = changes(
        spark, [(5, "u", 1, "stale"), (6, "u", 2, " "), (1, "d", 3, "C")]
    ).drop("ums_position_")
    stored_df = create_literal_df(
        spark, TARGET_SCHEMA, [(1, "A", 5, 1), (2, "B", 5, 1)]
    )
    documents_df = DocumentStore("ums_id_ bigint, ums_active_ int").mutations(
        latest_df, stored_df, KEY
    )
    assert sorted(listed(documents_df)) == [
        ("2", "replace", 6, 1),
        ("3", "insert", 1, 0),
    ]

    cells_df = WideColumnStore(["row", KeyPart("k")], "cf").mutations(
        latest_df, stored_df, KEY
    )
    assert set(listed(cells_df, "row_key", "family")) == {
        ("row2", "cf"),
        ("row3", "cf"),
    }
    expected = {
        "ums_id_": "6",
        "ums_ts_": "1740830400000",
        "ums_active_": "1",
        "k": "2",
        "v": " ",
    }
    assert (
        dict(listed(cells_df.filter("row_key = 'row2'"), "qualifier", "cell_value"))
        == expected
    )
