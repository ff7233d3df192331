"""Tests for message tagging and for envelope and plain JSON decoding. The malformed messages are synthetic."""

import json
import re
from collections import Counter
from decimal import Decimal

from tailrace.functions.columns import create_literal_df
from tailrace.functions.schemas import as_struct
from tailrace.functions.times import utc
from tailrace.model import (
    CHANGE_PROTOCOLS,
    HEARTBEAT_PROTOCOL,
    INCREMENT_PROTOCOL,
    INITIAL_PROTOCOL,
)
from tailrace.operators import envelopes
from tailrace.operators.json_inference import infer_json_fields
from tailrace.operators.messages import tag_messages, with_event_time_range
from tailrace.operators.plain_json import (
    Delimited,
    JsonSchema,
    Leaf,
    ObjectArray,
    OpCode,
    ValueArray,
)
from tailrace.operators.routing import Route, route_messages
from tailrace.sources.feeds import EnvelopeFeed, JsonFeed, accepted, rejected
from tailrace.sources.topics import KafkaSource, from_kafka_records
from tests.support import (
    NAMESPACE,
    NOON,
    SYSTEM_FIELDS,
    TABLE,
    to_multiset,
    envelope,
    listed,
    messages,
    get_query_plan,
    values,
)

SYSTEM_VALUES = ("1", "2025-03-01 12:00", "i")
JSON_TABLE = "kafka.test.shop.event"


def unpack_message_bodies(spark, *bodies):
    return envelopes.explode_tuples(
        envelopes.parse_envelopes(tag_messages(messages(spark, bodies)))
    )


def decode_json(spark, schema, *documents):
    bodies = [doc if isinstance(doc, str) else json.dumps(doc) for doc in documents]
    tagged_df = tag_messages(
        messages(
            spark,
            [(f"{INCREMENT_PROTOCOL}.{JSON_TABLE}.*.*.*", body) for body in bodies],
        )
    )
    return JsonFeed(JSON_TABLE, schema).decode(tagged_df, CHANGE_PROTOCOLS)


def test_message_key_takes_precedence_over_body_unless_blank(spark):
    body = envelope("a:int", namespace="From.The.Body.T.1.0.0", protocol="P")
    keys = [
        f"{INCREMENT_PROTOCOL}.{NAMESPACE}...salt".upper(),
        "short.a.b.c.d",
        "\t",
        "  ",
        None,
    ]
    tagged_df = tag_messages(
        messages(spark, [*[(key, body) for key in keys], ("", body[:-1])])
    )
    assert listed(tagged_df, "protocol", "namespace", "logical_table") == [
        (INCREMENT_PROTOCOL, NAMESPACE, TABLE),
        ("short", "", None),
        ("\t", "", None),
        *[("p", "from.the.body.t.1.0.0", "from.the.body.t")] * 2,
        (None, None, None),
    ]


def test_strict_cast_rejects_rows_and_lenient_cast_nulls_invalid_values(spark):
    cells = ["7", None, "", "_NULL_", " 8\t"]
    tuples_df = unpack_message_bodies(
        spark,
        envelope(
            f"{SYSTEM_FIELDS},n:int,s:string",
            *[(*SYSTEM_VALUES, cell, cell) for cell in cells],
        ),
    )
    schema = as_struct("n int, s string")
    assert listed(envelopes.cast_strict(tuples_df, schema, ["reason"])) == [
        (None, 7, "7"),
        (None, None, None),
        *[("bad_cell", None, None)] * 3,
    ]
    lenient_df = envelopes.cast_lenient(tuples_df, schema)
    assert listed(lenient_df) == [
        (7, "7"),
        (None, None),
        (None, ""),
        (None, None),
        (8, " 8\t"),
    ]


def test_validation_and_strict_cast_report_same_reason_and_first_bad_field(spark):
    tuples_df = unpack_message_bodies(
        spark,
        envelope(
            f"{SYSTEM_FIELDS},N:INT,d:date",
            (*SYSTEM_VALUES, "1", "20250301", "surplus"),
            (*SYSTEM_VALUES, "x"),
            (*SYSTEM_VALUES, "1", "soon"),
            (None, *SYSTEM_VALUES[1:], "x", None),
            ("1", None, "i", "1", None),
        ),
        envelope(
            f"{SYSTEM_FIELDS},n:polygon", (*SYSTEM_VALUES, None), (*SYSTEM_VALUES, "1")
        ),
        envelope("ums_id_:long,n:int", ("1", "1")),
    )
    expected = [
        (None, None),
        ("short_tuple", "n"),
        ("bad_cell", "d"),
        ("bad_cell", "ums_id_"),
        ("no_system_value", "ums_ts_"),
        (None, None),
        ("bad_cell", "n"),
        ("no_system_value", None),
    ]
    assert (
        listed(envelopes.validate_tuples(tuples_df), "reason", "bad_field") == expected
    )
    for schema in (
        "ums_op_ string",
        "n int",
        "ums_id_ bigint, ums_ts_ timestamp, n int, d date",
    ):
        typed_df = envelopes.cast_strict(
            tuples_df, as_struct(schema), ["reason", "bad_field"]
        )
        assert listed(typed_df, "reason", "bad_field") == expected


def test_rejects_decimals_that_overflow_target_type(spark):
    tuples_df = unpack_message_bodies(
        spark,
        envelope(
            f"{SYSTEM_FIELDS},d:decimal",
            (*SYSTEM_VALUES, "99.994"),
            (*SYSTEM_VALUES, "99.995"),
        ),
    )
    assert values(
        envelopes.validate_tuples(tuples_df, {"another.t.b.l": {"d": "decimal(4,2)"}}),
        "reason",
    ) == [None, None]
    assert values(
        envelopes.validate_tuples(tuples_df, {TABLE: {"d": "decimal(4,2)"}}), "reason"
    ) == [None, "bad_cell"]
    typed_df = envelopes.cast_strict(tuples_df, as_struct("d decimal(4,2)"), ["reason"])
    assert listed(typed_df) == [(None, Decimal("99.99")), ("bad_cell", None)]


def test_decodes_per_message_schemas_with_arbitrary_field_names(spark):
    tagged_df = tag_messages(
        messages(
            spark,
            [
                envelope(
                    f"{SYSTEM_FIELDS},topic:int,a.b:string", (*SYSTEM_VALUES, "1", "x")
                ),
                envelope(
                    f"REASON:boolean,Topic:long,{SYSTEM_FIELDS}",
                    ("true", "5000000000", *SYSTEM_VALUES),
                ),
                '{"schema":',
            ],
        )
    )
    decoded_df = EnvelopeFeed(TABLE).decode(tagged_df, CHANGE_PROTOCOLS)
    assert listed(accepted(decoded_df), "topic", "`a.b`", "reason") == [
        (1, "x", None),
        (5_000_000_000, None, True),
    ]
    assert listed(
        rejected(decoded_df), "msg_offset", "row_no", "reason", "content"
    ) == [(2, 0, "unreadable", '{"schema":')]


def test_decodes_wide_table(spark):
    samples_by_type = {
        "datetime": ("20250301120000", NOON),
        "long": ("7", 7),
        "string": ("x", "x"),
        "decimal": ("1.5", 1.5),
    }
    fields = {
        f"{dtype}{index}": dtype for index in range(60) for dtype in samples_by_type
    }
    field_spec = ",".join(
        [SYSTEM_FIELDS, *[f"{name}:{dtype}" for name, dtype in fields.items()]]
    )
    body = envelope(
        field_spec,
        [*SYSTEM_VALUES, *[samples_by_type[dtype][0] for dtype in fields.values()]],
    )
    accepted_df = accepted(
        EnvelopeFeed(TABLE).decode(
            tag_messages(messages(spark, [body])), CHANGE_PROTOCOLS
        )
    )
    assert listed(accepted_df, *fields) == [
        tuple(samples_by_type[dtype][1] for dtype in fields.values())
    ]


def test_rejected_records_keep_first_reason_and_raw_content(spark):
    invalid_body = envelope(SYSTEM_FIELDS, SYSTEM_VALUES, ("x", *SYSTEM_VALUES[1:]))
    inputs = [
        ("other", "?"),
        (INCREMENT_PROTOCOL, "?"),
        "?",
        invalid_body,
        (f"{HEARTBEAT_PROTOCOL}.{NAMESPACE}", invalid_body),
    ]
    assert listed(
        envelopes.find_rejected_records(tag_messages(messages(spark, inputs))),
        "tuple_no",
        "reason",
        "content",
    ) == [
        (0, "bad_protocol", "?"),
        (0, "bad_namespace", "?"),
        (0, "unreadable", "?"),
        (2, "bad_cell", '["x","2025-03-01 12:00","i"]'),
    ]


def test_event_time_range_is_null_unless_all_event_times_are_valid(spark):
    inputs = [
        envelope("x:int,UMS_TS_:datetime", ("bad", "20250302"), ("1", "20250301")),
        envelope("ums_ts_:datetime", ["20250302"], ["soon"]),
        envelope("ums_ts_:datetime"),
        envelope("x:int", ["1"]),
        (f"{INCREMENT_PROTOCOL}.{JSON_TABLE}.*.*.*", '{"time": 1740830400}'),
    ]
    assert listed(
        with_event_time_range(tag_messages(messages(spark, inputs))),
        "first_ts",
        "min_ts",
        "max_ts",
    ) == [
        (utc("2025-03-02"), utc("2025-03-01"), utc("2025-03-02")),
        *[(None, None, None)] * 3,
        (NOON, NOON, NOON),
    ]


def test_delimited_text_ignores_extra_fields_and_rejects_too_few(spark):
    texts = ["a.*b.*c", ".*b", "a.*.*c", None, "a", "a.*", "a.*.*", ""]
    decoded_df = decode_json(
        spark,
        JsonSchema([Delimited("t", ".*", "x string, y string")]),
        *[{"t": t} for t in texts],
    )
    assert listed(accepted(decoded_df), "x", "y") == [
        ("a", "b"),
        ("", "b"),
        ("a", ""),
        (None, None),
    ]
    assert values(rejected(decoded_df), "reason") == ["too_few_pieces"] * 4


def test_missing_value_array_yields_one_row_and_empty_array_yields_no_rows(spark):
    schema = JsonSchema([Leaf("id", "id int")], ValueArray("o.n", "n int"))
    arrays = [[1, None, "x", "1"], [], None, "text"]
    decoded_df = decode_json(
        spark,
        schema,
        *[{"id": id_, "o": {"n": array}} for id_, array in enumerate(arrays)],
    )
    rows = listed(accepted(decoded_df), "id", "ums_position_.row_no", "n")
    assert rows == [(0, 1, 1), (0, 2, None), (0, 4, 1), (2, 0, None), (3, 0, None)]
    assert listed(rejected(decoded_df), "row_no", "reason", "bad_field") == [
        (3, "bad_leaf", "n")
    ]


def test_validation_errors_reject_entire_message_or_single_element(spark):
    schema = JsonSchema(
        [
            Leaf("at", "ums_ts_ timestamp"),
            Leaf("seq", "ums_id_ bigint"),
            OpCode("do", {"add": "i", "drop": "d"}),
        ],
        ObjectArray(
            "lines", [Leaf("n", "n int"), Delimited("slot", ":", "a string, b int")]
        ),
    )
    base_doc = {
        "at": "20250301",
        "seq": 1,
        "do": "drop",
        "lines": [{"n": 1, "slot": "x:2"}, {"n": 2, "slot": "x:y"}],
    }
    invalid_overrides = [
        {"at": "soon"},
        {"seq": None},
        {"do": "DROP"},
        {"lines": "none"},
        {"lines": [{"n": 1}, {"slot": "x"}]},
    ]
    decoded_df = decode_json(
        spark,
        schema,
        base_doc,
        base_doc | {"lines": []},
        "{",
        *[base_doc | override for override in invalid_overrides],
    )
    assert listed(accepted(decoded_df), "ums_op_", "n", "a", "b") == [("d", 1, "x", 2)]
    assert listed(rejected(decoded_df), "row_no", "reason") == [
        (2, "bad_leaf"),
        *[
            (0, reason)
            for reason in (
                "unreadable",
                "undated",
                "no_system_value",
                "unknown_op",
                "missing_array",
            )
        ],
        (0, "too_few_pieces"),
    ]


def test_system_columns_can_be_read_from_array_elements(spark):
    schema = JsonSchema(
        [],
        ObjectArray(
            "changes", [Leaf("at", "ums_ts_ timestamp"), Leaf("seq", "ums_id_ bigint")]
        ),
    )
    decoded_df = decode_json(
        spark,
        schema,
        {"changes": [{"at": 1740830400, "seq": 1}, {"seq": 2}, {"at": "20250301"}]},
    )
    assert listed(accepted(decoded_df), "ums_ts_", "ums_id_") == [(NOON, 1)]
    assert listed(rejected(decoded_df), "row_no", "reason") == [
        (2, "undated"),
        (3, "no_system_value"),
    ]


def test_plain_json_is_decoded_only_for_increment_protocol(spark):
    tagged_df = tag_messages(
        messages(spark, [(f"{INITIAL_PROTOCOL}.{JSON_TABLE}.*.*.*", '{"id":1}')])
    )
    assert (
        JsonFeed(JSON_TABLE, JsonSchema([Leaf("id", "id int")]))
        .decode(tagged_df, CHANGE_PROTOCOLS)
        .isEmpty()
    )


def test_schema_inference_counts_each_message_once_per_path_and_type(spark):
    bodies = [
        '{"a":1,"b":{"c":[null,[{"d":1.5}],{"d":2.5,"e":null}]},"f":[],"g":[null,true]}',
        '{"a":3.0,"B":1e2,"g":["x",1]}',
        '{"a":"1"}',
        '{"a":NaN}',
        "[1]",
        None,
    ]
    messages_df = create_literal_df(
        spark,
        "logical_table string, msg_value string",
        [("t", body) for body in bodies],
    )
    assert to_multiset(
        infer_json_fields(messages_df), "path", "field_type", "messages"
    ) == Counter(
        [
            ("a", "long", 2),
            ("a", "string", 1),
            ("B", "long", 1),
            ("b", "jsonobject", 1),
            ("b#c", "jsonarray", 1),
            ("b#c#d", "double", 1),
            ("g", "booleanarray", 1),
            ("g", "stringarray", 1),
        ]
    )


def test_routing_rewrites_only_schema_namespace_regardless_of_json_layout(spark):
    sink_namespace = 'kafka.relay.out.a$1\\"b.*.*.*'
    nonstandard_body = '{"x":{"schema":{"namespace":"keep"}},"n":12345678901234567890.125,"schema":{"f":null,"namespace":"old"}}'
    to_rewrite = [envelope("namespace:string", [NAMESPACE]), nonstandard_body]
    passthrough = ['{"schema":{"namespace":"old"}', '{"schema":{}}', None]
    messages_df = messages(
        spark,
        [
            *to_rewrite,
            *passthrough,
            (f"{INCREMENT_PROTOCOL}.no.route.for.this.1.0.0", "{}"),
        ],
    )
    routed_df = route_messages(
        tag_messages(messages_df), [Route(7, TABLE.upper(), sink_namespace)]
    ).orderBy("origin")

    bodies = values(routed_df, "msg_value")
    assert bodies[2:] == passthrough
    for before, after in zip(to_rewrite, bodies):
        expected = json.loads(before, parse_float=Decimal)
        expected["schema"]["namespace"] = sink_namespace
        assert json.loads(after, parse_float=Decimal) == expected
    assert set(listed(routed_df, "topic", "route_id")) == {("out", 7)}


def test_kafka_record_conversion_and_reader_options(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_records(
        create_literal_df(spark, schema, [(None, "é".encode(), "t", 2, 5, NOON)])
    )
    assert messages_df.dtypes == messages(spark, []).dtypes
    assert listed(messages_df) == [("t", 2, 5, None, "é", NOON)]
    assert KafkaSource("host:1", ["a", "b"], {"a": {0: 5}}, 100).reader_options() == {
        "kafka.bootstrap.servers": "host:1",
        "subscribe": "a,b",
        "startingOffsets": '{"a": {"0": 5}}',
        "maxOffsetsPerTrigger": "100",
    }


def test_rejects_json_injection_but_accepts_duplicate_keys(spark):
    injection_bodies = [
        '{"time":"20250301"}],"x":[{"b":2}',
        '{"time":"20250301"},{"b":2}',
        '{"time":"20250301"}]}',
    ]
    duplicate_key_bodies = [
        '{"time":"20250301","loan":"x","a":1,"a":2}',
        '{"a":1,"a":2,"loan":[1],"time":"20250301"}',
    ]
    schema = JsonSchema(
        [Leaf("time", "ums_ts_ timestamp"), Leaf("loan.id", "loan_id bigint")]
    )
    inputs = [
        (f"{INCREMENT_PROTOCOL}.{JSON_TABLE}.*.*.*", body)
        for body in injection_bodies + duplicate_key_bodies
    ]
    decoded_df = JsonFeed(JSON_TABLE, schema).decode(
        tag_messages(messages(spark, inputs)), [INCREMENT_PROTOCOL]
    )
    assert listed(rejected(decoded_df), "reason", "content") == [
        ("unreadable", body) for body in injection_bodies
    ]
    assert (
        listed(accepted(decoded_df), "ums_ts_", "loan_id")
        == [(utc("2025-03-01"), None)] * 2
    )


def test_schema_inference_handles_edge_cases_without_python_udfs(spark):
    nested_body = '{"d":' * 300 + "1e400" + "}" * 300
    bodies = [
        '{"\\ud83d":1}',
        '{"a":1,"a":"b\\":","c":["x",{"a":2.5,"a":true}]}',
        f'{{"n":{"9" * 300}}}',
        nested_body,
    ]
    fields_df = infer_json_fields(messages(spark, bodies), by="topic")
    assert not re.search("Python|Arrow", get_query_plan(fields_df))
    inferred = set(listed(fields_df, "path", "field_type"))
    duplicate_key_fields = {
        ("a", "long"),
        ("a", "string"),
        ("c", "stringarray"),
        ("c#a", "double"),
        ("c#a", "boolean"),
    }
    assert (
        inferred
        >= {*duplicate_key_fields, ("n", "long"), ("#".join("d" * 300), "long")}
        and len(inferred) == 307
    )
