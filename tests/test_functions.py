import hashlib
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DataType, DecimalType, LongType, StringType

from tailrace.functions import namespaces
from tailrace.functions.cells import format_cell, parse_cell, get_wire_type
from tailrace.functions.columns import create_literal_df
from tailrace.functions.json_text import (
    parse_json_preserving_numbers,
    parse_json_object,
    build_nested_schema,
)
from tailrace.functions.keys import KeyPart, build_document_id, build_storage_key
from tailrace.functions.registry import PythonFunction, SqlFunction
from tailrace.functions.schemas import as_struct, merge_fields
from tailrace.functions.text import trimmed, unless_null_marker
from tailrace.functions.times import TimeRange, parse_time, utc, utc_day
from tailrace.queries.user_functions import mask_text
from tests.support import listed, values


def check(spark, column_func, expected: dict, input_type: str = "string"):
    df = create_literal_df(
        spark, f"x {input_type}", [(input_value,) for input_value in expected]
    )
    assert (
        dict(zip(expected, values(df.select(column_func(col("x")).alias("y")), "y")))
        == expected
    )


def test_parse_time_returns_same_instant_for_all_formats(spark):
    texts = [
        "2024-01-01",
        "2024/01/01 00",
        "2024-01-01T00:00",
        "2024/01/01 00:00:00",
        "2024-01-01 00:00:00.0009",
    ]
    texts += [
        "20240101",
        "20240101000000",
        "20240101000000000",
        "1704067200",
        "1704067200000",
        "1704067200000999",
    ]
    check(spark, parse_time, dict.fromkeys(texts, utc("2024-01-01")))


def test_parse_time_truncates_to_milliseconds_and_ignores_dst(spark):
    expected = {
        "2025-03-09 02:30:00.9999999": utc("2025-03-09 02:30:00.999"),
        "2024-11-03 01:30:00.5": utc("2024-11-03 01:30:00.500"),
        "19691231235959999": utc("1969-12-31 23:59:59.999"),
    }
    check(spark, parse_time, expected)


def test_parse_time_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "2025-02-29",
        "2025-13-01",
        "2025-01-01 24:00",
        "2025-01-01 10:00:60",
        "20250230",
        "2025-1-1",
    ]
    texts += [
        "2025-01/01",
        " 2025-01-01",
        "2025-01-01\n",
        "2025-01-01 10:00:00Z",
        "123456789",
        "٢٠٢٥٠١٠١",
        "00000101",
    ]
    check(spark, parse_time, dict.fromkeys(texts))


def test_utc_day_before_and_after_epoch(spark):
    expected = {
        utc("2025-03-01 00:00"): date(2025, 3, 1),
        utc("1969-12-31 23:59:59.5"): date(1969, 12, 31),
    }
    check(spark, utc_day, expected, "timestamp")


def test_time_range_bounds_are_inclusive_by_default(spark):
    time_range = TimeRange("2025-03-01", "2025-03-02")
    timestamps = [
        utc("2025-02-28 23:59:59.999999"),
        time_range.start,
        time_range.end,
        utc("2025-03-02 00:00:00.5"),
    ]
    check(
        spark,
        time_range.contains,
        dict(zip(timestamps, [False, True, True, False])),
        "timestamp",
    )
    check(
        spark,
        time_range.through_last_second().contains,
        dict(zip(timestamps, [False, True, True, True])),
        "timestamp",
    )
    half_open = TimeRange.half_open(time_range.start, time_range.end)
    check(
        spark,
        half_open.contains,
        dict(zip(timestamps, [False, True, False, False])),
        "timestamp",
    )


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            "int",
            {"7": 7, "+007": 7, "-2147483648": -(2**31)},
            ["2147483648", "3.0", " 1", "1\n", "1L", "１"],
        ),
        ("bigint", {"9223372036854775807": 2**63 - 1}, ["9223372036854775808", "1e3"]),
        (
            "double",
            {"1.5e-3": 0.0015, "-2": -2.0},
            ["NaN", "Infinity", "1d", ".5", "1.2.3", "0x1p3"],
        ),
        (
            "decimal(5,2)",
            {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01"), "1E+2": 100},
            ["999.995", "1,5"],
        ),
        ("boolean", {"TRUE": True, "false": False}, ["yes", "1", "t", " true"]),
        (
            "date",
            {"2025/03/01 23:59": date(2025, 3, 1), "1740873599": date(2025, 3, 1)},
            ["soon"],
        ),
        (
            "binary",
            {"YQ==": b"a", "YWI=": b"ab", "YWJj": b"abc"},
            ["YQ", "YQ=", "Y===", "****", "YQ==YQ=="],
        ),
    ],
)
def test_parse_cell_enforces_strict_types(spark, data_type, valid, invalid):
    expected = valid | dict.fromkeys([*invalid, "", "_NULL_", None])
    check(spark, lambda text: parse_cell(text, DataType.fromDDL(data_type)), expected)


@pytest.mark.parametrize(
    ("data_type", "samples"),
    [
        (
            "decimal(38,18)",
            [
                Decimal(0),
                Decimal("-99999999999999999999.999999999999999999"),
                Decimal("1e-18"),
            ],
        ),
        ("double", [1e300, -2.5e-7]),
        ("timestamp", [utc("2025-03-09 02:30:00.120"), utc("1899-12-31")]),
        ("date", [date(2024, 2, 29)]),
        ("binary", [bytes(range(256))]),
    ],
)
def test_format_and_parse_cell_round_trip(spark, data_type, samples):
    dtype = DataType.fromDDL(data_type)
    check(
        spark,
        lambda value: parse_cell(format_cell(value, dtype), dtype),
        {x: x for x in [*samples, None]},
        data_type,
    )


def test_get_wire_type_rejects_nested_types():
    with pytest.raises(ValueError, match="no wire type"):
        get_wire_type(ArrayType(LongType()))


def test_parse_json_object_requires_single_well_formed_object(spark):
    # Synthetic test inputs, intentionally malformed.
    invalid = [
        '{"a":"x"',
        '{"a":"x"} y',
        '{"a":"x"}}',
        '{"a":"x"}]',
        '{"a":"x"},{}',
        '{"a":"x"}{}',
        "{'a':'x'}",
    ]
    invalid += [
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"x",}',
        '{"b":"\n"}',
        '{"b":[}',
        '[{"a":"x"}]',
        '"a"',
        "null",
        "",
        None,
    ]
    valid = {' {\n"a" : "x"} ': ("x",), '{"A":"x"}': (None,), "{}": (None,)}
    check(
        spark,
        lambda text: parse_json_object(text, as_struct("a string")),
        valid | dict.fromkeys(invalid),
    )


def test_json_type_mismatch_nulls_only_the_affected_field(spark):
    schema = as_struct("o struct<a: string>, items array<struct<a: string>>, z string")
    expected = {
        '{"o":"text","items":{"a":"1"},"z":"end"}': (None, None, "end"),
        '{"o":[{"a":"1"}],"items":[5,{"a":"2"}],"z":"end"}': (
            None,
            (None, ("2",)),
            "end",
        ),
    }
    check(spark, lambda text: parse_json_object(text, schema), expected)


def test_unquoted_json_numbers_preserve_original_text(spark):
    numbers = [
        "12345678901234567.89",
        "1.50",
        "3.0",
        "-1E+3",
        "123456789012345678901234567890",
        "true",
    ]
    expected = {
        f'{{"b":"1.5,\\" 2.5]","c":[0.5,2],"a":{number} }}': number
        for number in numbers
    }
    expected |= {'{"a":"x:1.5,"}': "x:1.5,", '{"a":1.}': None, '{1.5:2,"a":1}': None}
    check(
        spark,
        lambda text: parse_json_preserving_numbers(text, as_struct("a string"))["a"],
        expected,
    )


def test_nested_schema_rejects_path_used_as_both_leaf_and_struct():
    with pytest.raises(ValueError, match="both"):
        build_nested_schema({("a",): StringType(), ("a", "b"): StringType()})


def test_trimming_and_null_markers(spark):
    check(spark, trimmed, {"\x00\t a b\n ": "a b", " a": " a", "  ": ""})
    check(
        spark,
        unless_null_marker,
        {"\t_NULL_ ": None, "_null_": "_null_", " x_NULL_": " x_NULL_", "": ""},
    )


def test_namespaces(spark):
    check(
        spark,
        namespaces.logical_table,
        {"A.b.c.D.1.0.0": "a.b.c.d", "a.b.c.": "a.b.c.", "a.b.c": None, "": None},
    )
    check(
        spark,
        namespaces.is_complete,
        {"a.b.c.d.1.0.0": True, "......": True, "a.b.c.d": False, None: False},
    )
    glob_cases = {
        "a.b.c.acc+x.1": True,
        "a.b.acc+.": True,
        "aXb.c.acc+.1": False,
        "a.b.accc.1": False,
    }
    check(
        spark,
        lambda namespace: namespaces.matches_glob(namespace, "A.*.acc+*.*"),
        glob_cases,
    )


def test_storage_keys_apply_transforms_in_order(spark):
    df = create_literal_df(
        spark, "id bigint, name string", [(-123, "Ab c"), (None, None)]
    )
    pattern = [
        KeyPart("id", ["md5", ("sub", 3)]),
        "|",
        KeyPart("id", [("mod", 10)]),
        "|",
        KeyPart("id", ["abs", "reverse", ("prefix", "<"), ("suffix", ">")]),
        KeyPart("name", [("sub", -9)]),
    ]
    digests = [hashlib.md5(text).hexdigest()[:3] for text in (b"-123", b"N/A")]
    assert listed(
        df.select(build_storage_key(pattern), build_document_id(["id", "name"]))
    ) == [
        (f"{digests[0]}|-3|<321>Ab c", "-123_Ab c"),
        (f"{digests[1]}|N/A|<A/N>N/A", "null_null"),
    ]
    with pytest.raises(ValueError, match="unknown key transform"):
        KeyPart("id", ["rot13"]).text()


def test_parse_cell_handles_arbitrary_decimal_exponents(spark):
    cases = {
        "1e-99999": 0,
        "0.0E+99999999999": 0,
        "1e99999": None,
        "25e-00001": 2.5,
        f"1{'0' * 60}e-60": 1,
    }
    check(spark, lambda text: parse_cell(text, DecimalType(18, 4)), cases)


@pytest.mark.parametrize(
    ("one", "other", "wider"),
    [
        ("decimal(38,18)", "decimal(18,4)", "decimal(38,18)"),
        ("bigint", "decimal(18,4)", "decimal(23,4)"),
        ("int", "float", "double"),
        ("date", "timestamp", "timestamp"),
        ("void", "int", "int"),
    ],
)
def test_merge_fields_widens_within_numeric_and_temporal_types(
    spark, one, other, wider
):
    assert merge_fields(
        [*as_struct(f"v {one}"), *as_struct(f"v {other}")]
    ) == as_struct(f"v {wider}")


def test_merge_fields_widens_conflicting_types(spark):
    first = as_struct("a int, b float, c int, d date")
    second = as_struct("a bigint, b double, c boolean, e int")
    assert (
        merge_fields([*first, *second]).simpleString()
        == "struct<a:bigint,b:double,c:string,d:date,e:int>"
    )


def test_reregistering_name_replaces_python_or_sql_udf(spark):
    cases = [
        (PythonFunction("changing", lambda n: n + 1, "bigint"), 11),
        (SqlFunction("changing", "n bigint", "bigint", "n * 2"), 20),
        (PythonFunction("changing", lambda n: f"#{n}", "string"), "#10"),
    ]
    for udf, expected in cases:
        udf.register(spark)
        assert values(spark.range(10, 11), "changing(id)") == [expected]


def test_udf_supports_zero_arguments(spark):
    PythonFunction("constant", lambda: Decimal("1.50"), "decimal(3,2)").register(spark)
    assert values(spark.range(2), "constant()") == [Decimal("1.50")] * 2


def test_masking_counts_code_points():
    texts = pa.array(["a\n😀bcd", "ab", "", None, "abc", "abc"])
    visible_lengths = pa.array([4, 4, 4, 4, 0, None])
    assert mask_text(texts, visible_lengths).to_pylist() == [
        "**😀bcd",
        "ab",
        "",
        None,
        "***",
        None,
    ]
