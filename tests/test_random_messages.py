"""Fuzz the decoder with randomly corrupted synthetic messages and compare it with a pure Python reference parser."""

import base64
import json
import random
import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from tailrace.functions.times import EPOCH
from tailrace.model import CHANGE_COLUMNS, CHANGE_PROTOCOLS
from tailrace.operators.messages import tag_messages
from tailrace.sources.feeds import EnvelopeFeed
from tests.support import TABLE, envelope, listed, messages

OUTPUT_SCHEMA = "ums_id_ bigint, ums_ts_ timestamp, ums_op_ string, n int, d decimal(38,18), b boolean, day date, raw binary"
SAMPLES = {
    "ums_id_:long": ["1", "-9223372036854775808", "+0042"],
    "ums_ts_:datetime": [
        "2024-02-29 23:59:59.9996",
        "2025/03/01T01:02",
        "20250301120000123",
        "1740830400123",
    ],
    "ums_op_:string": ["i", "é\n"],
    "n:int": ["2147483647", "-1"],
    "d:decimal": ["99999999999999999999.9999999999999999994", "-1.5e-18", "12E+3"],
    "b:boolean": ["true", "FALSE"],
    "day:date": ["2025-12-31", "19991231", "1740830400"],
    "raw:binary": ["YQ==", "YWJjZGU="],
    "unread:double": ["1.5e3", "-0"],
}


def reference_parse_timestamp(text: str) -> datetime:
    if re.fullmatch(r"[0-9]{10}([0-9]{3}){0,2}", text):
        return EPOCH + timedelta(milliseconds=int(text.ljust(13, "0")[:13]))
    time_pattern = r"([ T]\d\d(:\d\d(:\d\d(\.\d+)?)?)?)?"
    if not re.fullmatch(
        rf"\d{{4}}(-\d\d-|/\d\d/)\d\d{time_pattern}|\d{{8}}|\d{{14}}|\d{{17}}",
        text,
        re.ASCII,
    ):
        raise ValueError(text)
    digits = re.sub(r"\D", "", text).ljust(17, "0")
    parts = [int(digits[start : start + 2]) for start in range(4, 14, 2)]
    return datetime(int(digits[:4]), *parts, int(digits[14:17]) * 1000, UTC)


def reference_parse_cell(text: str, wire_type: str) -> object:
    """Parse a cell as the given wire type, raising ValueError or ArithmeticError if it is invalid."""
    numeric_match = re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text)
    match wire_type:
        case "string":
            return text
        case "datetime":
            return reference_parse_timestamp(text)
        case "date":
            return reference_parse_timestamp(text).date()
        case "int" | "long" if numeric_match:
            return int.from_bytes(
                int(text).to_bytes(4 if wire_type == "int" else 8, signed=True),
                signed=True,
            )
        case "double" if numeric_match:
            return float(text)
        case "decimal" if numeric_match:
            return Decimal(text).quantize(
                Decimal("1e-18"), ROUND_HALF_UP, Context(prec=38)
            )
        case "boolean" if text.lower() in ("true", "false"):
            return text.lower() == "true"
        case "binary" if text and len(text) % 4 == 0:
            return base64.b64decode(text, validate=True)
    raise ValueError(text)


def reference_parse_tuple(fields: list[str], cells: list[str | None]) -> tuple | str:
    """Return the parsed output values, or the rejection reason if the tuple is invalid."""
    if len(cells) < len(fields):
        return "short_tuple"
    try:
        typed_cells = [(*field.split(":"), cell) for field, cell in zip(fields, cells)]
        row = {
            name: reference_parse_cell(cell, wire_type)
            for name, wire_type, cell in typed_cells
            if cell is not None
        }
    except (ValueError, ArithmeticError):
        return "bad_cell"
    output_columns = [column.split()[0] for column in OUTPUT_SCHEMA.split(", ")]
    return (
        tuple(map(row.get, output_columns))
        if set(CHANGE_COLUMNS) <= set(row)
        else "no_system_value"
    )


def corrupt_text(text: str, alphabet: str, rng: random.Random) -> str:
    index = rng.randrange(len(text) + 1)
    return text[:index] + rng.choice(["", *alphabet]) + text[index + rng.randrange(3) :]


def decode_bodies(spark, bodies):
    return EnvelopeFeed(TABLE, OUTPUT_SCHEMA).decode(
        tag_messages(messages(spark, bodies)), CHANGE_PROTOCOLS
    )


@pytest.mark.parametrize("seed", range(2))
def test_decoding_corrupted_cells_matches_reference_parser(spark, seed):
    rng, cases = random.Random(seed), []
    for _ in range(10_000):
        fields = rng.sample(list(SAMPLES), len(SAMPLES) - (rng.random() < 0.1))
        cells = [
            None if rng.random() < 0.02 else rng.choice(SAMPLES[field])
            for field in fields
        ]
        index = rng.randrange(len(cells))
        cells[index] = cells[index] and corrupt_text(
            cells[index], "0123456789 +-./:=eET\n٣", rng
        )
        cases.append(
            (
                fields,
                [*cells, "surplus"][
                    : len(cells) + rng.choices([-1, 0, 1], [1, 20, 1])[0]
                ],
            )
        )

    decoded_df = decode_bodies(
        spark, [envelope(",".join(fields), cells) for fields, cells in cases]
    )
    decoded_rows = listed(
        decoded_df,
        "ums_position_.msg_offset",
        "ums_reject_.reason",
        *decoded_df.columns[3:],
    )
    assert len(decoded_rows) == len(cases)
    for offset, reason, *row in decoded_rows:
        assert (reason or tuple(row)) == reference_parse_tuple(*cases[offset]), cases[
            offset
        ]


def test_corrupted_bodies_are_unreadable_iff_not_json_objects(spark):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = random.Random(0)
    body = '{"x":[1.5,{"y":null}],"schema":{"fields":[{"name":"a\\"b","type":"int"}]},"payload":[{"tuple":["1",null]}]}'
    bodies = [corrupt_text(body, '{}[]",:\\ \t\x010', rng) for _ in range(4_000)]
    bodies += [corrupt_text(text, '{}[]",:', rng) for text in bodies]
    unreadable_df = decode_bodies(spark, bodies).filter(
        "ums_reject_.reason = 'unreadable'"
    )
    unreadable_bodies = {
        text for (text,) in listed(unreadable_df, "ums_reject_.content")
    }
    assert unreadable_bodies == {text for text in bodies if not is_json_object(text)}
