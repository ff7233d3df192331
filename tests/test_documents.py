import json
import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tailrace.functions.columns import create_literal_df
from tailrace.operators.documents import (
    aggregate_documents,
    select_distinct,
    filter_nested,
    lateral_view,
    is_not_true,
    number,
    update_where,
)
from tailrace.operators.search import match_text, search_documents
from tailrace.sinks.tables import (
    create_table,
    create_view,
    insert_into,
    write_updated,
    write_excluding_matches,
)
from tests.support import to_multiset, listed, values


@pytest.fixture
def documents(spark):
    return create_literal_df(
        spark,
        "id int, n int, o struct<a: int, p: struct<b: int, c: int>>, items array<struct<x: int, y: int>>",
        [
            (
                1,
                1,
                {"a": 1, "p": {"b": 1, "c": 1}},
                [{"x": 1, "y": 0}, None, {"x": 0, "y": 1}],
            ),
            (2, 2, None, [{"x": 1, "y": 1}, {"x": 1, "y": 1}]),
            (3, None, None, []),
            (4, None, {"a": 4, "p": None}, None),
        ],
    )


def test_filter_nested_requires_conditions_to_match_same_element(documents):
    matched_df = filter_nested(
        documents, "items", lambda item: (item["x"] == 1) & (item["y"] == 1), "hits"
    )
    assert listed(matched_df, "id", "hits") == [(2, 2)]


def test_lateral_view_keeps_rows_with_empty_or_null_arrays(documents):
    exploded_rows = listed(
        lateral_view(documents, {"item": "items"}), "id", "item_no", "item.x"
    )
    assert exploded_rows == [
        (1, 1, 1),
        (1, 2, None),
        (1, 3, 0),
        (2, 1, 1),
        (2, 2, 1),
        (3, 0, None),
        (4, 0, None),
    ]


def test_update_with_negated_predicate_matches_nulls_and_creates_parent_structs(
    spark, documents, home
):
    updated_count = write_updated(
        documents, is_not_true(col("n") == 2), {"n": 2, "o.p.c": 9}, f"{home}/out"
    )
    assert sorted(listed(spark.read.parquet(f"{home}/out"), "id", "n", "o")) == [
        (1, 2, (1, (1, 9))),
        (2, 2, None),
        (3, 2, (None, (None, 9))),
        (4, 2, (4, (None, 9))),
    ]
    assert updated_count == 3
    assert json.loads(Path(home, "out", "_report.json").read_text()) == {"updated": 3}
    with pytest.raises(ValueError, match="no field"):
        update_where(documents, lit(True), {"o.nothing": 1})


def test_delete_keeps_documents_with_null_predicate_field(spark, documents, home):
    assert write_excluding_matches(documents, col("n") < 2, f"{home}/out") == 1
    assert sorted(values(spark.read.parquet(f"{home}/out"), "id")) == [2, 3, 4]


def test_patterns_match_whole_tokens(spark):
    texts = [
        "LATE,\n payment",
        "late payments",
        "Café-loan",
        "cafe l an loans",
        "",
        None,
    ]
    df = create_literal_df(spark, "id int, text string", enumerate(texts))
    matches_df = match_text(
        df, "text", ["late payment", "café", "l_an", "pay%", "l.an%"]
    )
    expected = [("late payment", 0), ("café", 2), ("l_an", 2), ("pay%", 0), ("pay%", 1)]
    assert to_multiset(matches_df, "pattern", "id") == Counter(expected)


def test_search_scans_full_text_and_highlights_whole_tokens(spark):
    long_text = "filler " * 5000 + "feelers FEE, fee"
    df = create_literal_df(
        spark,
        "id int, text string",
        enumerate(["fee fee", long_text, "fees", "...", None]),
    )
    result_df = search_documents(df, "id", "text", ["fee"], 10)
    assert listed(result_df, "rank", "id") == [(1, 0), (2, 1)]
    assert values(result_df, "fragment")[1].endswith(
        " filler feelers <em>FEE</em>, <em>fee</em>"
    )


def test_search_handles_context_sensitive_lowercasing(spark):
    df = create_literal_df(
        spark, "id int, text string", enumerate(["ΟΔΟΣ.Α", "οδος", "οδοσ", "ΟΔΟΣΑ"])
    )
    assert sorted(values(search_documents(df, "id", "text", ["ΟΔΟΣ"], 10), "id")) == [
        0,
        1,
    ]


def test_arithmetic_aggregates_and_distinct_follow_sql_null_semantics(documents):
    assert values(
        documents.select((number("n") / 2 + number("o.p.b")).alias("x")), "x"
    ) == [1.5, None, None, None]
    assert listed(
        aggregate_documents(documents, ["count(*)", "count(n)", "avg(o.a)"])
    ) == [(4, 2, 2.5)]
    aggregated_df = aggregate_documents(
        documents, ["sum(id) AS total"], ["n"], "total > 1"
    )
    assert to_multiset(aggregated_df) == Counter([(2, 2), (None, 7)])
    assert to_multiset(select_distinct(documents, ["n", "o.p.b"])) == Counter(
        [(1, 1), (2, None), (None, None)]
    )


def test_scores_follow_the_bm25_formula(spark):
    df = create_literal_df(
        spark,
        "id int, body string",
        [(1, "Loan loan fee"), (2, "loan"), (3, "fee due"), (4, None)],
    )
    idf = math.log(1 + 1.5 / 2.5)
    expected = {
        1: idf * 4.4 / (2 + 1.2 * (0.25 + 0.75 * 3 / 2)),
        2: idf * 2.2 / (1 + 1.2 * (0.25 + 0.75 / 2)),
    }
    assert dict(
        listed(search_documents(df, "id", "body", ["loan"], 5), "id", "score")
    ) == pytest.approx(expected)


def test_create_table_insert_into_and_create_view(spark, documents, home):
    create_table(
        documents.filter("id = 1").select("id", "n"), "saved_documents", f"{home}/saved"
    )
    insert_into(documents.filter("id = 2").select("id"), "saved_documents")
    assert to_multiset(
        create_view(spark, "saved_view", "SELECT * FROM saved_documents")
    ) == Counter([(1, 1), (2, None)])
