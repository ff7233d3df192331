import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tailrace.functions.columns import create_literal_df
from tailrace.llm import queries
from tailrace.llm.sentence_pieces import decode, encode
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import to_multiset, get_query_plan, values


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return str(tokenizer_dir / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.mark.usefixtures("small_blocks")
def test_encode_and_decode_match_sentencepiece_on_edge_case_and_random_texts(
    spark, model, library
):
    rng = random.Random(2)
    noise = [
        "".join(rng.choices("   ▁\n\tthe.é1日😀", k=rng.randrange(40)))
        for _ in range(300)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *noise, " " * 50, random_text(rng, 50_000)]),
        (None, "no id"),
        (4, "x"),
    ]
    encoded_df = encode(documents(spark, rows), model)
    expected_ids = [
        library.encode(text or "", add_bos=True, add_eos=True) for _, text in rows
    ]
    expected = Counter(
        (doc_id, tuple(ids), library.decode(ids))
        for (doc_id, _), ids in zip(rows, expected_ids)
    )
    assert to_multiset(encoded_df.withColumn("text", decode("ids", model))) == expected


def test_round_trip_query_matches_sentencepiece_digests_without_shuffling_text(
    spark, corpus_dir, corpus, library
):
    def build_expected_row(doc_id, text):
        ids = library.encode(text, add_bos=True, add_eos=True)
        hash_inputs = np.array(ids, "<u4").tobytes(), library.decode(ids).encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
        )

    report_df = queries.sentence_piece_round_trip(spark, str(corpus_dir))
    assert get_query_plan(report_df).count(") Exchange") == 2
    assert to_multiset(report_df) == Counter(
        build_expected_row(*doc) for doc in corpus.items()
    )


def test_bos_and_eos_are_optional_and_null_or_empty_input_is_handled(
    spark, model, library
):
    assert values(encode(documents(spark, ["a b"]), model, False, False), "ids") == [
        tuple(library.encode("a b"))
    ]
    assert values(
        encode(documents(spark, [None, ""]), model, add_begin=False), "ids"
    ) == [(2,), (2,)]
    assert encode(documents(spark, []), model).isEmpty()
    ids_df = create_literal_df(spark, "ids array<int>", [(None,), ([],)])
    assert values(ids_df.select(decode("ids", model).alias("text")), "text") == [
        None,
        "",
    ]
