"""Tokenization via a lookup table of distinct words, for tokenizers whose tokens never cross a word boundary.

The table is sharded by word hash. Each shard segments its words once for the whole corpus, and
the token ids are joined back to every occurrence of each word.
"""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tailrace.llm.arrays import (
    to_binary_array,
    flatten_binary,
    sizes_to_offsets,
    hash_words,
)
from tailrace.llm.blocks import Block, Columns, KeyQuery, WordBlocks

_WORDS_PER_SHARD = 500_000
_WORDS_PER_CALL = 10_000

Segmenter = Callable[[list[str]], Sequence[Sequence[int]]]


def tokenize(
    blocks: WordBlocks,
    load_segmenter: Callable[[], Segmenter],
    vocabulary_size: int,
    build_output: Callable[[pa.Array, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Tokenize each block and return the rows produced by ``build_output(doc_ids, ids, offsets)``.

    ``ids`` holds all of the block's token ids, and ``offsets`` marks where each document starts.
    """
    id_dtype = np.min_scalar_type(vocabulary_size)
    segmenter_cache: list[Segmenter] = []

    def build_lookup_request(block: Block) -> tuple[np.ndarray, Columns]:
        hashes = hash_words(block.words)[0]
        order = np.argsort(hashes, kind="stable")
        return hashes[order], {"word": block.words.take(order)}

    def segment_words(words: pa.Array) -> pa.Array:
        if not segmenter_cache:
            segmenter_cache.append(load_segmenter())
        ids = segmenter_cache[0](
            words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids), id_dtype),
            sizes_to_offsets(list(map(len, ids))),
        )

    def tokenize_shard(word: pa.Array) -> Columns:
        encoded = word.dictionary_encode()
        batch_starts = range(0, len(encoded.dictionary), _WORDS_PER_CALL)
        ids_by_word = pa.concat_arrays(
            [
                segment_words(encoded.dictionary.slice(start, _WORDS_PER_CALL))
                for start in batch_starts
            ]
        )
        return {"ids": ids_by_word.take(encoded.indices)}

    def join_token_ids(block: Block, ids: pa.Array) -> pa.Table:
        inverse_order = np.argsort(
            np.argsort(hash_words(block.words)[0], kind="stable")
        ).astype(np.int32)
        data, offsets = flatten_binary(ids.take(inverse_order[block.slots]))
        return build_output(
            block.doc_ids,
            data.view(id_dtype),
            offsets[block.bounds] // id_dtype.itemsize,
        )

    token_query = KeyQuery(
        build_lookup_request, {"word": bytes}, tokenize_shard, {"ids": bytes}
    )
    return blocks.consult(token_query, blocks.n_entries / _WORDS_PER_SHARD).map(
        join_token_ids, schema
    )
