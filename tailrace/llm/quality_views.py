"""Feature extraction for the quality classifier's two views: text content and page metadata."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    left,
    lit,
    log1p,
    octet_length,
    pmod,
    right,
    split,
    transform,
    xxhash64,
)

from tailrace.functions.columns import let, quoted
from tailrace.llm.arrays import (
    to_binary_array,
    flatten_binary,
    split_words,
    rebatch_by_text_size,
    hash_words,
)
from tailrace.llm.frames import sanitized_text

VIEWS = ("content", "metadata")
FEATURE_TYPE = np.float16
_WORD_BINS = 256
_CATEGORY_BINS = 64
_SLICE_BYTES = 4 * 1024 * 1024
# Character classes: lower-case and non-ASCII letters, upper-case letters, digits, whitespace, punctuation, other symbols.
_CHAR_CLASS_PREDICATES = (
    lambda c: c.islower() or not c.isascii(),
    str.isupper,
    str.isdigit,
    str.isspace,
    ".,;:!?'\"".count,
    bool,
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            i for i, predicate in enumerate(_CHAR_CLASS_PREDICATES) if predicate(chr(b))
        )
        for b in range(256)
    ],
    np.uint8,
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASS_PREDICATES)


def extract_features(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Return ``doc_id`` and a packed feature vector for each view.

    ``content`` holds the frequencies of hashed words and character-class trigrams, and the
    repetition ratios of words and bigrams. ``metadata`` holds the hashed values of the named
    columns and the page's size and line layout; it has no word features.
    """
    category_bins = [
        pmod(xxhash64(lit(name), quoted(name)), lit(_CATEGORY_BINS))
        for name in metadata
    ]
    input_df = docs.select(
        col("doc_id").cast("long"),
        sanitized_text().alias("text"),
        array(*category_bins).cast("array<int>").alias("categories"),
    )
    return input_df.withColumn(
        "layout", _extract_layout_features(col("text"))
    ).mapInArrow(_featurize_batches, "doc_id long, content binary, metadata binary")


def _extract_layout_features(text: Column) -> Column:
    def featurize_lines(lines: Column, line_lengths: Column) -> Column:
        num_lines = F.size(lines)
        sizes = [
            octet_length(text),
            num_lines,
            array_max(line_lengths),
            octet_length(text) / num_lines,
        ]
        line_subsets = [
            array_distinct(lines),
            F.filter(line_lengths, lambda length: length == 0),
            F.filter(line_lengths, lambda length: length < 30),
            F.filter(line_lengths, lambda length: length > 300),
            F.filter(lines, lambda line: right(line, lit(1)).isin(*'.!?"')),
            F.filter(lines, lambda line: left(line, lit(1)).isin(*"-*•#>| ")),
        ]
        return array(
            *[log1p(size) / 8 for size in sizes],
            *[F.size(subset) / num_lines for subset in line_subsets]
        )

    return let(
        split(text, "\n"),
        lambda lines: let(
            transform(lines, octet_length),
            lambda lengths: featurize_lines(lines, lengths),
        ),
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        layout_features = (
            pc.list_flatten(batch["layout"]).to_numpy().reshape(len(batch), -1)
        )
        category_bins = (
            pc.list_flatten(batch["categories"]).to_numpy().reshape(len(batch), -1)
        )
        category_features = np.zeros((len(batch), _CATEGORY_BINS))
        np.put_along_axis(category_features, category_bins, 0.25, axis=1)
        views = _extract_content_features(batch["text"].combine_chunks()), np.hstack(
            [layout_features, category_features]
        )
        packed = [
            to_binary_array(
                view.astype(FEATURE_TYPE), np.arange(len(batch) + 1) * view.shape[1]
            )
            for view in views
        ]
        yield pa.record_batch(
            [batch["doc_id"].combine_chunks(), *packed], ["doc_id", *VIEWS]
        )


def _extract_content_features(texts: pa.Array) -> np.ndarray:
    words, word_offsets = split_words(pc.utf8_lower(texts))
    encoded = words.dictionary_encode()
    word_hashes = (hash_words(encoded.dictionary)[0] >> 33).astype(np.int64)[
        encoded.indices.to_numpy()
    ]
    data, byte_offsets = flatten_binary(texts)
    char_classes = _CHAR_CLASS_BY_BYTE[data]
    spans = zip(pairwise(word_offsets), pairwise(byte_offsets))
    return np.stack(
        [
            _build_content_vector(
                word_hashes[word_start:word_end], char_classes[start:end]
            )
            for (word_start, word_end), (start, end) in spans
        ]
    )


def _build_content_vector(
    word_hashes: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    def sqrt_frequencies(values: np.ndarray, num_bins: int) -> np.ndarray:
        return np.sqrt(np.bincount(values, minlength=num_bins) / max(len(values), 1))

    def repetition_ratio(values: np.ndarray) -> float:
        return np.count_nonzero(np.diff(np.sort(values)) == 0) / max(len(values), 1)

    trigrams = (
        char_classes[:-2] * _NUM_CHAR_CLASSES + char_classes[1:-1]
    ) * _NUM_CHAR_CLASSES + char_classes[2:]
    summary_stats = [
        repetition_ratio(word_hashes),
        repetition_ratio(word_hashes[:-1] << 31 | word_hashes[1:]),
        1 / np.sqrt(1 + len(word_hashes)),
    ]
    histograms = [
        sqrt_frequencies(word_hashes % _WORD_BINS, _WORD_BINS),
        sqrt_frequencies(trigrams, _NUM_CHAR_CLASSES**3),
    ]
    return np.concatenate([*histograms, summary_stats], dtype=np.float32)
