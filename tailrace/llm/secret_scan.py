"""Detect and mask credentials using only built-in Spark functions, without a shuffle.

Known secret formats are matched by regex. In addition, each run of characters from one class is a
candidate, and is flagged if any of its windows has high Shannon entropy and no allow-list pattern matches it.
"""

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tailrace.functions.columns import any_of, let, with_columns_evaluated_once
from tailrace.llm.frames import sanitized_text


class SecretPattern(NamedTuple):
    """A known secret format. A match is reported if its ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


class CharacterClass(NamedTuple):
    """An alphabet whose runs are flagged if ``window`` consecutive characters reach ``bits`` of entropy per character."""

    alphabet: str
    window: int
    bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 20, 3.0),
    CharacterClass(string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(string.ascii_lowercase + string.digits, 20, 3.5),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 20, 3.7),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 24, 4.0),
)
_IDENTIFIER_PATTERN = (
    # Many keys contain only upper-case letters and digits, so an identifier needs a separator or a lower-case word.
    r"^(?=[0-9]++\z|.*(?:[a-z]{3}|[+/_-]))"
    # An identifier must not alternate repeatedly between digits and letters without a separator.
    r"(?!.*[0-9][A-Za-z]++[0-9]++[A-Za-z]++[0-9])"
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]++|[+/_-])++\z"
)
# A delimited, single-case identifier with a long word may contain single letters, e.g. VERIFY_X509_CHAIN.
_DELIMITED_IDENTIFIER_PATTERNS = [
    rf"^(?=.*[{case}]{{6}})(?:[{case}]*+[0-9]*+[/_-])++[{case}]*+[0-9]*+\z"
    for case in ("a-z", "A-Z")
]
# Common false positives: identifiers and paths made of words and numbers, UUIDs, placeholders, alphabets, checksums.
ALLOW_LIST = (
    _IDENTIFIER_PATTERN,
    *_DELIMITED_IDENTIFIER_PATTERNS,
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",
    r"(?i)example|placeholder|changeme|dummy|x{6}",
    r"(?i)abcdefgh|0123456789",
    r"^sha(?:1|256|384|512)-",
)
ENTROPY_KIND = "entropy"
_FIXED_POINT_SCALE = 2**32
_CHUNK_SIZE = 1_000
_WINDOWS_PER_SEGMENT = 100


def find_secret_spans(
    text: Column,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secrets in ``text`` as an array of ``(kind, start, end)``, with end-exclusive code point offsets.

    Spans are sorted by start and then by kind: the patterns in ``shapes`` in order, then ``entropy``.
    Matches of one pattern are leftmost and non-overlapping; spans of different kinds may overlap.
    The allow-list only suppresses entropy-based findings.
    """

    def find_pattern_spans(rank: int, rule: SecretPattern) -> Column:
        def meets_min_length(match: Column) -> Column:
            return (
                length(regexp_extract(match, rule.pattern, rule.group)) >= rule.shortest
            )

        return _matches(text, rule.pattern, meets_min_length, rank)

    def find_entropy_spans(char_class: CharacterClass) -> Column:
        def is_secret(candidate: Column) -> Column:
            is_allowed = any_of(candidate.rlike(pattern) for pattern in allow_list)
            return ~is_allowed & _has_high_entropy_window(candidate, char_class)

        return _matches(
            text,
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}",
            is_secret,
            len(shapes),
        )

    kinds = lit([*(rule.kind for rule in shapes), ENTROPY_KIND])
    all_spans = concat(
        *(find_pattern_spans(rank, rule) for rank, rule in enumerate(shapes)),
        *map(find_entropy_spans, classes),
    )
    distinct_spans = let(
        sort_array(all_spans),
        lambda spans: F.filter(spans, lambda s, i: ~s.eqNullSafe(get(spans, i - 1))),
    )
    return transform(
        distinct_spans,
        lambda s: _build_struct(kind=kinds[s["rank"]], start=s["start"], end=s["end"]),
    )


def find_secrets(docs: DataFrame, **rules: Sequence) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` for each document, passing ``rules`` to :func:`find_secret_spans`.

    Each input row produces one output row, even with a null or duplicate id. Null or empty text has no spans.
    """
    return with_columns_evaluated_once(
        docs.select("doc_id", "text"),
        spans=find_secret_spans(sanitized_text(), **rules),
    ).drop("text")


def mask_secrets(
    docs: DataFrame, mask: str = "[SECRET]", **rules: Sequence
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging adjacent or overlapping spans.

    All rows and other columns are preserved. Text that is null or contains no secrets is unchanged.
    """

    def apply_mask(spans: Column) -> Column:
        return when(
            size(spans) > 0, _mask_spans(sanitized_text(), spans, mask)
        ).otherwise(col("text"))

    return docs.withColumn(
        "text", let(find_secret_spans(sanitized_text(), **rules), apply_mask)
    )


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of a string over ``alphabet``.

    Entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts ``c``.
    Each step increments one count and decrements another, so the sum is updated with two table lookups.
    """
    terms = [
        round(count * math.log2(max(count, 1)) * _FIXED_POINT_SCALE)
        for count in range(window + 1)
    ]
    term_deltas = F.array(
        *[lit(after - before).cast("long") for before, after in zip(terms, terms[1:])]
    )

    def find_min_window_sum(codes: Column) -> Column:
        def update_state(state: Column, position: Column) -> Column:
            counts = state["counts"]
            incoming = codes[position]
            outgoing = get(codes, position - window)
            delta = term_deltas[counts[incoming]] - coalesce(
                get(term_deltas, get(counts, outgoing) - 1), lit(0)
            )
            total = state["total"] + when(incoming == outgoing, 0).otherwise(delta)
            new_counts = transform(
                counts,
                lambda c, i: c
                + (i == incoming).cast("int")
                - i.eqNullSafe(outgoing).cast("int"),
            )
            min_total = when(
                position >= window, least(state["lowest"], total)
            ).otherwise(total)
            return _build_struct(counts=new_counts, total=total, lowest=min_total)

        zero = lit(0).cast("long")
        initial_state = _build_struct(
            counts=array_repeat(lit(0), len(alphabet)), total=zero, lowest=zero
        )
        return aggregate(
            sequence(lit(0), size(codes) - 1), initial_state, update_state
        )["lowest"]

    codes = transform(
        split(candidate, ""), lambda character: F.position(character, lit(alphabet)) - 1
    )
    return math.log2(window) - let(codes, find_min_window_sum) / (
        window * _FIXED_POINT_SCALE
    )


def _has_high_entropy_window(candidate: Column, char_class: CharacterClass) -> Column:
    """Check overlapping segments for high entropy, stopping at the first hit so embedded files are cheap to scan."""
    alphabet, window, min_entropy = char_class
    segment_pattern = f"(?s)(?=(.{{{window},{window + _WINDOWS_PER_SEGMENT - 1}}})).{{1,{_WINDOWS_PER_SEGMENT}}}"
    distinct_cutoff = sum(
        _entropy_upper_bound(num_distinct, window) < min_entropy - 1e-6
        for num_distinct in range(1, window + 1)
    )

    def has_high_entropy(segment: Column) -> Column:
        has_enough_distinct = size(array_distinct(split(segment, ""))) > distinct_cutoff
        return has_enough_distinct & (
            peak_entropy(segment, alphabet, window) >= min_entropy
        )

    return exists(
        regexp_extract_all(candidate, lit(segment_pattern), 1), has_high_entropy
    )


def _entropy_upper_bound(num_distinct: int, window: int) -> float:
    """Return the entropy of a window with ``num_distinct`` characters distributed as evenly as possible."""
    counts = [(window + i) // num_distinct for i in range(num_distinct)]
    return (
        math.log2(window) - sum(count * math.log2(count) for count in counts) / window
    )


def _matches(
    text: Column, pattern: str, predicate: Callable[[Column], Column], rank: int
) -> Column:
    """Return ``(start, rank, end)`` for matches passing ``predicate``, using prefix sums of match and gap lengths."""

    def locate_matches(matches: Column) -> Column:
        strides = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )

        def build_span(match: Column, end: Column) -> Column:
            return when(
                match.isNotNull() & predicate(match),
                _build_struct(start=end - length(match), rank=rank, end=end),
            )

        spans = array_compact(
            zip_with(matches, _running(strides, operator.add), build_span)
        )
        return when(size(matches) > 0, spans).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace sorted spans with ``mask``. The text is read in chunks because ``substring`` scans from the start."""

    def build_masked_text(chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk_indices = sequence(
                *[
                    floor(position / _CHUNK_SIZE).cast("int")
                    for position in (start, end)
                ]
            )
            joined_chunks = array_join(
                transform(chunk_indices, lambda i: get(chunks, i)), ""
            )
            return substring(joined_chunks, start % _CHUNK_SIZE + 1, end - start)

        def build_masked_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            starts_new_mask = (index == 0) | (span["start"] > prev_end)
            return when(
                starts_new_mask, concat(slice_text(prev_end, span["start"]), lit(mask))
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_masked_segment), ""), suffix)

    text_chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)
    return let(
        text_chunks,
        lambda chunks: let(
            _running(spans["end"], greatest),
            lambda max_ends: build_masked_text(chunks, max_ends),
        ),
    )


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-empty array with a recursive-doubling prefix scan, in O(n log n)."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= offset, combine(x, acc[i - offset])).otherwise(x),
        )

    return let(
        values,
        lambda array: aggregate(
            sequence(lit(0), log2(size(array)).cast("int")), array, scan_step
        ),
    )


def _build_struct(**fields: Column | int) -> Column:
    return struct(*[lit(value).alias(name) for name, value in fields.items()])
