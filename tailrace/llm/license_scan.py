"""Licence detection using the Dice coefficient of word bigrams, with only built-in functions and no shuffle.

A notice is a small part of its document, so passages of several sizes are compared: sentences,
lines, paragraphs, the whole text, and each span with a high density of template bigrams.
To find licences embedded in other legal text, a sliding window of each template's length is
compared as well.

Two bounds prune candidates without false negatives. Sets of sizes ``a`` and ``b`` have a coefficient of
at most ``2 * min(a, b) / (a + b)``, which rules out most templates for a passage. A matching passage also
needs a minimum overlap with the template, so it must contain one of a few prefilter bigrams.
"""

import json
import math
import re
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    element_at,
    exists,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tailrace.functions.columns import let, with_columns_evaluated_once
from tailrace.llm.frames import sanitized_text
from tailrace.llm.license_templates import TEMPLATES, LicenseTemplate

_WORD_SEPARATOR_PATTERN = r"[^a-z0-9\p{L}\p{N}]+"
_PASSAGE_DELIMITERS = (r"[.!?]\s|\n", r"\n", r"\n[^\p{L}\p{N}\n]*\n")
# Maximum distance between template bigrams in a span. Allows for insertions such as a copyright holder's name.
_MAX_GAP = 8
_MATCHES_TYPE = "array<struct<license: string, dice: double>>"
_TEMPLATES_TYPE = "array<struct<license: string, bigrams: array<string>, length: int, least_overlap: int>>"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id`` and ``licenses``: each detected licence with its highest Dice coefficient.

    Matches are sorted by descending coefficient, then by name.

    Text is normalised to lowercase alphanumeric words, with "licence" replaced by "license".
    A passage matches its closest template if the coefficient meets the threshold; ties are broken by
    licence name. A window is suppressed if a higher-scoring one covers most of it, so that a notice
    does not also match similar licences. The templates are embedded in the query plan.

    Returns one row per input row, including null or duplicate ids. Null or empty text has no licences.
    """
    template_bigrams = [
        (template.license, _extract_bigrams(template.text)) for template in templates
    ]
    if (
        not 0 < threshold <= 1
        or not template_bigrams
        or not all(bigrams for _, bigrams in template_bigrams)
    ):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and templates need two words or more"
        )
    templates_json = json.dumps(
        [
            _build_template_row(name, bigrams, threshold)
            for name, bigrams in template_bigrams
        ]
    )
    templates_col = from_json(lit(templates_json), _TEMPLATES_TYPE)
    prefilter_bigrams = sorted(
        set().union(
            *(
                _select_prefilter_bigrams(set(bigrams), threshold)
                for _, bigrams in template_bigrams
            )
        )
    )
    first_words = sorted({bigram.split()[0] for bigram in prefilter_bigrams})
    vocabulary = sorted(set().union(*(bigrams for _, bigrams in template_bigrams)))
    max_length = max(len(bigrams) for _, bigrams in template_bigrams)

    def passes_prefilter(words: Column) -> Column:
        def starts_prefilter_bigram(word: Column, position: Column) -> Column:
            return word.isin(first_words) & concat_ws(
                " ", word, get(words, position + 1)
            ).isin(prefilter_bigrams)

        return size(F.filter(words, starts_prefilter_bigram)) > 0

    def extract_passages(bigrams: Column) -> Column:
        def build_from_hits(hits: Column) -> Column:
            windows = _suppress_overlapping_windows(
                _find_matching_windows(bigrams, hits, templates_col, threshold),
                max_length,
            )
            window_bigrams = transform(
                windows,
                lambda window: _slice_array(bigrams, window["first"], window["last"]),
            )
            return concat(
                array(bigrams), _find_candidate_spans(bigrams, hits), window_bigrams
            )

        return let(
            array_compact(transform(bigrams, lambda b, i: when(b.isin(vocabulary), i))),
            build_from_hits,
        )

    def match_licenses(text: Column, words: Column) -> Column:
        segments = array_distinct(
            concat(*[split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS])
        )
        candidates = F.filter(transform(segments, _split_words), passes_prefilter)
        passages = concat(
            transform(candidates, _build_bigrams),
            let(_build_bigrams(words), extract_passages),
        )
        matches = transform(
            passages,
            lambda p: let(
                array_distinct(p),
                lambda bigram_set: _find_closest_template(
                    bigram_set, templates_col, threshold
                ),
            ),
        )
        return when(
            passes_prefilter(words), _best_per_license(array_compact(matches))
        ).otherwise(array().cast(_MATCHES_TYPE))

    normalised_text = replace(lower(sanitized_text()), lit("licence"), lit("license"))
    licenses = let(
        normalised_text,
        lambda text: let(_split_words(text), lambda words: match_licenses(text, words)),
    )
    return with_columns_evaluated_once(
        docs.select("doc_id", "text"), licenses=licenses
    ).drop("text")


def _extract_bigrams(text: str) -> list[str]:
    return list(
        map(
            " ".join,
            pairwise(
                re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
            ),
        )
    )


def _build_template_row(name: str, bigrams: list[str], threshold: float) -> dict:
    bigram_set = set(bigrams)
    min_overlap = _min_overlap(bigram_set, threshold)
    return {
        "license": name,
        "bigrams": sorted(bigram_set),
        "length": len(bigrams),
        "least_overlap": min_overlap,
    }


def _min_overlap(bigrams: set[str], threshold: float) -> int:
    """Return the minimum number of template bigrams that a matching passage must contain."""
    return max(math.ceil(len(bigrams) * threshold / (2 - threshold) - 1e-9), 1)


def _select_prefilter_bigrams(bigrams: set[str], threshold: float) -> list[str]:
    """Select enough bigrams that every match contains one. Prefer the longest, as they tend to be the most selective."""
    min_overlap = _min_overlap(bigrams, threshold)
    return sorted(bigrams, key=lambda bigram: (-len(bigram), bigram))[
        : len(bigrams) - min_overlap + 1
    ]


def _split_words(text: Column) -> Column:
    return array_remove(split(text, _WORD_SEPARATOR_PATTERN), "")


def _build_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return transform(
        next_words, lambda word, position: concat_ws(" ", words[position], word)
    )


def _slice_array(values: Column, first: Column, last: Column) -> Column:
    """Slice an array from ``first`` to ``last`` inclusive, at a cost that depends only on the slice length."""
    return transform(sequence(first, last), lambda i: values[i])


def _split_into_runs(
    values: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split an array wherever ``is_boundary`` is true for two adjacent elements."""

    def find_boundaries(offset: int) -> Column:
        def index_if_boundary(value: Column, index: Column) -> Column:
            return when(
                coalesce(is_boundary(value, get(values, index + offset)), lit(True)),
                index,
            )

        return array_compact(transform(values, index_if_boundary))

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: _slice_array(values, first, last),
    )


def _find_candidate_spans(bigrams: Column, hits: Column) -> Column:
    """Return the bigram spans that start and end at positions in ``hits`` and have no gap above ``_MAX_GAP``."""
    runs = _split_into_runs(hits, lambda a, b: F.abs(a - b) > _MAX_GAP)
    return transform(
        runs, lambda run: _slice_array(bigrams, run[0], element_at(run, -1))
    )


def _find_matching_windows(
    bigrams: Column, hits: Column, templates: Column, threshold: float
) -> Column:
    """Return ``(first, last, dice)`` for each matching template-length window that starts with a template bigram."""

    def match_template(template: Column) -> Column:
        def score_window(first: Column) -> Column:
            last = least(first + template["length"], size(bigrams)) - 1
            dice = let(
                array_distinct(_slice_array(bigrams, first, last)),
                lambda bigram_set: _dice_coefficient(bigram_set, template),
            )
            return struct(first.alias("first"), last.alias("last"), dice.alias("dice"))

        def find_window_starts(template_hits: Column) -> Column:
            def has_min_overlap(first: Column, index: Column) -> Column:
                return (
                    get(template_hits, index + template["least_overlap"] - 1)
                    < first + template["length"]
                )

            return F.filter(template_hits, has_min_overlap)

        starts = let(
            F.filter(hits, lambda i: array_contains(template["bigrams"], bigrams[i])),
            find_window_starts,
        )
        return F.filter(
            transform(starts, score_window), lambda window: window["dice"] >= threshold
        )

    def find_candidate_templates(hit_bigrams: Column) -> Column:
        return F.filter(
            templates,
            lambda t: size(array_intersect(hit_bigrams, t["bigrams"]))
            >= t["least_overlap"],
        )

    return flatten(
        transform(
            let(
                array_distinct(transform(hits, lambda i: bigrams[i])),
                find_candidate_templates,
            ),
            match_template,
        )
    )


def _suppress_overlapping_windows(windows: Column, max_length: int) -> Column:
    """Apply non-maximum suppression: drop a window if a higher-scoring one covers more than half of it.

    Windows are grouped by start position into blocks of ``max_length``, so only adjacent blocks can overlap.
    """

    def in_different_blocks(a: Column, b: Column) -> Column:
        return floor(a["first"] / max_length) != floor(b["first"] / max_length)

    def suppresses(other: Column, window: Column) -> Column:
        overlap = (
            least(other["last"], window["last"])
            - greatest(other["first"], window["first"])
            + 1
        )
        return (other["dice"] > window["dice"]) & (
            2 * overlap > window["last"] - window["first"] + 1
        )

    def drop_suppressed(blocks: Column) -> Column:
        def filter_block(block: Column, index: Column) -> Column:
            neighbours = flatten(
                array_compact(
                    array(block, get(blocks, index - 1), get(blocks, index + 1))
                )
            )
            return let(
                neighbours,
                lambda others: F.filter(
                    block, lambda w: ~exists(others, lambda other: suppresses(other, w))
                ),
            )

        return flatten(transform(blocks, filter_block))

    return let(
        sort_array(windows),
        lambda sorted_windows: let(
            _split_into_runs(sorted_windows, in_different_blocks), drop_suppressed
        ),
    )


def _dice_coefficient(bigrams: Column, template: Column) -> Column:
    overlap = size(array_intersect(bigrams, template["bigrams"]))
    return 2 * overlap / (size(bigrams) + size(template["bigrams"]))


def _find_closest_template(
    bigrams: Column, templates: Column, threshold: float
) -> Column:
    """Return ``(-dice, license)`` for the template closest to a bigram set, or null if none meets the threshold."""

    def dice_upper_bound(template: Column) -> Column:
        passage_size = size(bigrams)
        template_size = size(template["bigrams"])
        return 2 * least(passage_size, template_size) / (passage_size + template_size)

    def score_template(template: Column) -> Column:
        return struct(
            (-_dice_coefficient(bigrams, template)).alias("order"),
            template["license"].alias("license"),
        )

    candidates = F.filter(
        templates, lambda template: dice_upper_bound(template) >= threshold
    )
    return array_min(
        F.filter(
            transform(candidates, score_template),
            lambda match: -match["order"] >= threshold,
        )
    )


def _best_per_license(matches: Column) -> Column:
    def deduplicate_by_license(ranked: Column) -> Column:
        names = ranked["license"]
        best_matches = transform(
            array_distinct(names), lambda name: ranked[array_position(names, name) - 1]
        )
        return transform(
            best_matches,
            lambda m: struct(
                m["license"].alias("license"), (-m["order"]).alias("dice")
            ),
        )

    return let(sort_array(matches), deduplicate_by_license)
