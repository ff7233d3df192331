"""Full-text matching and ranking. Tokens are lowercased alphanumeric sequences, without stemming."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    log,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    when,
)

from tailrace.functions.columns import any_of, let, with_columns_evaluated_once
from tailrace.functions.text import TOKEN_CHARACTERS, regex_literal, normalize_tokens
from tailrace.operators.ordering import top_rows

# Standard BM25 parameters: term frequency saturation and length normalization.
BM25_K1 = 1.2
BM25_B = 0.75

FRAGMENT_CONTEXT = 45
_WILDCARDS = {"%": "[^ ]*", "_": "[^ ]"}


def match_text(df: DataFrame, text_column: str, patterns: Sequence[str]) -> DataFrame:
    """Return one row per document and matching ``pattern``. The text is tokenized once.

    A pattern with ``%`` or ``_`` wildcards must match one whole token. Otherwise its words must
    match consecutive tokens.
    """
    if not patterns:
        raise ValueError("matching needs at least one pattern")
    tokenized_df = with_columns_evaluated_once(
        df, _line=normalize_tokens(F.col(text_column))
    )
    matches = [
        when(_matches(F.col("_line"), pattern), pattern)
        for pattern in dict.fromkeys(patterns)
    ]
    return (
        tokenized_df.withColumn("pattern", explode(array(*matches)))
        .filter(isnotnull("pattern"))
        .drop("_line")
    )


def _matches(normalized_text: Column, pattern: str) -> Column:
    if _WILDCARDS.keys() & set(pattern):
        token_regex = "".join(
            _WILDCARDS.get(char) or regex_literal(char) for char in pattern.lower()
        )
        return normalized_text.rlike(f" {token_regex} ") & lit(" " not in pattern)
    return normalized_text.contains(f" {' '.join(pattern.lower().split())} ")


def search_documents(
    df: DataFrame, id_column: str, text_column: str, terms: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` documents matching any term by BM25, with ``rank``, ``score`` and ``fragment``.

    Term frequencies are computed per row and the corpus statistics are a single row, so tokens are
    never shuffled. Only documents that contain a term are tokenized again for scoring.
    """
    if not terms:
        raise ValueError("a search needs at least one term")
    terms = list(dict.fromkeys(term.lower() for term in terms))
    normalized_text = F.col("_line")
    term_freqs = {
        f"_f{i}": _count_occurrences(normalized_text, term)
        for i, term in enumerate(terms)
    }
    space_count = octet_length(normalized_text) - octet_length(
        replace(normalized_text, lit(" "))
    )

    def add_term_counts(docs_df: DataFrame) -> DataFrame:
        tokenized_df = with_columns_evaluated_once(
            docs_df.select(id_column, text_column),
            _line=normalize_tokens(F.col(text_column)),
        )
        return with_columns_evaluated_once(
            tokenized_df, _length=space_count - 1, **term_freqs
        ).filter("_length > 0")

    doc_freqs = [count_if(F.col(name) > 0).alias(name) for name in term_freqs]
    stats_df = add_term_counts(df).agg(
        struct(count("*").alias("size"), avg("_length").alias("length"), *doc_freqs)
    )
    prefiltered_df = df.filter(_contains_any_term(F.col(text_column), terms))
    candidates_df = add_term_counts(prefiltered_df).filter(
        any_of(F.col(name) > 0 for name in term_freqs)
    )
    scored_df = candidates_df.withColumn("_corpus", stats_df.scalar()).select(
        id_column,
        text_column,
        reduce(operator.add, map(_bm25_term_score, term_freqs)).alias("score"),
    )
    top_df = top_rows(scored_df, [F.round("score", 9).desc(), F.col(id_column)], limit)
    return top_df.select(
        id_column,
        "rank",
        "score",
        highlight(F.col(text_column), terms).alias("fragment"),
    )


def _contains_any_term(text: Column, terms: Sequence[str]) -> Column:
    """Check for any term as a substring. Greek sigma is normalized because its lowercase form depends on context."""
    casefolded = replace(lower(text), lit("ς"), lit("σ"))
    return let(
        casefolded,
        lambda col: any_of(col.contains(term.replace("ς", "σ")) for term in terms),
    )


def _count_occurrences(normalized_text: Column, term: str) -> Column:
    has_term = normalized_text.contains(f" {term} ")
    return when(
        has_term, regexp_count(normalized_text, lit(f" {regex_literal(term)}(?= )"))
    ).otherwise(0)


def _bm25_term_score(name: str) -> Column:
    term_freq = F.col(name)
    corpus_stats = F.col("_corpus")
    idf = log(
        1
        + (corpus_stats["size"] - corpus_stats[name] + 0.5) / (corpus_stats[name] + 0.5)
    )
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.col("_length") / corpus_stats["length"]
    )
    return idf * term_freq * (BM25_K1 + 1) / (term_freq + length_norm)


def highlight(text: Column, terms: Sequence[str]) -> Column:
    """Extract a snippet around the first match, cut at token boundaries, with each term wrapped in ``<em>``."""
    token_start = f"(?<![{TOKEN_CHARACTERS}])"
    token_end = f"(?![{TOKEN_CHARACTERS}])"
    term_regex = f"{token_start}(?iu:{'|'.join(map(regex_literal, terms))}){token_end}"
    context_regex = f".{{0,{FRAGMENT_CONTEXT}}}"
    snippet = regexp_extract(
        text,
        f"(?s){token_start}{context_regex}?{term_regex}{context_regex}{token_end}",
        0,
    )
    return regexp_replace(snippet, term_regex, "<em>$0</em>")
