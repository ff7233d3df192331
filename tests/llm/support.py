"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tailrace.functions.columns import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "  two   spaces  ",
    "line\nbreak\r\n\ttab",
    "no break em\x1cfile\x85next",
    "żółć 日本語 😀👩‍👩‍👧 ﬁ ① İ ΟΔΟΣ",
    "é ́ a▁b ▁ ▁▁c",
    "nul\x00byte �",
    "<s> </s> <unk> <|endoftext|> it's 1234",
    "y" * 5_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "size",
    "row",
    "node",
    "block",
    "spans",
    "licenses",
    "score",
    "length",
    "good",
    "kept",
    "doc",
)


def documents(
    spark: SparkSession, rows: Iterable[str | None | tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from texts (IDs start at 0) or (ID, text) pairs, with extra columns to catch name collisions."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    docs_df = create_literal_df(spark, "doc_id long, text string", pairs).repartition(
        partitions
    )
    return docs_df.withColumns(
        {name: lit("in the way") for name in CONFLICTING_COLUMNS}
    )


def random_text(
    rng: random.Random, num_words: int, vocabulary: Sequence[str] | int = 100_000
) -> str:
    """Generate random text. ``vocabulary`` is either a word list or the size of a synthetic vocabulary."""
    if isinstance(vocabulary, int):
        return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))
    return " ".join(rng.choices(vocabulary, k=num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` edits, each deleting a random word or replacing it with one or two new words."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = random_text(
            rng, rng.randrange(len(words) == 1, 3)
        ).split()
    return " ".join(words)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
