"""Row keys and document ids for external stores."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    md5,
    reverse,
    right,
    substring,
)

# Placeholders for null values in storage keys and document ids.
KEY_NULL_PLACEHOLDER = "N/A"
DOCUMENT_ID_NULL_PLACEHOLDER = "null"

_TRANSFORMS: dict[str, Callable[..., Column]] = {
    "hash": F.hash,
    "md5": md5,
    "mod": lambda text, divisor: text.try_cast("long") % divisor,
    "abs": lambda text: F.abs(text.try_cast("decimal(20,0)")),
    "sub": lambda text, count: (
        substring(text, 1, count) if count >= 0 else right(text, lit(-count))
    ),
    "reverse": reverse,
    "prefix": lambda text, literal: concat(lit(literal), text),
    "suffix": lambda text, literal: concat(text, lit(literal)),
}


@dataclass(frozen=True)
class KeyPart:
    """A key component built by casting a column to string and applying transforms in order.

    Each transform is a name or a ``(name, argument)`` pair: ``hash`` (Spark's), ``md5``, ``("mod", n)``
    (signed), ``abs``, ``("sub", n)`` (the first n characters, or the last -n if negative), ``reverse``,
    ``("prefix", text)`` and ``("suffix", text)``. Arithmetic on a non-numeric string yields the
    null placeholder, so a key is never null.
    """

    column: str
    transforms: Sequence[str | Sequence] = ()

    def text(self) -> Column:
        value = _to_string_or_default(col(self.column), KEY_NULL_PLACEHOLDER)
        for transform in self.transforms:
            name, *args = [transform] if isinstance(transform, str) else transform
            if name not in _TRANSFORMS:
                raise ValueError(
                    f"unknown key transform {name!r}; choose from {sorted(_TRANSFORMS)}"
                )
            value = _to_string_or_default(
                _TRANSFORMS[name](value, *args), KEY_NULL_PLACEHOLDER
            )
        return value


KeyPattern = Sequence[str | KeyPart]


def build_storage_key(pattern: KeyPattern) -> Column:
    """Concatenate the literals and column parts of a pattern."""
    return concat(
        *[lit(part) if isinstance(part, str) else part.text() for part in pattern]
    )


def split_prefix(pattern: KeyPattern) -> tuple[str, KeyPattern]:
    """Split a key pattern into its literal prefix and the remaining pattern."""
    literals = list(takewhile(lambda part: isinstance(part, str), pattern))
    return "".join(literals), pattern[len(literals) :]


def build_document_id(columns: Sequence[str]) -> Column:
    """Join the column values with ``_``, or generate a random UUID if no columns are given."""
    if not columns:
        return expr("uuid()")
    return concat_ws(
        "_",
        *[
            _to_string_or_default(col(name), DOCUMENT_ID_NULL_PLACEHOLDER)
            for name in columns
        ],
    )


def _to_string_or_default(value: Column, default: str) -> Column:
    return coalesce(value.cast("string"), lit(default))
