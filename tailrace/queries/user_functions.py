"""Example vectorized UDFs for SQL steps. They run on the executors."""

import pyarrow as pa
import pyarrow.compute as pc


def show_text(text: pa.Array, keep: pa.Array) -> pa.Array:
    """Return the text unchanged, for environments that do not require masking."""
    return text


def mask_text(text: pa.Array, keep: pa.Array) -> pa.Array:
    """Replace all but the last ``keep`` code points with ``*``. Return null if either argument is null."""
    result = pa.nulls(len(text), text.type)
    mask_char = pa.scalar("*", text.type)
    empty_string = pa.scalar("", text.type)
    for suffix_length in pc.unique(keep.drop_null()).to_pylist():
        mask_length = pc.max_element_wise(
            pc.subtract(pc.utf8_length(text), max(suffix_length, 0)),
            0,
            skip_nulls=False,
        )
        suffix = (
            pc.utf8_slice_codeunits(text, -suffix_length)
            if suffix_length > 0
            else empty_string
        )
        masked = pc.binary_join_element_wise(
            pc.binary_repeat(mask_char, mask_length), suffix, empty_string
        )
        result = pc.if_else(pc.equal(keep, suffix_length), masked, result)
    return result
