"""Vectorized word tokenization into flat arrays, and helpers for ragged arrays."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ALL_BYTES = bytes(range(256))
_KEEP_LETTERS = re.sub(rb"[^a-z\x80-\xff]", b" ", _ALL_BYTES)
_KEEP_LETTERS_AND_DIGITS = re.sub(rb"[^a-z0-9\x80-\xff]", b" ", _ALL_BYTES)
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


class Words(NamedTuple):
    """A tokenized batch in which text `i` has the words `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.values, "")
    word_offsets = sizes_to_offsets(is_word.to_numpy(zero_copy_only=False))
    return Words(tokens.values.filter(is_word), word_offsets[tokens.offsets.to_numpy()])


def extract_normalized_words(texts: pa.Array, *, digits: bool) -> Words:
    """Tokenize texts into lowercase alphabetic words, or alphanumeric ones if `digits` is set.

    In scripts written without spaces, each character is treated as a word.
    """
    non_ascii_separators = r"[^\x00-\x7f\pL\pM\pN]" if digits else r"[^\x00-\x7f\pL\pM]"
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), non_ascii_separators, " ")
    texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    # ASCII punctuation is too frequent for regex replacement, so use a translation table.
    content, offsets = utf8_bytes(texts)
    normalized = content.tobytes().translate(
        _KEEP_LETTERS_AND_DIGITS if digits else _KEEP_LETTERS
    )
    return split_on_whitespace(split_utf8_bytes(normalized, offsets))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    _, offsets_buffer, content = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_utf8_bytes(content: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Split UTF-8 `content` into the strings between consecutive `offsets`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(content)
    )


def split_at_word_starts(
    content: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
) -> Words:
    """Split the output of `utf8_bytes` before each flagged byte, without dropping any bytes."""
    is_boundary = np.append(is_word_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(
        split_utf8_bytes(content, boundaries), np.searchsorted(boundaries, offsets)
    )


def concat_selected_lists(
    lists: pa.ListArray, indices: pa.Array, group_offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists selected by each group of `indices`, delimited by `group_offsets`."""
    list_offsets = lists.offsets.to_numpy()
    indices = np.asarray(indices, np.intp)
    sizes = np.diff(list_offsets).take(indices)
    output_offsets = sizes_to_offsets(sizes).astype(np.int32)
    value_indices = np.repeat(list_offsets.take(indices) - output_offsets[:-1], sizes)
    value_indices += np.arange(len(value_indices), dtype=np.int32)
    return pa.ListArray.from_arrays(
        output_offsets[group_offsets], lists.values.take(value_indices)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_into_lists(
    values: pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group `values` into `num_lists` lists by `parent_indices`, which must be sorted."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
