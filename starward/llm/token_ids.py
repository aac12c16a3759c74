"""Tokenize batches of text with the `tokenizers` library, encoding each distinct word only once."""

import json
import re
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starward.llm.words import (
    sizes_to_offsets,
    split_at_word_starts,
    concat_selected_lists,
    utf8_bytes,
)

_MAX_CACHED_WORDS = 700_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 24
# Leading bytes of characters that can't be whitespace or the start of a special token.
_IS_WORD_START_BYTE = np.isin(
    range(256), [*range(0x21, 0x3C), *range(0x3D, 0x7F), *range(0xC3, 0xE1)]
)
_LATIN_WORD_PATTERN = "^[ \n][A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[~np.isin(_BYTE_TO_UNICODE, _PRINTABLE_BYTES)] = np.arange(
    256, 512 - len(_PRINTABLE_BYTES)
)


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> "TokenEncoder":
    """Load an encoder from tokenizer JSON. Each worker reuses it and its word cache across tasks."""
    return TokenEncoder(definition)


class TokenEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    In a plain byte-level BPE, a token never crosses from whitespace or a letter into the next word
    or punctuation mark. Texts are split at these boundaries, and per-word ids are stored in a
    bounded cache. Any other kind of tokenizer encodes whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges_only = Tokenizer(self._tokenizer.model)
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.vocabulary_size, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._can_cut = _is_plain_byte_level(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._can_cut:
            return pa.array(
                map(self._encode_one, texts.to_pylist()), pa.list_(pa.int32())
            )
        content, offsets = utf8_bytes(texts)
        words = split_at_word_starts(
            content, offsets, _find_safe_split_points(content, offsets)
        )
        dict_encoded = words.values.dictionary_encode()
        return concat_selected_lists(
            self._word_ids(dict_encoded.dictionary), dict_encoded.indices, words.bounds
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        keys = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        packed_ids = pa.array(list(map(self._known.get, keys)), pa.binary())
        is_uncached = packed_ids.is_null()
        is_latin = pc.match_substring_regex(words, _LATIN_WORD_PATTERN)
        for mask, encode in (
            (pc.and_(is_uncached, is_latin), self._encode_latin),
            (pc.and_not(is_uncached, is_latin), self._encode_each),
        ):
            encoded = encode(words.filter(mask))
            packed_ids = pc.replace_with_mask(packed_ids, mask, encoded)
            self._remember(keys[mask.to_numpy(zero_copy_only=False)], encoded)
        content, offsets = utf8_bytes(packed_ids)
        return pa.ListArray.from_arrays(offsets // 4, content.view(np.int32))

    def _remember(self, keys: np.ndarray, packed_ids: pa.Array) -> None:
        keys = keys[: _MAX_CACHED_WORDS - len(self._known)]
        entries = zip(keys, packed_ids[: len(keys)].to_numpy(zero_copy_only=False))
        self._known.update(
            compress(entries, (len(key) <= _MAX_CACHED_WORD_LENGTH for key in keys))
        )

    def _encode_one(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_each(self, words: pa.Array) -> pa.Array:
        ids_per_word = map(self._encode_one, words.to_pylist())
        return pa.array(
            [np.array(ids, np.int32).tobytes() for ids in ids_per_word], pa.binary()
        )

    def _encode_latin(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges directly to groups of words, falling back if a token spans two words."""
        content, word_offsets = utf8_bytes(words)
        byte_level_text = _BYTE_TO_UNICODE[content].tobytes().decode("utf-16-le")
        starts = word_offsets[::_WORDS_PER_CALL].tolist()
        groups = (
            byte_level_text[start:end]
            for start, end in zip(starts, [*starts[1:], None])
        )
        encodings = (
            self._merges_only.encode_batch_fast([group])[0].ids for group in groups
        )
        ids = np.fromiter(chain.from_iterable(encodings), np.int32)
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        required_splits = np.append(
            word_offsets, np.flatnonzero(content == ord("\n")) + 1
        )
        if not np.isin(required_splits, token_offsets, kind="table").all():
            return self._encode_each(words)
        offsets = 4 * np.searchsorted(token_offsets, word_offsets).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def _find_safe_split_points(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark the last space or newline before a word, and a comma or period after a Latin-1 letter."""
    is_split = np.zeros(len(content), bool)
    whitespace = np.flatnonzero(
        (content[:-1] == ord(" ")) | (content[:-1] == ord("\n"))
    )
    is_split[whitespace] = _IS_WORD_START_BYTE[content[whitespace + 1]]
    punctuation = (
        np.flatnonzero((content[2:] == ord(",")) | (content[2:] == ord("."))) + 2
    )
    lead_byte = content[punctuation - 2]
    last_byte = content[punctuation - 1] | 0x20
    is_split[punctuation] = (last_byte - ord("a") < 26) | (lead_byte == 0xC3) & (
        last_byte != "÷".encode()[1]
    )
    # Never split at a text's last byte, since any word after it belongs to the next text.
    is_split[offsets[offsets > 0] - 1] = False
    return is_split


def _is_plain_byte_level(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type", "BPE"))
        == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and all(chr(code_point) in model["vocab"] for code_point in _BYTE_TO_UNICODE)
        and all(
            re.fullmatch(r"<[^\s,.]+", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )
