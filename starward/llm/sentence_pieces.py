"""Encode text as SentencePiece ids and decode ids back to text.

Each task normalizes a batch of texts, splits it into words at space markers, and segments only the
distinct words, in sorted order, with the shared-prefix search of `piece_trie`. Words are never
shuffled, so frequent words can't cause skew. The `sentencepiece` library handles model loading and
normalization.
"""

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from starward.llm.documents import with_struct_fields
from starward.llm.piece_trie import PieceTrie
from starward.llm.tasks import batch_udf, split_by_size, map_texts
from starward.llm.words import (
    Words,
    sizes_to_offsets,
    split_at_word_starts,
    concat_selected_lists,
    struct_array,
    utf8_bytes,
)

SPACE_MARKER = "▁"
_IDS_PER_BATCH = 1 << 19


def encode_pieces(
    docs: DataFrame, model_path: str, *, verify: bool = False
) -> DataFrame:
    """Add a `piece_ids` column using the unigram or BPE model at `model_path`.

    With `verify`, also add `round_trip`, which is true if the ids decode to the original text.
    No control ids are added, and user-defined symbols get no priority. Each row is encoded in full
    and independently, so document ids may be null or duplicated. Runtime is linear even for one very
    long word. Null or empty text has no pieces, and empty input produces an empty result.
    """
    encode = partial(_encode_batch, _broadcast_model(docs, model_path), verify)
    schema = (
        "piece_ids array<int>, round_trip boolean" if verify else "piece_ids array<int>"
    )
    return with_struct_fields(docs, map_texts(encode, schema, batch_bytes=3 << 20))


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode `piece_ids` into a new `decoded` column.

    The result is the normalized text, with any literal U+2581 marker replaced by a space. Null
    arrays decode to null, control and null ids are skipped, invalid UTF-8 becomes U+FFFD, and
    out-of-vocabulary ids are treated as the unknown piece.
    """
    broadcast_model = _broadcast_model(df, model_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in split_by_size(np.diff(ids.offsets), _IDS_PER_BATCH):
                yield _load(broadcast_model.value).decode(ids[chunk])

    return df.withColumn("decoded", batch_udf(decode_batches, "string")("piece_ids"))


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


def _encode_batch(shared: Broadcast, verify: bool, texts: pa.Array) -> pa.StructArray:
    model = _load(shared.value)
    ids = model.encode(texts)
    checks = {"round_trip": pc.equal(model.decode(ids), texts)} if verify else {}
    return struct_array(piece_ids=ids, **checks)


@lru_cache(maxsize=1)
def _load(content: bytes) -> "_PieceModel":
    return _PieceModel(SentencePieceProcessor(model_proto=content))


class _PieceModel:
    def __init__(self, model: SentencePieceProcessor):
        self._normalize = model.normalize
        self._unknown_id = model.unk_id()
        self._added_prefix = model.normalize("a").removesuffix("a")
        self._trims = model.normalize(" a") == model.normalize("a")
        self._ids = {}
        self._byte_ids = {}
        scores = {}
        surfaces = []
        for piece_id, piece in enumerate(model.id_to_piece(list(range(len(model))))):
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                if not model.is_unused(piece_id):
                    self._ids[piece], scores[piece] = [piece_id], model.get_score(
                        piece_id
                    )
        if any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in scores
        ):
            raise ValueError("models with pieces that span words aren't supported")
        self._surfaces = pa.array(surfaces, pa.binary())
        # BPE scores are negated ranks; unigram scores are log probabilities.
        self._trie = PieceTrie(
            scores, is_bpe=all(map(float.is_integer, scores.values()))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = _split_on_space_markers(
            pa.array(map(self._normalize, texts.to_pylist()), pa.string())
        )
        dict_encoded = words.values.dictionary_encode()
        sort_order = pc.sort_indices(dict_encoded.dictionary).to_numpy()
        segmented = self._trie.segment(
            dict_encoded.dictionary.take(sort_order).to_numpy(False)
        )
        ids, offsets = [], [0]
        for pieces in segmented:
            for piece in pieces:
                ids += self._ids.get(piece) or self._fallback_ids(piece)
            offsets.append(len(ids))
        ids_by_rank = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
        )
        ranks = pc.take(np.argsort(sort_order), dict_encoded.indices)
        return self._merge_unknowns(
            concat_selected_lists(ids_by_rank, ranks, words.bounds)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        is_out_of_vocab = pc.or_(
            pc.less(flat_ids, 0), pc.greater_equal(flat_ids, len(self._surfaces))
        )
        surfaces = self._surfaces.take(
            pc.if_else(is_out_of_vocab, self._unknown_id, flat_ids)
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0)).astype(np.int32)
        surface_lists = pa.ListArray.from_arrays(
            offsets, surfaces.fill_null(b""), mask=ids.is_null()
        )
        contents = pc.binary_join(surface_lists, pa.scalar(b"")).to_pylist()
        return pa.array(
            [content and self._text(content) for content in contents], pa.string()
        )

    def _text(self, content: bytes) -> str:
        text = content.decode(errors="replace").removeprefix(self._added_prefix)
        return (text.lstrip(SPACE_MARKER) if self._trims else text).replace(
            SPACE_MARKER, " "
        )

    def _fallback_ids(self, character: str) -> list[int]:
        return [
            self._byte_ids.get(byte, self._unknown_id) for byte in character.encode()
        ]

    def _merge_unknowns(self, texts: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids into one, unless the model has byte fallback."""
        if self._byte_ids:
            return texts
        ids = texts.values.to_numpy()
        offsets = texts.offsets.to_numpy()
        keep_mask = np.append(
            (ids != self._unknown_id) | (np.diff(ids, prepend=-1) != 0), True
        )
        keep_mask[offsets] = True
        new_offsets = sizes_to_offsets(keep_mask)[offsets].astype(np.int32)
        return pa.ListArray.from_arrays(new_offsets, ids[keep_mask[:-1]])


def _split_on_space_markers(texts: pa.Array) -> Words:
    """Split before each run of space markers, since no piece crosses that boundary."""
    content, offsets = utf8_bytes(texts)
    first, second, third = SPACE_MARKER.encode()
    is_marker = np.zeros(len(content) + 3, bool)
    is_marker[3:-2] = (
        (content[:-2] == first) & (content[1:-1] == second) & (content[2:] == third)
    )
    return split_at_word_starts(content, offsets, is_marker[3:] & ~is_marker[:-3])
