"""Test that the shared-prefix encoder and the decoder match the `sentencepiece` library."""

import struct
from itertools import product
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from starward.llm.queries import PIECE_MODEL
from starward.llm.sentence_pieces import decode_pieces, encode_pieces
from starward.sources.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    vocabulary_file,
    with_clashing_columns,
)
from tests.support import values


def write_unigram_model(folder) -> str:
    """Write a unigram model listing each piece with a random score and its type; return the path."""
    random = Random(1)
    texts = [
        "".join(chars) for size in (1, 2, 3) for chars in product("athe", repeat=size)
    ]
    pieces = [("<unk>", 2), ("<s>", 3), ("</s>", 3), ("▁", 1)]
    pieces += [(prefix + text, 1) for text in texts for prefix in ("", "▁")]

    def encode_length_delimited(payload: bytes) -> bytes:
        return bytes([0x0A, len(payload)]) + payload

    piece_messages = (
        encode_length_delimited(text.encode())
        + struct.pack("<BfBB", 0x15, -random.uniform(1, 9), 0x18, piece_type)
        for text, piece_type in pieces
    )
    (folder / "unigram.model").write_bytes(
        b"".join(map(encode_length_delimited, piece_messages))
    )
    return str(folder / "unigram.model")


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_encode_and_decode_match_sentencepiece(spark, tmp_path, kind):
    path = (
        vocabulary_file(PIECE_MODEL) if kind == "bpe" else write_unigram_model(tmp_path)
    )
    random = Random(2)
    parts = [
        *"    \n\t.,=-1aaethé漢😀▁",
        "the",
        "ing",
        "tion",
        "при",
        "<s>",
        "<0x41>",
        " " * 17,
    ]
    texts = [
        "".join(random.choices(parts, k=random.randrange(25))) for _ in range(1500)
    ]
    # Repeated letters produce tied unigram paths, and rounding makes the library's choice arbitrary.
    edge_cases = EDGE_CASE_ROWS if kind == "bpe" else EDGE_CASE_ROWS[:6]
    rows = [
        *edge_cases,
        *enumerate((text for text in texts if kind == "bpe" or "aaa" not in text), 100),
    ]

    processor = SentencePieceProcessor(model_file=path)
    encoded = [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    decoded_df = decode_pieces(
        encode_pieces(with_clashing_columns(documents(spark, rows)), path), path
    )
    expected = sort_rows(
        (doc_id, ids, processor.decode(ids) or "") for doc_id, ids in encoded
    )
    assert values(decoded_df, "doc_id", "piece_ids", "decoded") == expected


def test_verify_flags_round_trip_failures(spark):
    docs_df = documents(spark, enumerate([None, "  two\n😀 ", "a literal ▁"]))
    verified_df = encode_pieces(docs_df, vocabulary_file(PIECE_MODEL), verify=True)
    assert values(verified_df, "doc_id", "round_trip") == [
        (0, True),
        (1, True),
        (2, False),
    ]


def test_decode_handles_null_control_and_invalid_ids(spark):
    path = vocabulary_file(PIECE_MODEL)
    processor = SentencePieceProcessor(model_file=path)
    word_id, lead_byte_id = processor.piece_to_id(["▁word", "<0xC3>"])
    rows = [
        (1, None),
        (2, []),
        (3, [1, word_id, None, word_id, 2]),
        (4, [word_id, lead_byte_id, -1, 10**6]),
    ]
    ids_df = create_small_df(spark, rows, {"id": "int", "piece_ids": "array<int>"})
    assert values(decode_pieces(ids_df, path), "id", "decoded") == [
        (1, None),
        (2, ""),
        (3, "word word"),
        (4, "word� ⁇  ⁇ "),
    ]
    assert decode_pieces(encode_pieces(documents(spark, []), path), path).isEmpty()
