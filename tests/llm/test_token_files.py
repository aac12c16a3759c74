"""Token IDs match the reference tokenizer, round-trip through the range coder, and stay ordered."""

import json
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from starward.llm.queries import BYTE_TOKENIZER
from starward.llm.range_coder import MAX_VOCABULARY_SIZE, compress, decompress
from starward.llm.token_files import read_token_files, write_token_files
from starward.llm.token_ids import TokenEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    vocabulary_file,
    with_clashing_columns,
)
from tests.support import values


@pytest.mark.parametrize("count", [0, 1, 2, 512, 513, 40_000])
@pytest.mark.parametrize("vocabulary_size", [1, 300, MAX_VOCABULARY_SIZE])
def test_range_coder_round_trips(count, vocabulary_size):
    rng = np.random.default_rng(count)
    ids = rng.integers(vocabulary_size, size=count)
    ids[count // 3 :][rng.random(count - count // 3) < 0.99] = vocabulary_size - 1
    assert (
        decompress(compress(ids, vocabulary_size), count, vocabulary_size) == ids
    ).all()


@pytest.mark.parametrize(("order", "most_bits"), [(0, 6.5), (1, 0.5), (2, 0.8)])
def test_range_coder_adapts_to_each_context_order(order, most_bits):
    # 64 distinct IDs need 6 bits each at order 0. At orders 1 and 2, context predicts 99% of them.
    rng, ids = Random(0), [0, 0]
    while len(ids) < 300_000:
        is_predictable = order and rng.random() < 0.99
        ids.append(
            (sum(ids[-order:]) + 1) % 64 if is_predictable else rng.randrange(64)
        )
    assert 8 * len(compress(np.array(ids), 50_257)) / len(ids) < most_bits


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = Random(1)
    fragments = [*"   \n\n\t\r,..'<!1aZéàß×÷漢😀\x00\x1c\x85  　́", "'s", "'ll", "the"]
    fragments += ["<|endoftext|>", " word", "\nWord", "...", "при"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    tokenizer_json = Path(vocabulary_file(name)).read_text("utf-8")
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = TokenEncoder(tokenizer_json)
    for _ in ("new words", "remembered words"):
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            encoding.ids for encoding in encodings
        ]


def test_bpe_merge_is_not_applied_across_word_boundaries():
    config = json.loads(Path(vocabulary_file(BYTE_TOKENIZER)).read_text("utf-8"))
    merges = config["model"]["merges"]
    merges.insert(0, "a Ġ" if isinstance(merges[0], str) else ["a", "Ġ"])
    config["model"]["vocab"]["aĠ"] = 50_257
    text = "to a bar"
    tokenizer_json = json.dumps(config)
    expected = Tokenizer.from_str(tokenizer_json).encode(text).ids
    assert TokenEncoder(tokenizer_json).encode(pa.array([text])).to_pylist() == [
        expected
    ]


def test_documents_round_trip_in_order_across_multiple_files(
    spark, tmp_path, many_partitions
):
    tokenizer_path = vocabulary_file(BYTE_TOKENIZER)
    rows = [*EDGE_CASE_ROWS, *((-7 * i, random_text(i, 30)) for i in range(1, 60))]
    blocks_df = write_token_files(
        with_clashing_columns(documents(spark, rows)),
        tmp_path,
        tokenizer_path,
        2,
        50_000,
    )
    assert blocks_df.count() > len(list(tmp_path.glob("*.tokens"))) > 1

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    offset = 0
    for doc_id, text in sort_rows((doc_id, text or "") for doc_id, text in rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (offset, doc_id, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        offset += len(ids)
    columns = ("start", "doc_id", "n_tokens", "ids_crc32", "ids")
    assert values(read_token_files(spark, tmp_path), *columns) == expected

    # Flip a single bit in one file to verify that corruption is detected.
    file = min(tmp_path.glob("*.tokens"))
    content = bytearray(file.read_bytes())
    content[-20] ^= 1
    file.write_bytes(content)
    with pytest.raises(PythonException, match=f"{file.name} at 0 is damaged"):
        read_token_files(spark, tmp_path, with_ids=False).collect()


def test_empty_input_writes_no_blocks(spark, tmp_path):
    write_token_files(
        documents(spark, []), tmp_path, vocabulary_file(BYTE_TOKENIZER), 2
    )
    assert read_token_files(spark, tmp_path).isEmpty()
