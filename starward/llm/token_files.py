"""Read and write a tokenized corpus as compressed binary files, sorted by document id.

A file is a sequence of blocks of whole documents. A block has a header (`_HEADER`), a
zlib-compressed document table (`_DOCUMENT_DTYPE`), the range-coded ids and a CRC-32 of all three;
the header also holds a CRC-32 of the uncompressed ids. The coder is reset for each block, so blocks
can be read independently. The `blocks.parquet` index records each block's position in the global
token stream and is written last.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from starward.llm import range_coder
from starward.llm.tasks import (
    create_file,
    split_by_size,
    map_batches,
    resolve_empty_folder,
    open_file,
    task_file_name,
    sanitize_text,
)
from starward.llm.token_ids import load_encoder
from starward.llm.words import sizes_to_offsets
from starward.operators.ordered import add_exclusive_prefix_sum
from starward.scratch import materialize_to_parquet
from starward.sources.filesystem import Folder

_INDEX_FILE = "blocks.parquet"
_MAGIC = b"TOK1"
# Magic, vocabulary size, byte sizes of the document table and compressed ids, CRC-32 of the ids.
_HEADER = struct.Struct("<4sIIQI")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<u4")])
_BLOCKS_PER_TASK = 8


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_bytes: int = 5 << 20,
) -> DataFrame:
    """Write each text's token ids followed by `end_id`, in `doc_id` order; return the block index.

    `tokenizer_path` is a `tokenizers` JSON file; no special tokens are added. A block covers about
    `block_bytes` of text, or more if a single text is longer. `folder` must be empty and on storage
    shared by all tasks.

    Null or empty text is written as just `end_id`. Null document ids sort last, and rows with the
    same id are all written, sorted by text. Other columns are ignored, and empty input produces no
    blocks.
    """
    if not 0 <= end_id < range_coder.MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"end_id must be from 0 to {range_coder.MAX_VOCABULARY_SIZE - 1}"
        )
    spark = docs.sparkSession
    folder = resolve_empty_folder(spark, folder)
    tokenizer = spark.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))
    texts = docs.select(col("doc_id").cast("long"), "text")
    sorted_texts = texts.repartitionByRange(
        asc_nulls_last("doc_id")
    ).sortWithinPartitions(asc_nulls_last("doc_id"), "text")
    block_metadata = map_batches(
        sorted_texts.withColumn("text", sanitize_text()),
        partial(_write_file, folder, tokenizer, end_id, block_bytes),
        "name string, offset long, size long, n_documents long, n_tokens long",
    )
    blocks = materialize_to_parquet(block_metadata, "token-blocks")
    block_index = add_exclusive_prefix_sum(
        blocks, ["name", "offset"], col("n_tokens"), "start"
    )
    block_index.write.parquet(f"{folder}/{_INDEX_FILE}")
    return _read_block_index(spark, folder)


def read_token_files(
    spark: SparkSession, folder: str, *, with_ids: bool = True
) -> DataFrame:
    """Read each document's `doc_id`, `start` in the token stream, `n_tokens`, `ids_crc32` and `ids`.

    `ids_crc32` is computed over little-endian 32-bit ids. With `with_ids=False`, `ids` is omitted
    but all blocks are still decoded and verified. A checksum mismatch fails the job and reports the
    block's file and offset.
    """
    blocks = _read_block_index(spark, folder).select("name", "offset", "size", "start")
    repartitioned = blocks.repartition(blocks.count() // _BLOCKS_PER_TASK + 1)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(
        repartitioned,
        partial(_read_blocks, Folder(spark, folder).path, with_ids),
        f"{schema}, ids array<int>" if with_ids else schema,
    )


def _read_block_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{_INDEX_FILE}")


def _write_file(
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    groups = (
        batch[chunk]
        for batch in batches
        for chunk in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        )
    )
    if (first_group := next(groups, None)) is None:
        return
    encoder = load_encoder(tokenizer.value)
    name = task_file_name(".tokens")
    index_entries = []
    with create_file(folder, name) as file:
        for group in chain([first_group], groups):
            encoded = encoder.encode(group["text"].cast(pa.string()))
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
            vocabulary_size = max(encoder.vocabulary_size, end_id + 1)
            block = _pack_block(
                group["doc_id"], np.diff(offsets) + 1, ids, vocabulary_size
            )
            location = {"name": name, "offset": file.tell(), "size": len(block)}
            index_entries.append(
                location | {"n_documents": len(group), "n_tokens": len(ids)}
            )
            file.write(block)
    yield pa.RecordBatch.from_pylist(index_entries)


def _pack_block(
    doc_ids: pa.Array, token_counts: np.ndarray, ids: np.ndarray, vocabulary_size: int
) -> bytes:
    columns = [
        np.array(doc_ids.fill_null(0)),
        np.array(doc_ids.is_null()),
        token_counts,
    ]
    table = zlib.compress(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE).tobytes())
    payload = range_coder.compress(ids, vocabulary_size)
    body = (
        _HEADER.pack(_MAGIC, vocabulary_size, len(table), len(payload), _crc32(ids))
        + table
        + payload
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def _unpack_block(block: bytes, location: str) -> tuple[np.ndarray, np.ndarray]:
    body = block[:-4]
    checksum = int.from_bytes(block[-4:], "little")
    if not body.startswith(_MAGIC) or zlib.crc32(body) != checksum:
        raise ValueError(f"the token block in {location} is damaged")
    _, vocabulary_size, table_bytes, payload_bytes, ids_crc32 = _HEADER.unpack_from(
        body
    )
    table = body[_HEADER.size : _HEADER.size + table_bytes]
    documents = np.frombuffer(zlib.decompress(table), _DOCUMENT_DTYPE)
    num_tokens = int(documents["n_tokens"].sum())
    ids = range_coder.decompress(body[-payload_bytes:], num_tokens, vocabulary_size)
    if _crc32(ids) != ids_crc32:
        raise ValueError(
            f"the token block in {location} doesn't decode to the ids written"
        )
    return documents, ids


def _read_blocks(
    folder: str, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = f"{folder}/{block['name']}"
        with open_file(path) as file:
            content = file.read_at(block["size"], block["offset"])
        documents, ids = _unpack_block(content, f"{path} at {block['offset']}")
        offsets = sizes_to_offsets(documents["n_tokens"])
        columns = {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["lacks_id"].copy()
            ),
            "start": block["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                _crc32(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        yield pa.record_batch(columns)


def _crc32(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))
