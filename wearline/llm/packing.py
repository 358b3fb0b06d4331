"""Pack documents into training sequences of several context sizes, and group the sequences into balanced steps.

Based on Yao et al., "Hierarchical Balance Packing", 2025. A document, or its remainder after filling maximum-length
windows, belongs to the smallest tier that fits it. Tiers are packed longest first, and the gaps in their windows are
filled from shorter tiers. Tokens are packed in the task that produced them and never shuffled; only one small metadata
row per sequence is shuffled to assign steps.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from wearline.functions.sql import to_column_map, ident, literal, to_aliased_columns
from wearline.llm.batches import (
    from_byte_buffer,
    limit_arrow_batch_size,
    to_python_bytes,
    to_byte_buffer,
    slices,
)
from wearline.llm.chunks import ChunkEncoder, broadcast_file_loader
from wearline.llm.tables import stored
from wearline.plans.segments import with_row_number

ID_TYPE = np.dtype("<u4")
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
)
PIECES_PER_BATCH = 1024
CHUNKS_PER_STRING = 256
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
WIDE_SPACE_BYTES = [0xC2, 0x9A, 0xA0, 0x80, 0x81]

# A token span of a document: (length, document index within the task, start offset in the document).
Piece = tuple[int, int, int]


def byte_pair_encoder(definition: bytes) -> ChunkEncoder:
    """Build an encoder that returns a byte-level tokenizer's ids as ``ID_TYPE``, without adding special tokens."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_on_whitespace = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    added_tokens = config["added_tokens"]
    consumes_whitespace = any(
        token["lstrip"] or token["rstrip"] or len(f".{token['content']}.".split()) > 1
        for token in added_tokens
    )
    if (
        config["normalizer"]
        or not splits_on_whitespace
        or pre_tokenizer["add_prefix_space"]
        or consumes_whitespace
    ):
        raise ValueError(
            "Packing needs a byte-level tokenizer whose tokens end where white space begins."
        )
    tokenizer = Tokenizer.from_str(
        json.dumps({**config, "truncation": None, "padding": None})
    )
    # Byte length of each token id. A byte-level vocabulary represents each byte as one character.
    vocabulary = config["model"]["vocab"]
    byte_lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    byte_lengths[[token["id"] for token in added_tokens]] = [
        len(token["content"].encode()) for token in added_tokens
    ]

    def find_whitespace_starts(data: np.ndarray) -> np.ndarray:
        is_start = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
        non_ascii_indices = np.flatnonzero(is_start & (data[:-1] > 0x7F))
        is_start[non_ascii_indices] = ~np.isin(
            data[non_ascii_indices - 1], WIDE_SPACE_BYTES
        )
        return is_start

    def encode(chunks: Sequence[bytes]) -> np.ndarray:
        """Encode chunks, concatenating them where safe to amortize call overhead, then split the ids by byte length."""
        data, offsets = to_byte_buffer(pa.array(chunks))
        is_joined = find_whitespace_starts(data)[offsets[1:-1] - 1] & (
            np.arange(1, len(chunks)) % CHUNKS_PER_STRING > 0
        )
        strings = to_python_bytes(
            from_byte_buffer(data, np.delete(offsets, 1 + np.flatnonzero(is_joined)))
        )
        encodings = (
            tokenizer.encode_batch_fast([string.decode()], add_special_tokens=False)[0]
            for string in strings
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return to_python_bytes(
            from_byte_buffer(
                ids,
                np.searchsorted(np.cumsum(byte_lengths[ids]), offsets, "right")
                * ID_TYPE.itemsize,
            )
        )

    return ChunkEncoder(find_whitespace_starts, encode)


class TierPacker:
    """Packs a pool of pieces into full windows. The pool is sorted by length, so each tier's pieces are contiguous."""

    def __init__(self, tiers: Sequence[int]) -> None:
        self.tiers = sorted(tiers)
        self.pool: list[Piece] = []
        self.tokens = 0

    def add(self, doc_index: int, length: int) -> Iterator[tuple[int, list[Piece]]]:
        """Yield the maximum-length windows that a document fills by itself, and add its remainder to the pool."""
        max_tier = self.tiers[-1]
        for start in range(0, length - max_tier + 1, max_tier):
            yield max_tier, [(max_tier, doc_index, start)]
        if remainder := length % max_tier:
            insort(self.pool, (remainder, doc_index, length - remainder))
            self.tokens += remainder

    def draw(self) -> tuple[int, list[Piece]]:
        """Pack one window of the longest non-empty tier, and return its size and pieces.

        Greedily takes the longest piece that fits, so the tier's own pieces come first and shorter tiers fill the gap.
        If none fits, the shortest is split to fill it. Only the window that empties the pool can be underfilled.
        """
        size = remaining = self.tiers[bisect_left(self.tiers, self.pool[-1][0])]
        pieces = []
        while remaining and self.pool:
            length, doc_index, start = self.pool.pop(
                max(bisect_left(self.pool, (remaining + 1,)) - 1, 0)
            )
            if length > remaining:
                insort(self.pool, (length - remaining, doc_index, start + remaining))
            pieces.append((min(length, remaining), doc_index, start))
            remaining -= pieces[-1][0]
        self.tokens -= size - remaining
        return size, pieces


def _pack_document_stream(
    documents: Iterator[tuple[int | None, bytes]],
    tiers: Sequence[int],
    pool_tokens: int,
    first_sequence_id: int,
) -> Iterator[tuple]:
    """Pack a stream of documents and yield one row per piece: ``PIECE_COLUMNS`` followed by the token ids."""
    packer = TierPacker(tiers)
    sequence_ids = count(first_sequence_id)
    buffered_docs: dict[int, tuple[int | None, bytes]] = {}

    def emit_rows(size: int, pieces: list[Piece]) -> Iterator[tuple]:
        sequence_id = next(sequence_ids)
        offset = 0
        bytes_per_id = ID_TYPE.itemsize
        for length, doc_index, start in pieces:
            doc_id, ids = buffered_docs[doc_index]
            span_ids = ids[start * bytes_per_id : (start + length) * bytes_per_id]
            yield doc_id, start, length, len(
                ids
            ) // bytes_per_id, sequence_id, offset, size, span_ids
            offset += length

    tokens_since_flush = 0
    for index, (doc_id, ids) in enumerate(documents):
        buffered_docs[index] = doc_id, ids
        tokens_since_flush += len(ids) // ID_TYPE.itemsize
        for window in packer.add(index, len(ids) // ID_TYPE.itemsize):
            yield from emit_rows(*window)
        if tokens_since_flush >= pool_tokens:
            while packer.tokens >= max(tiers):
                yield from emit_rows(*packer.draw())
            buffered_docs, tokens_since_flush = {
                doc_index: buffered_docs[doc_index] for _, doc_index, _ in packer.pool
            }, 0
    while packer.pool:
        yield from emit_rows(*packer.draw())


@dataclass(frozen=True)
class Packing:
    """The result of ``pack_documents``.

    Attributes:
        pieces: one row per document span, with ``PIECE_COLUMNS`` and its ``ids`` as little-endian 32-bit integers.
        steps: one row per sequence, with its ``tier``, ``tokens``, ``attention_cost``, ``step`` and ``device``.
    """

    pieces: DataFrame
    steps: DataFrame

    def sequences(self) -> DataFrame:
        """Return ``steps`` with each sequence's concatenated ``ids`` and its piece ``lengths`` for attention masks."""
        sorted_parts = expr(
            "sort_array(collect_list(struct(offset, length, ids))) AS parts"
        )
        concat_ids_sql = (
            "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids"
        )
        parts_df = self.pieces.groupBy("sequence_id").agg(sorted_parts)
        return self.steps.join(
            parts_df.selectExpr(
                "sequence_id", concat_ids_sql, "parts.length AS lengths"
            ),
            "sequence_id",
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    tiers: Sequence[int] = (128, 512, 2048),
    devices: int = 8,
    device_tokens: int = 8192,
    pool_tokens: int = 4_000_000,
    key: str = "doc_id",
    text: str = "text",
) -> Packing:
    """Tokenize each document, append ``eos_token_id``, and pack every token into exactly one sequence.

    Every sequence is exactly as long as its tier, except the last one of each task. A task flushes its pool after every
    ``pool_tokens`` tokens, which bounds its memory. A step holds sequences of one tier, ``device_tokens`` for each of
    the ``devices``, with nearly equal attention cost to avoid stragglers.

    A null or empty text produces only the EOS token, and a long one spans multiple sequences. Among pieces of equal
    length, the most recently read is packed first. Rows are not deduplicated, and null keys are preserved. Other
    columns are ignored, and an empty input produces empty outputs.
    """
    if min(tiers) < 1 or any(device_tokens % tier for tier in tiers):
        raise ValueError(
            f"Every tier must be a positive size that divides the {device_tokens} tokens of a device."
        )
    get_encoder = broadcast_file_loader(
        docs.sparkSession, tokenizer_file, byte_pair_encoder
    )
    eos_bytes = np.array([eos_token_id], ID_TYPE).tobytes()

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes]]:
        for batch in slices(batches, "text"):
            ids, offsets = get_encoder()(batch["text"])
            for doc_id, start, stop in zip(
                batch["id"].to_pylist(), offsets, offsets[1:]
            ):
                yield doc_id, ids[start:stop].tobytes() + eos_bytes

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pack_document_stream(
            tokenize_batches(batches),
            tiers,
            pool_tokens,
            TaskContext.get().partitionId() << 32,
        )
        for rows in batched(pieces, PIECES_PER_BATCH):
            *metadata_columns, ids = zip(*rows)
            arrays = [
                *(pa.array(values, pa.int64()) for values in metadata_columns),
                pa.array(ids, pa.binary()),
            ]
            yield pa.record_batch(arrays, names=[*PIECE_COLUMNS, "ids"])

    input_df = docs.selectExpr(
        f"BIGINT({ident(key)}) AS id", f"STRING({ident(text)}) AS text"
    )
    schema = "".join(f"{name} long, " for name in PIECE_COLUMNS) + "ids binary"
    # Materialize before deriving anything, since a recomputed task may receive its rows in a different order.
    pieces_df = stored(
        limit_arrow_batch_size(input_df).mapInArrow(pack_partition, schema), "pieces"
    )
    return Packing(pieces_df, _assign_balanced_steps(pieces_df, devices, device_tokens))


def _assign_balanced_steps(
    pieces_df: DataFrame, devices: int, device_tokens: int
) -> DataFrame:
    """Rank each tier's sequences by attention cost, split them into steps, and assign devices in snake order."""
    aggregations = to_aliased_columns(
        tokens="sum(length)", attention_cost="sum(length * length)"
    )
    sequences_df = stored(
        pieces_df.groupBy("sequence_id", "tier").agg(*aggregations), "sequences"
    )
    tokens_per_step = devices * device_tokens
    first_step_by_tier = {0: 0}
    num_steps = 0
    for tier, num_sequences in sorted(sequences_df.groupBy("tier").count().collect()):
        first_step_by_tier[tier] = num_steps
        num_steps += math.ceil(num_sequences * tier / tokens_per_step)
    first_step_sql = f"map_from_arrays({literal(list(first_step_by_tier))}, {literal(list(first_step_by_tier.values()))})[INT(tier)]"
    cycle_pos_sql = f"((place - 1) % ({tokens_per_step} DIV tier) % {2 * devices})"
    return (
        with_row_number(
            sequences_df, ["tier"], ["attention_cost", "sequence_id"], "place"
        )
        .withColumns(
            to_column_map(
                step=f"{first_step_sql} + (place - 1) * tier DIV {tokens_per_step}",
                device=f"INT(least({cycle_pos_sql}, {2 * devices - 1} - {cycle_pos_sql}))",
            )
        )
        .drop("place")
    )
