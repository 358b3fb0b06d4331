"""Encode texts in cached chunks, so that an expensive encoder processes each distinct word only once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from itertools import batched, chain
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from wearline.llm.batches import from_byte_buffer, to_python_bytes, to_byte_buffer

VOCABULARY_FOLDER_VARIABLE = "TOKENIZER_DIR"
# These two limits cap each worker's chunk cache, typically at 15 MB. Frequent words appear early, so there is no
# eviction.
MAX_CACHED_CHUNKS = 400_000
MAX_CACHED_CHUNK_BYTES = 32
CHUNKS_PER_CALL = 20_000

T = TypeVar("T")


def get_vocabulary_path(file_name: str) -> str:
    """Return the path of a tokenizer file in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    if VOCABULARY_FOLDER_VARIABLE not in os.environ:
        raise FileNotFoundError(
            f"Set {VOCABULARY_FOLDER_VARIABLE} to the folder that holds {file_name}."
        )
    return os.path.join(os.environ[VOCABULARY_FOLDER_VARIABLE], file_name)


def broadcast_file_loader(
    spark: SparkSession, path: str, build_fn: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a local file and return a loader that tasks call to lazily apply ``build_fn`` to its bytes.

    Python workers retain broadcast values between tasks, so the built object and any state it caches are reused.
    """
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_or_build() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build_fn(broadcast.value["content"])
        return broadcast.value["built"]

    return get_or_build


class ChunkEncoder:
    """A caching wrapper that applies a bytes-to-bytes encoder to texts chunk by chunk.

    The encoding of a text must equal the concatenated encodings of its chunks.

    Args:
        boundary_fn: takes a byte array and returns, for each byte after the first, whether a chunk can start there.
        encode_fn: takes a sequence of chunks and returns the encoding of each.
    """

    def __init__(
        self,
        boundary_fn: Callable[[np.ndarray], np.ndarray],
        encode_fn: Callable[[Sequence[bytes]], Iterable[bytes]],
    ) -> None:
        self._may_cut = boundary_fn
        self._encode = encode_fn
        self._chunks = self._encodings = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts and return bytes and offsets as ``to_byte_buffer`` does. Nulls are treated as empty."""
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        encoded, encoded_offsets = to_byte_buffer(
            self._encode_each(from_byte_buffer(data, chunk_offsets))
        )
        return encoded, encoded_offsets[np.searchsorted(chunk_offsets, text_offsets)]

    def _encode_each(self, chunks: pa.Array) -> pa.Array:
        dict_array = chunks.dictionary_encode()
        # It is cheaper to build the hash table on the few distinct chunks and probe it with the many cached ones.
        dict_indices = pc.index_in(self._chunks, dict_array.dictionary)
        hit_indices = dict_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(dict_array.dictionary)), hit_indices)
        new_chunks = dict_array.dictionary.take(miss_indices)
        encoded_batches = map(
            self._encode, batched(to_python_bytes(new_chunks), CHUNKS_PER_CALL)
        )
        new_encodings = pa.array(
            chain.from_iterable(encoded_batches), pa.large_binary()
        )
        encodings = pa.concat_arrays(
            [self._encodings.filter(dict_indices.is_valid()), new_encodings]
        )

        is_cacheable = pc.binary_length(new_chunks).to_numpy() <= MAX_CACHED_CHUNK_BYTES
        if len(
            indices_to_cache := np.flatnonzero(is_cacheable)[
                : MAX_CACHED_CHUNKS - len(self._chunks)
            ]
        ):
            self._chunks = pa.concat_arrays(
                [self._chunks, new_chunks.take(indices_to_cache)]
            )
            self._encodings = pa.concat_arrays(
                [self._encodings, new_encodings.take(indices_to_cache)]
            )
        return encodings.take(
            np.argsort(np.append(hit_indices, miss_indices))[
                dict_array.indices.to_numpy()
            ]
        )
