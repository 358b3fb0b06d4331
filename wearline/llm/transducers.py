"""A SentencePiece model compiled into weighted finite-state transducers over the tropical semiring.

An input is composed with the normaliser, which is deterministic, and then with the lexicon, whose arcs are the pieces
and the byte fallback. The encoding is the shortest path through the resulting lattice.

In a unigram model, a piece's weight is its negated score. In a byte-pair (BPE) model, scores only define the merge
order, so the shortest path by score is not the encoding. However, a sequence is a valid BPE encoding if and only if
every adjacent pair is the encoding of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
A BPE lexicon is therefore composed with an acceptor of piece pairs that gives all other pairs infinite weight, the
semiring's zero.
"""

from __future__ import annotations

import math
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wearline.llm.batches import (
    from_byte_buffer,
    to_python_bytes,
    to_byte_buffer,
    find_run_starts,
)
from wearline.llm.chunks import ChunkEncoder

SPACE_MARK = "▁"
# Piece type and model type enum values from the SentencePiece model format, and its unknown-piece constants.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BYTE_PAIR = 1, 2
UNKNOWN_PENALTY, UNKNOWN_SURFACE = 10.0, " ⁇ "
PAIR_CACHE_SIZE = 300_000
# An end-of-word sentinel outside the Unicode range, and the output label of a byte fallback arc.
WORD_END, FALLBACK = 0x110000, -1
# The first code points that take two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)


def _parse_protobuf_fields(*messages: bytes) -> defaultdict[int, list]:
    """Parse serialized protobuf messages into lists of values keyed by field number."""
    message, fields, pos = b"".join(messages), defaultdict(list), 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] > 0x7F:
            pos += 1
        pos += 1
        return sum(
            (byte & 0x7F) << 7 * index for index, byte in enumerate(message[start:pos])
        )

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field].append(message[pos : pos + size])
            pos += size
    return fields


def _find_space_run_starts(data: np.ndarray) -> np.ndarray:
    return (data[1:] == 0x20) & (data[:-1] != 0x20)


class Normaliser:
    """Applies the model's character rewrite rules, longest match first, and its whitespace settings."""

    def __init__(self, settings: defaultdict[int, list]) -> None:
        rules = (settings[2] or [b""])[-1]
        self.adds_space, self.squeezes, escapes_spaces = (
            bool((settings[field] or [1])[-1]) for field in (3, 4, 5)
        )
        if not escapes_spaces:
            raise ValueError("Models that leave spaces unescaped are not supported.")
        # The rules are serialized as a double-array trie over bytes, followed by the outputs of its final states.
        trie_end = 4 + int.from_bytes(rules[:4], "little")
        self._units = np.frombuffer(rules[4:trie_end], "<u4").tolist()
        self._outputs = rules[trie_end:]
        self._rewrite = ChunkEncoder(
            _find_space_run_starts, lambda chunks: map(self._rewritten, chunks)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Normalise texts for the lexicon, representing ``SPACE_MARK`` as a plain space."""
        texts = texts.cast(pa.string()).fill_null("")
        is_empty = pc.equal(texts, "")
        if self._units:
            texts = from_byte_buffer(*self._rewrite(texts)).cast(pa.string())
        if self.squeezes:
            texts = pc.ascii_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        if self.adds_space:
            texts = pc.if_else(
                is_empty, texts, pc.binary_join_element_wise(" ", texts, "")
            )
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        return pc.ascii_rtrim(texts, " ") if self.squeezes else texts

    def _rewritten(self, chunk: bytes) -> bytes:
        def get_child_base(state: int) -> int:
            unit = self._units[state]
            return state ^ (unit >> 10) << (8 if unit & 0x200 else 0)

        result, start = bytearray(), 0
        while start < len(chunk):
            state, output, stop = get_child_base(0), chunk[start : start + 1], start + 1
            for pos in range(start, len(chunk)):
                unit = self._units[state ^ chunk[pos]]
                if unit & 0x800000FF != chunk[pos]:
                    break
                state = get_child_base(state ^ chunk[pos])
                if unit & 0x100:
                    output_start = self._units[state] & 0x7FFFFFFF
                    output = self._outputs[
                        output_start : self._outputs.index(0, output_start)
                    ]
                    stop = pos + 1
            result += output
            start = stop
        return bytes(result)


@dataclass(frozen=True)
class Lattice:
    """Concatenated acyclic automata, one per word. A node is the position before a symbol.

    A node that no arc spans lies on every path, and no merge crosses it. Such nodes split a word into segments that
    are searched in parallel, which matters for scripts that are written without spaces.

    Attributes:
        depths: each node's offset within its segment, in symbols; 0 at segment boundaries.
        sources, targets, pieces: each arc's source node, target node and output piece.
    """

    depths: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    def shortest_paths(
        self, weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the arcs on the shortest path through each word, in order.

        ``weight_fn`` returns the weight of each piece given the previous one. Arcs only lead forward, so relaxing them
        in depth order, for all segments at once, finalizes every distance.
        """
        distances = np.full(len(self.depths), np.inf)
        backpointers = np.full(len(self.depths), -1)
        last_pieces = np.full(len(self.depths), FALLBACK)
        order = np.argsort(self.depths[self.sources], kind="stable")
        for start, stop in pairwise(
            [*find_run_starts(self.depths[self.sources[order]]), len(order)]
        ):
            arcs = order[start:stop]
            sources = self.sources[arcs]
            source_distances = distances[sources] if self.depths[sources[0]] else 0.0
            costs = source_distances + weight_fn(
                last_pieces[sources], self.pieces[arcs]
            )
            is_shorter = costs < distances[self.targets[arcs]]
            arcs, targets = arcs[is_shorter], self.targets[arcs[is_shorter]]
            distances[targets], backpointers[targets], last_pieces[targets] = (
                costs[is_shorter],
                arcs,
                self.pieces[arcs],
            )
        on_path = np.zeros(len(self.depths), bool)
        nodes = np.flatnonzero((self.depths == 0) & (backpointers >= 0))
        while len(nodes):
            on_path[nodes], nodes = True, self.sources[backpointers[nodes]]
            nodes = nodes[self.depths[nodes] > 0]
        return backpointers[on_path]


class Lexicon:
    """The Kleene closure of a character trie, which emits a piece on each transition back to the root."""

    def __init__(self, piece_ids: Mapping[str, int]) -> None:
        # Each state is a prefix of a piece, and its id is the index of its only incoming arc.
        prefixes = sorted(
            {name[:length] for name in piece_ids for length in range(len(name) + 1)}
        )
        state_ids = {prefix: state_id for state_id, prefix in enumerate(prefixes)}
        self._arcs = pa.array(
            [
                -1,
                *(
                    state_ids[prefix[:-1]] << 32 | ord(prefix[-1])
                    for prefix in prefixes[1:]
                ),
            ]
        )
        self._emitted = np.array(
            [piece_ids.get(prefix, FALLBACK) for prefix in prefixes]
        )

    def compose(self, symbols: np.ndarray) -> Lattice:
        """Build the lattice of all segmentations of ``WORD_END``-terminated words.

        A character that is not itself a piece gets a fallback arc.
        """
        nodes = np.arange(len(symbols))
        word_ends = np.flatnonzero(symbols == WORD_END)
        sources, states, arcs = nodes, np.zeros_like(nodes), []
        while len(sources):
            states = (
                pc.index_in(states << 32 | symbols[sources + len(arcs)], self._arcs)
                .fill_null(0)
                .to_numpy()
            )
            sources, states = sources[states > 0], states[states > 0].astype(np.int64)
            is_final = self._emitted[states] != FALLBACK
            arcs.append(
                (
                    sources[is_final],
                    sources[is_final] + len(arcs) + 1,
                    self._emitted[states[is_final]],
                )
            )
        unmatched = np.delete(nodes, np.append(arcs[0][0], word_ends))
        arcs.append((unmatched, unmatched + 1, np.full(len(unmatched), FALLBACK)))
        sources, targets, pieces = map(np.concatenate, zip(*arcs))
        opened, closed = (
            np.bincount(endpoints, minlength=len(nodes))
            for endpoints in (sources + 1, targets)
        )
        depths = nodes - np.maximum.accumulate(
            np.where(np.cumsum(opened - closed) == 0, nodes, 0)
        )
        return Lattice(
            depths.astype(np.min_scalar_type(depths.max())), sources, targets, pieces
        )


class PieceTransducer:
    """Encodes and decodes text with a serialized SentencePiece unigram or BPE model."""

    def __init__(self, model: bytes) -> None:
        fields = _parse_protobuf_fields(model)
        trainer_spec = _parse_protobuf_fields(*fields[2])
        entries = [_parse_protobuf_fields(entry) for entry in fields[1]]
        names = [entry[1][0].decode().replace(SPACE_MARK, " ") for entry in entries]
        scores = [
            struct.unpack("<f", (entry[2] or [bytes(4)])[0])[0] for entry in entries
        ]
        kinds = [(entry[3] or [NORMAL])[0] for entry in entries]
        model_type = (trainer_spec[3] or [UNIGRAM])[-1]
        has_space_suffix = any(trainer_spec[24])
        self._scores = {
            name: score
            for name, score, kind in zip(names, scores, kinds)
            if kind == NORMAL
        }
        spans_words = has_space_suffix or any(
            " " in name.lstrip(" ") for name in self._scores
        )
        if (
            model_type not in (UNIGRAM, BYTE_PAIR)
            or spans_words
            or {USER_DEFINED, UNUSED} & set(kinds)
        ):
            raise ValueError(
                "Only unigram and byte-pair models of ordinary pieces within words are supported."
            )

        self.normaliser = Normaliser(_parse_protobuf_fields(*fields[3]))
        self._lexicon = Lexicon(
            {name: index for index, name in enumerate(names) if kinds[index] == NORMAL}
        )
        self._pair_weight = (
            lru_cache(PAIR_CACHE_SIZE)(self._weigh_pair)
            if model_type == BYTE_PAIR
            else None
        )
        # The last name and weight belong to the fallback.
        self._names, self._weights = [*names, ""], -np.array(
            [*scores, min(self._scores.values()) - UNKNOWN_PENALTY]
        )
        self._kinds = np.array(kinds)
        self._unknown = kinds.index(UNKNOWN)
        self._byte_pieces = {
            int(name[3:5], 16): index
            for index, name in enumerate(names)
            if kinds[index] == BYTE
        }
        self._surfaces = pa.array(
            [
                (
                    bytes.fromhex(name[3:5])
                    if kind == BYTE
                    else {NORMAL: name, UNKNOWN: UNKNOWN_SURFACE}.get(kind, "").encode()
                )
                for name, kind in zip(names, kinds)
            ]
        )
        self._encode = ChunkEncoder(_find_space_run_starts, self._encode_words)

    def _weigh(self, previous_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the weight of each piece given the previous one.

        A word prefix has exactly one BPE encoding, so the acceptor's state at a node is just the last piece.
        """
        if not self._pair_weight:
            return self._weights[pieces]
        pairs = pa.array(
            previous_pieces % len(self._names) << 32 | pieces % len(self._names)
        ).dictionary_encode()
        weights = np.fromiter(
            map(self._pair_weight, pairs.dictionary.to_numpy().tolist()), float
        )
        return weights[pairs.indices.to_numpy()]

    def _weigh_pair(self, packed_pair: int) -> float:
        """Return 0 if BPE merges (best score first, then leftmost) rebuild the pair from its text, else infinity."""
        left = self._names[packed_pair >> 32]
        right = self._names[packed_pair & 0xFFFFFFFF]
        parts = list(left + right)
        get_score = self._scores.get
        while len(parts) > 1:
            scores = [
                get_score(first + second, -math.inf)
                for first, second in pairwise(parts)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            merge_index = scores.index(best_score)
            parts[merge_index] += parts.pop(merge_index + 1)
        return 0.0 if parts == [name for name in (left, right) if name] else math.inf

    def _encode_words(self, words: Sequence[bytes]) -> Iterable[bytes]:
        """Encode normalised words as piece ids, serialized as little-endian integers."""
        word_ends = np.cumsum(pc.utf8_length(pa.array(words, pa.string())).to_numpy())
        symbols = np.insert(
            np.frombuffer(b"".join(words).decode().encode("utf-32-le"), "<u4"),
            word_ends,
            WORD_END,
        )
        lattice = self._lexicon.compose(symbols)
        path = lattice.shortest_paths(self._weigh)
        nodes = lattice.sources[path]
        pieces = lattice.pieces[path]
        is_fallback = pieces == FALLBACK
        if self._byte_pieces:
            widths = np.where(
                is_fallback,
                1 + np.searchsorted(UTF8_LENGTH_BOUNDARIES, symbols[nodes], "right"),
                1,
            )
            characters = symbols[nodes[is_fallback]].tobytes().decode("utf-32-le")
            fallback_ids = [self._byte_pieces[byte] for byte in characters.encode()]
        else:
            # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
            widths = np.where(
                is_fallback & np.isin(nodes - 1, nodes[is_fallback]), 0, 1
            )
            fallback_ids = self._unknown
        nodes = np.repeat(nodes, widths)
        ids = np.repeat(pieces, widths).astype("<i4")
        ids[ids == FALLBACK] = fallback_ids
        offsets = np.append(
            0, np.searchsorted(nodes, word_ends + np.arange(len(word_ends)))
        )
        return to_python_bytes(from_byte_buffer(ids, offsets * ids.itemsize))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids, preserving nulls."""
        data, offsets = self._encode(self.normaliser(texts))
        return pa.ListArray.from_arrays(
            (offsets // 4).astype(np.int32), data.view("<i4"), mask=texts.is_null()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text, preserving null lists. Null or out-of-vocabulary ids decode as unknown."""
        piece_ids = ids.flatten().fill_null(-1).to_numpy()
        piece_ids = np.where(
            (0 <= piece_ids) & (piece_ids < len(self._kinds)), piece_ids, self._unknown
        )
        ends = np.append(
            0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        )
        data, offsets = to_byte_buffer(self._surfaces.take(piece_ids))
        texts = [
            text[self._added_spaces(piece_ids[start:stop]) :].decode(errors="replace")
            for text, (start, stop) in zip(
                to_python_bytes(from_byte_buffer(data, offsets[ends])), pairwise(ends)
            )
        ]
        return pc.if_else(ids.is_null(), None, pa.array(texts, pa.string()))

    def _added_spaces(self, piece_ids: np.ndarray) -> int:
        """Count a decoded text's leading spaces that the normaliser added. Only ``NORMAL`` pieces can contain them."""
        normaliser, num_spaces = self.normaliser, 0
        for piece_id in (
            piece_id for piece_id in piece_ids if self._kinds[piece_id] != CONTROL
        ):
            name = self._names[piece_id] if self._kinds[piece_id] == NORMAL else ""
            num_spaces += name.startswith(" ") and (
                normaliser.adds_space or normaliser.squeezes
            )
            if name != " " or not normaliser.squeezes:
                break
        return num_spaces
