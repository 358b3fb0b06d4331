"""Fill-in-the-middle examples (Bavarian et al., "Efficient Training of Language Models to Fill in the Middle", 2022).

Each text is split into a prefix, middle and suffix, and the middle is moved to the end so that a left-to-right model
learns infilling. Texts stay UTF-8 encoded throughout; a sparse index of multibyte characters converts between code
point and byte offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, is_valid_utf8, make_valid_utf8, when

from wearline.functions.sql import ident, literal
from wearline.llm.batches import annotate, from_byte_buffer, to_byte_buffer

PLAIN, PSM, SPM = FORMS = ("plain", "psm", "spm")
CODE_POINTS, BYTES = UNITS = ("code_points", "bytes")

# Segment order for each form: 0-2 are the prefix, middle and suffix, 3-5 their sentinels, and 6 the empty string.
_LAYOUTS = np.array([[6, 0, 6, 1, 6, 2], [3, 0, 5, 2, 4, 1], [5, 2, 3, 0, 4, 1]])
_ADDED_SCHEMA = (
    "n_chars long, form string, prefix_chars long, middle_chars long, prefix_bytes long, middle_bytes long, "
    "output string"
)


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede each segment. They must not overlap, to avoid false matches at segment boundaries."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        has_substring = any(token in other for token, other in permutations(tokens, 2))
        has_overlap = any(
            b.startswith(a[start:])
            for a, b in product(tokens, repeat=2)
            for start in range(1, len(a))
        )
        if has_substring or has_overlap:
            raise ValueError(
                f"The sentinels {tokens} can overlap, so texts could not be restored."
            )


@dataclass(frozen=True)
class MultibyteIndex:
    """Sparse index of the multibyte characters in a UTF-8 buffer.

    Between consecutive entries, code point and byte offsets differ by a constant.

    Attributes:
        points: Code point offset of each multibyte character, preceded by an entry for the start of the buffer.
        offsets: The corresponding byte offsets.
        excess: Cumulative number of continuation bytes, up to and including each character.
    """

    points: np.ndarray
    offsets: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> MultibyteIndex:
        offsets = np.flatnonzero(data >= 0xC0)
        extra_bytes = np.append(
            0, np.cumsum(1 + (data[offsets] >= 0xE0) + (data[offsets] >= 0xF0))
        )
        return cls(
            np.append(-1, offsets - extra_bytes[:-1]),
            np.append(-1, offsets),
            extra_bytes,
        )

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return (
            char_offsets + self.excess[np.searchsorted(self.points, char_offsets) - 1]
        )

    def to_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets, rounding down to a character boundary."""
        prev_entry = np.searchsorted(self.offsets, byte_offsets) - 1
        return np.maximum(
            byte_offsets - self.excess[prev_entry], self.points[prev_entry]
        )


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    infill_percent: int = 90,
    spm_percent: int = 20,
    unit: str = CODE_POINTS,
    sentinels: Sentinels = Sentinels(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply fill-in-the-middle to about ``infill_percent`` of the texts, suffix first for ``spm_percent`` of those.

    Adds ``n_chars``, ``form`` (plain, psm or spm), ``output``, and the lengths ``prefix_chars``, ``middle_chars``,
    ``prefix_bytes`` and ``middle_bytes``, which are null for plain texts. Two split points are sampled uniformly in the
    given ``unit`` and rounded down to a character boundary. The split points and form are derived from the SHA-256 of
    ``seed:key``, so results are deterministic across task retries and duplicate rows. Equal split points give an empty
    middle.

    Null texts and keys are treated as empty strings, and invalid UTF-8 is replaced with U+FFFD. Texts that are empty or
    contain a sentinel stay plain. Texts are never truncated, and empty input gives an empty result. Columns in ``keep``
    (default: all) are passed through unless replaced by an output column of the same name.
    """
    if unit not in UNITS:
        raise ValueError(f"The unit must be one of {UNITS}, not {unit!r}.")
    sentinel_tokens = astuple(sentinels)

    def transform_batch(
        texts: pa.Array, repaired_texts: pa.Array, digests: pa.Array
    ) -> tuple:
        random_values = (
            to_byte_buffer(digests)[0]
            .view(">u4")
            .reshape(len(texts), -1)
            .astype(np.int64)
        )
        data, byte_bounds = to_byte_buffer(pc.coalesce(repaired_texts, texts))
        char_offsets, byte_offsets = _compute_split_offsets(
            MultibyteIndex.of(data), byte_bounds, random_values[:, :2], unit
        )
        is_plain = (random_values[:, 2] % 100 >= infill_percent) | (
            np.diff(byte_bounds) == 0
        )
        for token in sentinel_tokens:
            is_plain |= pc.match_substring(
                from_byte_buffer(data, byte_bounds), token
            ).to_numpy(zero_copy_only=False)
        forms = np.where(is_plain, 0, 1 + (random_values[:, 3] % 100 < spm_percent))
        lengths = (
            pa.array(segment_lengths, mask=is_plain)
            for offsets in (char_offsets, byte_offsets)
            for segment_lengths in np.diff(offsets).T[:2]
        )
        return (
            char_offsets[:, 3] - char_offsets[:, 0],
            pa.array(FORMS).take(forms),
            *lengths,
            _assemble_outputs(data, byte_offsets, forms, sentinel_tokens),
        )

    digest = expr(
        f"unhex(sha2(concat_ws(':', '{seed:d}', coalesce(STRING({ident(key)}), '')), 256))"
    )
    repaired_text = when(~is_valid_utf8(ident(text)), make_valid_utf8(ident(text)))
    return annotate(
        docs, text, _ADDED_SCHEMA, transform_batch, keep, [repaired_text, digest]
    )


def _compute_split_offsets(
    index: MultibyteIndex, byte_bounds: np.ndarray, random_values: np.ndarray, unit: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's start, two split points and end, as both code point offsets and byte offsets."""
    char_bounds = index.to_points(byte_bounds)
    unit_bounds = byte_bounds if unit == BYTES else char_bounds
    splits = unit_bounds[:-1, None] + np.sort(
        random_values % (np.diff(unit_bounds)[:, None] + 1)
    )
    char_offsets = np.column_stack(
        [
            char_bounds[:-1],
            index.to_points(splits) if unit == BYTES else splits,
            char_bounds[1:],
        ]
    )
    return char_offsets, index.to_bytes(char_offsets)


def _assemble_outputs(
    data: np.ndarray,
    byte_offsets: np.ndarray,
    forms: np.ndarray,
    sentinel_tokens: Sequence[str],
) -> pa.Array:
    """Concatenate each text's segments and sentinels in the order defined by its form."""
    segments = from_byte_buffer(data, np.append(byte_offsets[:, :3], len(data)))
    segments_and_sentinels = pa.concat_arrays(
        [segments, pa.array([*sentinel_tokens, ""], pa.large_binary())]
    )
    layouts = _LAYOUTS[forms]
    indices = layouts + np.where(
        layouts < 3, 3 * np.arange(len(forms))[:, None], len(segments) - 3
    )
    output, output_offsets = to_byte_buffer(
        segments_and_sentinels.take(indices.ravel())
    )
    return from_byte_buffer(output, output_offsets[:: layouts.shape[1]])


def restore_original_text(
    examples: DataFrame,
    output: str = "output",
    form: str = "form",
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add ``restored``, the original text rebuilt from only ``output`` and ``form``, or null for an unknown form."""

    def substring_between(start_token: str, end_token: str) -> str:
        return f"substring_index(substring_index({ident(output)}, {literal(end_token)}, 1), {literal(start_token)}, -1)"

    prefix, middle, suffix = astuple(sentinels)
    middle_sql = f"substring_index({ident(output)}, {literal(middle)}, -1)"
    return examples.withColumn(
        "restored",
        expr(f"""CASE {ident(form)}
        WHEN '{PLAIN}' THEN {ident(output)}
        WHEN '{PSM}' THEN {substring_between(prefix, suffix)} || {middle_sql} || {substring_between(suffix, middle)}
        WHEN '{SPM}' THEN {substring_between(prefix, middle)} || {middle_sql} || {substring_between(suffix, prefix)}
    END"""),
    )
