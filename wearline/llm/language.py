"""Language identification with error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1 values. One linear classifier per bit is trained on hashed character n-grams.
The predicted language is the one whose codeword is nearest to the classifier outputs under loss-weighted decoding
(Escalera, Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting Output Codes", 2010).
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    isnotnull,
    lit,
    map_from_arrays,
)

from wearline.functions.sql import ident
from wearline.llm.batches import (
    annotate,
    to_python_bytes,
    to_byte_buffer,
    to_contiguous_array,
)
from wearline.llm.tables import hash_fraction, sampling_rate
from wearline.plans.segments import top_n_per_group

UNDETERMINED = "und"
LETTER = r"\pL"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 13
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Maps every non-letter ASCII character to a space.
LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else 32
    for byte in range(256)
)
# Up to this many languages, use an exhaustive code with one bit per binary split of the languages.
EXHAUSTIVE_LANGUAGES = 6
RANDOM_CODE_TRIALS = 50
TRAINING_STEPS = 600
BATCH_ROWS = 32
LEARNING_RATE = 8.0
MOMENTUM = 0.9
# Inverse softmax temperature: scales differences in mean loss to log-odds.
SHARPNESS = 4.0


def ngram_profiles(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a unit-norm vector per text: the square roots of the relative frequencies of its hashed UTF-8 n-grams."""
    for text in to_python_bytes(pc.utf8_lower(texts)):
        letters = np.frombuffer(
            b" " + text.translate(LETTERS_ONLY_TABLE) + b" ", np.uint8
        )
        letters = letters[
            np.append(True, (letters[1:] != 32) | (letters[:-1] != 32))
        ].astype(np.uint32)
        ngrams = [letters]
        for length in range(1, MAX_NGRAM_LENGTH):
            ngrams.append(ngrams[-1][:-1] << 8 | letters[length:])
        buckets = np.concatenate(ngrams) * HASH_MULTIPLIER >> (32 - FEATURE_BITS)
        yield np.sqrt(
            np.bincount(buckets, minlength=1 << FEATURE_BITS).astype(np.float32)
            / len(buckets)
        )


def generate_codewords(num_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Return one +1/-1 codeword per language, using the exhaustive code or the best-separated of several random ones."""
    if num_languages <= EXHAUSTIVE_LANGUAGES:
        split_masks = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 1.0 - 2.0 * (split_masks >> np.arange(num_languages)[:, None] & 1)
    balanced_code = np.tile(
        1.0 - 2.0 * (np.arange(num_languages)[:, None] % 2),
        math.ceil(10 * math.log2(num_languages)),
    )
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(RANDOM_CODE_TRIALS)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


@dataclass(frozen=True)
class LanguageIdModel:
    """A fitted language identification model.

    Attributes:
        languages: Language labels in ascending order.
        code: Code matrix with one codeword per language.
        weights: N-gram weights, with one column per bit.
        trust: Decoding weights: each bit's accuracy per language, normalized to sum to 1 for each language.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of classifier margins to language probabilities by softmax over negative codeword losses."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        losses = (
            positive_loss @ (self.trust * (self.code > 0)).T
            + negative_loss @ (self.trust * (self.code < 0)).T
        )
        odds = np.exp(SHARPNESS * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_id_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    sample_size: int = 4000,
    seed: int = 0,
) -> LanguageIdModel:
    """Fit a model on labelled rows that contain a letter. If there are none, the model always predicts ``und``.

    The classifiers are trained on a stratified sample of full texts, with ``sample_size`` split evenly across languages
    and at least one text each. Sampling is hash-based, so the fit does not depend on row order or partitioning.
    """
    labelled = docs.selectExpr(
        f"STRING({ident(text)}) AS text", f"STRING({ident(language)}) AS language"
    )
    labelled = labelled.filter(isnotnull("language") & col("text").rlike(LETTER))
    # Count distinct texts so that a heavily duplicated text does not dominate its language's sample.
    distinct_counts = dict(
        labelled.groupBy("language").agg(approx_count_distinct("text")).collect()
    )
    languages = tuple(sorted(distinct_counts))
    rng = np.random.default_rng(seed)
    code = generate_codewords(len(languages), rng)
    if not code.size:
        return LanguageIdModel(
            languages, code, np.zeros((1 << FEATURE_BITS, 0), np.float32), code
        )

    quota = max(1, sample_size // len(languages))
    rates = map_from_arrays(
        lit(list(distinct_counts)),
        lit([sampling_rate(quota, count) for count in distinct_counts.values()]),
    )
    candidates = (
        labelled.withColumn("lot", hash_fraction("text"))
        .filter(col("lot") < rates[col("language")])
        .distinct()
    )
    sample = (
        annotate(
            top_n_per_group(candidates, ["language"], "lot", quota),
            "text",
            "profile binary",
            lambda texts: [
                [
                    profile.astype(np.float16).tobytes()
                    for profile in ngram_profiles(texts)
                ]
            ],
            keep=["language", "lot"],
        )
        .toArrow()
        .sort_by([("language", "ascending"), ("lot", "ascending")])
    )
    profiles = (
        to_byte_buffer(to_contiguous_array(sample["profile"]))[0]
        .view(np.float16)
        .reshape(len(sample), -1)
    )
    labels = pc.index_in(sample["language"], pa.array(languages)).to_numpy()

    weights = _fit_bit_classifiers(profiles, code[labels], rng)
    margins = np.stack([profile.astype(np.float32) @ weights for profile in profiles])
    correct_counts = np.ones_like(code)
    np.add.at(correct_counts, labels, margins * code[labels] > 0)
    return LanguageIdModel(
        languages,
        code,
        weights,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def _fit_bit_classifiers(
    profiles: np.ndarray, target_bits: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Fit one logistic regression per bit, vectorized across bits, using stochastic gradient descent with momentum."""
    weights = np.zeros((profiles.shape[1], target_bits.shape[1]), np.float32)
    velocity = np.zeros_like(weights)
    for step in range(TRAINING_STEPS):
        batch_indices = rng.integers(len(profiles), size=BATCH_ROWS)
        inputs = profiles[batch_indices].astype(np.float32)
        targets = target_bits[batch_indices].astype(np.float32)
        residuals = targets * np.exp(-np.logaddexp(0, targets * (inputs @ weights)))
        velocity = MOMENTUM * velocity + inputs.T @ residuals / BATCH_ROWS
        weights += LEARNING_RATE * (1 - step / TRAINING_STEPS) * velocity
    return weights


def identify_languages(
    docs: DataFrame,
    model: LanguageIdModel,
    text: str = "text",
    min_score_gap: float = 0.2,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. Texts that are null, empty or
    have no letters get ``und`` with score 0 and are flagged as ambiguous. Ties go to the language that sorts first.
    Texts are never truncated, and duplicate rows get identical results. Columns in ``keep`` (default: all) are passed
    through unless replaced by an output column of the same name.
    """

    def predict_batch(texts: pa.Array) -> tuple:
        if not model.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        has_letter = (
            pc.match_substring_regex(texts, LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        margins = np.stack(
            [profile @ model.weights for profile in ngram_profiles(texts)]
        )
        # Column 0 represents "undetermined" and is the argmax only when all other probabilities are masked to zero.
        probabilities = np.pad(
            model.decode(margins) * has_letter[:, None], ((0, 0), (1, 0))
        )
        second_score, top_score = np.sort(probabilities, axis=1)[:, -2:].T
        predictions = pa.array([UNDETERMINED, *model.languages]).take(
            probabilities.argmax(axis=1)
        )
        return (
            predictions,
            top_score,
            ~has_letter | (top_score - second_score < min_score_gap),
        )

    return annotate(
        docs,
        text,
        "lang_pred string, score double, ambiguous boolean",
        predict_batch,
        keep,
    )
