"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

A small network predicts each masked word from the context on both sides. A document's score is the sum of the
log-probabilities of all its words. The network is trained on every position of the corpus itself, with gradients
aggregated by Spark; see ``descent``.

The network predicts in-vocabulary words directly, and a hash bucket for each rare (out-of-vocabulary) word. A word's
probability within its bucket comes from document frequencies. That table grows with the corpus, so scoring reads it
through a join; see ``lookups``.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from wearline.functions.sql import ident, to_aliased_columns
from wearline.llm.batches import (
    SLICE_SIZE,
    TokenizedTexts,
    annotate,
    from_byte_buffer,
    limit_arrow_batch_size,
    to_python_bytes,
    to_byte_buffer,
    find_run_starts,
    slices,
    to_contiguous_array,
)
from wearline.llm.descent import Adam, materialize_minibatches, aggregate_vector
from wearline.llm.lookups import lookup_counts
from wearline.llm.tables import top_k_by_count, stored
from wearline.plans.staging import materialize

# Number of hash buckets for out-of-vocabulary words. Each bucket seen in the corpus gets its own token.
WORD_GROUPS = 2048
# Token 0 covers all words in unseen buckets. Token -1, the last embedding, is the padding at both ends of a text.
RARE, EDGE = 0, -1
BYTE_PAIRS = 1 << 16
BRANCHING_FACTOR = 8
# Tokens are sorted by Huffman leaf in large chunks, then evaluated in batches that fit the CPU cache.
SORTED_AT_ONCE, COMPUTED_AT_ONCE = 1 << 21, 8192
# Much of the cost is per distinct word or per tree node, so larger text slices amortize it better.
TEXT_SLICE_SIZE = 4 * SLICE_SIZE
# A block holds one text slice's tokens for one training step. This many per file justifies the overhead of a task.
BLOCKS_PER_FILE = 80
# Mean gradients below this threshold are treated as noise.
GRADIENT_FLOOR = 1e-6
_BLOCK_SCHEMA = pa.schema({"batch": pa.int32(), "tokens": pa.binary()})
# Per-text results before the rare-word count lookup. The first row of a block stores ``keys`` and ``novelty`` for all
# distinct rare words in the block; each row's ``places`` holds the indices of its own rare words in those arrays.
_PREDICTION_SCHEMA = "row_id long, block long, n_tokens long, predicted double, places binary, keys binary, novelty binary"


def _byte_pairs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-encoded byte bigrams of the space-padded words, and the word index of each bigram."""
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(words.cast(pa.string()), " ", "")
    )
    return np.roll(data, 1).astype(np.int32) << 8 | data, np.repeat(
        np.arange(len(words)), np.diff(offsets)
    )


def _spelling_log_probs(words: pa.Array, bigram_log_probs: np.ndarray) -> np.ndarray:
    """Return each word's log-probability under the byte-bigram spelling model."""
    bigrams, word_indices = _byte_pairs(words)
    return np.bincount(word_indices, bigram_log_probs[bigrams], len(words))


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_bytes(words)), np.uint64, len(words)
    )


def _assign_word_groups(keys: np.ndarray) -> np.ndarray:
    return (keys % WORD_GROUPS).astype(np.int64)


def _scatter_add_rows(
    target: np.ndarray, indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add rows in place at indices that may repeat. Viewing column pairs as complex numbers updates two at once."""
    if target.shape[1] % 2 == 0:
        target, updates = (
            array.view(np.result_type(array, np.complex64))
            for array in (target, updates)
        )
    for column, values in zip(target.T, updates.T):
        np.add.at(column, indices, values)


@dataclass(frozen=True)
class HuffmanTree:
    """A Huffman tree over the tokens, for a hierarchical softmax (Morin and Bengio, 2005).

    Each node has ``BRANCHING_FACTOR`` branches, and more frequent tokens have shorter paths. Branch ``b`` of node ``n``
    has index ``n * BRANCHING_FACTOR + b``.

    Attributes:
        leaves: index of the branch that ends in each token.
        entries: index of each node's incoming branch. The last node is the root, and has none.
        shares: fraction of the total token weight in each subtree, by node and branch; 0 for an unused branch.
    """

    leaves: np.ndarray
    entries: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, weights: np.ndarray) -> HuffmanTree:
        n_nodes = max(math.ceil((len(weights) - 1) / (BRANCHING_FACTOR - 1)), 1)
        padded = np.pad(
            weights / weights.sum(),
            (0, n_nodes * (BRANCHING_FACTOR - 1) + 1 - len(weights)),
        )
        heap, merged = sorted(zip(padded.tolist(), range(len(padded)))), []
        for node in range(n_nodes):
            merged += [heapq.heappop(heap) for _ in range(BRANCHING_FACTOR)]
            heapq.heappush(
                heap,
                (
                    sum(prob for prob, _ in merged[-BRANCHING_FACTOR:]),
                    len(padded) + node,
                ),
            )
        probs, children = zip(*merged)
        branches = np.argsort(children).astype(np.min_scalar_type(len(children)))
        return cls(
            branches[: len(weights)],
            branches[len(padded) :],
            np.reshape(probs, (n_nodes, BRANCHING_FACTOR)),
        )

    @cached_property
    def paths(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The path from the root to each node: the nodes visited, and path-relative indices of the branches taken."""
        paths_by_node = {len(self.entries): ([len(self.entries)], [])}
        for node, branch in reversed(list(enumerate(self.entries.tolist()))):
            nodes, branches = paths_by_node[branch // BRANCHING_FACTOR]
            paths_by_node[node] = [*nodes, node], [
                *branches,
                len(branches) * BRANCHING_FACTOR + branch % BRANCHING_FACTOR,
            ]
        return [
            (np.array(nodes), np.array(branches, np.intp))
            for _, (nodes, branches) in sorted(paths_by_node.items())
        ]


@dataclass(frozen=True)
class WindowNetwork:
    """A masked-word predictor with context embeddings, one hidden layer and a hierarchical softmax output.

    Attributes:
        reach: number of context words on each side of the masked word.
        values: all parameters, flattened into one vector.
    """

    tree: HuffmanTree
    reach: int
    embedding: int
    hidden: int
    values: np.ndarray

    @classmethod
    def initial(
        cls, counts: np.ndarray, reach: int, embedding: int, hidden: int, seed: int
    ) -> WindowNetwork:
        """Initialize a network that predicts the unigram distribution of ``counts``, regardless of context."""
        tree = HuffmanTree.of(counts + 1.0)
        rng = np.random.default_rng(seed)
        network = cls(tree, reach, embedding, hidden, np.empty(0))
        network = replace(
            network, values=np.zeros(sum(map(math.prod, network._shapes())), np.float32)
        )
        embeddings, hidden_weights, _, output_weights = network.layers(network.values)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        np.log(
            tree.shares / tree.shares.sum(axis=1, keepdims=True),
            out=output_weights[:, :, -1],
            where=tree.shares > 0,
        )
        return network

    def _shapes(self) -> list[tuple[int, ...]]:
        embedding_shape = (len(self.tree.leaves) + 1, self.embedding)
        hidden_shape = (2 * self.reach * self.embedding, self.hidden)
        return [
            embedding_shape,
            hidden_shape,
            (self.hidden, 1),
            (*self.tree.shares.shape, self.hidden + 1),
        ]

    def layers(self, values: np.ndarray) -> list[np.ndarray]:
        """Return views of the embeddings, hidden weights, hidden biases and per-branch output weights (bias last)."""
        shapes = self._shapes()
        parts = np.split(values, np.cumsum([math.prod(shape) for shape in shapes[:-1]]))
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    @property
    def offsets(self) -> np.ndarray:
        """Positions of the context words relative to the masked word."""
        return np.delete(np.arange(-self.reach, self.reach + 1), self.reach)

    def spaced(
        self, tokens: np.ndarray, text_indices: np.ndarray, texts: int
    ) -> np.ndarray:
        """Concatenate the texts' tokens, with ``reach`` padding tokens after each text."""
        padded_tokens = np.full(len(tokens) + self.reach * texts, EDGE, self.token_type)
        padded_tokens[np.arange(len(tokens)) + self.reach * text_indices] = tokens
        return padded_tokens

    @property
    def token_type(self) -> np.dtype:
        return np.min_scalar_type(-len(self.tree.leaves))

    def hide_each(
        self, padded_tokens: np.ndarray, gradient: np.ndarray | None = None
    ) -> np.ndarray:
        """Mask each non-padding token in turn and return its log-probability; see ``log_probabilities``."""
        tokens = np.pad(padded_tokens, (self.reach, 0), constant_values=EDGE)
        log_probs = [np.empty(0)]
        for start in range(0, len(tokens), SORTED_AT_ONCE):
            positions = start + np.flatnonzero(
                tokens[start : start + SORTED_AT_ONCE] != EDGE
            )
            windows = np.column_stack(
                [tokens.take(positions + offset) for offset in self.offsets]
            )
            log_probs.append(
                self.log_probabilities(windows, tokens.take(positions), gradient)
            )
        return np.concatenate(log_probs)

    def log_probabilities(
        self,
        windows: np.ndarray,
        targets: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each target's log-probability given its window, adding the gradient of their sum to ``gradient``."""
        embeddings, hidden_weights, hidden_bias, output_weights = self.layers(
            self.values
        )
        embedding_grad, hidden_weight_grad, hidden_bias_grad, output_grad = (
            [None] * 4 if gradient is None else self.layers(gradient)
        )
        softmax = _HierarchicalSoftmax(self.tree, output_weights, output_grad)
        leaves = self.tree.leaves.take(targets)
        order = np.argsort(leaves, kind="stable")
        probs = np.empty(len(leaves))
        windows = windows.take(order, axis=0)
        for start in range(0, len(order), COMPUTED_AT_ONCE):
            batch_indices = order[start : start + COMPUTED_AT_ONCE]
            context = windows[start : start + COMPUTED_AT_ONCE].astype(np.intp).ravel()
            inputs = embeddings.take(context, axis=0).reshape(len(batch_indices), -1)
            state = np.ones((self.hidden + 1, len(batch_indices)), hidden_weights.dtype)
            np.tanh(hidden_weights.T @ inputs.T + hidden_bias, out=state[:-1])
            probs[batch_indices], delta = softmax.chances(
                state, leaves.take(batch_indices)
            )
            if gradient is not None:
                delta = delta[:-1] * (1 - state[:-1] ** 2)
                hidden_weight_grad += (delta @ inputs).T
                hidden_bias_grad += delta.sum(axis=1, keepdims=True)
                _scatter_add_rows(
                    embedding_grad,
                    context,
                    (delta.T @ hidden_weights.T).reshape(len(context), -1),
                )
        return np.log(probs)


class _HierarchicalSoftmax:
    """The output layer. Targets with the same parent node share a path and are evaluated together."""

    # Below this bound, exponentiating and summing a few logits does not overflow float32.
    SAFE_LOGIT = 80

    def __init__(
        self, tree: HuffmanTree, weights: np.ndarray, gradient: np.ndarray | None
    ) -> None:
        self._paths = tree.paths
        self._weights = weights.copy()
        self._gradient = gradient
        self._is_safe = np.abs(weights).sum(axis=2).max() < self.SAFE_LOGIT
        self._weights[tree.shares == 0, -1] = -1e30

    def chances(
        self, state: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's probability and, when training, the gradient of its log with respect to ``state``.

        ``leaves`` must be sorted, with one column of ``state`` per leaf.
        """
        leaf_probs = np.empty(len(leaves))
        state_grad = np.empty_like(state)
        nodes, branches = np.divmod(leaves.astype(np.intp), BRANCHING_FACTOR)
        for start, stop in pairwise([*find_run_starts(nodes).tolist(), len(nodes)]):
            path_nodes, path_branches = self._paths[nodes[start]]
            weights = self._weights[path_nodes].reshape(-1, len(state))
            node_state = state[:, start:stop]
            flat_scores = weights @ node_state
            scores = flat_scores.reshape(len(path_nodes), BRANCHING_FACTOR, -1)
            if not self._is_safe:
                scores -= scores.max(axis=1, keepdims=True)
            np.exp(flat_scores, out=flat_scores)
            scores *= 1 / scores.sum(axis=1, keepdims=True)
            leaf_indices = branches[start:stop], np.arange(stop - start)
            leaf_probs[start:stop] = (
                flat_scores[path_branches].prod(axis=0, dtype=np.float64)
                * scores[-1][leaf_indices]
            )
            if self._gradient is not None:
                flat_scores[path_branches] -= 1
                scores[-1][leaf_indices] -= 1
                self._gradient[path_nodes] -= (flat_scores @ node_state.T).reshape(
                    len(path_nodes), BRANCHING_FACTOR, -1
                )
                np.matmul(-weights.T, flat_scores, out=state_grad[:, start:stop])
        return leaf_probs, state_grad


@dataclass(frozen=True)
class Lexicon:
    """The word-to-token mapping. Its size is bounded, so it is serialized in task closures.

    Attributes:
        vocabulary: words with their own token ids, starting at 1. All other words are rare.
        spelling: byte-bigram log-probabilities, used as a backoff for words without informative counts.
        group_tokens: token id of each hash bucket of rare words.
        group_counts: total document frequency of the words in each bucket; at least 1.
        group_words: number of distinct words in each bucket; at least 1.
        group_masses: log of each bucket's probability mass under the spelling model.
    """

    vocabulary: pa.Array
    spelling: np.ndarray
    group_tokens: np.ndarray
    group_counts: np.ndarray
    group_words: np.ndarray
    group_masses: np.ndarray

    def tokenize(
        self, texts: pa.Array
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
        """Return the words, each occurrence's token id, and the indices and hash keys of the distinct rare words."""
        words = TokenizedTexts.of(pc.utf8_lower(texts))
        tokens = (
            1
            + pc.index_in(words.distinct.cast(pa.string()), self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        rare_indices = np.flatnonzero(tokens == RARE)
        keys = _hash_words(words.distinct.take(rare_indices))
        tokens[rare_indices] = self.group_tokens[_assign_word_groups(keys)]
        return words, tokens[words.codes], rare_indices, keys

    def novelty(self, words: pa.Array, buckets: np.ndarray) -> np.ndarray:
        """Return each word's log backoff pseudo-count under absolute discounting.

        Each rare word's document frequency is discounted by one, and the spelling model redistributes the discounted
        mass within its bucket.
        """
        log_probs = np.minimum(
            _spelling_log_probs(words, self.spelling) - self.group_masses[buckets], 0
        )
        return np.log(self.group_words)[buckets] + log_probs


@dataclass(frozen=True)
class MaskedModel:
    """A network and its lexicon. ``repeats`` maps a rare word's ``key`` to ``count``, its document frequency - 1."""

    network: WindowNetwork
    lexicon: Lexicon
    repeats: DataFrame


def fit_masked_model(
    docs: DataFrame,
    text: str = "text",
    vocabulary_size: int = 8100,
    reach: int = 2,
    embedding: int = 16,
    hidden: int = 32,
    steps: int = 64,
    learning_rate: float = 0.05,
    seed: int = 0,
) -> MaskedModel:
    """Build a lowercase vocabulary and train a masked language model on all documents.

    The most frequent words get their own tokens, with ties broken by byte order; the rest share hash-bucket tokens.
    Texts are hash-partitioned into ``steps`` minibatches and each word is masked once, so the weights are independent
    of row order and partitioning, up to rounding. Null and empty texts are ignored, duplicate rows each count, and an
    empty table yields a uniform spelling model.
    """
    texts_df = limit_arrow_batch_size(docs.selectExpr(f"STRING({ident(text)}) AS text"))
    counts, lexicon, repeats_df = _corpus_statistics(texts_df, vocabulary_size)
    initial_network = WindowNetwork.initial(counts, reach, embedding, hidden, seed)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_SLICE_SIZE):
            words, tokens, *_ = lexicon.tokenize(batch["text"])
            padded_tokens = initial_network.spaced(tokens, words.owners, len(batch))
            lengths = np.bincount(words.owners, minlength=len(batch))
            blocks = defaultdict(bytearray)
            for text_bytes, text_tokens in zip(
                to_python_bytes(batch["text"]),
                np.split(padded_tokens, np.cumsum(lengths + reach)),
            ):
                if len(text_tokens) > reach:
                    blocks[
                        xxhash.xxh3_64_intdigest(text_bytes, seed) % steps
                    ] += text_tokens.data
            yield pa.record_batch([list(blocks), list(blocks.values())], _BLOCK_SCHEMA)

    network, optimizer = initial_network, Adam()
    minibatches = materialize_minibatches(
        texts_df.mapInArrow(encode, from_arrow_schema(_BLOCK_SCHEMA)), BLOCKS_PER_FILE
    )
    for step, blocks in enumerate(minibatches):
        sums = aggregate_vector(
            blocks, len(network.values) + 1, partial(_add_gradient, network)
        )
        step_size = learning_rate * min(1, 2 * (1 - step / len(minibatches)))
        update = step_size * optimizer.direction(sums[:-1] / sums[-1], GRADIENT_FLOOR)
        network = replace(network, values=network.values + update)
    return MaskedModel(network, lexicon, repeats_df)


def _add_gradient(
    network: WindowNetwork, blocks: pa.RecordBatch, sums: np.ndarray
) -> None:
    """Accumulate the gradient over all masked tokens in ``sums[:-1]`` and the token count in ``sums[-1]``."""
    sums[-1] += len(
        network.hide_each(
            to_byte_buffer(blocks["tokens"])[0].view(network.token_type), sums[:-1]
        )
    )


def _corpus_statistics(
    texts_df: DataFrame, vocabulary_size: int
) -> tuple[np.ndarray, Lexicon, DataFrame]:
    """Compute the token counts and a ``MaskedModel``'s ``lexicon`` and ``repeats`` in one scan of the corpus."""

    def count_words_and_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_SLICE_SIZE):
            words = TokenizedTexts.of(pc.utf8_lower(batch["text"]))
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            bigrams, word_indices = _byte_pairs(words.distinct)
            bigram_counts = np.bincount(
                bigrams, counts[word_indices], BYTE_PAIRS
            ).astype(np.int64)
            doc_word_keys = np.sort(words.owners.astype(np.int64) << 32 | words.codes)
            doc_freqs = np.bincount(
                doc_word_keys[find_run_starts(doc_word_keys)] & 0xFFFFFFFF,
                minlength=len(counts),
            )
            for word, bigram, count, doc_freq in (
                (
                    words.distinct.cast(pa.string()),
                    pa.nulls(len(counts), pa.int64()),
                    counts,
                    doc_freqs,
                ),
                (
                    pa.nulls(BYTE_PAIRS, pa.string()),
                    np.arange(BYTE_PAIRS),
                    bigram_counts,
                    np.zeros_like(bigram_counts),
                ),
            ):
                yield pa.record_batch(
                    {"word": word, "pair": bigram, "count": count, "texts": doc_freq}
                ).filter(count > 0)

    partial_counts_df = texts_df.mapInArrow(
        count_words_and_bigrams, "word string, pair long, count long, texts long"
    )
    totals_df = stored(
        partial_counts_df.groupBy("word", "pair").agg(
            *to_aliased_columns(count="sum(count)", texts="sum(texts)")
        ),
        "counts",
    )
    word_counts = top_k_by_count(
        totals_df.where("word IS NOT NULL").select("word", "count"), vocabulary_size - 1
    )
    bigram_counts = np.zeros(BYTE_PAIRS)
    for bigram, count in (
        totals_df.where("pair IS NOT NULL").select("pair", "count").collect()
    ):
        bigram_counts[bigram] = count
    transitions = bigram_counts.reshape(256, 256)
    bigram_log_probs = (
        np.log((transitions + 0.1) / (transitions + 0.1).sum(axis=1, keepdims=True))
        .astype(np.float32)
        .ravel()
    )
    vocabulary = pa.array(list(word_counts), pa.string())
    rare_df = stored(
        _find_rare_words(
            totals_df.where("word IS NOT NULL").drop("pair"),
            vocabulary,
            bigram_log_probs,
        ),
        "rare-words",
    )
    occurrences, *bucket_stats = _group_statistics(
        rare_df, np.exp(_spelling_log_probs(vocabulary, bigram_log_probs)).sum()
    )
    is_seen = occurrences > 0
    bucket_tokens = np.where(
        is_seen, len(vocabulary) + np.cumsum(is_seen), RARE
    ).astype(np.int32)
    bucket_doc_freqs, bucket_sizes, masses = (
        np.where(is_seen, column, 1) for column in bucket_stats
    )
    return (
        np.array([0, *word_counts.values(), *occurrences[is_seen]]),
        Lexicon(
            vocabulary,
            bigram_log_probs,
            bucket_tokens,
            bucket_doc_freqs,
            bucket_sizes,
            np.log(masses),
        ),
        rare_df.where("texts > 1").selectExpr("key", "texts - 1 AS count"),
    )


def _find_rare_words(
    words_df: DataFrame, vocabulary: pa.Array, bigram_log_probs: np.ndarray
) -> DataFrame:
    """Return each out-of-vocabulary word's ``key``, ``group``, frequencies and spelling probability (``mass``)."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word"):
            keys = _hash_words(batch["word"])
            masses = np.exp(_spelling_log_probs(batch["word"], bigram_log_probs))
            counts = {name: batch[name] for name in ("count", "texts")}
            columns = {
                "key": keys.view(np.int64),
                "group": _assign_word_groups(keys),
                **counts,
                "mass": masses,
            }
            yield pa.record_batch(columns).filter(
                pc.invert(pc.is_in(batch["word"], vocabulary))
            )

    return words_df.mapInArrow(
        extract_rare_words, "key long, group long, count long, texts long, mass double"
    )


def _group_statistics(
    rare_df: DataFrame, vocabulary_mass: float
) -> tuple[np.ndarray, ...]:
    """Aggregate occurrences, document frequency, distinct words and spelling probability mass by hash bucket.

    The mass of words absent from the corpus is assumed to be uniformly distributed across buckets.
    """
    totals = np.zeros((WORD_GROUPS, 4))
    bucket_stats_df = rare_df.groupBy("group").agg(
        F.sum("count"), F.sum("texts"), F.count("*"), F.sum("mass")
    )
    for bucket, *sums in bucket_stats_df.collect():
        totals[bucket] = sums
    *counts, masses = totals.T
    return *counts, masses + max(1 - masses.sum() - vocabulary_mass, 1e-9) / WORD_GROUPS


def score_pseudo_likelihood(
    docs: DataFrame,
    model: MaskedModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_tokens``, the total ``pseudo_log_likelihood`` in nats, and the per-token ``mean_log_probability``.

    A rare word's log-probability is that of its bucket in context, plus that of the word within the bucket in the
    training corpus. The latter uses document frequency minus one, so a text cannot inflate its score by repeating its
    own words. Words seen in at most one document back off to the spelling model.

    Null and empty texts have no tokens, a sum of 0 and a null mean. Texts are never truncated, and identical texts and
    duplicate rows score the same up to rounding. Empty input yields empty output. The columns in ``keep`` (default:
    all) are passed through one shuffle; output columns replace input columns of the same name.
    """
    output_exprs = {
        "n_tokens": "n_tokens",
        "pseudo_log_likelihood": "predicted + counted",
        "mean_log_probability": "try_divide(predicted + counted, n_tokens)",
    }
    passthrough_cols = [
        name
        for name in (docs.columns if keep is None else keep)
        if name.lower() not in output_exprs
    ]
    aliases = {
        f"kept_{index}": ident(name) for index, name in enumerate(passthrough_cols)
    }
    predictions_df = materialize(
        annotate(
            docs.select(*to_aliased_columns(aliases, text=f"STRING({ident(text)})")),
            "text",
            _PREDICTION_SCHEMA,
            partial(_predict, model.network, model.lexicon),
            list(aliases),
            [monotonically_increasing_id()],
            TEXT_SLICE_SIZE,
        )
    )
    texts_by_block = predictions_df.select(
        "block", "row_id", "places", "novelty"
    ).groupBy("block")
    counts_by_block = lookup_counts(predictions_df, model.repeats).groupBy("block")
    numerators_df = texts_by_block.cogroup(counts_by_block).applyInArrow(
        _sum_log_numerators, "row_id long, counted double"
    )
    return (
        predictions_df.join(numerators_df, "row_id")
        .select(*aliases, *to_aliased_columns(output_exprs))
        .toDF(*passthrough_cols, *output_exprs)
    )


def _predict(
    network: WindowNetwork, lexicon: Lexicon, texts: pa.Array, row_ids: pa.Array
) -> tuple:
    """Compute the ``_PREDICTION_SCHEMA`` columns for one block.

    ``predicted`` already accounts for the denominators of the rare words' within-bucket probabilities.
    """
    words, tokens, rare_indices, keys = lexicon.tokenize(texts)
    order = np.argsort(keys)
    rare_indices, keys, buckets = (
        rare_indices[order],
        keys[order],
        _assign_word_groups(keys[order]),
    )
    key_index_by_word = np.full(len(words.distinct), -1, np.int32)
    key_index_by_word[rare_indices] = np.arange(len(rare_indices))
    key_indices = key_index_by_word[words.codes]
    text_indices = words.owners[key_indices >= 0]
    key_indices = key_indices[key_indices >= 0]

    log_probs = network.hide_each(network.spaced(tokens, words.owners, len(texts)))
    log_denominators = np.bincount(
        text_indices, np.log(lexicon.group_counts)[buckets][key_indices], len(texts)
    )
    partial_scores = np.bincount(words.owners, log_probs, len(texts)) - log_denominators
    log_backoff = lexicon.novelty(words.distinct.take(rare_indices), buckets).astype(
        np.float32
    )
    row_bounds = np.arange(len(texts) + 1)
    return (
        row_ids,
        pa.repeat(row_ids[0], len(texts)),
        np.bincount(words.owners, minlength=len(texts)),
        partial_scores.astype(np.float64),
        from_byte_buffer(
            key_indices.view(np.uint8),
            key_indices.itemsize * np.searchsorted(text_indices, row_bounds),
        ),
        *(
            from_byte_buffer(array.view(np.uint8), array.nbytes * (row_bounds > 0))
            for array in (keys, log_backoff)
        ),
    )


def _sum_log_numerators(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Sum the log numerators of the rare words' within-bucket probabilities for each text in a block."""
    counts = to_byte_buffer(to_contiguous_array(answers.sort_by("shard")["counts"]))[
        0
    ].view(np.int64)
    log_numerators = (
        to_byte_buffer(to_contiguous_array(texts["novelty"]))[0]
        .view(np.float32)
        .astype(np.float64)
    )
    np.log(counts + np.exp(log_numerators), out=log_numerators, where=counts > 0)
    data, offsets = to_byte_buffer(to_contiguous_array(texts["places"]))
    key_indices = data.view(np.int32)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(offsets) // key_indices.itemsize
    )
    sums = np.bincount(text_indices, log_numerators[key_indices], len(texts))
    return pa.table({"row_id": texts["row_id"], "counted": sums.astype(np.float64)})
