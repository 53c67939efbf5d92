"""Toxicity scoring with a bidirectional GRU over overlapping windows of a text.

A word's features are the mean embedding of its character trigrams, its word embedding, and lexicon
evidence for the word and its stem, computed from all labelled texts. A text gets its maximum window
score, so one toxic passage is not diluted by a long text. Labels are per document, so training
backpropagates only through each document's highest-scoring window (multiple-instance learning).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    greatest,
    isnotnull,
    lit,
    log,
    xxhash64,
)

from musterbook.llm import gru
from musterbook.llm.arrays import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    hash_to_buckets,
    factorize,
    find_sorted,
    build_packed_layout,
    load_bytes,
    mix64,
    offsets,
    segment_ids,
    concat_ranges,
    split_words,
    sum_rows_by_group,
)
from musterbook.llm.frames import broadcast_if_small
from musterbook.llm.tasks import (
    Texts,
    map_texts,
    select_id_and_text,
    map_columns,
    iter_slices,
)
from musterbook.llm.training import Adam, Parameters, count_documents, select_top_keys

WINDOW_WORDS = 128
STRIDE_WORDS = 96

_HIDDEN = 12
_CHARACTER_SIZE = 6
_WORD_SIZE = 4
_EMBEDDING_BITS = 13
_STEM_BYTES = 6
# Evidence is a word's log odds ratio, smoothed with this pseudocount, in excess of the noise floor.
_PRIOR_TEXTS, _NOISE_FLOOR = 10.0, 0.8
_LABEL_NOISE_RATE = 0.1
_WINDOWS_PER_BATCH = 384
_SAMPLED_WORD_BYTES = 64


@dataclass
class Lexicon:
    """Clean and toxic document frequencies for words and stems associated with toxicity."""

    keys: np.ndarray
    counts: np.ndarray
    toxic_share: float

    def evidence(
        self, keys: np.ndarray, held_out_label: int | None = None
    ) -> np.ndarray:
        """Return each key's evidence. Pass a training text's label as ``held_out_label`` to avoid target leakage."""
        clean_counts, toxic_counts = np.maximum(
            self.counts - (np.arange(2) == held_out_label), 0
        ).T
        scores = np.maximum(
            np.log(_odds_ratio(clean_counts, toxic_counts, self.toxic_share))
            - _NOISE_FLOOR,
            0,
        )
        return np.append(scores, 0).astype(np.float32)[find_sorted(self.keys, keys)]


class Windows(NamedTuple):
    """Word windows grouped by text. The windows of text ``i`` start at index ``bounds[i]``."""

    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


class _Spellings(NamedTuple):
    """Lexicon keys, byte lengths and trigram hash buckets for a set of distinct words."""

    keys: np.ndarray
    lengths: np.ndarray
    trigrams: np.ndarray

    def take(self, indices: np.ndarray) -> "_Spellings":
        lengths = self.lengths[indices]
        return _Spellings(
            self.keys[indices],
            lengths,
            self.trigrams[concat_ranges(offsets(self.lengths)[indices], lengths)],
        )

    def embed(self, network: Parameters) -> np.ndarray:
        trigram_sums = sum_rows_by_group(
            network["characters"][self.trigrams],
            segment_ids(self.lengths),
            len(self.lengths),
        )
        word_embeddings = network["words"][
            hash_to_buckets(self.keys[:, 0], _EMBEDDING_BITS)
        ]
        return np.hstack(
            [trigram_sums / self.lengths[:, None], word_embeddings], dtype=np.float32
        )

    def gradients(self, embedding_grad: np.ndarray) -> Parameters:
        trigram_grad = (
            embedding_grad[:, :_CHARACTER_SIZE] / self.lengths[:, None]
        ).repeat(self.lengths, axis=0)
        word_grad = embedding_grad[:, _CHARACTER_SIZE:]
        num_buckets = 1 << _EMBEDDING_BITS
        return {
            "characters": sum_rows_by_group(trigram_grad, self.trigrams, num_buckets),
            "words": sum_rows_by_group(
                word_grad,
                hash_to_buckets(self.keys[:, 0], _EMBEDDING_BITS),
                num_buckets,
            ),
        }


@dataclass
class ToxicityModel:
    """Lexicon and GRU weights. If training lacked either class, there is no network and the score is constant."""

    lexicon: Lexicon
    network: Parameters | None = None

    def score(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's score, window count and the word offset of its highest-scoring window."""
        words = split_words(texts, LETTERS_AND_DIGITS)
        windows = split_windows(words)
        window_scores = self._score_windows(words, windows)
        window_counts = np.diff(windows.bounds)
        top_windows = _top_k_indices(window_scores, windows.bounds)
        scores = np.zeros(len(texts))
        top_starts = np.ma.masked_all(len(texts), np.int64)
        scores[window_counts > 0], top_starts[window_counts > 0] = (
            window_scores[top_windows],
            windows.starts[top_windows],
        )
        return scores, window_counts, top_starts - words.bounds[:-1]

    def _score_windows(self, words: TokenizedTexts, windows: Windows) -> np.ndarray:
        if self.network is None or not len(windows.starts):
            return np.full(len(windows.starts), self.lexicon.toxic_share)
        codes, vocabulary = _factorize_words(words)
        inputs = np.hstack(
            [vocabulary.embed(self.network), self.lexicon.evidence(vocabulary.keys)]
        )
        logits = []
        for batch_start in range(0, len(windows.starts), _WINDOWS_PER_BATCH):
            layout = build_packed_layout(
                windows.lengths[batch_start : batch_start + _WINDOWS_PER_BATCH]
            )
            packed_codes = codes[
                windows.starts[batch_start + layout.sequence] + layout.step
            ]
            logits.append(
                gru.ForwardPass(
                    self.network, inputs.take(packed_codes, axis=0), layout
                ).logits
            )
        return gru.sigmoid(np.concatenate(logits))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_label: int = 2000,
    max_windows_per_doc: int = 2,
    max_lexicon_size: int = 50_000,
    steps: int = 200,
) -> ToxicityModel:
    """Train on the ``docs`` with a ``toxic`` value of 0 or 1 in ``labels``, taking the maximum if there are several.

    The lexicon is built from all labelled texts and keeps the top ``max_lexicon_size`` entries. The
    network is trained on a bounded sample: up to ``max_docs_per_label`` texts per label, selected
    by hash, and the ``max_windows_per_doc`` windows with the most evidence from each text.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1) & isnotnull("doc_id"))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label")
    )
    examples = select_id_and_text(docs).join(broadcast_if_small(valid_labels), "doc_id")
    toxic_share = examples.agg(avg("label")).first()[0] or 0.0
    if toxic_share in (0, 1):
        return ToxicityModel(
            Lexicon(np.empty(0, np.uint64), np.empty((0, 2)), toxic_share)
        )
    max_odds_ratio = _odds_ratio(
        greatest(col("counts")[0] - 1, lit(0)), col("counts")[1], toxic_share
    )
    doc_counts = count_documents(examples, 2, LETTERS_AND_DIGITS, _lexicon_keys).filter(
        log(max_odds_ratio) > _NOISE_FLOOR
    )
    lexicon = Lexicon(
        *select_top_keys(doc_counts, max_odds_ratio, max_lexicon_size, 2), toxic_share
    )
    bags = _sample_bags(
        docs, examples, lexicon, max_docs_per_label, max_windows_per_doc
    )
    return ToxicityModel(
        lexicon, _fit_network(bags, lexicon, steps) if all(bags) else None
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), ``n_windows`` and ``worst_word`` (start of the top window).

    A text that is null or has no words scores 0 and has no windows. Ties go to the first window. Rows are
    scored independently, so duplicate rows and null ids pass through. Other columns are ignored.
    """
    return map_texts(
        docs, model.score, "score double, n_windows bigint, worst_word bigint"
    )


def split_windows(words: TokenizedTexts) -> Windows:
    """Split each text into overlapping windows that cover every word. The last window ends at the last word."""
    word_counts = words.counts()
    window_counts = np.minimum(word_counts, 1) - (
        np.minimum(WINDOW_WORDS - word_counts, 0) // STRIDE_WORDS
    )
    text_ids = segment_ids(window_counts)
    lengths = np.minimum(word_counts[text_ids], WINDOW_WORDS)
    starts = np.minimum(
        concat_ranges(0, window_counts) * STRIDE_WORDS, word_counts[text_ids] - lengths
    )
    return Windows(words.bounds[text_ids] + starts, lengths, offsets(window_counts))


def _odds_ratio(clean_counts, toxic_counts, toxic_share: float):
    return (toxic_counts / toxic_share + _PRIOR_TEXTS) / (
        clean_counts / (1 - toxic_share) + _PRIOR_TEXTS
    )


def _lexicon_keys(words: TokenizedTexts) -> list[np.ndarray]:
    return [
        words.hashes(),
        mix64(
            load_bytes(words.data, words.starts, np.minimum(words.lengths, _STEM_BYTES))
        ),
    ]


def _factorize_words(words: TokenizedTexts) -> tuple[np.ndarray, _Spellings]:
    """Return an integer code for each word and the vocabulary of distinct words that the codes index."""
    word_hashes, stem_hashes = _lexicon_keys(words)
    codes, unique_indices = factorize(word_hashes)
    keys = np.stack([word_hashes[unique_indices], stem_hashes[unique_indices]], axis=1)
    return codes, _Spellings(
        keys,
        words.lengths[unique_indices],
        hash_to_buckets(words.trigrams(unique_indices), _EMBEDDING_BITS),
    )


def _top_k_indices(values: np.ndarray, bounds: np.ndarray, k: int = 1) -> np.ndarray:
    """Return the indices of up to ``k`` largest values in each segment delimited by ``bounds``."""
    sizes = np.diff(bounds)
    return np.lexsort((-values, segment_ids(sizes)))[
        concat_ranges(bounds[:-1], np.minimum(sizes, k))
    ]


def _sample_bags(
    docs: DataFrame,
    examples: DataFrame,
    lexicon: Lexicon,
    max_docs_per_label: int,
    max_windows_per_doc: int,
) -> list[list[Texts]]:
    """Sample texts for each label and return each text as a bag of windows."""

    def select_top_windows(batches):
        for rows, texts in iter_slices(batches):
            words, labels = (
                split_words(texts, LETTERS_AND_DIGITS),
                rows["label"].to_numpy(),
            )
            (codes, vocabulary), windows = _factorize_words(words), split_windows(words)
            word_scores = np.array(
                [
                    (lexicon.evidence(vocabulary.keys, label) ** 2).sum(axis=1)
                    for label in (0, 1)
                ]
            )
            quantized_scores = np.rint(1000 * word_scores).astype(np.int64)
            prefix_sums = offsets(
                quantized_scores[labels.repeat(words.counts()), codes]
            )
            window_scores = (
                prefix_sums[windows.starts + windows.lengths]
                - prefix_sums[windows.starts]
            )
            top_windows = _top_k_indices(
                window_scores, windows.bounds, max_windows_per_doc
            )
            bags, ends = [[] for _ in texts], words.starts + np.minimum(
                words.lengths, _SAMPLED_WORD_BYTES
            )
            for text_id, window_id in zip(
                segment_ids(np.diff(windows.bounds))[top_windows], top_windows
            ):
                span = slice(
                    windows.starts[window_id],
                    windows.starts[window_id] + windows.lengths[window_id],
                )
                bags[text_id].append(
                    b" ".join(
                        words.data[start:end]
                        for start, end in zip(words.starts[span], ends[span])
                    )
                )
            yield labels, bags

    clean_sample, toxic_sample = (
        examples.filter(col("label") == label)
        .drop("text")
        .orderBy(xxhash64("doc_id"))
        .limit(max_docs_per_label)
        for label in (0, 1)
    )
    sampled_docs = select_id_and_text(docs).join(
        broadcast(clean_sample.union(toxic_sample)), "doc_id"
    )
    sampled_docs = sampled_docs.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    rows = sorted(
        map_columns(
            sampled_docs, select_top_windows, "label int, bag array<binary>"
        ).collect()
    )
    return [
        [row.bag for row in rows if row.label == label and row.bag] for label in (0, 1)
    ]


def _loss_gradient(probabilities: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of the log loss with respect to the logits, adjusted for label noise.

    Some toxic labels have no signal in the text. Without the adjustment the network would overfit to harmless words.
    """
    return probabilities - labels * probabilities / (
        probabilities + _LABEL_NOISE_RATE * (1 - probabilities)
    )


def _fit_network(
    bags: list[list[Texts]], lexicon: Lexicon, steps: int, bags_per_label: int = 16
) -> Parameters:
    """Train on class-balanced batches, then correct the bias by the prior log odds."""
    rng = np.random.default_rng(0)
    network = gru.init_network(_CHARACTER_SIZE + _WORD_SIZE + 2, _HIDDEN, rng)
    learning_rates = dict.fromkeys(network, 0.03) | {
        "characters": 0.003,
        "words": 0.001,
    }
    for name, embedding_dim in (("characters", _CHARACTER_SIZE), ("words", _WORD_SIZE)):
        network[name] = np.zeros((1 << _EMBEDDING_BITS, embedding_dim), np.float32)
    words = split_words(
        [window for label_bags in bags for bag in label_bags for window in bag],
        LETTERS_AND_DIGITS,
    )
    codes, vocabulary = _factorize_words(words)
    evidence = np.array([lexicon.evidence(vocabulary.keys, label) for label in (0, 1)])
    bag_sizes = np.array([len(bag) for label_bags in bags for bag in label_bags])
    window_lengths = words.counts()
    labels = np.arange(2).repeat(bags_per_label)
    optimizer = Adam(network, learning_rates, steps)
    for _ in range(steps):
        bag_ids = labels * len(bags[0]) + rng.integers(
            np.array([len(label_bags) for label_bags in bags])[labels]
        )
        window_ids = concat_ranges(offsets(bag_sizes)[bag_ids], bag_sizes[bag_ids])
        layout = build_packed_layout(window_lengths[window_ids])
        packed_codes = codes[words.bounds[window_ids][layout.sequence] + layout.step]
        unique_codes, inverse_indices = np.unique(packed_codes, return_inverse=True)
        batch_vocabulary = vocabulary.take(unique_codes)
        packed_labels = labels.repeat(bag_sizes[bag_ids])[layout.sequence]
        inputs = np.hstack(
            [
                batch_vocabulary.embed(network)[inverse_indices],
                evidence[packed_labels, packed_codes],
            ]
        )
        forward = gru.ForwardPass(network, inputs, layout, training=True)
        top_windows = _top_k_indices(forward.logits, offsets(bag_sizes[bag_ids]))
        logit_grad = np.zeros(len(window_ids))
        logit_grad[top_windows] = _loss_gradient(
            gru.sigmoid(forward.logits[top_windows]), labels
        )
        gradients, input_grad = forward.backward(logit_grad)
        optimizer.descend(
            gradients
            | batch_vocabulary.gradients(
                sum_rows_by_group(
                    input_grad[:, :-2], inverse_indices, len(unique_codes)
                )
            )
        )
    network["bias"] += np.log(lexicon.toxic_share / (1 - lexicon.toxic_share))
    return network
