"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes and trigrams, plus its entry in a lexicon built from all
training texts. Labels are only available per document, so the CRF learns its transitions from
concatenated segments of different documents. Forward-backward gives each word a distribution over
languages, and each document is assigned the language with the highest expected fraction of its words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_position,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from musterbook.errors import SetupError
from musterbook.llm import crf
from musterbook.llm.arrays import (
    LETTERS,
    TokenizedTexts,
    hash_to_buckets,
    factorize,
    find_sorted,
    build_packed_layout,
    load_bytes,
    offsets,
    segment_ids,
    concat_ranges,
    split_words,
    sum_rows_by_group,
)
from musterbook.llm.tasks import Texts, map_texts, filter_texts
from musterbook.llm.training import Adam, count_documents, select_top_keys

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Longer texts are split into equal-length chains for labelling, so nothing is truncated.
CHAIN_WORDS = 1024

_FEATURE_BITS = 17
_AFFIX_BYTES = (1, 2, 3, 4)
_CELLS_PER_BATCH = 1 << 21
# A lexicon entry encodes a word's most frequent language and that language's share, bucketed by these thresholds.
_PURITY_THRESHOLDS = (0.6, 0.8, 0.95)
_MIN_LEXICON_TEXTS = 3
_SPAN_TYPE = "struct<start_byte:bigint,end_byte:bigint,lang:string>"


@dataclass
class LanguageModel:
    """A fitted CRF. Its size is bounded by the lexicon size and the number of languages."""

    languages: list[str]
    lexicon_keys: np.ndarray
    lexicon_entries: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's code, the hashed features of the distinct words, and each feature's word code."""
        hashes = words.hashes()
        codes, unique_idx = factorize(hashes)
        starts = words.starts[unique_idx]
        lengths = words.lengths[unique_idx]
        scalar_features = [
            self.lexicon_entries[find_sorted(self.lexicon_keys, hashes[unique_idx])]
        ]
        for size in _AFFIX_BYTES:
            n_bytes = np.minimum(lengths, size)
            scalar_features += [
                load_bytes(words.data, starts, n_bytes),
                load_bytes(words.data, starts + lengths - n_bytes, n_bytes),
            ]
        families = enumerate([words.trigrams(unique_idx), *scalar_features])
        features = np.concatenate(
            [
                hash_to_buckets(values, _FEATURE_BITS, family)
                for family, values in families
            ]
        )
        return (
            codes,
            features,
            np.concatenate(
                [
                    segment_ids(lengths),
                    np.tile(np.arange(len(unique_idx)), len(scalar_features)),
                ]
            ),
        )

    def label_words(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's most likely language and each text's expected word count per language."""
        codes, features, feature_words = self.features(words)
        scores = np.stack(
            [
                np.bincount(feature_words, weights[features])
                for weights in self.weights.T
            ],
            axis=1,
        )
        counts = words.counts()
        n_chains = -(-counts // CHAIN_WORDS)
        text_idx = segment_ids(n_chains)
        starts = (
            words.bounds[text_idx]
            + concat_ranges(0, n_chains) * counts[text_idx] // n_chains[text_idx]
        )
        lengths = np.diff(starts, append=len(codes))
        labels = np.zeros(len(codes), np.int64)
        totals = np.zeros((len(counts), len(self.languages)))
        batch_size = _CELLS_PER_BATCH // (CHAIN_WORDS * len(self.languages))
        for batch_start in range(0, len(starts), batch_size):
            chains = build_packed_layout(
                lengths[batch_start : batch_start + batch_size]
            )
            word_idx = starts[batch_start + chains.sequence] + chains.step
            marginals = crf.compute_marginals(
                scores[codes[word_idx]], self.transitions, chains
            )
            labels[word_idx] = marginals.argmax(axis=1)
            totals += sum_rows_by_group(
                marginals, text_idx[batch_start + chains.sequence], len(counts)
            )
        return labels, totals

    def identify(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the predicted language, score and single-language spans of each text."""
        identifiable = _has_letter(texts) & (self.languages != [UNDETERMINED])
        words = split_words(
            [text if is_valid else b"" for text, is_valid in zip(texts, identifiable)],
            LETTERS,
        )
        labels, totals = self.label_words(words)
        predictions = np.where(
            identifiable,
            np.array(self.languages, object)[totals.argmax(axis=1)],
            UNDETERMINED,
        )
        return (
            predictions,
            np.minimum(totals.max(axis=1) / np.maximum(words.counts(), 1), 1),
            self._spans(words, labels),
        )

    def _spans(self, words: TokenizedTexts, labels: np.ndarray) -> pa.Array:
        text_idx = segment_ids(words.counts())
        run_keys = text_idx * len(self.languages) + labels
        first = np.flatnonzero(np.diff(run_keys, prepend=-1))
        last = np.flatnonzero(np.diff(run_keys, append=-1))
        text_offsets = words.origins[text_idx[first]]
        fields = {
            "start_byte": words.starts[first] - text_offsets,
            "end_byte": words.starts[last] + words.lengths[last] - text_offsets,
            "lang": pa.array(self.languages).take(labels[first]),
        }
        spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(np.searchsorted(first, words.bounds), spans)


def fit_language_model(
    examples: DataFrame,
    sample_documents: int = 500,
    sample_chars: int = 1000,
    lexicon_words: int = 50_000,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of ``examples``, skipping rows with no letters or a null language.

    The lexicon is built from all examples and keeps the ``lexicon_words`` most frequent words. The
    weights are fitted on a bounded, hash-based sample: ``sample_chars`` characters from each of about
    ``sample_documents`` distinct texts per language, with the total capped at ``sample_documents`` times
    the number of languages. With no examples, the model predicts ``und`` for every text.
    """
    examples = examples.filter(isnotnull("lang") & col("text").rlike(r"\p{L}")).select(
        "text", "lang"
    )
    agg_exprs = F.count("*").alias("texts"), approx_count_distinct("text").alias(
        "distinct"
    )
    lang_stats = (
        examples.groupBy("lang")
        .agg(*agg_exprs)
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise SetupError(
            f"a language model tells at most {MAX_LANGUAGES} languages apart"
        )
    languages = [row.lang for row in lang_stats] or [UNDETERMINED]
    n_classes = len(languages)
    examples = examples.select(
        "text", (array_position(lit(languages), col("lang")) - 1).alias("label")
    )
    doc_freq = aggregate(
        "counts", lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    doc_counts = count_documents(
        examples, n_classes, LETTERS, lambda words: [words.hashes()]
    )
    keys, counts = select_top_keys(
        doc_counts.filter(doc_freq >= _MIN_LEXICON_TEXTS),
        doc_freq,
        lexicon_words,
        n_classes,
    )
    entries = _build_lexicon_entries(
        counts / np.array([row.texts for row in lang_stats] or [1])
    )
    model = LanguageModel(
        languages,
        keys,
        entries,
        np.zeros((1 << _FEATURE_BITS, n_classes), np.float32),
        np.zeros((n_classes, n_classes)),
    )
    if n_classes > 1:
        fractions = [sample_documents / row.distinct for row in lang_stats]
        _fit_weights(
            model,
            *_sample_examples(
                examples, fractions, n_classes * sample_documents, sample_chars
            ),
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (that language's expected word fraction) and ``spans`` per row.

    A span is a maximal run of words with the same label, given as UTF-8 byte offsets. Null texts and
    texts with no letters get ``und``, score 0 and no spans. Ties go to the language that sorts first.
    Rows are scored independently, so duplicate rows and null ids pass through. Other columns are ignored.
    """
    return map_texts(
        docs,
        model.identify,
        f"lang_pred string, score double, spans array<{_SPAN_TYPE}>",
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any in the model) that score at least ``min_score``.

    If the model has no trained languages, only texts with no letters are dropped.
    """
    if model.languages == [UNDETERMINED]:
        return filter_texts(docs, _has_letter)

    def is_accepted(texts: Texts) -> np.ndarray:
        predictions, scores, _ = model.identify(texts)
        return (
            np.isin(predictions, languages or model.languages)
            & (predictions != UNDETERMINED)
            & (scores >= min_score)
        )

    return filter_texts(docs, is_accepted)


def _has_letter(texts: Texts) -> np.ndarray:
    strings = pa.array(texts, pa.large_binary()).view(pa.large_string())
    return pc.match_substring_regex(strings, r"\p{L}").to_numpy(zero_copy_only=False)


def _build_lexicon_entries(frequencies: np.ndarray) -> np.ndarray:
    """Encode each word's per-language relative frequencies as an entry, then append the out-of-vocabulary entry."""
    purity = np.searchsorted(
        _PURITY_THRESHOLDS, frequencies.max(axis=1) / frequencies.sum(axis=1)
    )
    return np.append(
        1 + frequencies.argmax(axis=1) * (len(_PURITY_THRESHOLDS) + 1) + purity, 0
    ).astype(np.uint64)


def _sample_examples(
    examples: DataFrame, fractions: list[float], max_rows: int, max_chars: int
) -> tuple[TokenizedTexts, np.ndarray]:
    """Collect a sample of text excerpts, stratified by label. Unsampled rows are dropped before the shuffle."""
    text_hash = xxhash64("text")
    sample_key = (text_hash / 2.0**64 + 0.5) / lit(fractions)[col("label")]
    start = (
        pmod(text_hash, greatest(length("text") - max_chars + 1, lit(1))).cast("int")
        + 1
    )
    excerpt = substring("text", start, max_chars).cast("binary").alias("text")
    sampled = (
        examples.filter(sample_key <= 1)
        .select(sample_key.alias("draw"), "label", excerpt)
        .distinct()
    )
    rows = sampled.orderBy("draw", "label").limit(max_rows).collect()
    return split_words([bytes(row.text) for row in rows], LETTERS), np.array(
        [row.label for row in rows]
    )


def _fit_weights(
    model: LanguageModel,
    words: TokenizedTexts,
    labels: np.ndarray,
    steps: int = 200,
    batch_size: int = 64,
    max_run_length: int = 16,
) -> None:
    """Maximise the likelihood of code-switched chains, each made of runs of words from two sampled texts."""
    rng = np.random.default_rng(0)
    counts = words.counts()
    if not counts.any():
        return
    codes, features, feature_words = model.features(words)
    used_buckets, features = np.unique(
        features[np.argsort(feature_words, kind="stable")], return_inverse=True
    )
    feature_counts = np.bincount(feature_words)
    feature_offsets = offsets(feature_counts)
    params = {
        "weights": np.zeros((len(used_buckets), len(model.languages))),
        "transitions": model.transitions,
    }
    optimizer = Adam(params, {"weights": 0.02, "transitions": 0.05}, steps)
    for _ in range(steps):
        text_idx = rng.choice(np.flatnonzero(counts), 2 * batch_size)
        run_lengths = np.minimum(
            rng.integers(1, max_run_length + 1, len(text_idx)), counts[text_idx]
        )
        lengths = run_lengths[::2] + run_lengths[1::2]
        chains = build_packed_layout(lengths)
        packed_idx = offsets(lengths)[chains.sequence] + chains.step
        batch_codes = codes[
            concat_ranges(
                words.bounds[text_idx]
                + rng.integers(counts[text_idx] - run_lengths + 1),
                run_lengths,
            )[packed_idx]
        ]
        active_features = features[
            concat_ranges(feature_offsets[batch_codes], feature_counts[batch_codes])
        ]
        word_idx = segment_ids(feature_counts[batch_codes])
        scores = sum_rows_by_group(
            params["weights"][active_features], word_idx, len(batch_codes)
        )
        score_grad, transition_grad = crf.gradients(
            scores,
            model.transitions,
            chains,
            labels[text_idx].repeat(run_lengths)[packed_idx],
        )
        weight_grad = (
            sum_rows_by_group(score_grad[word_idx], active_features, len(used_buckets))
            + 0.02 * params["weights"]
        )
        optimizer.descend({"weights": weight_grad, "transitions": transition_grad})
    model.weights[used_buckets] = params["weights"]
