"""Toxicity classifier based on multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is toxic. Each sentence gets a
logistic score from its word and stem features, and the document score is their noisy-or,
`1 - prod(1 - p)`. Training needs only document-level labels: maximising their likelihood also
learns which sentences are toxic. See Viola, Platt and Zhang, "Multiple instance boosting for object
detection" (2005).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessmart.llm.texts import (
    CodePointBatch,
    Words,
    decode_texts,
    list_array,
    factorize,
    batch_texts,
)
from accessmart.llm.training import LabelledSample, collect_labelled_sample

STEM_LENGTHS = range(3, 11)

# Minimum ratio of toxic to clean frequency for a feature to be a candidate.
MIN_LIFT = 3
MAX_FEATURES = 2000

_NO_FEATURE = 0
_BATCHES_PER_CHUNK = 8
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.3

_SCORE_SCHEMA = (
    "struct<score: double,"
    " sentences: array<struct<start: bigint, end: bigint, score: double, text: string>>>"
)


@dataclass(frozen=True)
class _Bags:
    """Columnar representation of texts split into sentences and words."""

    text_count: int
    features: np.ndarray  # Per distinct word: hashes of the word and its stems.
    word: np.ndarray  # Per word occurrence: row index into `features`.
    sentence: np.ndarray  # Per word occurrence: sentence index.
    text: np.ndarray  # Per sentence: text index.
    spans: np.ndarray  # Per sentence: start and end offsets within its text.

    @classmethod
    def of_run(cls, texts: Sequence[str]) -> "_Bags":
        batch = CodePointBatch(texts)
        words = Words.find(batch, str.isalnum)
        before_space = np.roll(batch.map(str.isspace, bool), -1)
        newline = batch.codes == ord("\n")
        stops = np.flatnonzero(
            batch.map(".!?".__contains__, bool) & before_space | newline
        )
        next_stop = stops[np.searchsorted(stops, words.starts)]
        is_first = np.diff(next_stop, prepend=-1) > 0
        starts = words.starts[is_first]
        ends = next_stop[is_first] + ~newline[next_stop[is_first]]
        text_ids = np.repeat(np.arange(len(texts)), batch.count_per_text(starts))
        word_ids, positions = factorize(words.hashes())
        spans = np.column_stack([starts, ends]) - batch.text_starts[text_ids, None]
        features = _word_features(words.take(positions))
        return cls(
            len(texts), features, word_ids, np.cumsum(is_first) - 1, text_ids, spans
        )

    @classmethod
    def of_sample(cls, texts: Sequence[str]) -> "_Bags":
        # Batches share most of their words, so merge a few at a time to limit duplicates in memory.
        chunks = batched(batch_texts(texts), _BATCHES_PER_CHUNK)
        return reduce(
            cls.joined, (cls.joined(*map(cls.of_run, chunk)) for chunk in chunks)
        )

    @classmethod
    def joined(cls, *parts: "_Bags") -> "_Bags":
        columns = []
        num_words = 0
        num_sentences = 0
        num_texts = 0
        for part in parts:
            new_ids = (
                part.word + num_words,
                part.sentence + num_sentences,
                part.text + num_texts,
            )
            columns.append((part.features, *map(np.int32, new_ids), part.spans))
            num_words += len(part.features)
            num_sentences += len(part.text)
            num_texts += part.text_count
        features, word_ids, *other_columns = map(np.concatenate, zip(*columns))
        merged_ids, positions = factorize(features[:, 0].copy())
        return cls(num_texts, features[positions], merged_ids[word_ids], *other_columns)

    def occurrences(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and key index of every occurrence of a feature in sorted `keys`."""
        is_known = np.column_stack(
            [np.isin(column, keys) for column in self.features.T]
        )
        positions = np.flatnonzero(is_known.any(1)[self.word])
        row, column = np.nonzero(is_known[self.word[positions]])
        matched_keys = self.features[self.word[positions[row]], column]
        return self.sentence[positions[row]], np.searchsorted(keys, matched_keys)


def _word_features(words: Words) -> np.ndarray:
    lengths = words.ends - words.starts
    stems = (
        np.where(lengths >= size, words.hashes(size), _NO_FEATURE)
        for size in STEM_LENGTHS
    )
    # Invert whole-word hashes so they do not collide with the same prefix of a longer word.
    return np.column_stack([~words.hashes(), *stems])


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a sentence's log-odds are `bias` plus the `weights` of matching `keys`."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def assess(self, text: Column, sentence_threshold: float = 0.1) -> Column:
        """Return the text's `score` and the `sentences` scoring at least `sentence_threshold`.

        A sentence ends at a newline, or at `.`, `!` or `?` followed by whitespace. Its `start` and
        `end` are zero-based code point offsets. Nulls and texts with no words score 0.
        """

        @F.arrow_udf(_SCORE_SCHEMA)
        def assess_toxicity(texts: pa.Array) -> pa.Array:
            parts = [
                self._assess(batch, sentence_threshold)
                for batch in batch_texts(decode_texts(texts))
            ]
            return pa.concat_arrays(parts)

        return assess_toxicity(text.cast("string"))

    def _assess(
        self, texts: Sequence[str], sentence_threshold: float
    ) -> pa.StructArray:
        bags = _Bags.of_run(texts)
        sentence, feature = bags.occurrences(self.keys)
        log_odds = (
            np.bincount(sentence, self.weights[feature], len(bags.text)) + self.bias
        )
        # Hazards, -log(1 - p), turn the noisy-or into a sum. Subtract the baseline hazard of a
        # sentence with no features so that length alone cannot make a clean text score as toxic.
        hazards = np.logaddexp(0, log_odds) - np.logaddexp(0, self.bias)
        probs = -np.expm1(-hazards)
        flagged = np.flatnonzero(probs >= sentence_threshold)
        excerpts = [
            texts[bags.text[index]][slice(*bags.spans[index])] for index in flagged
        ]
        sentences = pa.StructArray.from_arrays(
            [*bags.spans[flagged].T, probs[flagged], pa.array(excerpts, pa.string())],
            ["start", "end", "score", "text"],
        )
        scores = 1 - np.exp(-np.bincount(bags.text, hazards, len(texts)))
        per_text = list_array(
            sentences, np.bincount(bags.text[flagged], minlength=len(texts))
        )
        return pa.StructArray.from_arrays([scores, per_text], ["score", "sentences"])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_docs: int = 4000,
    max_bytes: int = 8_000_000,
    sparsity: float = 4.5,
) -> ToxicityModel:
    """Train a toxicity model on `docs` (`doc_id`, `text`) with `labels` of 1 (toxic) or 0 (clean).

    Samples up to `max_docs` untruncated texts per label, totalling at most `max_bytes` per label.
    Features with a log-likelihood ratio below `sparsity` get a strong L1 penalty to avoid
    overfitting to rare words. With no toxic examples, every text scores 0.
    """
    return fit_noisy_or(
        collect_labelled_sample(docs, labels, label, max_docs, max_bytes), sparsity
    )


def fit_noisy_or(sample: LabelledSample, sparsity: float) -> ToxicityModel:
    """Fit the noisy-or model by maximising the likelihood of the document labels with Adam.

    Weights are constrained to be non-negative, so benign words cannot offset toxic ones.
    """
    is_toxic = sample.labels == 1
    bags = _Bags.of_sample(sample.texts) if is_toxic.any() else None
    if bags is None or not is_toxic[bags.text].any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
    keys, llr = _candidate_features(bags, is_toxic)
    sentence, feature = bags.occurrences(keys)
    sample_weights = sample.weights / sample.weights.min()
    l1_penalties = (sparsity / llr) ** 3

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        hazards = np.logaddexp(
            0, np.bincount(sentence, weights[feature], len(bags.text)) + bias
        )
        text_hazards = np.bincount(bags.text, hazards, len(is_toxic)).clip(1e-4, 50)
        text_grad = sample_weights * np.where(is_toxic, -1 / np.expm1(text_hazards), 1)
        sentence_grad = text_grad[bags.text] * -np.expm1(-hazards)
        feature_grad = np.bincount(feature, sentence_grad[sentence], len(keys))
        return np.append(feature_grad + l1_penalties, sentence_grad.sum())

    params = np.zeros(len(keys) + 1)
    params[-1] = np.log(
        sample_weights[is_toxic].sum() / sample_weights[bags.text].sum()
    )
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        grad = compute_gradient(params[:-1], params[-1])
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        params -= _LEARNING_RATE * (1 - step / (_TRAINING_STEPS + 1)) * direction
        params[:-1] = params[:-1].clip(0)
    is_active = params[:-1] > 0
    return ToxicityModel(keys[is_active], params[:-1][is_active], float(params[-1]))


def _candidate_features(
    bags: _Bags, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features most overrepresented in toxic documents.

    Returns the sorted feature keys and their log-likelihood ratios (LLR).
    """
    # Count each word once per document so repetition within one text cannot inflate its score.
    pairs = np.sort(bags.text[bags.sentence] * np.int64(len(bags.features)) + bags.word)
    text_ids, word_ids = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], len(bags.features)
    )
    in_toxic = is_toxic[text_ids]
    prior = in_toxic.sum() / (len(in_toxic) + 1)
    doc_freqs = [
        np.bincount(word_ids, mask, len(bags.features))
        for mask in (in_toxic, ~in_toxic)
    ]

    def select_by_lift(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, key_ids = np.unique(features, return_inverse=True)
        toxic, clean = (np.bincount(key_ids, freqs) + 1e-9 for freqs in doc_freqs)
        total = toxic + clean
        llr = toxic * np.log(toxic / total / prior) + clean * np.log(
            clean / total / (1 - prior)
        )
        has_lift = (toxic >= 2) & (toxic * (1 - prior) >= MIN_LIFT * clean * prior)
        is_candidate = has_lift & (llr > 0) & (keys != _NO_FEATURE)
        return keys[is_candidate], llr[is_candidate]

    keys, llr = map(np.concatenate, zip(*map(select_by_lift, bags.features.T)))
    top_indices = np.argsort(-llr, kind="stable")[:MAX_FEATURES]
    top_indices = top_indices[np.argsort(keys[top_indices])]
    return keys[top_indices], llr[top_indices]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` and the flagged `sentences` for every row, including duplicates.

    Null and empty texts score 0, and long texts are not truncated. Other columns are ignored.
    Empty input produces empty output.
    """
    scored = docs.select("doc_id", model.assess(F.col("text")).alias("found"))
    return scored.select("doc_id", "found.*")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows scoring below `threshold`, unchanged. Null and empty texts are kept."""
    return docs.filter(model.assess(F.col("text"))["score"] < threshold)
