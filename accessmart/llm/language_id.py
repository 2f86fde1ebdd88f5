"""Language identification with hyperdimensional vectors.

Each letter maps to a fixed random bipolar vector. A trigram is encoded by binding its letter
vectors, each rotated by position, and a text's profile bundles (sums) its trigram vectors. A
language's prototype bundles its training texts, and texts are assigned to the nearest prototype by
cosine similarity. See Joshi, Halseth and Kanerva, "Language geometry using random indexing" (2016).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessmart.llm.texts import (
    CodePointBatch,
    decode_texts,
    lower_code,
    factorize,
    batch_texts,
    splitmix64_finalize,
)

UNDETERMINED = "und"

# Prototypes are shipped to every task, so more distinct labels than this is treated as an error.
MAX_LANGUAGES = 2000

_SPACE = ord(" ")
_LARGEST_BYTE = 255


def letter_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a bit vector for each code point, where 0 encodes +1 and 1 encodes -1."""
    word_indices = np.arange(dimensions // 64, dtype=np.uint64)
    hashes = splitmix64_finalize(
        splitmix64_finalize(codes.astype(np.uint64))[:, None] + word_indices
    )
    return np.unpackbits(hashes.view(np.uint8), axis=1)


class _Trigrams:
    """Trigram ids for a batch of texts, lowercased and with non-letters collapsed to one space."""

    def __init__(self, texts: Sequence[str], dimensions: int) -> None:
        characters = CodePointBatch([f" {text}" for text in texts])
        codes = characters.map(
            lambda char: lower_code(char) if char.isalpha() else _SPACE, np.int32
        )
        keep_mask = (codes != _SPACE) | (np.roll(codes, 1) != _SPACE)
        keep_mask[characters.text_starts[:-1]] = True
        codes = codes[keep_mask]
        lengths = np.add.reduceat(keep_mask, characters.text_starts[:-1])
        letter_ids, positions = factorize(codes)
        vectors = letter_vectors(codes[positions], dimensions)
        self._dimensions = dimensions
        self._alphabet = len(positions)
        self._rotated = [
            np.packbits(np.roll(vectors, shift, 1), axis=1) for shift in (2, 1, 0)
        ]
        bigram_ids = (
            letter_ids[:-2].astype(np.int64) * self._alphabet + letter_ids[1:-1]
        )
        trigram_ids = bigram_ids * self._alphabet + letter_ids[2:]
        starts = np.cumsum(lengths) - lengths
        self.per_text = [
            trigram_ids[start:][: max(0, size - 2)]
            for start, size in zip(starts, lengths)
        ]

    def bundle(self, trigram_ids: np.ndarray) -> np.ndarray:
        """Sum the vectors of the given trigrams."""
        unique_ids, counts = np.unique(trigram_ids, return_counts=True)
        letter_ids = np.unravel_index(unique_ids, (self._alphabet,) * 3)
        first, second, third = (
            table.take(ids, 0) for table, ids in zip(self._rotated, letter_ids)
        )
        # XOR on the bit encoding is equivalent to multiplying the signs.
        vectors = first ^ second ^ third
        negative_counts = np.zeros(self._dimensions)
        # Splitting the counts into bit planes leaves only 0/1 sums, packed eight per machine word.
        for bit in range(int(counts.max(initial=0)).bit_length()):
            selected = vectors.compress(counts & (1 << bit), 0)
            for start in range(0, len(selected), _LARGEST_BYTE):
                unpacked = np.unpackbits(
                    selected[start : start + _LARGEST_BYTE], axis=1
                )
                negative_counts += (
                    unpacked.view(np.uint64).sum(0).view(np.uint8) * 2.0**bit
                )
        return len(trigram_ids) - 2 * negative_counts


def compute_profiles(texts: Sequence[str], dimensions: int) -> np.ndarray:
    """Return the profile vector of each text."""
    trigrams = _Trigrams(texts, dimensions)
    return np.array([trigrams.bundle(trigram_ids) for trigram_ids in trigrams.per_text])


def compute_combined_profile(texts: Sequence[str], dimensions: int) -> np.ndarray:
    """Return the sum of the texts' profiles, encoding each distinct trigram only once."""
    trigrams = _Trigrams(texts, dimensions)
    return trigrams.bundle(np.concatenate(trigrams.per_text))


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in alphabetical order and their L2-normalized prototypes."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, text: Column) -> Column:
        """Return the full text's `lang_pred` and its cosine similarity `score`, clipped at 0.

        Ties go to the first language. Null texts and texts without letters get `und` with a score
        of 0, as does every text if the model has no languages.
        """

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def identify_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._identify(chunk) for chunk in batch_texts(decode_texts(texts))]
            )

        return identify_language(text.cast("string"))

    def _identify(self, texts: Sequence[str]) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            vectors = compute_profiles(texts, self.prototypes.shape[1])
            has_letters = vectors.any(1)
            similarities = np.einsum(
                "td,ld->tl", _l2_normalize(vectors[has_letters]), self.prototypes
            )
            labels[has_letters] = np.array(self.languages, object)[
                similarities.argmax(1)
            ]
            scores[has_letters] = similarities.max(1).clip(0, 1)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def train_languages(docs_df: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Train one prototype per `lang` from every labelled `text` that contains a letter.

    Map-side aggregation keeps a dominant language from becoming a hot key. The sums are
    integer-valued, so they do not depend on partitioning. Rows are not deduplicated.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("the dimensions must be a multiple of 64")

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = decode_texts(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                total = sum(
                    compute_combined_profile(chunk, dimensions)
                    for chunk in batch_texts(texts)
                )
                if total.any():
                    columns = [
                        pa.repeat(language, dimensions),
                        np.arange(dimensions),
                        total,
                    ]
                    yield pa.record_batch(columns, ["lang", "axis", "total"])

    labelled_df = docs_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    language_sums = (
        labelled_df.mapInArrow(
            compute_partial_sums, "lang string, axis bigint, total double"
        )
        .groupBy("lang", "axis")
        .agg(F.sum("total").alias("total"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "total")))["total"].alias(
                "bundle"
            )
        )
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(language_sums) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} different values"
        )
    prototypes = (
        pc.list_flatten(language_sums["bundle"]).to_numpy().reshape(-1, dimensions)
    )
    return LanguageModel(
        tuple(language_sums["lang"].to_pylist()), _l2_normalize(prototypes)
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every input row, including duplicates.

    Null or empty texts get `und`, long texts are not truncated, and ties go to the first language.
    Other columns are ignored, and empty input gives an empty result.
    """
    predictions_df = docs_df.select(
        "doc_id", model.identify(F.col("text")).alias("found")
    )
    return predictions_df.select("doc_id", "found.*")
