"""Dense features for toxicity classification, and the lexicon used to compute them.

The lexicon is learned from labels. A term is a word or a stem (its first few bytes), and is
included when it is much more frequent in toxic documents than in others. A stem is counted once per
distinct word that starts with it in a document. The lexicon stores out-of-fold weights, so a
training document's label does not leak into its own features.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.batches import (
    counts_to_offsets,
    hash_slices,
    apply_in_chunks,
    to_list_array,
)
from returnrisk.llm.words import Words, build_byte_mask

FOLDS = 5
STEM_BYTES = range(4, 9)
MAX_LEXICON_TERMS = 100_000
# A term's weight is the log of a conservative estimate of its lift in toxic documents.
MIN_WEIGHT, STRONG_WEIGHT = 2.0, 3.5
NEAR_WORDS = 5
SECOND_PERSON = (
    "you your yours yourself yourselves u ur du dich dir dein deine euch tu toi te ton ta tes vous "
    "votre tú ti tus usted ustedes vosotros"
)
# Leetspeak characters and the letters they replace.
DISGUISES, DISGUISED = "013457@$", "oieastas"

FEATURES = (
    *(
        f"{terms}_{measure}"
        for terms in ("word", "stem")
        for measure in ("density", "strong_density", "strong_hits", "top_weight")
    ),
    "unmasked_density",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "length",
)

_IS_UPPER = build_byte_mask(string.ascii_uppercase)
_IS_LETTER = build_byte_mask(string.ascii_letters)
_IS_PUNCTUATION = build_byte_mask(string.punctuation)
_IS_EXCLAMATION = build_byte_mask("!?")
_IS_OBFUSCATION_CHAR = build_byte_mask(f"{DISGUISES}*#")
_DEOBFUSCATION_TABLE = np.frombuffer(
    bytes.maketrans(DISGUISES.encode(), DISGUISED.encode()), np.uint8
)
_PREFILTER_BITS = 20


class Lexicon(NamedTuple):
    """Sorted term hashes, a prefilter on their low bits, and term weights.

    ``weights`` has one out-of-fold column per fold, followed by a column fitted on all folds.
    """

    terms: np.ndarray
    sieve: np.ndarray
    weights: np.ndarray

    @classmethod
    def learn(cls, examples: DataFrame, max_terms: int = MAX_LEXICON_TERMS) -> Lexicon:
        """Build a lexicon of the highest-weighted terms.

        ``examples`` is a materialized DataFrame with ``text``, ``toxic`` and ``fold``.
        """
        cell = (2 * F.col("fold") + F.col("toxic")).alias("cell")
        cell_counts = (F.count_if(F.col("cell") == index) for index in range(2 * FOLDS))
        counts = F.array(*cell_counts).alias("counts")
        doc_counts = F.lit(examples.select(cell).agg(counts).first()[0])

        def count_out_of_fold(cells: Column, fold: int, label: int) -> Column:
            return sum(
                cells[2 * other + label] for other in range(FOLDS) if other != fold
            )

        def compute_weight(fold: int) -> Column:
            clean, toxic = (
                count_out_of_fold(F.col("counts"), fold, label) for label in (0, 1)
            )
            total_clean, total_toxic = (
                count_out_of_fold(doc_counts, fold, label) + 1 for label in (0, 1)
            )
            lift = (toxic - F.sqrt(toxic)) / total_toxic / ((clean + 1) / total_clean)
            return F.when(F.log(lift) >= MIN_WEIGHT, F.log(lift)).otherwise(0.0)

        term_array = apply_in_chunks(_extract_terms, F.col("text"), "array<long>")
        terms = examples.select(cell, term_array.alias("terms"))
        top_terms = (
            terms.select("cell", F.explode("terms").alias("term"))
            .groupBy("term")
            .agg(counts)
            .filter(count_out_of_fold(F.col("counts"), FOLDS, 1) > 1)
            .select(
                "term", F.array(*map(compute_weight, range(FOLDS + 1))).alias("weights")
            )
            .filter(F.array_max("weights") > 0)
            .orderBy(F.array_max("weights").desc(), "term")
            .take(max_terms)
        )
        top_terms.sort()
        hashes = np.array([row["term"] for row in top_terms], np.int64)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[hashes & (len(prefilter) - 1)] = True
        return cls(
            hashes,
            prefilter,
            np.reshape([row["weights"] for row in top_terms], (-1, FOLDS + 1)),
        )

    def weigh(self, terms: np.ndarray, folds: np.ndarray) -> np.ndarray:
        """Look up each term's out-of-fold weight, or 0 if it is not in the lexicon."""
        candidates = np.flatnonzero(self.sieve[terms & (len(self.sieve) - 1)])
        indices = np.minimum(
            self.terms.searchsorted(terms[candidates]), len(self.terms) - 1
        )
        weights = np.zeros(len(terms))
        is_known = self.terms[indices] == terms[candidates]
        weights[candidates] = self.weights[indices, folds[candidates]] * is_known
        return weights


def compute_dense_features(
    lexicon: Lexicon, texts: pa.Array, folds: np.ndarray
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Use fold ``FOLDS`` for texts unseen in training."""
    words = Words.normalized(texts)
    raw_words = Words.as_typed(texts)
    text_indices = words.owners()
    word_counts = np.maximum(words.counts(), 1)
    word_hashes = _word_terms(words)
    word_folds = folds[text_indices]
    word_weights = lexicon.weigh(word_hashes, word_folds)
    stem_weights = np.zeros(len(word_hashes))
    for word_indices, stems in _stem_terms(words, np.arange(len(word_hashes))):
        np.maximum.at(
            stem_weights, word_indices, lexicon.weigh(stems, word_folds[word_indices])
        )

    columns = []
    for weights in (word_weights, stem_weights):
        hits = np.flatnonzero(weights)
        total_weight = np.bincount(text_indices[hits], weights[hits], len(texts))
        strong_hits = np.bincount(
            text_indices[hits], weights[hits] >= STRONG_WEIGHT, len(texts)
        )
        top_weight = np.zeros(len(texts))
        np.maximum.at(top_weight, text_indices[hits], weights[hits])
        columns += [
            total_weight / word_counts,
            strong_hits / word_counts,
            strong_hits,
            top_weight,
        ]

    is_second_person = np.isin(
        word_hashes, _word_terms(Words.normalized(pa.array([SECOND_PERSON])))
    )
    toxic_indices = np.flatnonzero(
        np.maximum(word_weights, stem_weights) >= STRONG_WEIGHT
    )
    window_start = np.maximum(
        toxic_indices - NEAR_WORDS, words.bounds[text_indices[toxic_indices]]
    )
    window_end = np.minimum(
        toxic_indices + NEAR_WORDS + 1, words.bounds[text_indices[toxic_indices] + 1]
    )
    second_person_cumsum = counts_to_offsets(is_second_person)
    is_targeted = second_person_cumsum[window_end] > second_person_cumsum[window_start]
    targeted_hits = np.bincount(text_indices[toxic_indices], is_targeted, len(texts))

    is_letter = _IS_LETTER.take(raw_words.data)
    is_obfuscated = _IS_OBFUSCATION_CHAR.take(raw_words.data) & np.roll(is_letter, -1)
    byte_counts = np.diff(raw_words.byte_bounds)
    columns += [
        _deobfuscated_weight(lexicon, raw_words, np.flatnonzero(is_obfuscated), folds)
        / word_counts,
        words.total(is_second_person) / word_counts,
        targeted_hits,
        *(
            raw_words.count_bytes(byte_mask.take(raw_words.data)) / byte_counts
            for byte_mask in (_IS_UPPER, _IS_PUNCTUATION, _IS_EXCLAMATION)
        ),
        raw_words.count_bytes(is_obfuscated) / word_counts,
        np.log1p(words.counts()),
    ]
    return np.column_stack(columns)


def _deobfuscated_weight(
    lexicon: Lexicon,
    raw_words: Words,
    obfuscated_offsets: np.ndarray,
    folds: np.ndarray,
) -> np.ndarray:
    """Decode the obfuscated words and sum their lexicon weights per text."""
    word_indices = np.unique(
        raw_words.starts.searchsorted(obfuscated_offsets, "right") - 1
    )
    slices = zip(
        raw_words.starts[word_indices], raw_words.lengths[word_indices], strict=True
    )
    decoded = [
        _DEOBFUSCATION_TABLE[raw_words.data[start : start + size]].tobytes()
        for start, size in slices
    ]
    words = Words.normalized(pa.array(decoded, pa.string()))
    text_indices = (
        raw_words.bounds.searchsorted(word_indices[words.owners()], "right") - 1
    )
    return np.bincount(
        text_indices, lexicon.weigh(_word_terms(words), folds[text_indices]), len(folds)
    )


def _word_terms(words: Words) -> np.ndarray:
    return words.hashes().view(np.int64)


def _stem_terms(
    words: Words, indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stem length, yield the indices and stem hashes of selected words that exceed it."""
    for length in STEM_BYTES:
        indices = indices[words.lengths[indices] > length]
        hashes = hash_slices(
            words.data, words.starts[indices], np.full(len(indices), length)
        )
        yield indices, ~hashes.view(np.int64)


def _extract_terms(texts: pa.Array) -> pa.Array:
    """Return the hashes of each text's distinct words and of their stems."""
    words = Words.normalized(texts)
    text_indices = words.owners()
    word_hashes = _word_terms(words)
    unique_indices = np.unique(word_hashes + text_indices, return_index=True)[1]
    term_groups = [
        (unique_indices, word_hashes[unique_indices]),
        *_stem_terms(words, unique_indices),
    ]
    word_indices, terms = map(np.concatenate, zip(*term_groups, strict=True))
    order = np.argsort(word_indices)
    return to_list_array(
        text_indices[word_indices[order]], len(texts), pa.array(terms[order])
    )
