"""Language-independent style features for text quality scoring."""

from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa

from spinledger.llm.words import TokenizedTexts, group_sums, concat_ranges

_PUNCTUATION_CHARS = ".,;:'\"()-"

# Byte classes whose fraction of each text is used as a feature.
_BYTE_CLASSES = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    _PUNCTUATION_CHARS.encode(),
    b"!?",
    bytes(sorted(set(punctuation.encode()) - set(f"{_PUNCTUATION_CHARS}!?".encode()))),
    b"\n",
    b" \t",
)
_BYTE_CLASS_MATRIX = np.array(
    [[code in byte_class for byte_class in _BYTE_CLASSES] for code in range(256)], float
)

_REPEAT_NGRAM_SIZES = (1, 2, 5)
_SHORT_WORD, _LONG_WORD = 3, 15

# Number of hash bins for word frequencies, which come last in the feature vector.
WORD_BINS = 128


def extract_style_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text.

    Features cover word count, byte classes, word lengths, repetition and hashed word frequencies.
    """
    words = TokenizedTexts(texts)
    byte_counts = np.diff(words.offsets)
    word_counts = np.maximum(words.counts, 1)
    repetition_ratios = [
        ratio
        for n in _REPEAT_NGRAM_SIZES
        for ratio in _ngram_repetition_ratios(words, n)
    ]
    ratios = np.column_stack(
        [
            _grouped_histograms(words.data, byte_counts, 256)
            @ _BYTE_CLASS_MATRIX
            / byte_counts[:, None],
            group_sums(words.lengths <= _SHORT_WORD, words.bounds) / word_counts,
            group_sums(words.lengths >= _LONG_WORD, words.bounds) / word_counts,
            *repetition_ratios,
        ]
    )
    bins = words.hashes.view(np.int64) % WORD_BINS
    frequencies = (
        _grouped_histograms(bins, words.counts, WORD_BINS) / word_counts[:, None]
    )
    # Including both a ratio and its square root lets a linear model prefer mid-range values.
    return np.column_stack(
        [np.log1p(words.counts), ratios, np.sqrt(ratios), np.sqrt(frequencies)]
    )


def _grouped_histograms(
    bins: np.ndarray, group_sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return one histogram row per group of consecutive values."""
    flat_indices = np.repeat(np.arange(len(group_sizes)) * n_bins, group_sizes)
    flat_indices += bins
    return np.bincount(flat_indices, minlength=len(group_sizes) * n_bins).reshape(
        -1, n_bins
    )


def _ngram_repetition_ratios(
    words: TokenizedTexts, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fractions of each text's n-grams that repeat any n-gram and its most frequent one.

    First occurrences do not count as repeats.
    """
    ngram_counts = np.maximum(words.counts - n + 1, 0)
    ngram_starts = concat_ranges(words.bounds[:-1], ngram_counts)
    row_bits = len(ngram_counts).bit_length()
    row_keys = words.rows[ngram_starts].astype(np.uint64) << (64 - row_bits)
    ngram_keys, occurrences = np.unique(
        row_keys | words.span_hashes(ngram_starts, n) >> row_bits, return_counts=True
    )
    rows = (ngram_keys >> (64 - row_bits)).astype(np.int64)
    repeats = occurrences - 1
    max_repeats = np.zeros(len(ngram_counts), np.int64)
    np.maximum.at(max_repeats, rows, repeats)
    denominators = np.maximum(ngram_counts, 1)
    return (
        np.bincount(rows, repeats, len(ngram_counts)) / denominators,
        max_repeats / denominators,
    )
