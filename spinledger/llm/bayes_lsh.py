"""MinHash signatures, bands and the sequential Bayesian test, as they run inside one task.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012): signatures only prune, and whatever
survives is compared exactly.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from spinledger.llm.words import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    to_list_array,
    counts_to_offsets,
    group_sums,
    splitmix64,
    chunk_batches,
    concat_ranges,
)

HASHES_PER_BATCH = 32
BATCHES = 8

# The share of bands in which a pair right at the threshold collides.
_BAND_HIT_RATE = 1 / 3
_MAX_BAND_WIDTH = 16
_MAX_CELLS_PER_CHUNK = 1 << 16


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 64-bit shingle hashes of all texts, and the bounds between the texts."""
    words = TokenizedTexts(texts, lower=True)
    counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    lengths = np.repeat(np.minimum(words.counts, size), counts)
    shingles = splitmix64(
        words.span_hashes(concat_ranges(words.bounds[:-1], counts), lengths)
    )
    bounds = counts_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles), bool)
    is_new[1:] = shingles[1:] != shingles[:-1]
    is_new[bounds[:-1][counts > 0]] = True
    return shingles[is_new], counts_to_offsets(is_new)[bounds]


def posterior_tail_probability(threshold: float, compared: int) -> np.ndarray:
    """P(similarity >= threshold) for each number of matches among ``compared`` hashes.

    From a uniform prior the posterior is a beta distribution, whose tail is a binomial sum.
    """
    n, p = compared + 1, threshold
    return np.cumsum([math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)])


class BayesLsh:
    """Finds pairs at or above ``threshold``, missing each with at most ``miss_probability``.

    Half of that risk is spent on the bands and half on the pruning. They use different hash
    functions, so that colliding in a band is not counted as evidence a second time.
    """

    def __init__(self, threshold: float, shingle_words: int, miss_probability: float):
        if not (0 < threshold <= 1 and 0 < miss_probability < 1 and shingle_words > 0):
            raise ValueError(
                "Need 0 < threshold <= 1, 0 < miss_probability < 1 and some words."
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.shingle_words = shingle_words

        rate = min(threshold, 0.999)
        risk = miss_probability / 2
        self.band_width = min(
            max(round(math.log(_BAND_HIT_RATE, rate)), 1), _MAX_BAND_WIDTH
        )
        self.bands = math.ceil(math.log(risk, 1 - rate**self.band_width))
        # A pair at the threshold is pruned at most 1 / (1 - rate) times as often as the posterior
        # says, and it is looked at once per batch.
        doubt = risk * (1 - rate) / BATCHES
        self.least_matches = [
            int(
                np.searchsorted(
                    posterior_tail_probability(rate, batch * HASHES_PER_BATCH), doubt
                )
            )
            for batch in range(1, BATCHES + 1)
        ]

        banded = self.bands * self.band_width
        factors = (
            splitmix64(np.arange(1, banded + BATCHES * HASHES_PER_BATCH + 1)).astype(
                np.uint32
            )
            | 1
        )
        self._band_factors = factors[:banded]
        self._test_factors = factors[banded:]

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text the size of its set, a 128-bit digest of the set, and its band keys."""
        for piece in chunk_batches(batches):
            shingles, bounds = hash_shingles(piece["text"], self.shingle_words)
            sizes = np.diff(bounds)
            keys = self.band_keys(shingles, bounds[:-1][sizes > 0])
            yield pa.record_batch(
                {
                    "doc_id": piece["doc_id"],
                    "n_shingles": sizes,
                    "digest_a": group_sums(shingles, bounds).view(np.int64),
                    "digest_b": group_sums(splitmix64(shingles), bounds).view(np.int64),
                    "buckets": to_list_array(
                        keys.ravel(), counts_to_offsets((sizes > 0) * self.bands)
                    ),
                }
            )

    def link(
        self, texts: pa.Array, labels: np.ndarray, sides: np.ndarray
    ) -> np.ndarray:
        """For each of some texts with words, the first row that links connect it with.

        Rows with equal ``labels`` are known to be connected and rows with equal ``sides`` are not
        compared. A pair is only looked at while it is unconnected, and no pair is kept.
        """
        shingles, bounds = hash_shingles(texts, self.shingle_words)
        keys = self.band_keys(shingles, bounds[:-1])
        signatures = self.signatures(shingles, bounds[:-1])
        codes, distinct = pd.factorize(shingles)
        holder = np.full(len(distinct), -1)
        sizes = np.diff(bounds)

        _, first_rows, label_numbers = np.unique(
            labels, return_index=True, return_inverse=True
        )
        roots = first_rows[label_numbers]
        for row in range(1, len(roots)):
            others = np.flatnonzero(
                (roots[:row] != roots[row]) & (sides[:row] != sides[row])
            )
            others = others[(keys[others] == keys[row]).any(axis=1)]
            others = self.survivors(signatures, row, others)
            holder[codes[bounds[row] : bounds[row + 1]]] = row
            # The likeliest partner goes first, since a link with it often connects all the rest.
            for turn in (others[:1], others[1:]):
                turn = turn[roots[turn] != roots[row]]
                if turn.size:
                    is_shared = (
                        holder[codes[concat_ranges(bounds[turn], sizes[turn])]] == row
                    )
                    shared = group_sums(is_shared, counts_to_offsets(sizes[turn]))
                    linked = turn[
                        self._reaches(shared, sizes[turn] + sizes[row] - shared)
                    ]
                    joined = np.append(roots[linked], roots[row])
                    renamed = np.arange(len(roots))
                    renamed[joined] = joined.min()
                    roots = renamed[roots]
        return roots

    def survivors(
        self, signatures: np.ndarray, row: int, others: np.ndarray
    ) -> np.ndarray:
        """Those ``others`` that no batch of hashes rules out for ``row``, the likeliest first."""
        matches = np.zeros(len(others), np.int64)
        for batch, least in enumerate(self.least_matches):
            if not others.size:
                break
            hashes = signatures[
                :, batch * HASHES_PER_BATCH : (batch + 1) * HASHES_PER_BATCH
            ]
            matches += (hashes[others] == hashes[row]).sum(axis=1)
            others = others[matches >= least]
            matches = matches[matches >= least]
        return others[np.argsort(-matches)]

    def band_keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = _minhash_signatures(shingles, starts, self._band_factors)
        scrambled = splitmix64(hashes + self._band_factors * np.uint64(GOLDEN_GAMMA))
        return (
            scrambled.reshape(-1, self.bands, self.band_width)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _minhash_signatures(shingles, starts, self._test_factors)

    def _reaches(self, shared: np.ndarray, united: np.ndarray) -> np.ndarray:
        return shared * self.threshold.denominator >= united * self.threshold.numerator


def _minhash_signatures(
    shingles: np.ndarray, starts: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """One row per set. Each odd factor permutes the odd 32-bit numbers, which are random here."""
    values = shingles.astype(np.uint32) | 1
    signatures = np.empty((len(starts), len(factors)), np.uint32)
    step = _MAX_CELLS_PER_CHUNK // (len(values) + 1) + 1
    for first in range(0, len(factors), step):
        permuted = factors[first : first + step, None] * values
        signatures[:, first : first + step] = np.minimum.reduceat(
            permuted, starts, axis=1
        ).T
    return signatures
