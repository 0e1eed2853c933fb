"""Batches of texts as NumPy arrays of bytes, words and hashes, for use inside tasks."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks work on about this much text at a time, or on one text if it is longer.
CHUNK_BYTES = 1 << 19
_BYTES_PER_ROW = 256

# Which bytes belong to words: all but white space, or only letters, digits and non-ASCII ones.
NOT_SPACE = bytes(not bytes([code]).isspace() for code in range(256))
NOT_PUNCTUATION = bytes(code > 127 or bytes([code]).isalnum() for code in range(256))

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive stretches of whole texts that hold about ``max_bytes`` each."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    firsts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*firsts.tolist(), len(texts)])
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches cut by the size of their ``text``, so that memory does not depend on the rows."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], max_bytes)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one scrambling of 64-bit numbers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where groups of these sizes begin when laid end to end, and where the last one ends."""
    return np.cumulative_sum(counts, include_initial=True)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges of ``counts`` numbers from ``starts``, one after another."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sums of whole numbers between consecutive bounds; 0 for an empty group."""
    return np.diff(counts_to_offsets(values)[bounds])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


class TokenizedTexts:
    """The words of some texts.

    ``data`` holds the UTF-8 of the texts, each followed by a space and beginning at its entry of
    ``offsets``. Words are numbered through all texts: word ``w`` is ``data[starts[w]:ends[w]]``,
    and text ``t`` has the ``counts[t]`` words from ``bounds[t]`` on.
    """

    def __init__(
        self, texts: pa.Array, lower: bool = False, alphabet: bytes = NOT_SPACE
    ):
        nothing, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        spaced = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), nothing, space, null_handling="replace"
        )
        _, offsets, content = spaced.buffers()
        self.offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        # Trailing spaces let eight bytes be loaded from any place.
        raw = content[: int(self.offsets[-1])].to_pybytes() + b" " * 8
        raw = raw.lower() if lower else raw
        self.data = np.frombuffer(raw, np.uint8)[:-8]
        self.in_word = np.frombuffer(raw.translate(alphabet), bool)[:-8]
        self._octets = np.ndarray(len(self.data), "<u8", raw, strides=1)

        edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts, self.ends = np.ascontiguousarray(edges.reshape(-1, 2).T)
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def heads(self) -> np.ndarray:
        """The first eight bytes of each word as a number, its first byte the lowest."""
        return self._load(self.starts, self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = splitmix64(
            self.heads + self.lengths.astype(np.uint64) * np.uint64(GOLDEN_GAMMA)
        )
        long = np.flatnonzero(self.lengths > 8)
        more = (self.lengths[long] - 1) // 8
        word = np.repeat(long, more)
        skipped = 8 * concat_ranges(1, more)
        tails = self._load(self.starts[word] + skipped, self.lengths[word] - skipped)
        hashes[long] = splitmix64(
            hashes[long]
            + group_sums(
                splitmix64(tails + splitmix64(skipped)), counts_to_offsets(more)
            )
        )
        return hashes

    def span_hashes(
        self, firsts: np.ndarray, lengths: np.ndarray | int, base: int = GOLDEN_GAMMA
    ) -> np.ndarray:
        """Rabin-Karp hashes of the runs of ``lengths`` words that begin at the words ``firsts``.

        A run's hash is the polynomial of its word hashes at an odd ``base``, modulo 2**64. It is
        the difference of two prefix sums shifted back to the origin, so any length costs the same.
        """
        prefixes = counts_to_offsets(self.hashes * _powers(base, len(self.starts)))
        inverses = _powers(pow(base, -1, 2**64), len(self.starts))
        return (prefixes[firsts + lengths] - prefixes[firsts]) * inverses[firsts]

    def _load(self, places: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._octets[places] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
