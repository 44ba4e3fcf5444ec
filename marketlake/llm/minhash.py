"""MinHash signatures, LSH banding, and sequential Bayesian pruning of candidates.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012): signatures are compared one batch
at a time, and a pair is dropped as soon as the posterior probability that it reaches the threshold
is small enough. The remaining pairs are compared exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

N_HASHES = 256
BATCH_HASHES = 32

_BLOCK_SHINGLES = 256


@dataclass(frozen=True)
class MinHashScheme:
    """Detect near-duplicates: texts whose shingle sets have at least `percent` Jaccard similarity.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    `shingle_words` words is a single shingle. The false negative rate at the threshold is about
    `miss_probability`, split evenly between banding and pruning, and far lower for more similar
    pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_probability: float = 1e-5

    def __post_init__(self):
        if not 10 <= self.percent < 100:
            raise ValueError("The similarity must be from 10 to 99 percent")

    @cached_property
    def band_shape(self) -> tuple[int, int]:
        """The band count and width, using the widest bands that meet the false negative budget."""
        log_miss_budget = math.log(self.miss_probability / 2)
        shapes = (
            (log_miss_budget / math.log1p(-((self.percent / 100) ** width)), width)
            for width in range(BATCH_HASHES, 0, -1)
        )
        valid_shapes = (
            (math.ceil(n), width)
            for n, width in shapes
            if math.ceil(n) * width <= N_HASHES
        )
        return next(valid_shapes, (N_HASHES, 1))

    @cached_property
    def min_matches(self) -> list[int]:
        """The minimum number of matching hashes a pair needs after each batch to avoid pruning.

        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior for the
        similarity. Its mass above t equals the probability of at most m successes in n + 1 trials
        with success probability t.
        """
        t = self.percent / 100
        sample_sizes = range(BATCH_HASHES, N_HASHES + 1, BATCH_HASHES)
        prune_threshold = self.miss_probability / 2 / len(sample_sizes)

        def compute_posteriors(n: int):
            return accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )

        return [
            sum(posterior < prune_threshold for posterior in compute_posteriors(n))
            for n in sample_sizes
        ]

    @cached_property
    def _factors(self) -> np.ndarray:
        """Odd multipliers, each of which defines a permutation of the hash space."""
        seeds = (i.to_bytes(2, "little") for i in range(N_HASHES))
        return np.fromiter(map(xxh3_64_intdigest, seeds), np.uint64) | np.uint64(1)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        if not width:
            return word_hashes
        hashes = np.sort(np.correlate(word_hashes, self._factors[:width]))
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash of a non-empty set under each of `N_HASHES` permutations."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        factors = self._factors.astype(np.uint32)
        blocks = (
            values[i : i + _BLOCK_SHINGLES]
            for i in range(0, len(values), _BLOCK_SHINGLES)
        )
        return np.min(
            [np.multiply.outer(block, factors).min(axis=0) for block in blocks], axis=0
        )

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit key per band for one signature or for each row of a signature matrix."""
        n_bands, width = self.band_shape
        terms = signatures[..., : n_bands * width] * self._factors[: n_bands * width]
        return (
            terms.reshape(*signatures.shape[:-1], n_bands, width)
            .sum(axis=-1)
            .view(np.int64)
        )

    def survivors(
        self, query: np.ndarray, signatures: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune `candidates`, row indices into `signatures`, to those that may match `query`."""
        matches = np.zeros(len(candidates), int)
        for batch_no, min_matches in enumerate(self.min_matches):
            if not len(candidates):
                break
            batch = slice(batch_no * BATCH_HASHES, (batch_no + 1) * BATCH_HASHES)
            matches += (signatures[candidates, batch] == query[batch]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def are_alike(
        self, n_common: np.ndarray, query_size: int, candidate_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * n_common >= self.percent * (
            query_size + candidate_sizes - n_common
        )
