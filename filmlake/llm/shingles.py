"""Word shingling and signature generation. Two similar texts always share at least one signature.

Prefix filtering sorts all shingles from rare to frequent, so that similar sets must overlap in a short
prefix. A frequent shingle in that prefix produces too many candidate pairs, so shingles are grouped into
frequency classes and those in class k are indexed as k-combinations. The prefix is extended to compensate
(Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local similarity search for unstructured text", 2016).
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_HASHES = np.empty(0, np.uint64)
# Classes are split into hash buckets that average at least this many of a set's shingles each.
# Combinations never span buckets, so their number is linear in the size of the set.
_SHINGLES_PER_RANGE = 3


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. Shingles are n-grams of ``shingle_words``
    words; a shorter text yields a single shingle of all its words.

    A shingle's *level* is ``ceil(log2(document frequency))``. Shingles up to the first level in
    ``class_levels`` are indexed individually, those up to the second in pairs, and so on. These
    cutoffs affect only performance, not results.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    class_levels: tuple[int, ...] = (5, 10)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie above 0 and not above 1"
            )

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit hashes of a text's shingles in ascending order."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        shingle_hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            shingle_hashes = (
                shingle_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
            )
        shingle_hashes.sort()
        return shingle_hashes[run_start_mask(shingle_hashes)]

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        numerator, denominator = self.threshold.as_integer_ratio()
        if not left or denominator * min(len(left), len(right)) < numerator * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return denominator * overlap >= numerator * (len(left) + len(right) - overlap)

    def signatures(self, hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Return the signatures of a shingle set, given its sorted hashes and their levels.

        A matching set can lack at most ``max_missing`` of these shingles. Level 0 shingles occur in no
        other text, so they count against that budget without being indexed, and most texts exit early
        with no signatures. Rare shingles get even signatures. An odd signature may be shared by any
        number of texts.
        """
        size = len(hashes)
        num_unique = size - np.count_nonzero(levels)
        max_missing = size - math.ceil(size * self.threshold) - num_unique
        if max_missing < 0 or not size:
            return _EMPTY_HASHES
        order = np.argsort(levels, kind="stable")[num_unique:]
        hashes = hashes[order]
        combination_sizes = np.searchsorted(self.class_levels, levels[order]) + 1
        num_rare = np.count_nonzero(combination_sizes == 1)
        if num_rare > max_missing:
            return hashes[: max_missing + 1] << 1

        # Both sets must use the same buckets, so emit signatures for every possible size of the larger set.
        signature_arrays = []
        for size_bits in range(
            size.bit_length(), math.floor(size / self.threshold).bit_length() + 1
        ):
            num_buckets = max(2 ** (size_bits - 1) // _SHINGLES_PER_RANGE, 1)
            combination_hashes, is_sufficient = _prefix_combinations(
                hashes[num_rare:],
                combination_sizes[num_rare:],
                max_missing - num_rare,
                num_buckets,
            )
            signature_arrays.append(
                combination_hashes * _HASH_MULTIPLIER + np.uint64(size_bits)
            )
            if not is_sufficient:
                # Fall back to plain prefixes, which still overlap when both sets have too few combinations.
                signature_arrays.append(hashes[num_rare : max_missing + 1])
        return np.append(
            hashes[:num_rare] << 1, np.unique(np.concatenate(signature_arrays) | 1)
        )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def _prefix_combinations(
    hashes: np.ndarray,
    combination_sizes: np.ndarray,
    max_missing: int,
    num_buckets: int,
) -> tuple[np.ndarray, bool]:
    """Hash the combinations of the shortest prefix in which one survives removing any ``max_missing`` shingles.

    Eliminating every k-combination in a group of n shingles takes n - k + 1 removals. Returns the hashes
    and whether such a prefix exists. If it doesn't, all combinations of the full set are returned.
    """
    groups = combination_sizes * num_buckets + (hashes % np.uint64(num_buckets)).astype(
        np.int64
    )
    order = np.lexsort((hashes, groups))
    hashes = hashes[order]
    combination_sizes = combination_sizes[order]
    groups = groups[order]
    rank_in_group = np.arange(len(groups)) - np.searchsorted(groups, groups) + 1
    prefix_length = (
        np.searchsorted(np.cumsum(rank_in_group >= combination_sizes), max_missing + 1)
        + 1
    )
    is_sufficient = prefix_length <= len(groups)
    hashes = hashes[:prefix_length]
    combination_sizes = combination_sizes[:prefix_length]
    groups = groups[:prefix_length]

    # Each iteration extends every combination with each subsequent shingle in its group.
    results = []
    combination_hashes = hashes
    last_indices = np.arange(len(hashes))
    for k in range(2, combination_sizes.max() + 1):
        num_extensions = (
            np.searchsorted(groups, groups[last_indices], side="right")
            - last_indices
            - 1
        )
        last_indices = np.repeat(
            last_indices + 1 + num_extensions - np.cumsum(num_extensions),
            num_extensions,
        ) + np.arange(num_extensions.sum())
        combination_hashes = (
            np.repeat(combination_hashes, num_extensions) * _HASH_MULTIPLIER
            + hashes[last_indices]
        )
        results.append(combination_hashes[combination_sizes[last_indices] == k])
    return np.concatenate(results), is_sufficient
