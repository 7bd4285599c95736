"""Build the skip-chain CRF graph used to label names and secrets in a batch of texts.

Tokens are alphanumeric runs. A token containing an uppercase letter or a digit is a *mention* and becomes
a node; all other tokens are treated as non-entities and only provide context. Chain edges connect adjacent
mentions. Skip edges connect mentions in the same text that match ignoring case and accents, at any distance
(Sutton and McCallum, "Collective segmentation and labeling of distant entities", 2004).
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from filmlake.llm.crf import Graph

# Whether each edge type only rewards label agreement. Order: within a phrase, across punctuation, skip.
ATTRACTIVE_EDGES = (False, False, True)

_LOWER, _UPPER, _DIGIT = 1, 2, 4
_LENGTH_BUCKETS = (2, 4, 8, 12, 16, 24)
# Separators allowed between the tokens of a single entity.
_JOINER_CHARS = " -_"
_BMP_SIZE = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Mentions:
    """Per-node arrays for ``graph``: the index of each mention's ``text``, its offsets in that text, and
    whether it ``continues`` the previous mention's phrase."""

    graph: Graph
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    continues: np.ndarray


def build_character_table() -> np.ndarray:
    """Build a lookup table with one column per Basic Multilingual Plane code point and three rows: character
    class, a case- and accent-insensitive random hash for token characters, and a random hash for punctuation.
    """
    characters = list(map(chr, range(_BMP_SIZE)))
    classes = np.array(
        [
            _DIGIT if c.isdecimal() else _UPPER if c.isupper() else c.isalpha()
            for c in characters
        ]
    )
    normalized = [
        ord(unicodedata.normalize("NFD", c.lower())[0]) % _BMP_SIZE for c in characters
    ]
    hashes = np.random.RandomState(0).randint(1, 2**32, _BMP_SIZE, np.uint32)
    is_punctuation = (classes == 0) & ~np.isin(
        np.arange(_BMP_SIZE), list(map(ord, _JOINER_CHARS))
    )
    return np.array(
        [classes, hashes[normalized] * (classes > 0), hashes * is_punctuation],
        np.uint32,
    )


def find_mentions(texts: Sequence[str], char_table: np.ndarray) -> Mentions:
    """Return the mentions of all texts as a single graph. No edge or feature crosses a text boundary."""
    # Pad each text with two lowercase tokens per side so its boundary tokens get the same context in any batch.
    padding = "\n" + "x\n" * 2
    text_offsets = np.cumsum(
        [len(padding), *(len(text) + len(padding) for text in texts)]
    )
    encoded = padding.join(["", *texts, ""]).encode("utf-32-le")
    classes, char_hashes, punct_hashes = char_table.take(
        np.frombuffer(encoded, np.uint32), axis=1, mode="clip"
    )
    starts, ends = np.flatnonzero(np.diff(classes > 0)).reshape(-1, 2).T + 1
    shape = np.bitwise_or.reduceat(classes, starts)
    word_hashes = np.add.reduceat(
        char_hashes * (np.roll(char_hashes, 1) >> 7 | 1), starts, dtype=np.uint32
    )
    punct_after = np.add.reduceat(punct_hashes, starts, dtype=np.uint32)
    text_ids = np.repeat(
        np.arange(-1, len(texts)),
        np.diff([0, *np.searchsorted(starts, text_offsets[:-1]), len(starts)]),
    )
    word_keys = text_ids << 32 | word_hashes

    mention_idx = np.flatnonzero(shape > _LOWER)
    skip_edges, is_first = _build_skip_edges(word_keys[mention_idx])
    adjacent = (np.diff(mention_idx, prepend=-2) == 1) & (
        word_hashes[mention_idx] != word_hashes[mention_idx - 1]
    )
    continues = adjacent & (punct_after[mention_idx - 1] == 0)
    chain_edges = [
        (dst - 1, dst)
        for dst in map(np.flatnonzero, (continues, adjacent & ~continues))
    ]

    lowercase_keys = np.sort(word_keys[shape == _LOWER])
    occurs_lowercase = (
        lowercase_keys.take(
            np.searchsorted(lowercase_keys, word_keys[mention_idx]), mode="clip"
        )
        == word_keys[mention_idx]
    )
    mention_shape = shape[mention_idx] * 8 + classes[starts[mention_idx]]
    templates = [
        (
            mention_shape,
            np.searchsorted(
                _LENGTH_BUCKETS, ends[mention_idx] - starts[mention_idx], side="right"
            ),
        ),
        (mention_shape, is_first),
        (mention_shape, occurs_lowercase),
        (word_hashes[mention_idx],),
        (mention_shape, punct_after[mention_idx - 1]),
        (mention_shape, punct_after[mention_idx]),
        (word_hashes[mention_idx - 1],),
        (word_hashes[mention_idx - 1], punct_after[mention_idx - 1]),
        (word_hashes[mention_idx - 1], shape[mention_idx] >= _DIGIT),
        (word_hashes[mention_idx - 2], word_hashes[mention_idx - 1]),
    ]
    features = np.array(
        [
            _hash_features(template_id, parts)
            for template_id, parts in enumerate(templates, 1)
        ]
    )
    offset = text_offsets[text_ids[mention_idx]]
    return Mentions(
        Graph(features, [*chain_edges, skip_edges]),
        text_ids[mention_idx],
        starts[mention_idx] - offset,
        ends[mention_idx] - offset,
        continues,
    )


def _build_skip_edges(
    word_keys: np.ndarray,
) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Return edges from each word's first mention to its later mentions, and a mask of first mentions.

    Connecting all pairs would be quadratic for frequent words. A star topology keeps any two mentions of a
    word within two hops, and forms a cycle with the chain edges wherever a phrase repeats.
    """
    _, first_indices, group_ids = np.unique(
        word_keys, return_index=True, return_inverse=True
    )
    is_first = first_indices[group_ids] == np.arange(len(word_keys))
    return (first_indices[group_ids[~is_first]], np.flatnonzero(~is_first)), is_first


def _hash_features(template_id: int, parts: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.full(len(parts[0]), template_id, np.uint64)
    for part in parts:
        hashes = hashes * _HASH_MULTIPLIER + part.astype(np.uint64)
    return hashes
