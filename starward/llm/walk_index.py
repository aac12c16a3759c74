"""Locality-sensitive hashing for edit distance, over sliding windows of words.

The CGK embedding (Chakraborty et al., 2016) is a random walk over a sequence. Each step emits the
current word, and a random bit derived from the step and that word decides whether to advance. An
edit misaligns two walks until they resynchronize by chance, so a small edit distance gives a small
Hamming distance. Each hash table samples a few coordinates of one such embedding, as in Zhang and
Zhang, "EmbedJoin" (2017), and tables are added until recall on edited items reaches the target.
"""

import math
from typing import NamedTuple

import numpy as np

from starward.llm.words import sizes_to_offsets, offsets_to_parent_indices

# Longer items are hashed in parts. At least one part has an edit rate no higher than the item's.
_MAX_PART_LENGTH = 64
# Parts share tables if their sizes are within this ratio.
_SIZE_RATIO = 1.5
_NUM_TRIALS = 1000
# Target for random collisions per window, which determines how many coordinates are sampled.
_RANDOM_COLLISION_RATE = 1e-3
_HASH_FACTOR = np.uint32(0x9E3779B1)


def advance_random_walks(
    codes: np.ndarray, positions: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return the positions of the walks after one step for each of the odd hash `multipliers`."""
    for multiplier in multipliers:
        positions = positions + (codes.take(positions, mode="clip") * multiplier >> 31)
    return positions


class _HashTable(NamedTuple):
    """An LSH table of item parts for one embedding and one sample of its coordinates."""

    coins_between_samples: list[np.ndarray]
    is_first_sample: np.ndarray
    is_key_so_far: list[np.ndarray]
    sorted_keys: np.ndarray
    item_positions: np.ndarray

    def probe(
        self, words: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each collision's first sample in `words` and in the items.

        A window starts at every word, so a walk can be at any position by the first sampled step.
        Walks start from that step and are pruned once their samples match no item's key prefix.
        """
        first_positions = positions = np.flatnonzero(self.is_first_sample.take(words))
        keys = codes.take(first_positions) * _HASH_FACTOR
        for multipliers, prefix_filter in zip(
            self.coins_between_samples, self.is_key_so_far
        ):
            positions = advance_random_walks(codes, positions, multipliers)
            keys = (keys + codes.take(positions, mode="clip")) * _HASH_FACTOR
            active = np.flatnonzero(
                prefix_filter.take(_hash_buckets(keys, len(prefix_filter)))
            )
            first_positions, positions, keys = (
                first_positions[active],
                positions[active],
                keys[active],
            )
        low, high = (
            np.searchsorted(self.sorted_keys, keys, side) for side in ("left", "right")
        )
        offsets = sizes_to_offsets(high - low)
        window_indices = offsets_to_parent_indices(offsets)
        entry_indices = (
            np.arange(len(window_indices)) + (low - offsets[:-1])[window_indices]
        )
        return first_positions[window_indices], self.item_positions[entry_indices]


class WalkIndex:
    """An LSH index over items, which are sequences of word ids below `vocabulary_size`.

    Items shorter than `min_words` are not indexed. An exact copy of an indexed item always collides
    with it. For each item size, recall is at least `target_recall` on copies randomly edited at the
    full `edit_rate`, as measured on the items themselves with a margin of two standard errors.
    """

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        vocabulary_size: int,
        edit_rate: float,
        target_recall: float,
        min_words: int,
    ):
        self._random = np.random.default_rng(0)
        self._code_of_word = self._random.integers(
            1 << 32, size=vocabulary_size, dtype=np.uint32
        )
        self._words = words
        self._bounds = offsets
        self.tables = []
        margin = 2 * math.sqrt(target_recall * (1 - target_recall) / _NUM_TRIALS)
        starts, sizes = _parts(offsets, min_words)
        while len(sizes):
            in_group = sizes < sizes.min() * _SIZE_RATIO
            self._add_tables(
                starts[in_group],
                sizes[in_group],
                edit_rate,
                min(target_recall + margin, 1),
            )
            starts = starts[~in_group]
            sizes = sizes[~in_group]

    def candidates(
        self, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each collision's position in `words`, item index and offset within the item."""
        codes = self._code_of_word.take(words)
        collisions = [
            np.empty((2, 0), np.int64),
            *(table.probe(words, codes) for table in self.tables),
        ]
        positions, item_positions = np.hstack(collisions)
        item_indices = np.searchsorted(self._bounds, item_positions, "right") - 1
        return positions, item_indices, item_positions - self._bounds[item_indices]

    def _add_tables(
        self,
        starts: np.ndarray,
        sizes: np.ndarray,
        edit_rate: float,
        target_recall: float,
    ) -> None:
        source_parts = self._random.integers(len(starts), size=_NUM_TRIALS)
        edited_copies = [
            self._edited(starts[i], sizes[i], edit_rate) for i in source_parts
        ]
        words = np.concatenate(edited_copies)
        trial_ids = offsets_to_parent_indices(
            sizes_to_offsets([len(copy) for copy in edited_copies])
        )
        codes = self._code_of_word[words]
        item_codes = self._code_of_word[self._words]
        num_samples = min(self._samples_needed(len(starts)), (sizes.min() + 1) // 2)
        is_found = np.zeros(_NUM_TRIALS, bool)
        is_hashed = np.zeros(len(starts), bool)
        while is_found.mean() < target_recall or not is_hashed.all():
            table = self._draw_table(item_codes, starts, sizes, num_samples)
            is_hashed[np.searchsorted(starts, table.item_positions, "right") - 1] = True
            positions, item_positions = table.probe(words, codes)
            matched_parts = np.searchsorted(starts, item_positions, "right") - 1
            is_found[
                trial_ids[positions][
                    source_parts[trial_ids[positions]] == matched_parts
                ]
            ] = True
            self.tables += [table] * bool(len(table.sorted_keys))

    def _samples_needed(self, part_count: int) -> int:
        word_match_prob = min(
            np.square(np.bincount(self._words) / len(self._words)).sum(), 0.05
        )
        return max(
            math.ceil(math.log(_RANDOM_COLLISION_RATE / part_count, word_match_prob)), 3
        )

    def _draw_table(
        self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, num_samples: int
    ) -> _HashTable:
        # A walk takes two steps per word on average. Sample one step from each interval.
        interval_bounds = np.linspace(0, 2 * sizes.min() - 1, num_samples + 1).astype(
            int
        )
        steps = self._random.integers(interval_bounds[:-1], interval_bounds[1:])
        multipliers = (
            self._random.integers(1 << 32, size=steps[-1], dtype=np.uint32) | 1
        )
        segments = np.split(multipliers, steps[:-1])
        walk_positions = [starts]
        for segment in segments:
            walk_positions.append(
                advance_random_walks(codes, walk_positions[-1], segment)
            )
        # Defer a part to a later table if it would be sampled twice at one word or past its end.
        is_valid = (np.diff([*walk_positions[1:], starts + sizes], axis=0) > 0).all(
            axis=0
        )
        first_positions, *later_positions = (
            positions[is_valid] for positions in walk_positions[1:]
        )
        keys = codes[first_positions] * _HASH_FACTOR
        prefix_filters = []
        for positions in later_positions:
            keys = (keys + codes[positions]) * _HASH_FACTOR
            num_buckets = 1 << max(len(keys).bit_length() + 4, 15)
            prefix_filters.append(
                np.bincount(_hash_buckets(keys, num_buckets), minlength=num_buckets) > 0
            )
        is_first_sample = (
            np.bincount(self._words[first_positions], minlength=len(self._code_of_word))
            > 0
        )
        order = np.argsort(keys, kind="stable")
        return _HashTable(
            segments[1:],
            is_first_sample,
            prefix_filters,
            keys[order],
            first_positions[order],
        )

    def _edited(self, start: int, size: int, edit_rate: float) -> np.ndarray:
        words = self._words[start : start + size].tolist()
        for _ in range(int(size * edit_rate)):
            position, edit_type, word = self._random.integers(
                [len(words), 3, len(self._code_of_word)]
            )
            num_removed, inserted = ((1, []), (1, [word]), (0, [word]))[edit_type]
            words[position : position + num_removed] = inserted
        return np.array(words)


def _parts(offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Split items into parts and return the start and size of each part, in order."""
    sizes = np.diff(offsets)
    part_counts = -(-sizes // _MAX_PART_LENGTH) * (sizes >= min_words)
    item_indices = offsets_to_parent_indices(sizes_to_offsets(part_counts))
    part_indices = (
        np.arange(len(item_indices)) - sizes_to_offsets(part_counts)[item_indices]
    )
    start, end = (
        offsets[item_indices] + sizes[item_indices] * n // part_counts[item_indices]
        for n in (part_indices, part_indices + 1)
    )
    return start, end - start


def _hash_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return keys >> 33 - num_buckets.bit_length()
