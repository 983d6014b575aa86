"""Search texts for passages similar to benchmark items, within a single task.

A sliding window is evaluated at every word position and for every item length. Its SimHash is split into `N_BLOCKS`
blocks. If it is within Hamming distance `radius` of an item's SimHash, then some block n is within
`(radius - n) // N_BLOCKS` bits. The index stores each item under all such values of each block, so no fingerprint
within the radius is missed.

An edit can flip any number of fingerprint bits while the window stays above the similarity threshold. Windows beyond
the radius are therefore found by shingle overlap with an item, so similarity alone determines what matches.

When a bit is set in exactly half of a window's shingles, the tie is broken by ignoring the last shingle. An even-sized
window thus has the same fingerprint as the window one shingle shorter, and a single pass covers both.
"""

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from xxhash import xxh3_64_intdigest

from lakelens.llm.batches import (
    ChunkEncoder,
    Ragged,
    after_whitespace_mask,
    shingle_hashes,
)

# Characters from scripts written without spaces. Each is tokenized as one word, with its trailing combining marks.
UNSPACED_SCRIPT_PATTERN = r"[\w&&[\p{Han}\p{Hiragana}\p{Katakana}ーｰ\p{Bopomofo}\p{Yi}\p{Javanese}\p{Balinese}\p{lb=Complex_Context}]]"
WORD_PATTERN = regex.compile(
    rf"[\w--{UNSPACED_SCRIPT_PATTERN}]+|{UNSPACED_SCRIPT_PATTERN}[\p{{M}}\uff9e\uff9f]*",
    regex.V1,
)
N_BLOCKS = 4
BLOCK_VALUES = 2 ** (64 // N_BLOCKS)
# Given four bytes, one per fingerprint block, this mask selects bit n of byte n.
OWN_BLOCK_BITS = 0x08040201
WINDOWS_AT_ONCE = 30_000
# Number of leading hash bits used to filter out most of a text's shingles before the index lookup.
PREFILTER_BITS = 22
# Fixed-point scale for summing weights. Rounding favours the window to avoid false negatives.
WEIGHT_STEPS = 2**20


class BenchmarkItem(NamedTuple):
    """A benchmark item. `weights` holds only the weights below 1, keyed by the shingle's space-joined words."""

    item_id: int | None
    words: Sequence[str]
    weights: Mapping[str, float]


class MatchConfig(NamedTuple):
    """Match settings. `threshold` is the minimum weighted similarity; `radius` only affects how matches are found."""

    shingle_words: int = 5
    radius: int = 9
    threshold: float = 0.8


def normal_words(text: str) -> list[str]:
    """Tokenize into alphanumeric runs and single characters of unspaced scripts, then apply NFKC and case folding."""
    return [
        unicodedata.normalize("NFKC", word).casefold()
        for word in WORD_PATTERN.findall(text)
    ]


def similarity(words: Sequence[str], item: BenchmarkItem, shingle_words: int) -> float:
    """Return the weighted Jaccard similarity of the shingle bags. An item shorter than a shingle counts as one."""
    shingle_words = min(shingle_words, len(item.words))
    text_bag, item_bag = (
        Counter(_shingle_texts(tokens, shingle_words)) for tokens in (words, item.words)
    )
    intersection_weight, union_weight = (
        sum(n * item.weights.get(shingle, 1.0) for shingle, n in bag.items())
        for bag in (text_bag & item_bag, text_bag | item_bag)
    )
    return intersection_weight / union_weight


def _shingle_texts(words: Sequence[str], shingle_words: int) -> Iterator[str]:
    return (
        " ".join(words[i : i + shingle_words])
        for i in range(len(words) - shingle_words + 1)
    )


def word_hashes(words: Sequence[str]) -> list[int]:
    """Return a 64-bit hash of each word."""
    return list(map(xxh3_64_intdigest, words))


def bit_prefix_sums(hashes: np.ndarray) -> np.ndarray:
    """Return prefix sums for each of the 64 bits: row i is the set minus unset count over the first i hashes."""
    dtype = np.int16 if len(hashes) < 2**15 else np.int32
    set_counts = np.zeros((len(hashes) + 1, 64), dtype)
    set_counts[1:] = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
    # Counts cannot overflow into adjacent ones, so several can be summed as one packed 64-bit integer.
    np.cumsum(set_counts.view(np.uint64), axis=0, out=set_counts.view(np.uint64))
    return set_counts - (np.arange(len(set_counts), dtype=dtype)[:, None] - set_counts)


def compute_window_simhashes(prefix_sums: np.ndarray, size: int) -> np.ndarray:
    """Compute the SimHash of each window of odd `size`. A bit is set if its prefix sum increases over the window."""
    return np.packbits(
        prefix_sums[size:] > prefix_sums[:-size], bitorder="little"
    ).view(np.uint64)


def compute_simhash(hashes: np.ndarray) -> int:
    """Compute the SimHash of one or more hashes."""
    return compute_window_simhashes(
        bit_prefix_sums(hashes), _odd_shingle_count(len(hashes))
    )[0]


def _odd_shingle_count(n_shingles: int) -> int:
    return (n_shingles - 1) | 1


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance `radius` of a query fingerprint."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._prints, self._radius = fingerprints, radius
        n_flips = np.bitwise_count(np.arange(BLOCK_VALUES))
        block, flip_masks = np.nonzero(
            n_flips <= (radius - np.arange(N_BLOCKS)[:, None]) // N_BLOCKS
        )
        keys = (
            (fingerprints.view(np.uint16).reshape(-1, N_BLOCKS)[:, block] ^ flip_masks)
            * N_BLOCKS
            + block
        ).ravel()
        order = np.argsort(keys)
        unique_keys, offsets = np.unique(keys[order], return_index=True)
        self._entries = Ragged(
            (order // len(flip_masks)).astype(np.int32), np.append(offsets, len(keys))
        )
        # Per block value: a bitmask of the blocks with entries for it, and the number of indexed keys before it.
        self._blocks = np.bincount(
            unique_keys // N_BLOCKS, 1 << unique_keys % N_BLOCKS, BLOCK_VALUES
        ).astype(np.uint8)
        self._keys_before = np.searchsorted(
            unique_keys, np.arange(BLOCK_VALUES) * N_BLOCKS
        ).astype(np.int32)

    def near(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query positions, index positions and distances of matches. A pair may appear once per block."""
        values = fingerprints.view(np.uint16)
        block_masks = self._blocks.take(values, mode="wrap")
        block_bits = (block_masks.view(np.uint32) & OWN_BLOCK_BITS).view(np.uint8)
        hits = np.flatnonzero(block_bits != 0)
        keys = self._keys_before.take(values[hits]) + np.bitwise_count(
            block_masks[hits] & (block_bits[hits] - 1)
        )
        entries = Ragged.of_ranges(
            self._entries.offsets.take(keys), self._entries.offsets.take(keys + 1)
        )
        query_idx = np.repeat(hits // N_BLOCKS, entries.lengths)
        item_idx = self._entries.values.take(entries.values)
        distances = np.bitwise_count(
            fingerprints.take(query_idx) ^ self._prints.take(item_idx)
        )
        within_radius = np.flatnonzero(distances <= self._radius)
        return (
            query_idx[within_radius],
            item_idx[within_radius],
            distances[within_radius],
        )


class ShingleIndex:
    """Inverted index for finding all windows that share enough shingles with an item to reach `threshold` similarity.

    The union weight is at least the item's weight, so a matching window must share a `threshold` fraction of the latter.
    The item's most common shingles, up to half of that required weight, are assumed present in every window and are
    not indexed. This prevents boilerplate shared across a benchmark from pairing a text with every item.
    """

    def __init__(
        self, items: Sequence[BenchmarkItem], shingle_words: int, threshold: float
    ):
        self._sizes = np.array(
            [len(item.words) - shingle_words + 1 for item in items], np.int64
        )
        self._needed = np.zeros(len(items), np.int64)
        entries = []
        for i, (item, size) in enumerate(zip(items, self._sizes)):
            hashes = shingle_hashes(
                np.array(word_hashes(item.words), np.uint64), shingle_words
            )[:size]
            weights = np.array(
                [
                    item.weights.get(shingle, 1.0)
                    for shingle in _shingle_texts(item.words, shingle_words)
                ]
            )
            hashes, first_idx, counts = np.unique(
                hashes, return_index=True, return_counts=True
            )
            min_weight = threshold * weights.sum()
            order = np.argsort(weights[first_idx])
            hashes = hashes[order]
            weights = weights[first_idx[order]]
            counts = counts[order]
            is_indexed = (weights == 1) | (np.cumsum(weights * counts) > min_weight / 2)
            self._needed[i] = int(
                (min_weight - (weights * counts)[~is_indexed].sum()) * WEIGHT_STEPS
            )
            scaled_weights = np.ceil(weights[is_indexed] * WEIGHT_STEPS).astype(
                np.int32
            )
            entries.append(
                (
                    hashes[is_indexed],
                    np.full(len(scaled_weights), i, np.int32),
                    scaled_weights,
                )
            )
        hashes, item_idx, scaled_weights = map(np.concatenate, zip(*entries))
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._members = item_idx[order]
        self._steps = scaled_weights[order]
        self._sieve = np.zeros(2**PREFILTER_BITS, bool)
        self._sieve[hashes >> (64 - PREFILTER_BITS)] = True

    def windows(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and item indices of candidate windows, which may run past the end of `shingles`."""
        hits = np.flatnonzero(self._sieve[shingles >> (64 - PREFILTER_BITS)])
        entries = Ragged.of_ranges(
            *(
                np.searchsorted(self._hashes, shingles[hits], side)
                for side in ("left", "right")
            )
        )
        # Give each item a disjoint range of positions so that one prefix sum covers all items.
        stride = len(shingles) + self._sizes.max()
        positions = self._members[entries.values].astype(np.int64) * stride + np.repeat(
            hits, entries.lengths
        )
        order = np.argsort(positions)
        positions, sums = positions[order], np.append(
            0, np.cumsum(self._steps[entries.values[order]], dtype=np.int64)
        )

        def meets_min_weight(starts: np.ndarray) -> np.ndarray:
            start_idx, end_idx = np.searchsorted(
                positions, [starts, starts + self._sizes[starts // stride]]
            )
            return sums[end_idx] - sums[start_idx] >= self._needed[starts // stride]

        # Among windows with the same first shared shingle, the one starting at that shingle has the largest overlap.
        min_starts = positions - np.minimum(
            positions % stride, self._sizes[positions // stride] - 1
        )
        min_starts[1:] = np.maximum(min_starts[1:], positions[:-1] + 1)
        is_candidate = meets_min_weight(positions)
        starts = Ragged.of_ranges(
            min_starts[is_candidate], positions[is_candidate] + 1
        ).values
        item_idx, windows = np.divmod(starts[meets_min_weight(starts)], stride)
        return windows, item_idx


class WindowSearch:
    """Finds each text's best match, if any, for every benchmark item. Items must have at least one word."""

    def __init__(self, items: Sequence[BenchmarkItem], config: MatchConfig):
        self._words = ChunkEncoder(
            lambda chunks: map(word_hashes, map(normal_words, chunks)), np.uint64
        )
        groups = defaultdict(list)
        for item in items:
            groups[min(len(item.words), config.shingle_words)].append(item)
        self._searches = [
            _ItemSearch(group, config._replace(shingle_words=n))
            for n, group in groups.items()
        ]

    def __call__(self, texts: pa.Array) -> list[list[dict]]:
        text_bytes = Ragged.of_bytes(texts)
        words = self._words(text_bytes, after_whitespace_mask(text_bytes.values)).codes
        results = [search(texts, words) for search in self._searches]
        return [
            [match for matches in results for match in matches[i]]
            for i in range(len(texts))
        ]


class _ItemSearch:
    """Searches for one or more items, each at least one shingle long."""

    def __init__(self, items: Sequence[BenchmarkItem], config: MatchConfig):
        self._items, self._matching = items, config
        self._sizes = np.array(
            [len(item.words) - config.shingle_words + 1 for item in items], np.int64
        )
        shingles = (
            self._shingles(np.array(word_hashes(item.words), np.uint64))
            for item in items
        )
        fingerprints = np.array(
            [
                compute_simhash(hashes[:size])
                for hashes, size in zip(shingles, self._sizes)
            ],
            np.uint64,
        )
        items_by_size = {
            size: np.flatnonzero(_odd_shingle_count(self._sizes) == size)
            for size in np.unique(_odd_shingle_count(self._sizes))
        }
        self._indexes = [
            (size, idx, HammingIndex(fingerprints[idx], config.radius))
            for size, idx in items_by_size.items()
        ]
        self._prints = fingerprints
        self._shared = ShingleIndex(items, config.shingle_words, config.threshold)

    def __call__(self, texts: pa.Array, words: Ragged) -> list[list[dict]]:
        candidates = defaultdict(set)
        for batch in chain(self._near_windows(words), self._sharing_windows(words)):
            for text_idx, *candidate in zip(*(column.tolist() for column in batch)):
                candidates[text_idx].add(tuple(candidate))
        return [
            self._verify(texts[i].as_py(), candidates[i]) if i in candidates else []
            for i in range(len(texts))
        ]

    def _shingles(self, hashes: np.ndarray) -> np.ndarray:
        return shingle_hashes(hashes, self._matching.shingle_words)

    def _near_windows(self, words: Ragged) -> Iterator[list[np.ndarray]]:
        """Yield SimHash candidates as columns: text index, Hamming distance, word offset in the text, item index."""
        shingles = self._shingles(words.values)
        n_shingles = words.lengths - self._matching.shingle_words + 1
        max_size = self._sizes.max(initial=0)
        for start in range(0, len(shingles), WINDOWS_AT_ONCE):
            prefix_sums = bit_prefix_sums(
                shingles[start : start + WINDOWS_AT_ONCE + max_size]
            )
            for size, members, index in self._indexes:
                windows, member_idx, distances = index.near(
                    compute_window_simhashes(
                        prefix_sums[: WINDOWS_AT_ONCE + size], size
                    )
                )
                if len(windows):
                    text_idx = (
                        np.searchsorted(words.offsets, start + windows, "right") - 1
                    )
                    word_offsets, item_idx = (
                        start + windows - words.offsets[text_idx],
                        members[member_idx],
                    )
                    in_bounds = (
                        word_offsets + self._sizes[item_idx] <= n_shingles[text_idx]
                    )
                    yield [
                        column[in_bounds]
                        for column in (text_idx, distances, word_offsets, item_idx)
                    ]

        # A text shorter than an item is compared as a single window.
        short_idx = np.flatnonzero((n_shingles > 0) & (n_shingles < max_size))
        fingerprints = np.array(
            [
                compute_simhash(shingles[words.offsets[i] :][: n_shingles[i]])
                for i in short_idx
            ],
            np.uint64,
        )
        for _, members, index in self._indexes:
            query_idx, member_idx, distances = index.near(fingerprints)
            text_idx, item_idx = short_idx[query_idx], members[member_idx]
            is_shorter = n_shingles[text_idx] < self._sizes[item_idx]
            yield [
                column[is_shorter]
                for column in (text_idx, distances, np.zeros_like(text_idx), item_idx)
            ]

    def _sharing_windows(self, words: Ragged) -> Iterator[list[np.ndarray]]:
        """Yield shingle-overlap candidates at any Hamming distance, with the same columns as `_near_windows`."""
        shingles = self._shingles(words.values)
        n_shingles = words.lengths - self._matching.shingle_words + 1
        for start in range(0, len(shingles), WINDOWS_AT_ONCE):
            chunk = shingles[start : start + WINDOWS_AT_ONCE + self._sizes.max()]
            windows, item_idx = self._shared.windows(chunk)
            text_idx = np.searchsorted(words.offsets, start + windows, "right") - 1
            word_offsets = start + windows - words.offsets[text_idx]
            sizes = np.minimum(self._sizes[item_idx], n_shingles[text_idx])
            in_bounds = (
                (windows < WINDOWS_AT_ONCE)
                & (sizes > 0)
                & (word_offsets + sizes <= n_shingles[text_idx])
            )
            if in_bounds.any():
                prefix_sums = bit_prefix_sums(chunk)
                windows = windows[in_bounds]
                item_idx = item_idx[in_bounds]
                bits = (
                    prefix_sums[windows + _odd_shingle_count(sizes[in_bounds])]
                    > prefix_sums[windows]
                )
                fingerprints = np.packbits(bits, bitorder="little").view(np.uint64)
                yield [
                    text_idx[in_bounds],
                    np.bitwise_count(fingerprints ^ self._prints[item_idx]),
                    word_offsets[in_bounds],
                    item_idx,
                ]

    def _verify(self, text: str, candidates: set[tuple[int, int, int]]) -> list[dict]:
        spans = [match.span() for match in WORD_PATTERN.finditer(text)]
        best_matches: dict[int, dict] = {}
        for distance, word_offset, item_idx in sorted(candidates):
            best_score = (
                best_matches[item_idx]["similarity"]
                if item_idx in best_matches
                else 0.0
            )
            if best_score == 1.0:
                continue
            item = self._items[item_idx]
            start = spans[word_offset][0]
            end = spans[min(word_offset + len(item.words), len(spans)) - 1][1]
            score = similarity(
                normal_words(text[start:end]), item, self._matching.shingle_words
            )
            if score >= self._matching.threshold and score > best_score:
                best_matches[item_idx] = dict(
                    start=start,
                    end=end,
                    item_id=item.item_id,
                    distance=distance,
                    similarity=score,
                )
        return list(best_matches.values())
