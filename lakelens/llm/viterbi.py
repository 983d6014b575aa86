"""Segment a character stream into vocabulary pieces using online Viterbi decoding."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise
from sys import intern

# Transition score for (previous piece, piece). The previous piece is empty at the start. Scores are never positive.
GainFn = Callable[[str, str], float]
# The best path to a boundary: its last piece (the backpointer), its score, and its trail, a bitmask in which
# bit n is set if the path has a piece boundary n characters earlier.
Path = tuple[str, float, int]

NEG_INF = -math.inf
# A unigram model scores an out-of-vocabulary character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
PAIR_CACHE_SIZE = 2**19
# Lookback for path convergence, in multiples of the maximum piece length. Paths nearly always converge within one.
TRAIL_PIECES = 4


def unigram_gain(scores: Mapping[str, float]) -> GainFn:
    """Build the scoring function for a unigram model, where the best path maximises the sum of log probabilities."""
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    return lambda prev_piece, piece: scores.get(piece, unknown_score)


def merge_gain(scores: Mapping[str, float]) -> GainFn:
    """Build the scoring function for a BPE model, whose scores encode merge order and cannot be summed.

    A piece sequence is the BPE encoding if and only if every adjacent pair, re-encoded on its own, gives the same pair
    (Berglund and van der Merwe, NCMA 2023). Allowing only these transitions leaves exactly one valid path.
    """

    def score_transition(prev_piece: str, piece: str) -> float:
        symbols = list(prev_piece + piece)
        while ranks := [
            (-scores[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            _, pos = min(ranks)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return (
            0.0
            if symbols == ([prev_piece, piece] if prev_piece else [piece])
            else NEG_INF
        )

    return score_transition


class _MemoCache(dict):
    """A dict that computes and caches missing values. Unlike `lru_cache`, it has no per-entry key or link objects."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: str):
        return self.setdefault(key, self._compute(key))


class StreamingViterbi:
    """Finds the highest-scoring segmentation. A single character is always a candidate piece.

    It caches the suffixes of vocabulary strings and the transition scores of up to `cached_pairs` piece pairs,
    so memory use does not grow with the amount of text processed.
    """

    def __init__(
        self, pieces: Iterable[str], gain: GainFn, cached_pairs: int = PAIR_CACHE_SIZE
    ):
        self._pieces, self._gain = frozenset(pieces), gain
        self._beginnings = frozenset(
            piece[:end] for piece in self._pieces for end in range(1, len(piece))
        )
        self._trail_mask = 2 ** (TRAIL_PIECES * max(map(len, self._pieces))) - 1
        self._known = self._pieces | self._beginnings
        self._endings = _MemoCache(self._find_endings)
        self._gains = _MemoCache(
            lambda piece: _MemoCache(partial(self._find_gain, piece))
        )
        self._cached_pairs = cached_pairs
        self._n_pairs = 0

    def __call__(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece as soon as no further input can change it.

        A path stays active while the characters after it are a prefix of some piece, so all active paths end within
        one piece length of the latest character. Pieces before the point where these paths converge are emitted and
        evicted from the window.
        """
        vocab_prefixes = self._known
        suffix_cache = self._endings
        gains = self._gains
        trail_mask = self._trail_mask
        window: list[Path] = [("", 0.0, 1)]
        partial_match = ""
        for character in characters:
            tail = partial_match + character
            while tail not in vocab_prefixes and tail != character:
                tail = tail[1:]
            partial_match, full_matches, partial_lengths = suffix_cache[tail]
            best_score = NEG_INF
            for piece, length in full_matches:
                prev_piece, score, trail = window[-length]
                if (score := score + gains[piece][prev_piece]) > best_score:
                    best_score = score
                    best_piece = piece
                    shared_boundaries = (trail << length | 1) & trail_mask
                    if not best_score:
                        break
            window.append((best_piece, best_score, shared_boundaries))
            for length in partial_lengths:
                shared_boundaries &= window[-1 - length][2] << length
            n_retained = (shared_boundaries & -shared_boundaries).bit_length()
            if 0 < n_retained < len(window):
                yield from _backtrack_pieces(window, len(window) - n_retained)
                del window[:-n_retained]
        yield from _backtrack_pieces(window, len(window) - 1)

    def _find_gain(self, piece: str, prev_piece: str) -> float:
        self._n_pairs += 1
        if self._n_pairs % self._cached_pairs == 0:
            self._gains.clear()
        return self._gain(prev_piece, piece)

    def _find_endings(
        self, tail: str
    ) -> tuple[str, tuple[tuple[str, int], ...], tuple[int, ...]]:
        """Match the suffixes of `tail` against the vocabulary.

        Return the longest partial match (a proper prefix of a piece), the full matches with their lengths, and the
        lengths of all partial matches.
        """
        suffixes = [intern(tail[start:]) for start in range(len(tail))]
        partial_matches = [suffix for suffix in suffixes if suffix in self._beginnings]
        full_matches = tuple(
            (suffix, len(suffix))
            for suffix in suffixes
            if suffix in self._pieces or len(suffix) == 1
        )
        return (
            partial_matches[0] if partial_matches else "",
            full_matches,
            tuple(map(len, partial_matches)),
        )


def _backtrack_pieces(window: list[Path], end: int) -> Iterator[str]:
    pieces = []
    while end:
        pieces.append(piece := window[end][0])
        end -= len(piece)
    return reversed(pieces)
