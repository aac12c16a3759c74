"""Viterbi segmentation of sorted words, reusing computation across common prefixes.

Sorted distinct words are the leaves of a trie in depth-first order. The forward scores of the path
from the root are kept on a stack; advancing to the next word pops back to the common prefix and
pushes one node per remaining character.

For a unigram model, the best path maximizes the sum of piece scores. A BPE model's scores only rank
its merges, but a segmentation equals the BPE output if and only if the merges reproduce every pair
of adjacent pieces in it (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The
same search, restricted to such transitions, therefore finds the segmentation used in training.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10
_MAX_CACHE_SIZE = 1 << 19


class _MemoCache(dict):
    """A dict that memoizes a function, computing each value on first access."""

    __slots__ = ("_function",)

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: str):
        return self.setdefault(key, self._function(key))


class PieceTrie:
    """Segments words into the pieces in `scores`; an unknown character becomes its own piece."""

    def __init__(self, scores: dict[str, float], is_bpe: bool):
        self._scores, self._is_bpe = scores, is_bpe
        self._unknown_score = min(scores.values(), default=0) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._forget()

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the list of pieces for each word."""
        if self._remembered > _MAX_CACHE_SIZE:
            self._forget()
        # One entry per prefix of the current word: (forward score, last piece, transitions).
        path = [(0.0, "", self._states[""][1])]
        prev_word = ""
        is_bpe = self._is_bpe
        for word in sorted_words:
            prefix_len = 0
            for prev_char, curr_char in zip(prev_word, word):
                if prev_char != curr_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            transitions = path[prefix_len][2]
            for character in word[prefix_len:]:
                candidates, transitions = transitions[character]
                best_score = -math.inf
                for piece, size, score, can_follow in candidates:
                    forward_score, prev_piece, _ = path[-size]
                    if forward_score + score > best_score and (
                        not is_bpe or can_follow[prev_piece]
                    ):
                        best_score = forward_score + score
                        best_piece = piece
                        if is_bpe:
                            break
                path.append((best_score, best_piece, transitions))
            pieces, end, prev_word = [], len(word), word
            while end:
                pieces.append(piece := path[end][1])
                end -= len(piece)
            pieces.reverse()
            yield pieces

    def _forget(self) -> None:
        self._states, self._steps, self._remembered = (
            _MemoCache(self._state),
            _MemoCache(self._step),
            0,
        )

    def _state(self, suffix: str) -> tuple[list[tuple], _MemoCache]:
        """Return a text's candidate final pieces, longest first, and its transitions by character.

        `suffix` is the longest suffix of the text that is a prefix of some piece.
        """
        suffixes = (suffix[start:] for start in range(len(suffix)))
        candidates = [
            self._steps[piece]
            for piece in suffixes
            if piece in self._scores or len(piece) == 1
        ]
        return candidates, _MemoCache(partial(self._next_state, suffix))

    def _next_state(
        self, suffix: str, character: str
    ) -> tuple[list[tuple], _MemoCache]:
        self._remembered += 1
        suffix += character
        while len(suffix) > 1 and suffix not in self._beginnings:
            suffix = suffix[1:]
        return self._states[suffix]

    def _step(self, piece: str) -> tuple[str, int, float, _MemoCache]:
        score = self._scores.get(piece, self._unknown_score)
        return (
            piece,
            len(piece),
            score,
            _MemoCache(partial(self._survives_after, piece)),
        )

    def _survives_after(self, piece: str, prev_piece: str) -> bool:
        """Check whether BPE merges (highest score first, then leftmost) reproduce both pieces."""
        self._remembered += 1
        symbols = list(prev_piece + piece)
        while merges := [
            (-self._scores[pair], index)
            for index, pair in enumerate(map("".join, pairwise(symbols)))
            if pair in self._scores
        ]:
            index = min(merges)[1]
            symbols[index] += symbols.pop(index + 1)
        return symbols == ([prev_piece, piece] if prev_piece else [piece])
