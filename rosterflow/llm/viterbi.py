"""Streaming Viterbi segmentation of text into vocabulary pieces.

For each character boundary, the search stores a backpointer: the last piece of the best path that ends there. A later
piece can only start within one piece length of the newest character. Once the paths from all boundaries in that window
converge, everything before the convergence point is final, so it is emitted and dropped from the buffer.

A unigram vocabulary scores a path by summing its piece scores. A BPE vocabulary has merge priorities instead, and scores
transitions: a path is the BPE encoding if and only if every adjacent pair, encoded alone, yields the same two pieces.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np

# The penalty that SentencePiece subtracts from the minimum score for an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0
_TRANSITION_CACHE_SIZE = 1 << 20
_MISSING_PIECE_SCORE = float("-inf")


class Lattice:
    """Vocabulary pieces and their scores, which are BPE merge priorities if ``merging`` is true."""

    def __init__(self, scores: Mapping[str, float], merging: bool):
        self._scores = dict(scores)
        self._merging = merging
        self._longest = max(map(len, scores))
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        # Map each piece prefix to its in-vocabulary suffixes, longest first, followed by its last character.
        self._endings = {
            prefix: (
                *(
                    prefix[start:]
                    for start in range(len(prefix) - 1)
                    if prefix[start:] in scores
                ),
                prefix[-1],
            )
            for prefix in {
                piece[:end] for piece in scores for end in range(1, len(piece) + 1)
            }
        }
        self._transitions: dict[str, dict[str, bool]] = {}
        self._remembered = 0

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece of the best path once it is final. Out-of-vocabulary characters are yielded individually."""
        suffixes, merging = self._endings, self._merging
        window = ""
        backpointers = [""]
        path_scores = [np.float32(0)]
        next_check = self._longest
        for character in characters:
            window += character
            while (pieces := suffixes.get(window)) is None and len(window) > 1:
                window = window[1:]
            pieces = pieces or (character,)
            backpointers.append(
                self._merged_ending(pieces, backpointers)
                if merging
                else self._likeliest_ending(pieces, path_scores)
            )
            if len(backpointers) > next_check:
                boundary = _find_convergence_point(backpointers, len(window))
                yield from _backtrack(backpointers, boundary)
                del backpointers[:boundary], path_scores[:boundary]
                # Paths through a long run of one character may not converge, so back off the convergence checks.
                next_check = len(backpointers) + max(
                    self._longest, len(backpointers) // 2
                )
        yield from _backtrack(backpointers, len(backpointers) - 1)

    def _likeliest_ending(
        self, pieces: tuple[str, ...], path_scores: list[np.float32]
    ) -> str:
        candidate_scores = [
            path_scores[-len(piece)] + self._scores.get(piece, self._unknown_score)
            for piece in pieces
        ]
        path_scores.append(max(candidate_scores))
        return pieces[candidate_scores.index(path_scores[-1])]

    def _merged_ending(self, pieces: tuple[str, ...], backpointers: list[str]) -> str:
        """Return the piece with a valid BPE transition. Exactly one is valid, so the last candidate needs no check."""
        for piece in pieces[:-1]:
            previous = backpointers[-len(piece)]
            try:
                if self._transitions[piece][previous]:
                    return piece
            except KeyError:
                if self._learn_transition(previous, piece):
                    return piece
        return pieces[-1]

    def _learn_transition(self, previous: str, piece: str) -> bool:
        self._remembered = (self._remembered + 1) % _TRANSITION_CACHE_SIZE
        if not self._remembered:
            self._transitions.clear()
        is_valid = self._merge(previous + piece) == (
            [previous, piece] if previous else [piece]
        )
        self._transitions.setdefault(piece, {})[previous] = is_valid
        return is_valid

    def _merge(self, text: str) -> list[str]:
        symbols, get_score = list(text), self._scores.get
        priorities = [
            get_score(text[i : i + 2], _MISSING_PIECE_SCORE)
            for i in range(len(text) - 1)
        ]
        while priorities and (max_priority := max(priorities)) > _MISSING_PIECE_SCORE:
            i = priorities.index(max_priority)
            symbols[i] += symbols.pop(i + 1)
            del priorities[i]
            if i:
                priorities[i - 1] = get_score(
                    symbols[i - 1] + symbols[i], _MISSING_PIECE_SCORE
                )
            if i < len(priorities):
                priorities[i] = get_score(
                    symbols[i] + symbols[i + 1], _MISSING_PIECE_SCORE
                )
        return symbols


def _find_convergence_point(backpointers: list[str], window_size: int) -> int:
    """Return the latest boundary shared by the paths of all boundaries in the window, or else the first boundary."""
    frontier = set(range(len(backpointers) - 1 - window_size, len(backpointers)))
    while len(frontier) > 1:
        latest = max(frontier)
        frontier.remove(latest)
        frontier.add(latest - len(backpointers[latest]))
    return frontier.pop()


def _backtrack(backpointers: list[str], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(backpointers[boundary])
        boundary -= len(backpointers[boundary])
    return pieces[::-1]
