"""Batched Viterbi segmentation that reuses the forward pass across common word prefixes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

# Penalty that SentencePiece subtracts from the minimum score for an unknown character.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_PAIRS = 1 << 18


class Lattice:
    """Segmentation lattice over scored subword pieces. An unknown character becomes its own piece.

    In a unigram model, the best path has the highest total score. In a BPE model (``merged``),
    scores are merge priorities and their sum is meaningless. Instead, a transition is valid only
    if running BPE on the text of two adjacent pieces reproduces those pieces. Exactly one path to
    each prefix consists of valid transitions, and it is the byte-pair encoding (Berglund and van
    der Merwe, "Formalizing BPE Tokenization", 2023).
    """

    def __init__(self, scores: Mapping[str, float], merged: bool) -> None:
        self._scores = dict(scores)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._endings = {
            piece[start:] for piece in scores for start in range(len(piece))
        }
        self._may_follow = (
            lru_cache(_MAX_CACHED_PAIRS)(self._survives_merging) if merged else None
        )

    def segment(self, words: list[str]) -> list[list[str]]:
        """Segment each word into subword pieces.

        Visiting words in sorted order is a depth-first traversal of their trie. ``path`` holds the
        forward score and last piece of each node from the root down, so each node is computed once.
        """
        results: list[list[str]] = [[] for _ in words]
        path, prev_word = [(0.0, "")], ""
        for index in sorted(range(len(words)), key=words.__getitem__):
            word = words[index]
            prefix_len = 0
            max_prefix_len = min(len(word), len(prev_word))
            while (
                prefix_len < max_prefix_len
                and word[prefix_len] == prev_word[prefix_len]
            ):
                prefix_len += 1
            del path[prefix_len + 1 :]
            for _ in range(prefix_len, len(word)):
                path.append(self._best_step(word, path))

            pieces, end = results[index], len(word)
            while end:
                pieces.append(path[end][1])
                end -= len(pieces[-1])
            pieces.reverse()
            prev_word = word
        return results

    def _best_step(self, word: str, path: list[tuple[float, str]]) -> tuple[float, str]:
        """Return the forward score and last piece for the next trie node after ``path``."""
        end = len(path)
        min_start = end - 1
        while min_start and word[min_start - 1 : end] in self._endings:
            min_start -= 1

        best = -inf, word[end - 1]
        for start in range(min_start, end):
            piece = word[start:end]
            score = self._scores.get(
                piece, self._unknown_score if start == end - 1 else None
            )
            if score is None:
                continue
            forward_score, prev_piece = path[start]
            if self._may_follow is not None:
                if self._may_follow(prev_piece, piece):
                    return forward_score + score, piece
            elif forward_score + score > best[0]:
                best = forward_score + score, piece
        return best

    def _survives_merging(self, left: str, right: str) -> bool:
        symbols = [*left, *right]
        while len(symbols) > 1:
            priorities = [self._scores.get(a + b, -inf) for a, b in pairwise(symbols)]
            if (max_priority := max(priorities)) == -inf:
                break
            index = priorities.index(max_priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])
