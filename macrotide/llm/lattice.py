"""Batch Viterbi segmentation that reuses computation across common word prefixes.

Iterating over sorted words is a depth-first traversal of their trie. The traversal keeps the
forward score of every node on the path to the current word, so the next word resumes from their
longest common prefix and scores only its remaining characters.

A unigram vocabulary allows every path. A BPE vocabulary allows one piece to follow another only
if applying the merges to their characters yields exactly those two pieces. Exactly one path
through a word satisfies this constraint at every step, and it matches the standard BPE output
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

_UNKNOWN_PENALTY = 10.0
_CACHE_SIZE = 2**17


class PieceLattice:
    """Segments words using a vocabulary that maps each piece to its id and score.

    If ``merges`` is true, scores are BPE merge priorities. ``encode_unknown`` returns the fallback
    ids for an out-of-vocabulary character.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        encode_unknown: Callable[[str], Sequence[int]],
        merges: bool,
    ):
        self._pieces = pieces
        self._scores = {piece: score for piece, (_, score) in pieces.items()}
        self._prefixes = {
            piece[:end] for piece in pieces for end in range(len(piece) + 1)
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._spell = encode_unknown
        memoize = functools.lru_cache(_CACHE_SIZE)
        self._edges = memoize(self._edges_ending)
        self._may_follow = (
            memoize(self._stay_apart) if merges else lambda left, right: True
        )

    def segment(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece ids on each word's best path. Sorted input maximizes prefix reuse."""
        get_edges = self._edges
        is_valid_pair = self._may_follow
        # A node is (partial-match suffix, forward score, last piece, its reversed ids, backpointer).
        root = ("", 0.0, "", (), None)
        path, prev_word = [root], ""
        for word in words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            node, prev_word = path[-1], word

            for next_char in word[prefix_len:]:
                suffix, edges = get_edges(node[0] + next_char)
                best_score = -math.inf
                for length, piece, score, ids in edges:
                    prev_node = path[-length]
                    forward_score = prev_node[1] + score
                    if forward_score > best_score and is_valid_pair(
                        prev_node[2], piece
                    ):
                        best_score = forward_score
                        node = (suffix, forward_score, piece, ids, prev_node)
                path.append(node)

            reversed_ids = []
            while node is not root:
                reversed_ids += node[3]
                node = node[4]
            yield reversed_ids[::-1]

    def _edges_ending(self, text: str) -> tuple[str, list[tuple]]:
        """Return the longest suffix that could start a piece, and the edges that end ``text``."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        edges = [
            (len(suffix), suffix, self._scores[suffix], self._pieces[suffix][:1])
            for suffix in suffixes
            if suffix in self._pieces
        ]
        if text[-1] not in self._pieces:
            edges.append((1, "", self._unknown_score, self._spell(text[-1])[::-1]))
        return next(suffix for suffix in suffixes if suffix in self._prefixes), edges

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE tokenizes ``left + right`` back into the same two pieces.

        Merges are applied highest priority first, with ties going to the leftmost pair.
        """
        symbols = list(left + right)
        get_priority = self._scores.get
        while len(symbols) > 1:
            scores = [
                get_priority(a + b, -math.inf) for a, b in itertools.pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == [piece for piece in (left, right) if piece]
