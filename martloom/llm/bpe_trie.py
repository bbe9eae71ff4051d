"""Batch byte-pair encoding (BPE) using a depth-first traversal of the input words' trie.

A token sequence is a valid BPE encoding if and only if every adjacent token pair is itself a valid
encoding (van Antwerpen and Neubeck, 2024). The only state needed per prefix is therefore its last
token: the unique token that is a suffix of the prefix and is compatible with the last token of the
preceding text. The traversal stores this state along the current path from the root, so each
shared prefix is encoded once.
"""

import math
from collections.abc import Iterable, Sequence


class TrieEncoder:
    """BPE encoder for `tokens` (bytes by id) and `merges` (left, right and merged id, by rank)."""

    def __init__(self, tokens: Sequence[bytes], merges: Sequence[tuple[int, int, int]]):
        self._lengths = [len(token) for token in tokens]
        self._pair_ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        # Map each reachable token to its (merge rank, left id, right id).
        self._origins = {
            i: (-1, i, i) for i, token in enumerate(tokens) if len(token) == 1
        }
        for rank, (left, right, merged) in enumerate(merges):
            if (
                left in self._origins
                and right in self._origins
                and self._meet(left, right, rank)
            ):
                self._origins[merged] = rank, left, right

        self._ids = {tokens[i]: i for i in self._origins}
        self._beginnings = {
            token[:n] for token in self._ids for n in range(1, len(token) + 1)
        }
        self._endings: dict[bytes, list[int]] = {}

    def encode(self, words: Iterable[bytes]) -> dict[bytes, tuple[int, ...]]:
        """Return the token ids for each distinct word.

        Iterating in sorted order is equivalent to a depth-first traversal of the trie. Each word
        resumes from its common prefix with the previous word, so only the current path is stored.
        """
        encodings, pair_cache, prev_word = {}, {}, b""
        # Indexed by depth: the last token, and the longest suffix that is a prefix of some token.
        last_tokens, suffixes = [-1], [b""]
        for word in sorted(set(words)):
            prefix_len = 0
            for byte, prev_byte in zip(word, prev_word):
                if byte != prev_byte:
                    break
                prefix_len += 1
            del last_tokens[prefix_len + 1 :], suffixes[prefix_len + 1 :]

            for depth in range(prefix_len + 1, len(word) + 1):
                suffix = word[depth - 1 - len(suffixes[-1]) : depth]
                while suffix not in self._beginnings:
                    suffix = suffix[1:]
                for token in self._endings.get(suffix) or self._tokens_ending(suffix):
                    pair = last_tokens[depth - self._lengths[token]], token
                    if (is_valid := pair_cache.get(pair)) is None:
                        is_valid = pair_cache[pair] = pair[0] < 0 or self._meet(
                            *pair, math.inf
                        )
                    if is_valid:
                        break
                last_tokens.append(token)
                suffixes.append(suffix)

            ids, depth = [], len(word)
            while depth:
                ids.append(last_tokens[depth])
                depth -= self._lengths[ids[-1]]
            encodings[word], prev_word = tuple(ids[::-1]), word
        return encodings

    def _tokens_ending(self, text: bytes) -> list[int]:
        """Cache and return the ids of tokens that are suffixes of `text`, longest first."""
        suffixes = (text[i:] for i in range(len(text)))
        self._endings[text] = [
            self._ids[suffix] for suffix in suffixes if suffix in self._ids
        ]
        return self._endings[text]

    def _meet(self, left: int, right: int, rank_limit: float) -> bool:
        """Return whether two adjacent tokens form with no cross-boundary merge before `rank_limit`.

        Merges are undone in reverse order. At each step, the pair at the boundary must not merge
        before either side's next merge. Ties in rank are resolved left to right.
        """
        while self._pair_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_boundary = self._origins[left]
            right_rank, right_boundary, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_boundary
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_boundary
            else:
                return True
        return False
