"""Linear-time byte-pair encoding (BPE) of a single piece of text, using backtracking.

BPE produces the unique token sequence in which every adjacent pair is *compatible*: encoding their concatenated bytes
yields exactly those two tokens. The encoder therefore picks the longest matching token that is compatible with the
previous one, and backtracks when there is none. A position it has backtracked from is never retried.
"""

import math
from dataclasses import dataclass

import ahocorasick

from habitscore.llm.memo import BoundedCache

_NO_TOKEN = -1


def _find_last_merge(token_str: str, ranks: dict[str, int]) -> tuple[int, int] | None:
    """Return the pair merged last to form a token, or None if it is a single byte or unreachable by merging."""
    parts, merge_ranks = list(token_str), []
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(parts[pos] + parts[pos + 1], math.inf), pos)
            for pos in range(len(parts) - 1)
        )
        if rank == math.inf:
            return None
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        merge_ranks.append(rank)
    if any(rank > ranks[token_str] for rank in merge_ranks):
        raise ValueError(
            f"the token of rank {ranks[token_str]} is made of tokens that are ranked after it"
        )
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None


def build_merge_tables(byte_ranks: dict[bytes, int]) -> tuple:
    """Build the ``PieceEncoder`` arguments. Bytes are decoded as Latin-1 so that the automaton can match them."""
    ranks = {
        token.decode("latin-1"): rank for token, rank in byte_ranks.items() if token
    }
    if not all(chr(byte) in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    vocab_size = max(ranks.values()) + 1
    token_strs = [""] * vocab_size
    merge_pairs = [None] * vocab_size
    prefix_tokens = [_NO_TOKEN] * vocab_size
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for token_str in sorted(ranks, key=len):
        token = ranks[token_str]
        token_strs[token], merge_pairs[token] = token_str, _find_last_merge(
            token_str, ranks
        )
        prefixes = (token_str[:end] for end in reversed(range(1, len(token_str))))
        prefix_tokens[token] = next(
            (ranks[prefix] for prefix in prefixes if prefix in automaton), _NO_TOKEN
        )
        if merge_pairs[token] or len(token_str) == 1:
            automaton.add_word(token_str, token)
    automaton.make_automaton()
    return ranks, token_strs, merge_pairs, prefix_tokens, automaton


@dataclass
class PieceEncoder:
    """BPE encoder. ``halves`` holds each token's last merge pair, and ``shorter`` its longest proper prefix token."""

    ranks: dict[str, int]
    spellings: list[str]
    halves: list[tuple[int, int] | None]
    shorter: list[int]
    automaton: ahocorasick.Automaton

    def __post_init__(self):
        self._sizes = [len(token_str) for token_str in self.spellings]
        self._compatible = BoundedCache(self._stay_apart)

    def _stay_apart(self, pair_key: int) -> bool:
        """Return whether a pair of adjacent tokens is compatible.

        Undo the merges on both sides of the token boundary in reverse order, checking that no merge across the
        boundary would have been applied earlier. Among merges of equal rank, the leftmost is applied first.
        """
        ranks = self.ranks
        token_strs = self.spellings
        merge_pairs = self.halves
        left, right = divmod(pair_key, len(token_strs))
        rank_limit = math.inf
        while ranks.get(token_strs[left] + token_strs[right], rank_limit) >= rank_limit:
            if merge_pairs[right] and (right >= left or not merge_pairs[left]):
                rank_limit = right + 1
                right = merge_pairs[right][0]
            elif merge_pairs[left]:
                rank_limit, left = left, merge_pairs[left][1]
            else:
                return True
        return False

    def encode(self, piece: bytes) -> list[int]:
        piece_str = piece.decode("latin-1")
        if piece_str in self.ranks:
            return [self.ranks[piece_str]]
        token_lengths = self._sizes
        prefix_tokens = self.shorter
        compatible = self._compatible
        vocab_size = len(self._sizes)
        # Matches are ordered by end position, so the last one written for each start position is the longest.
        longest_match = [0] * (len(piece) + 1)
        for last_pos, token in self.automaton.iter(piece_str):
            longest_match[last_pos + 1 - token_lengths[token]] = token

        tokens, pos, token = [], 0, longest_match[0]
        while pos < len(piece):
            if token == _NO_TOKEN:
                longest_match[pos] = _NO_TOKEN
                token = tokens.pop()
                pos = pos - token_lengths[token]
                token = prefix_tokens[token]
            elif longest_match[end := pos + token_lengths[token]] != _NO_TOKEN and (
                not pos or compatible[tokens[-1] * vocab_size + token]
            ):
                tokens.append(token)
                pos, token = end, longest_match[end]
            else:
                token = prefix_tokens[token]
        return tokens
