"""Count greedy WordPiece tokens in linear time without materializing them.

The vocabulary is a trie with failure links (Song et al., "Fast WordPiece Tokenization", 2021).
When the next byte has no edge, longest-match-first would emit some tokens and restart on the
remaining suffix. Both depend only on the current node, so each node stores the number of tokens
emitted and the node that the suffix leads to. Each byte is read only once.
"""

import string
from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadlens.errors import TooManyRowsError
from threadlens.llm.batches import (
    WHITE_SPACE,
    Words,
    build_byte_class_table,
    map_texts,
    make_struct_array,
    sum_segments,
)
from threadlens.llm.tables import with_struct_fields
from threadlens.llm.vocabulary import Vocabulary

# Words are split on ASCII whitespace, and each ASCII punctuation character is a separate word.
WORD_ROLES = build_byte_class_table(WHITE_SPACE, string.punctuation.encode())
# Limits the size of the broadcast trie, which has at most one node per vocabulary byte.
MAX_VOCABULARY_BYTES = 2**22
# Trie roots for word-initial and continuation pieces, and the sentinel for a missing failure link.
OPENING, CONTINUING, DEAD_END = 0, 1, -1
COUNTS_SCHEMA = "struct<n_words: bigint, n_tokens: bigint, n_unknown: bigint>"


@dataclass(frozen=True)
class PieceAutomaton:
    """WordPiece trie storing each node's edges by byte, failure link and failure pop count."""

    edges: list[dict[int, int]]
    links: list[int]
    pops: list[int]

    @classmethod
    def build(cls, vocabulary: Vocabulary) -> "PieceAutomaton":
        """Build the trie, setting failure links breadth-first so shorter prefixes resolve first."""
        edges, terminal_nodes = _build_trie(vocabulary)
        links = [DEAD_END] * len(edges)
        pops = [0] * len(edges)
        queue = deque([OPENING, CONTINUING])
        while queue:
            parent = queue.popleft()
            for byte, node in edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    links[node], pops[node] = CONTINUING, 1
                    continue
                target, n_pops = links[parent], pops[parent]
                while target != DEAD_END and byte not in edges[target]:
                    target, n_pops = links[target], n_pops + pops[target]
                if target != DEAD_END:
                    links[node], pops[node] = edges[target][byte], n_pops
        return cls(edges, links, pops)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a non-empty ``word``, or 0 if greedy matching fails."""
        edges = self.edges
        links = self.links
        pops = self.pops
        node, n_pieces = OPENING, 0
        for byte in word:
            while byte not in edges[node]:
                node, n_pieces = links[node], n_pieces + pops[node]
                if node == DEAD_END:
                    return 0
            node = edges[node][byte]
        while node != CONTINUING:
            node, n_pieces = links[node], n_pieces + pops[node]
            if node == DEAD_END:
                return 0
        return n_pieces


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to ``docs`` without a shuffle.

    A word that cannot be tokenized counts as one token and is included in ``n_unknown``. Matching
    is case-sensitive, and word length is unlimited. All counts are 0 for an empty or null text.
    """
    automaton = PieceAutomaton.build(vocabulary)
    return with_struct_fields(
        docs, map_texts(_count_batch_tokens, COUNTS_SCHEMA, "text", automaton)
    )


def _build_trie(vocabulary: Vocabulary) -> tuple[list[dict[int, int]], set[int]]:
    entries = [(OPENING, piece.encode()) for piece in sorted(vocabulary.opening)]
    entries += [(CONTINUING, piece.encode()) for piece in sorted(vocabulary.continuing)]
    if sum(len(piece) for _, piece in entries) > MAX_VOCABULARY_BYTES:
        raise TooManyRowsError(
            f"expected at most {MAX_VOCABULARY_BYTES:,} bytes of word pieces"
        )
    edges, terminal_nodes = [{}, {}], set()
    for node, piece in entries:
        for byte in piece:
            node = edges[node].setdefault(byte, len(edges))
            if node == len(edges):
                edges.append({})
        terminal_nodes.add(node)
    return edges, terminal_nodes


def _count_batch_tokens(texts: pa.Array, automaton: PieceAutomaton) -> pa.Array:
    words = Words.split(texts, WORD_ROLES)
    encoded = words.values.dictionary_encode()
    counts_by_code = np.fromiter(
        map(automaton.count, encoded.dictionary.to_numpy(False)), np.int64
    )
    piece_counts = counts_by_code.take(encoded.indices.to_numpy())
    n_unknown = sum_segments((piece_counts == 0).astype(np.int64), words.offsets)
    return make_struct_array(
        n_words=np.diff(words.offsets),
        n_tokens=sum_segments(piece_counts, words.offsets) + n_unknown,
        n_unknown=n_unknown,
    )
