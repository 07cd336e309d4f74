"""Count greedy WordPiece tokens in linear time, without materializing them.

Longest-match-first tokenization normally backtracks after each piece. Here the vocabulary is a trie
with failure links (Song et al., "Fast WordPiece Tokenization", 2021). A node's failure link points
to the suffix that remains after popping the longest matching pieces from the front of its string,
and the node stores only the number of pieces popped. Each character is therefore read once.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import WordCache, map_texts, cache_per_worker, split_words

CONTINUATION_PREFIX = "##"
COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

# Each punctuation mark, symbol and Chinese character counts as a separate word.
_WORD = regex.compile(r"[^\s\p{P}\p{S}\p{Han}]+|\S")
# Node 0 is the trie root for word-initial pieces, and node 1 is the root for continuation pieces.
_START, _REST, _NOWHERE = 0, 1, -1
# The prefix SentencePiece uses to mark the start of a word.
_WORD_START_MARKER = "▁"


def read_word_pieces(model_path: str) -> list[str]:
    """Load a SentencePiece model and convert its pieces to a WordPiece vocabulary.

    Pieces with the word-start marker are word-initial and the rest are continuations. A single
    character can be both, since the model itself would emit a standalone marker before it.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        pieces.add(
            piece[1:]
            if piece.startswith(_WORD_START_MARKER)
            else CONTINUATION_PREFIX + piece
        )
        if len(piece) == 1:
            pieces.add(piece)
    return sorted(
        piece for piece in pieces if piece and _WORD_START_MARKER not in piece
    )


class PieceAutomaton:
    """Counts WordPiece tokens per word. In the vocabulary, `##` marks a continuation piece."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self._failure = [_NOWHERE] * len(self._edges)
        self._popped = [0] * len(self._edges)
        # Traverse breadth-first from both roots, as failure links always point to shorter strings.
        queue = deque((_START, _REST))
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _REST, 1
                else:
                    self._failure[node], num_popped = self._advance(
                        self._failure[parent], character
                    )
                    self._popped[node] = self._popped[parent] + num_popped

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _REST if is_continuation else _START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node

    def _advance(self, node: int, character: str) -> tuple[int, int]:
        """Consume a character and return the next node and the number of pieces popped."""
        num_popped = 0
        while node != _NOWHERE and character not in self._edges[node]:
            num_popped += self._popped[node]
            node = self._failure[node]
        return (node if node == _NOWHERE else self._edges[node][character]), num_popped

    def count(self, word: str) -> int | None:
        """Return the word's piece count under greedy matching, or None if tokenization fails."""
        node, num_pieces = _START, 0
        for character in word:
            node, num_popped = self._advance(node, character)
            num_pieces += num_popped
        while node > _REST:
            num_pieces += self._popped[node]
            node = self._failure[node]
        return None if node == _NOWHERE else num_pieces


def _build_chunk_count_cache(vocabulary: list[str]) -> WordCache:
    """Build a cache of the `COUNT_COLUMNS` values for each whitespace-delimited chunk."""
    automaton = PieceAutomaton(vocabulary)

    def count_chunk(chunk: str) -> tuple[int, int, int]:
        piece_counts = [automaton.count(word) for word in _WORD.findall(chunk)]
        num_unknown = piece_counts.count(None)
        return (
            len(piece_counts),
            sum(filter(None, piece_counts)) + num_unknown,
            num_unknown,
        )

    return WordCache(
        lambda chunks: list(map(count_chunk, chunks)),
        pa.struct(dict.fromkeys(COUNT_COLUMNS, pa.int32())),
    )


def count_tokens(docs_df: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` to every row, including duplicates.

    Words are split on whitespace and punctuation, are case-sensitive and have no length limit. A
    word that cannot be tokenized counts as one unknown token. All counts are 0 for empty or null
    text. No shuffle is required.
    """
    get_cache = cache_per_worker(
        docs_df.sparkSession, _build_chunk_count_cache, list(vocabulary)
    )

    def count_batch(texts: pa.BinaryArray) -> pa.Array:
        chunks, offsets = split_words(texts)
        chunk_counts = (values.to_numpy() for values in get_cache()(chunks).flatten())
        sums = [
            np.add.reduceat(values, offsets[:-1], dtype=np.int64)
            for values in chunk_counts
        ]
        return pa.StructArray.from_arrays(sums, COUNT_COLUMNS)

    counts = map_texts(
        F.col("text"),
        count_batch,
        ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS),
    )
    return docs_df.withColumns({name: counts[name] for name in COUNT_COLUMNS})
