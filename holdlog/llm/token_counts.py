"""Linear-time WordPiece token counting without materializing the tokens.

WordPiece splits a word by greedy longest match against a vocabulary. The automaton of Song et al.,
"Fast WordPiece Tokenization" (2021), does so without backtracking: each node of the vocabulary trie
has a failure link to the node where matching resumes, and stores the number of completed pieces
popped when that link is followed.

No shuffle is required. Each task runs the automaton once per distinct word and sums the counts with NumPy.
"""

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor

from holdlog.llm.arrays import (
    BatchIterator,
    Words,
    lengths_to_offsets,
    distinct,
    map_batches,
)
from holdlog.llm.corpus import select_id_and_text
from holdlog.llm.sentence_pieces import WHITESPACE_MARKER

# WordPiece prefix for non-initial pieces. As in BERT, each punctuation mark is a separate word.
CONTINUATION_PREFIX = "##"
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[{_PUNCTUATION}]|[^{_PUNCTUATION}\p{{White_Space}}]+")

_WORD_START, _WORD_INSIDE, _DEAD_END = 0, 1, -1
_WORD_CACHE_SIZE = 1 << 18
_COUNT_COLUMNS = ["n_tokens", "n_words", "n_unknown"]


@dataclass(frozen=True)
class WordPieceAutomaton:
    """Vocabulary trie storing each node's `children`, `failure` link and number of pieces `popped` on that link."""

    children: list[dict[str, int]]
    failure: list[int]
    popped: list[int]

    @classmethod
    def of(cls, vocabulary: Iterable[str]) -> "WordPieceAutomaton":
        children, terminal_nodes = [{}, {}], set()
        for piece in vocabulary:
            node = (
                _WORD_INSIDE if piece.startswith(CONTINUATION_PREFIX) else _WORD_START
            )
            for character in piece.removeprefix(CONTINUATION_PREFIX):
                node = children[node].setdefault(character, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)

        automaton = cls(children, [_DEAD_END] * len(children), [0] * len(children))
        bfs_queue = deque([_WORD_START, _WORD_INSIDE])
        while bfs_queue:
            parent = bfs_queue.popleft()
            for character, node in children[parent].items():
                link = (
                    (_WORD_INSIDE, 1)
                    if node in terminal_nodes
                    else automaton._fall_back(parent, character)
                )
                automaton.failure[node], automaton.popped[node] = link
                bfs_queue.append(node)
        return automaton

    def count_word(self, word: str) -> int | None:
        """Return the number of pieces in `word`, or None if greedy matching fails."""
        node = _WORD_START
        n_pieces = 0
        children = self.children
        for character in word:
            child = children[node].get(character)
            if child is None:
                child, n_popped = self._fall_back(node, character)
                if child == _DEAD_END:
                    return None
                n_pieces += n_popped
            node = child
        while node > _WORD_INSIDE:
            node, n_pieces = self.failure[node], n_pieces + self.popped[node]
        return None if node == _DEAD_END else n_pieces

    def count_text(self, text: str) -> tuple[int, int, int]:
        """Return the token, word and unknown-word counts. An unknown word counts as one token."""
        counts = [self.count_word(word) for word in _WORD_PATTERN.findall(text)]
        n_unknown = counts.count(None)
        return sum(filter(None, counts)) + n_unknown, len(counts), n_unknown

    def _fall_back(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until `character` matches; return the next node and the number of pieces popped."""
        n_pieces = 0
        while self.failure[node] != _DEAD_END:
            node, n_pieces = self.failure[node], n_pieces + self.popped[node]
            if character in self.children[node]:
                return self.children[node][character], n_pieces
        return _DEAD_END, 0


def read_word_pieces(path: str) -> list[str]:
    """Read a vocabulary from a WordPiece file (one piece per line) or a SentencePiece `.model` file.

    For SentencePiece, pieces with the whitespace marker become word-initial pieces and the rest become
    continuation pieces. Single characters are added as both.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    processor = SentencePieceProcessor(model_file=path)
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    pieces = [
        processor.id_to_piece(i)
        for i in range(len(processor))
        if not any(check(i) for check in special_checks)
    ]
    initial = {
        piece.lstrip(WHITESPACE_MARKER)
        for piece in pieces
        if piece.startswith(WHITESPACE_MARKER) or len(piece) == 1
    }
    continuations = {
        CONTINUATION_PREFIX + piece
        for piece in pieces
        if not piece.startswith(WHITESPACE_MARKER)
    }
    return sorted(
        {
            piece
            for piece in initial
            if piece and not piece.startswith(CONTINUATION_PREFIX)
        }
        | continuations
    )


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_words` and `n_unknown` for each row, using a WordPiece vocabulary.

    Words are split on whitespace and punctuation, and case is preserved. A word that cannot be tokenized counts
    as one unknown token. There is no limit on word or text length. Null and empty texts have zero counts.
    IDs are passed through, so duplicate rows and null IDs are preserved. Empty input returns no rows.
    """
    automaton = WordPieceAutomaton.of(vocabulary)

    def count_partition_tokens(batches: BatchIterator) -> BatchIterator:
        count_text = lru_cache(_WORD_CACHE_SIZE)(automaton.count_text)
        for batch in batches:
            words = Words.of(batch["text"])
            unique_words, word_indices = distinct(words.spellings)
            word_strings = unique_words.cast(pa.large_string()).to_numpy(
                zero_copy_only=False
            )
            counts_by_word = np.array(
                list(map(count_text, word_strings)), np.int64
            ).reshape(-1, len(_COUNT_COLUMNS))
            counts_by_doc = [
                np.diff(lengths_to_offsets(column[word_indices])[words.bounds])
                for column in counts_by_word.T
            ]
            yield pa.record_batch(
                [batch["doc_id"], *counts_by_doc], ["doc_id", *_COUNT_COLUMNS]
            )

    texts = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    return map_batches(
        texts,
        count_partition_tokens,
        ", ".join(f"{name} long" for name in ["doc_id", *_COUNT_COLUMNS]),
    )
