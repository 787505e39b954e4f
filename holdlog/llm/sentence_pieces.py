"""SentencePiece encoding and decoding with the unigram model.

Each text is segmented into the pieces with the highest total log score. A double-array trie finds every
matching piece, and the Viterbi algorithm selects the best path through the lattice. Out-of-vocabulary
characters use byte fallback. The whitespace marker in a piece represents a space, and one space is
prepended to each text.

Texts are not normalized, and literal marker characters use byte fallback, so encoding is lossless.
No shuffle is needed: the fixed-size vocabulary is shipped with each task.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from holdlog.llm.arrays import (
    lengths_to_offsets,
    distinct,
    from_bytes,
    make_list_array,
    map_texts,
    concat_ranges,
    make_struct_array,
    to_bytes,
)
from holdlog.llm.corpus import select_id_and_text
from holdlog.llm.trie import DoubleArrayTrie

# SentencePiece's whitespace marker, decoded text for the unknown piece, and score penalty for unknown characters.
WHITESPACE_MARKER = "▁"
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramModel:
    """A unigram tokenizer. `spellings` and `scores` are indexed by piece id, and `byte_ids` by byte value."""

    trie: DoubleArrayTrie
    spellings: pa.LargeBinaryArray
    scores: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    stays_within_words: bool

    @classmethod
    def from_file(cls, path: str) -> "UnigramModel":
        """Load the vocabulary from a SentencePiece model file, which must have byte fallback enabled.

        Byte-pair encoding (BPE) models store integer ranks instead of log probabilities. These are converted
        using Zipf's law: a piece's probability is proportional to 1 / rank.
        """
        processor = SentencePieceProcessor(model_file=path)
        byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(processor.is_byte(piece_id) for piece_id in byte_ids.tolist()):
            raise ValueError(f"{path} has no byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        id_to_piece = {
            piece_id: processor.id_to_piece(piece_id)
            .replace(WHITESPACE_MARKER, " ")
            .encode()
            for piece_id in normal_ids
        }
        trie = DoubleArrayTrie.of(
            {piece: piece_id for piece_id, piece in id_to_piece.items()}
        )
        stays_within_words = not any(
            b" " in piece.lstrip(b" ") for piece in id_to_piece.values()
        )
        scores = np.zeros(len(processor), np.float32)
        scores[normal_ids] = _log_probabilities(
            np.array([processor.get_score(piece_id) for piece_id in normal_ids])
        )
        scores[byte_ids[_is_utf8_start_byte(np.arange(256))]] = (
            scores.min() - _UNKNOWN_PENALTY
        )
        id_to_piece |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids.tolist())
        }
        id_to_piece[processor.unk_id()] = _UNKNOWN_TEXT.encode()
        pieces = pa.array(
            [id_to_piece.get(piece_id, b"") for piece_id in range(len(processor))],
            pa.large_binary(),
        )
        return cls(
            trie, pieces, scores, byte_ids, processor.unk_id(), stays_within_words
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids. If no piece spans two words, each distinct word is segmented only once."""
        data, offsets = to_bytes(texts)
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + lengths_to_offsets(has_text)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.stays_within_words:
            is_boundary[1:-1] = (data[:-1] != ord(" ")) & (data[1:] == ord(" "))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        distinct_words, word_indices = distinct(from_bytes(data, boundaries))
        piece_ids, piece_offsets = self._best_paths(*to_bytes(distinct_words))
        piece_counts = np.diff(piece_offsets)[word_indices]
        text_offsets = lengths_to_offsets(piece_counts)[
            np.searchsorted(boundaries, offsets)
        ]
        return make_list_array(
            piece_ids[concat_ranges(piece_offsets[word_indices], piece_counts)],
            text_offsets,
            texts.is_null(),
        )

    def decode(self, piece_ids: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = piece_ids.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.spellings)), ids, self.unknown_id)
        data, piece_offsets = to_bytes(self.spellings.take(ids))
        concatenated = from_bytes(
            data,
            piece_offsets[
                lengths_to_offsets(piece_ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        texts = [
            text.removeprefix(b" ").decode(errors="replace")
            for text in concatenated.to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=piece_ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _best_paths(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids and offsets of each byte string's Viterbi path. Ties prefer the longer last piece.

        Strings are split at positions that no piece spans, and all segments advance together one byte at a time.
        """
        lengths = pc.binary_length(self.spellings).to_numpy().astype(np.int32)
        starts, piece_ids = self._lattice(data, offsets, lengths)
        ends = starts + lengths[piece_ids]
        positions = np.arange(len(data) + 1, dtype=np.int32)
        max_ends = positions.copy()
        np.maximum.at(max_ends, starts + 1, ends)
        is_boundary = np.maximum.accumulate(max_ends) == positions
        steps = ends - np.maximum.accumulate(positions * is_boundary)[starts]
        edges_by_step = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )

        best_scores = np.full(len(positions), -np.inf)
        last_piece_ids = np.zeros_like(positions)
        for step_start, step_end in pairwise(
            np.unique(lengths_to_offsets(np.bincount(steps)))
        ):
            edges = edges_by_step[step_start:step_end]
            edge_starts = starts[edges]
            edge_ends = ends[edges]
            edge_piece_ids = piece_ids[edges]
            path_scores = (
                np.where(is_boundary[edge_starts], 0.0, best_scores[edge_starts])
                + self.scores[edge_piece_ids]
            )
            np.maximum.at(best_scores, edge_ends, path_scores)
            best_edges = np.flatnonzero(path_scores == best_scores[edge_ends])
            last_piece_ids[edge_ends[best_edges]] = edge_piece_ids[best_edges]

        is_piece_end = np.zeros(len(positions), bool)
        cursors = np.flatnonzero(is_boundary)[1:]
        while len(cursors):
            is_piece_end[cursors] = True
            cursors = cursors - lengths[last_piece_ids[cursors]]
            cursors = cursors[~is_boundary[cursors]]
        return last_piece_ids[is_piece_end], np.cumsum(is_piece_end)[offsets]

    def _lattice(
        self, data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every matching piece, including byte fallback for unknown characters."""
        matches = list(
            self.trie.matches(data, np.repeat(offsets[1:], np.diff(offsets)))
        )
        char_indices = np.cumsum(_is_utf8_start_byte(data), dtype=np.int32)
        is_known = np.zeros(len(data) + 1, bool)
        # A UTF-8 character is at most four bytes long.
        for starts, piece_ids in matches[:4]:
            first_char = char_indices[starts]
            last_char = char_indices[starts + lengths[piece_ids] - 1]
            is_known[first_char[first_char == last_char]] = True
        fallback_positions = np.flatnonzero(~is_known[char_indices]).astype(np.int32)
        starts, piece_ids = zip(
            (fallback_positions, self.byte_ids[data[fallback_positions]]), *matches
        )
        return np.concatenate(starts), np.concatenate(piece_ids)


def encode_documents(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `piece_ids`, `n_pieces`, `n_byte_pieces` and `round_trip`.

    `round_trip` is true if decoding the piece ids reproduces the text. A null text yields null `piece_ids`
    and an empty text yields an empty list; both have 0 pieces. Long texts are not truncated. `doc_id` is
    passed through, so duplicate rows and null ids are preserved. Empty input returns no rows.
    """

    def encode(texts: pa.Array) -> pa.StructArray:
        piece_ids = model.encode(texts)
        n_pieces = piece_ids.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        byte_piece_positions = np.flatnonzero(
            np.isin(piece_ids.flatten().to_numpy(), model.byte_ids)
        )
        return make_struct_array(
            piece_ids=piece_ids,
            n_pieces=n_pieces,
            n_byte_pieces=np.diff(
                np.searchsorted(byte_piece_positions, lengths_to_offsets(n_pieces))
            ),
            round_trip=pc.equal(model.decode(piece_ids), texts).fill_null(True),
        )

    result_schema = (
        "piece_ids array<int>, n_pieces long, n_byte_pieces long, round_trip boolean"
    )
    encoded = map_texts(col("text"), encode, result_schema)
    return (
        select_id_and_text(docs)
        .select("doc_id", encoded.alias("encoded"))
        .select("doc_id", "encoded.*")
    )


def decode_documents(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode each row's `piece_ids`, returning `doc_id` and `text`. Null `piece_ids` decode to null.

    Control pieces decode to an empty string. Null or out-of-vocabulary ids are treated as the unknown
    piece, and byte pieces that are not valid UTF-8 become U+FFFD.
    """

    def decode(piece_ids: pa.Array) -> pa.Array:
        return model.decode(piece_ids)

    text = arrow_udf(decode, "string")(col("piece_ids").cast("array<long>"))
    return encoded.select("doc_id", text.alias("text"))


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    if (scores != np.round(scores)).any():
        return scores
    zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(zipf_weights / zipf_weights.sum())


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
