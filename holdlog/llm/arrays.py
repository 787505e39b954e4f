"""Utilities for processing Arrow text batches as NumPy arrays of bytes, words and hashes.

Variable-length sequences are stored contiguously in one flat array. Their offsets (`bounds` in `Words`) hold
the start index of each sequence, followed by the end index of the last one.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "2m"

# SplitMix64 multiplier constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

BatchIterator = Iterator[pa.RecordBatch]


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts of about `SLICE_BYTES` each, keeping task memory independent of batch size."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def map_batches(
    df: DataFrame,
    func: Callable[[BatchIterator], BatchIterator],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, first splitting each batch on its `text` column with `iter_text_slices`."""

    def apply_to_slices(batches: BatchIterator) -> BatchIterator:
        return func(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        )

    _limit_batches(df.sparkSession)
    return df.mapInArrow(apply_to_slices, schema)


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to slices of the column as an Arrow UDF. Invalid UTF-8 is first replaced with U+FFFD."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    _limit_batches(SparkSession.active())
    return arrow_udf(apply_to_slices, result_type)(make_valid_utf8(text))


def _limit_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size limit unless one is configured, since both the JVM and Python hold copies of a batch."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a flat byte array and its offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values and each element's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def normalize_to_letters(texts: pa.Array) -> pa.Array:
    """Keep only runs of letters and combining marks, lowercased and single-spaced. Nulls are treated as empty."""
    letters_only = pc.replace_substring_regex(
        texts.fill_null(""), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )
    return pc.utf8_lower(pc.ascii_trim_whitespace(letters_only))


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words on ASCII whitespace."""

    spellings: pa.LargeBinaryArray
    byte_starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = to_bytes(texts)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            from_bytes(data[in_word], lengths_to_offsets(ends - starts)),
            starts,
            np.searchsorted(starts, text_offsets),
        )

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            self.bounds[-1]
        )

    def run_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram of `ngram_size` words starting at each word, truncated at the end of its text."""
        vocabulary, word_ids = distinct(self.spellings)
        word_hashes = np.pad(hash_strings(vocabulary)[word_ids], (0, ngram_size))
        remaining = self.remaining()
        ngram_hashes = np.zeros(len(word_ids), np.uint64)
        for i in range(ngram_size):
            ngram_hashes = ngram_hashes * GOLDEN_RATIO_64 + word_hashes[
                i : i + len(ngram_hashes)
            ] * (remaining > i)
        return mix64(ngram_hashes)
