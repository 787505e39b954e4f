"""Winnowing (Schleimer et al., 2003): sparse document fingerprints with at least one per sliding window.

An anchor (fingerprint) is a short word n-gram. Each window selects the n-gram with the minimum hash,
taking the leftmost on ties. Selection depends only on the window's contents, so identical windows select
the same anchor at the same offset, and adjacent windows usually share an anchor.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdlog.llm.arrays import Words


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's `text` index, `hash` and word position (`at`).

    The windows that select an anchor span `start` to `end`. Word positions are global across all texts.
    """

    text: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    at: np.ndarray
    end: np.ndarray

    def where(self, mask: np.ndarray) -> "Anchors":
        return Anchors(*(column[mask] for column in self))


@dataclass(frozen=True)
class Winnowing:
    window_words: int
    anchor_words: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.window_words:
            raise ValueError(
                "an anchor has at least one word, and no more than a window"
            )

    def anchors(self, words: Words) -> Anchors:
        n_candidates = self.window_words - self.anchor_words + 1
        hashes = words.run_hashes(self.anchor_words)
        starts = np.flatnonzero(words.remaining() >= self.window_words)
        selected = (
            starts
            + sliding_window_view(
                np.pad(hashes, (0, n_candidates)), n_candidates
            ).argmin(axis=1)[starts]
        )
        is_first = np.diff(selected, prepend=-1) > 0
        positions = selected[is_first]
        is_last = np.roll(is_first, -1)
        text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        return Anchors(
            text_indices,
            hashes[positions].view(np.int64),
            starts[is_first],
            positions,
            starts[is_last] + self.window_words,
        )
