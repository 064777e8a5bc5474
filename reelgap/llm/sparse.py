"""Sparse matrices in compressed rows, with the row-by-row product of Gustavson (1978), for use inside a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

PRODUCTS_PER_STEP = 1 << 16


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start when laid end to end, followed by where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each place from 0, the number of the run that it lies in."""
    return np.cumsum(np.bincount(bounds[1:], minlength=1)[:-1])


class CooMatrix(NamedTuple):
    """Non-zero cells of a matrix, in the order of rows and then columns."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


class CsrMatrix(NamedTuple):
    """Row ``i`` has the ``values`` in the ``columns`` that stand from ``bounds[i]`` up to ``bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_columns: int

    @classmethod
    def incidence(cls, bounds: np.ndarray) -> Self:
        """The matrix whose row ``i`` has ones in the columns from ``bounds[i]`` up to ``bounds[i + 1]``."""
        return cls(
            bounds, np.arange(bounds[-1]), np.ones(bounds[-1], np.int8), bounds[-1]
        )

    def transpose(self) -> Self:
        order = np.argsort(self.columns, kind="stable")
        bounds = sizes_to_offsets(np.bincount(self.columns, minlength=self.n_columns))
        return CsrMatrix(
            bounds,
            offsets_to_segment_ids(self.bounds)[order],
            self.values[order],
            len(self.bounds) - 1,
        )

    def times(
        self, other: Self, products_per_step: int = PRODUCTS_PER_STEP
    ) -> Iterator[CooMatrix]:
        """The product with another matrix, in steps of whole rows, so that a huge result is never held at once.

        Each cell ``(i, j)`` of this matrix scales row ``j`` of the other and scatters it into a dense accumulator for
        row ``i``. An accumulator spans only the columns that its row reaches, and those of a step lie end to end.
        """
        before = sizes_to_offsets(np.diff(other.bounds)[self.columns])
        row_starts = before[self.bounds]
        cuts = np.searchsorted(row_starts, np.arange(0, before[-1], products_per_step))
        for first, end in pairwise(np.unique([*cuts, len(self.bounds) - 1])):
            offset = row_starts[first]
            low = self.bounds[first]
            high = self.bounds[end]
            ours = low + offsets_to_segment_ids(before[low : high + 1] - offset)
            theirs = (
                other.bounds[self.columns[ours]]
                + np.arange(offset, offset + len(ours))
                - before[ours]
            )
            row = offsets_to_segment_ids(row_starts[first : end + 1] - offset)
            column = other.columns[theirs]

            leftmost = np.full(end - first, other.n_columns)
            rightmost = np.full(end - first, -1)
            np.minimum.at(leftmost, row, column)
            np.maximum.at(rightmost, row, column)
            spans = sizes_to_offsets(np.maximum(rightmost - leftmost + 1, 0))
            shift = spans[:-1] - leftmost
            sums = np.zeros(spans[-1], np.int64)
            np.add.at(
                sums,
                column + shift[row],
                self.values[ours].astype(np.int64) * other.values[theirs],
            )

            filled = np.flatnonzero(sums)
            row = offsets_to_segment_ids(spans)[filled]
            yield CooMatrix(first + row, filled - shift[row], sums[filled])
