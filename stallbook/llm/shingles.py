"""Shingle sets, and their prefixes under several global orders.

Two sets can reach a Jaccard similarity t only if they share one of the first n - ceil(t n) + 1
tokens of each, whichever global order "first" refers to. The orders here all put rare shingles
first, but differ in how finely they grade rarity and in how they break ties.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from stallbook.llm.arrays import bounds_of, runs, scramble, word_hashes
from stallbook.llm.blocks import Blocks, Notes

_HASHES = pa.list_(pa.int64())
_PROFILE = pa.schema(
    {
        "digest": pa.binary(),
        "shared": _HASHES,
        "prefix": _HASHES,
        "other_prefixes": pa.list_(_HASHES),
    }
)
_PROFILE_COLUMNS = (
    "doc_id long, n_shingles long, digest binary, shared array<long>, prefix array<long>, "
    "other_prefixes array<array<long>>"
)

# A block reports a shingle in 32 bits: 28 of its hash and 4 for how many documents hold it.
_COUNT_BITS = 4
_MAX_COUNT = (1 << _COUNT_BITS) - 1

_GRADES_PER_DOUBLING = 3


@dataclass(frozen=True)
class Shingling:
    """Sets of ``width``-word shingles, to be compared at ``threshold`` under ``orders`` orders."""

    width: int
    threshold: Fraction
    orders: int

    @classmethod
    def of(cls, width: int, threshold: float, orders: int) -> "Shingling":
        """The settings once checked, with the threshold as the fraction that it was meant as."""
        if width < 1 or orders < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width and orders must be positive, and the threshold within (0, 1]"
            )
        return cls(width, Fraction(threshold).limit_denominator(10**6), orders)

    def profiles(self, blocks: Blocks) -> DataFrame:
        """Per row, ``n_shingles`` and, unless it is plain that it links to nothing, its profile.

        That is a ``digest`` of the set, the shingles ``shared`` with any other row, and those of
        them in the ``prefix`` under the first order and in the ``other_prefixes``. Shingles of one
        row alone come first in every order, and most rows have no others in their prefix.
        """
        grades = blocks.consult(
            self._report, "counts array<int>", _grade, "grades array<byte>"
        )
        return blocks.apply(self._profiles, _PROFILE_COLUMNS, grades)

    def _sets(self, block: pa.Table) -> list[np.ndarray]:
        """Each text's distinct shingles as ascending 64-bit hashes."""
        words, bounds = word_hashes(pc.ascii_lower(block["text"]))
        shingles = _window_hashes(words, self.width)
        sets = []
        for start, end in pairwise(bounds.tolist()):
            if end - start < self.width:
                sets.append(_window_hashes(words[start:end], max(1, end - start)))
            else:
                ordered = np.sort(shingles[start : end - self.width + 1])
                sets.append(ordered[runs(ordered)[0]])
        return sets

    def _report(self, block: pa.Table, notes: Notes) -> tuple[np.ndarray, dict]:
        ordered = np.sort(np.concatenate(self._sets(block)))
        starts, counts = runs(ordered)
        distinct = ordered[starts]
        packed = distinct.astype(np.int32) << _COUNT_BITS | np.minimum(
            counts, _MAX_COUNT
        )
        return distinct, {"counts": packed.astype(np.int32)}

    def _profiles(self, block: pa.Table, notes: Notes) -> pa.Table:
        sets = self._sets(block)
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        _, reported = np.unique(np.concatenate(sets), return_inverse=True)
        grades = np.split(notes["grades"][reported], bounds_of(sizes)[1:-1])
        profiles = pa.Table.from_pylist(
            list(map(self._profile, sets, grades)), _PROFILE
        )
        names = ["doc_id", "n_shingles", *_PROFILE.names]
        return pa.table([block["doc_id"], sizes, *profiles.columns], names)

    def _profile(self, shingles: np.ndarray, grades: np.ndarray) -> dict:
        least_overlap = -(
            -len(shingles) * self.threshold.numerator // self.threshold.denominator
        )
        length = np.count_nonzero(grades) - least_overlap + 1
        if length <= 0 or not len(shingles):
            return {}
        shared = shingles[grades > 0]
        grades = grades[grades > 0]
        prefixes = []
        for order in range(self.orders):
            ranking = np.lexsort(
                (scramble(scramble(shared + order)), grades >> 2 * min(order, 3))
            )
            prefixes.append(shared[ranking[:length]].view(np.int64))
        return {
            "digest": xxh3_128_digest(shingles.tobytes()),
            "shared": shared.view(np.int64),
            "prefix": prefixes[0],
            "other_prefixes": prefixes[1:],
        }


def _window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    count = max(0, len(words) - width + 1)
    hashes = scramble(words[:count])
    for position in range(1, width):
        hashes = scramble(hashes + words[position : position + count])
    return hashes


def _grade(bucket: Mapping[str, pa.Array]) -> np.ndarray:
    """The logarithm of how many documents hold each shingle; 0 means exactly one.

    Shingles whose short hashes collide are counted together. They then look commoner than they
    are, to every block alike, which changes the order but not the result.
    """
    packed = bucket["counts"].to_numpy()
    shingle = pa.array(packed >> _COUNT_BITS).dictionary_encode().indices.to_numpy()
    documents = np.bincount(shingle, packed & _MAX_COUNT)
    return np.minimum(_GRADES_PER_DOUBLING * np.log2(documents), 127).astype(np.int8)[
        shingle
    ]
