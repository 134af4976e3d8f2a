"""Benchmark decontamination: detect benchmark items in training documents, allowing substitutions.

A spaced seed (Ma, Tromp and Li, "PatternHunter", 2002) hashes the words selected by a fixed mask
and ignores the rest. Documents and items that share a seed are aligned on it, and the surrounding
words are compared to verify the match. Only the aligned words are compared, so a document that
contains a whole benchmark costs no more than the same items spread over one document each.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    to_list_array,
    mix64,
    split_batches,
    word_hashes,
)
from stallbook.llm.tables import (
    document_join_key,
    row_key,
    exclude_documents,
    workspace,
)
from stallbook.operators.keyed import deduplicate_by_key
from stallbook.sources.scratch import materialize

# In any 13-word window with two substitutions, at least one mask selects only unchanged words.
SEED_MASKS = ("1111111", "111010111", "111000010111")

# Size limit (32 MB) for the broadcast Bloom filter of item seeds. An overfull filter lets more
# false positives reach the join, but does not change the result.
_MAX_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_SEED = 256

_NON_ALPHANUMERIC = re.compile(r"[\W_]+")

_PAIR_KEYS = ("doc_id", "row_key", "item_id", "item_key")
_OVERLAP_SCHEMA = pa.schema(
    dict.fromkeys(("start_word", "end_word", "n_equal_words"), pa.int64())
)


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria, and the seed masks guaranteed to detect every such overlap.

    An overlap is a span of at least ``window`` aligned words that matches at both ends and contains
    a full window with at most ``max_substitutions`` substitutions. An item also overlaps if it
    appears in full within that limit, or exactly if it is shorter than the window. Items with
    fewer than ``min_item_words`` words are ignored because they would match by chance.
    """

    masks: Sequence[str] = SEED_MASKS
    window: int = 13
    max_substitutions: int = 2
    min_item_words: int = 7

    def __post_init__(self):
        substitutions = combinations(range(self.window), self.max_substitutions)
        cases = [
            (self.min_item_words, ()),
            *((self.window, changed) for changed in substitutions),
        ]
        if not all(self._is_hit(length, set(changed)) for length, changed in cases):
            raise ValueError("these masks would miss some overlaps")

    def _is_hit(self, length: int, changed_positions: set[int]) -> bool:
        return any(
            changed_positions.isdisjoint(
                start + position for position in _mask_positions(mask)
            )
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        )

    def hashes(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each mask's length and its seed hashes at every valid start position."""
        for mask_index, mask in enumerate(self.masks):
            hashes = np.full(max(0, len(words) - len(mask) + 1), mask_index, np.uint64)
            for position in _mask_positions(mask):
                hashes *= HASH_MULTIPLIER
                hashes += words[position : position + len(hashes)]
            yield len(mask), mix64(hashes)

    def overlap(self, excerpt: np.ndarray, item: np.ndarray, shift: int) -> dict:
        """Verify the alignment that starts the item at word offset ``shift`` in the document.

        ``excerpt`` is the slice of the document aligned with the item. Return an empty dict if
        they do not overlap.
        """
        aligned_item = item[max(0, -shift) :][: len(excerpt)]
        matches = max(0, shift) + np.flatnonzero(excerpt == aligned_item)
        max_mismatches = self.max_substitutions if len(item) >= self.window else 0
        if len(item) < self.min_item_words or not len(matches):
            return {}
        window_ends = matches[self.window - self.max_substitutions - 1 :]
        has_dense_window = (
            window_ends - matches[: len(window_ends)] < self.window
        ).any()
        is_passage_match = (
            has_dense_window and matches[-1] - matches[0] + 1 >= self.window
        )
        if not is_passage_match and len(matches) < len(item) - max_mismatches:
            return {}
        return {
            "start_word": matches[0],
            "end_word": matches[-1] + 1,
            "n_equal_words": len(matches),
        }


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    The output has ``doc_id``, ``row_key``, ``item_id``, the best alignment's span in the document
    (``start_word`` to ``end_word``) and ``n_equal_words``. Matching ignores case, punctuation and
    Unicode normalization form, and skips words with no alphanumeric characters.

    Null or empty texts on either side never match, and long texts are not truncated. Null ids are
    passed through. Duplicate rows are reported once, and ties go to the earliest alignment. Extra
    columns are ignored, and the result is empty if either input is empty.
    """
    seeds = seeds or SpacedSeeds()
    spark = docs.sparkSession
    with workspace(spark) as stage:
        keyed_items = benchmark.select(
            "item_id", F.xxhash64("item_id", "text").alias("item_key"), "text"
        )
        items = stage(_with_seeds(keyed_items.distinct(), seeds, None))
        item_seeds = items.select("item_key", _explode_seeds("item_position"))
        bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(item_seeds))
        seeded_docs = _with_seeds(
            docs.select("doc_id", row_key(), "text"), seeds, bloom_filter
        )
        candidates = stage(
            seeded_docs.select("*", document_join_key()).dropDuplicates(["identity"])
        )
        bloom_filter.unpersist()

        shift = F.col("shift")
        excerpt = F.slice(
            "words",
            F.greatest(shift, F.lit(0)) + 1,
            F.size("item") + F.least(shift, F.lit(0)),
        )
        alignments = (
            candidates.select("identity", _explode_seeds("position"))
            .join(item_seeds, "seed")
            .select(
                "identity",
                "item_key",
                F.expr("position - item_position").alias("shift"),
            )
            .distinct()
            .join(
                items.select("item_key", "item_id", F.col("words").alias("item")),
                "item_key",
            )
            .join(candidates, "identity")
            .select(*_PAIR_KEYS, "shift", "item", excerpt.alias("excerpt"))
        )
        verified = _verify_alignments(alignments, seeds).withColumn("lead", -shift)
        best_alignments = deduplicate_by_key(
            verified, _PAIR_KEYS, ["n_equal_words", "lead"]
        )
        return materialize(best_alignments.drop("item_key", "shift", "lead"))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Return a ``contaminated`` flag and ``find_overlaps`` statistics for each row of ``docs``."""
    stats = find_overlaps(docs, benchmark, seeds).groupBy(document_join_key())
    stats = stats.agg(
        F.count("*").alias("n_items"), F.max("n_equal_words").alias("n_equal_words")
    )
    keyed_docs = docs.select("doc_id", row_key()).select("doc_id", document_join_key())
    joined = keyed_docs.join(stats, "identity", "left")
    is_contaminated = F.col("n_items").isNotNull().alias("contaminated")
    count_cols = ["n_items", "n_equal_words"]
    return joined.select("doc_id", is_contaminated, *count_cols).fillna(0, count_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Drop the documents matched by ``find_overlaps``, preserving all columns."""
    return exclude_documents(docs, find_overlaps(docs, benchmark, seeds))


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


def _normalize_word(word: str) -> str:
    word = (
        word.lower()
        if word.isascii()
        else unicodedata.normalize("NFKC", word).casefold()
    )
    return word if word.isalnum() else _NON_ALPHANUMERIC.sub("", word)


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter in which each 32-bit half of a seed hash sets one bit."""
    n_bits = min(
        _MAX_FILTER_BITS, _FILTER_BITS_PER_SEED << item_seeds.count().bit_length()
    )
    hash_halves = F.array("seed", F.shiftrightunsigned("seed", 32))
    bits = item_seeds.select(F.explode(hash_halves).alias("half")).select(
        F.col("half").bitwiseAND(n_bits - 1).cast("int").alias("bit")
    )
    words = bits.groupBy(F.shiftright("bit", 6).alias("index"))
    words = words.agg(
        F.bit_or(F.expr("shiftleft(1L, bit & 63)")).alias("word")
    ).toArrow()
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[words["index"].to_numpy()] = words["word"].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(
    hashes: np.ndarray, bloom_filter: np.ndarray | None
) -> np.ndarray:
    """Return the indices of hashes that may be in the filter, or all indices if it is None."""
    if bloom_filter is None:
        return np.arange(len(hashes))

    def is_bit_set(hash_halves: np.ndarray) -> np.ndarray:
        bits = hash_halves.view(np.int64) & 8 * len(bloom_filter) - 1
        return (bloom_filter[bits >> 3] >> (bits.astype(np.uint8) & 7) & 1).view(bool)

    candidates = np.flatnonzero(is_bit_set(hashes))
    return candidates[is_bit_set(hashes[candidates] >> np.uint64(32))]


def _with_seeds(
    df: DataFrame, seeds: SpacedSeeds, bloom_filter: Broadcast | None
) -> DataFrame:
    """Replace ``text`` with hashed ``words``, ``seeds`` and ``positions``; drop seedless rows."""

    def compute_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, offsets = word_hashes(batch["text"], _normalize_word)
            row_ids, seed_hashes, positions = [], [], []
            for mask_length, hashes in seeds.hashes(words):
                starts = _probe_bloom_filter(
                    hashes, bloom_filter and bloom_filter.value
                )
                hit_rows = np.searchsorted(offsets, starts, "right") - 1
                in_bounds = starts + mask_length <= offsets[hit_rows + 1]
                row_ids.append(hit_rows[in_bounds])
                seed_hashes.append(hashes[starts[in_bounds]].view(np.int64))
                positions.append(
                    (starts - offsets[hit_rows])[in_bounds].astype(np.int32)
                )
            row_ids, seed_hashes, positions = map(
                np.concatenate, (row_ids, seed_hashes, positions)
            )
            counts = np.bincount(row_ids, minlength=len(batch))
            order = row_ids.argsort(stable=True)
            yield (
                batch.drop_columns("text")
                .append_column("words", to_list_array(words.view(np.int64), offsets))
                .append_column(
                    "seeds",
                    to_list_array(seed_hashes[order], lengths_to_offsets(counts)),
                )
                .append_column(
                    "positions",
                    to_list_array(positions[order], lengths_to_offsets(counts)),
                )
                .filter(counts > 0)
            )

    null_array = F.lit(None).cast("array<long>")
    seed_cols = {
        "words": null_array,
        "seeds": null_array,
        "positions": null_array.cast("array<int>"),
    }
    return df.mapInArrow(compute_seeds, df.drop("text").withColumns(seed_cols).schema)


def _explode_seeds(position_col: str) -> Column:
    return F.inline(F.arrays_zip("seeds", "positions")).alias("seed", position_col)


def _verify_alignments(alignments: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    keys = [*_PAIR_KEYS, "shift"]

    def iter_hash_arrays(column: pa.Array) -> Iterator[np.ndarray]:
        values = column.values.to_numpy().view(np.uint64)
        return (values[start:end] for start, end in pairwise(column.offsets.to_numpy()))

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            excerpts = iter_hash_arrays(batch["excerpt"])
            items = iter_hash_arrays(batch["item"])
            results = map(seeds.overlap, excerpts, items, batch["shift"].to_pylist())
            overlaps = pa.RecordBatch.from_pylist(
                list(results), _OVERLAP_SCHEMA
            ).columns
            yield pa.record_batch(
                batch.select(keys).columns + overlaps, keys + _OVERLAP_SCHEMA.names
            )

    overlap_cols = dict.fromkeys(_OVERLAP_SCHEMA.names, F.lit(None).cast("long"))
    schema = alignments.select(*keys).withColumns(overlap_cols).schema
    verified = alignments.select(*keys, "excerpt", "item").mapInArrow(
        verify_batches, schema
    )
    return verified.dropna(subset=_OVERLAP_SCHEMA.names)
