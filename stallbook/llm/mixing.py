"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size blocks.

Each source's documents are put in seeded order and repeated once per allowed pass, forming a word
stream that is split into fixed-size blocks. Blocks are apportioned to sources shard by shard, so
every shard has an integer quota per source. Each source fills its quotas with complete passes
first, then with a seeded sample of blocks from the next pass.
"""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.apportionment import allocate_capped_shares, sainte_lague
from stallbook.llm.expressions import (
    WORD_PATTERN,
    bind,
    count_matches,
    total,
    text_or_empty,
)
from stallbook.llm.offsets import Offsets, seeded_uniform
from stallbook.llm.tables import unpack_row, pack_row
from stallbook.operators.keyed import join_aggregated

Weights = Mapping[str | None, float]
WeightFn = Callable[[Sequence[str | None]], Weights]

# Quotas (one per source and shard) are computed on the driver and broadcast, so cap their number.
MAX_QUOTAS = 1_000_000

# Reduce the block size until the smallest target spans _MIN_BLOCKS_PER_SOURCE blocks, making the
# rounding error negligible, but stop once the whole mix reaches _MAX_SHRUNK_BLOCKS blocks.
_MIN_BLOCKS_PER_SOURCE = 200
_MAX_SHRUNK_BLOCKS = 500_000

_PLAN_SCHEMA = (
    "target double, block_words long, complete long, choices long, stride long, shift long, "
    "shard_ends array<long>"
)


def repeating_weights(*pattern: float) -> WeightFn:
    """Return a function that cycles ``pattern`` over the sources (code-point order, null last)."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def plan_mix(
    docs: DataFrame,
    weights: Weights | WeightFn,
    *,
    budget_share: float = 1.0,
    max_passes: int = 1,
    shards: int = 1,
    block_words: int = 2048,
    seed: int = 0,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Return each row's sampling plan with its ``doc_id``, ``source`` and ``carry`` columns.

    The budget, ``budget_share`` times the total word count, is split across sources by weight.
    Sources without a weight get nothing. Each ``target`` is capped at ``max_passes`` times
    ``source_size``, and the excess is redistributed. Each source meets its target to within about
    one block of at most ``block_words`` words.

    ``pieces`` lists the row's selected word ranges (``start`` to ``end``) with their ``block`` and
    ``shard``. ``taken`` is their total length including repeats, and ``size`` is the row's word
    count. ``copies`` rounds the selection to whole documents by counting the pieces that contain
    the middle word.

    Null is treated as a separate source. Null or empty texts have size 0 and are never selected;
    long texts span multiple blocks. Rows with null or duplicate ids are ordered by their text, and
    duplicate rows count separately. Extra columns are ignored. Empty input gives empty output.
    """
    if budget_share < 0 or min(max_passes, shards, block_words) < 1:
        raise ValueError(
            "the budget can't be negative, nor passes, shards or blocks below 1"
        )
    sized_df = docs.select(
        F.struct(*carry).alias("carried"),
        "doc_id",
        "source",
        count_matches(text_or_empty(), WORD_PATTERN).alias("size"),
        seeded_uniform(seed, "doc_id", "text").alias("place"),
    )
    offsets = Offsets.of(sized_df, ["source"], ["doc_id"], F.col("size"))
    sizes = dict(offsets.totals.limit(MAX_QUOTAS // shards + 1).collect())
    if len(sizes) * shards > MAX_QUOTAS:
        raise ValueError(
            f"sources times shards may not exceed {MAX_QUOTAS}; group the sources"
        )

    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = weights(sources) if callable(weights) else weights
    if any(weight < 0 for weight in source_weights.values()):
        raise ValueError("weights can't be negative")
    caps = [max_passes * sizes[source] for source in sources]
    targets = allocate_capped_shares(
        Fraction(str(budget_share)) * sum(sizes.values()),
        [Fraction(str(source_weights.get(source, 0))) for source in sources],
        caps,
    )
    block_size, shard_ends = _apportion(targets, caps, shards, block_words)
    plan_df = docs.sparkSession.createDataFrame(
        [
            (
                source,
                float(target),
                block_size,
                *_plan_block_selection(sizes[source], ends[-1], block_size, seed),
                ends,
            )
            for source, target, ends in zip(sources, targets, shard_ends, strict=True)
        ],
        f"source {sized_df.schema['source'].dataType.simpleString()}, {_PLAN_SCHEMA}",
    )

    pieces_df = join_aggregated(
        offsets.rows, F.broadcast(plan_df), ["source"]
    ).withColumn("pieces", _pieces())
    middle = F.expr("size DIV 2")
    middle_pieces = F.filter(
        "pieces", lambda piece: (piece["start"] <= middle) & (middle < piece["end"])
    )
    return pieces_df.select(
        "doc_id",
        "source",
        "size",
        F.col("total").alias("source_size"),
        "target",
        total(F.transform("pieces", lambda piece: piece["end"] - piece["start"])).alias(
            "taken"
        ),
        F.size(middle_pieces).alias("copies"),
        "pieces",
        "carried.*",
    )


def mix_documents(docs: DataFrame, weights: Weights | WeightFn, **options) -> DataFrame:
    """Return each row of ``docs`` repeated according to its ``copies`` count from ``plan_mix``."""
    plan_df = plan_mix(docs, weights, carry=[pack_row()], **options)
    return unpack_row(
        plan_df.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row"))
    )


def _apportion(
    targets: Sequence[Fraction], caps: Sequence[int], shards: int, block_words: int
) -> tuple[int, list[list[int]]]:
    """Return the block size and each source's cumulative block count at the end of each shard."""
    total_words = sum(targets)
    preferred_size = min(filter(None, targets), default=0) // _MIN_BLOCKS_PER_SOURCE
    block_size = min(
        block_words, max(1, preferred_size, total_words // _MAX_SHRUNK_BLOCKS)
    )
    n_blocks = round(Fraction(total_words) / block_size)
    block_caps = [cap // block_size for cap in caps]
    allocations = [
        sainte_lague(targets, n_blocks * k // shards, block_caps)
        for k in range(1, shards + 1)
    ]
    return block_size, [list(ends) for ends in zip(*allocations, strict=True)]


def _plan_block_selection(
    size: int, quota: int, block_size: int, seed: int
) -> tuple[int, int, int, int]:
    """Return a source's block selection parameters.

    These are the number of blocks in its complete passes, the number of candidate blocks in the
    next pass, and the stride and shift of a seeded affine permutation of those candidates.
    """
    passes = quota * block_size // size if size else 0
    n_complete = -(-passes * size // block_size)
    n_candidates = max(1, (passes + 1) * size // block_size - n_complete)
    rng = random.Random(f"{seed} {size}")
    stride = rng.randint(1, n_candidates)
    while math.gcd(stride, n_candidates) != 1:
        stride += 1
    return n_complete, n_candidates, stride, rng.randrange(n_candidates)


def _pieces() -> Column:
    """Return a row's word ranges that fall in selected blocks, across full and partial passes."""
    size = F.col("size")
    block_words = F.col("block_words")
    n_complete = F.col("complete")

    def get_selection_rank(block: Column) -> Column:
        """Return a block's selection rank. Only ranks below the source's quota are selected."""
        index = block - n_complete
        permuted = (
            index.cast("decimal(19)") * F.col("stride") + F.col("shift")
        ) % F.col("choices")
        is_candidate = (index >= 0) & (index < F.col("choices"))
        return F.when(is_candidate, n_complete + permuted.cast("long")).otherwise(block)

    def build_piece(rank: Column, start: Column) -> Column:
        return F.struct(
            F.size(F.filter("shard_ends", lambda end: end <= rank)).alias("shard"),
            rank.alias("block"),
            F.greatest(start, F.lit(0)).alias("start"),
            F.least(start + block_words, size).alias("end"),
        )

    def build_pass_pieces(pass_index: Column) -> Column:
        offset = pass_index * F.col("total") + F.col("offset")
        first, last = (
            F.call_function("div", x, block_words) for x in (offset, offset + size - 1)
        )
        return F.transform(
            F.sequence(first, last),
            lambda block: bind(
                get_selection_rank(block),
                lambda rank: build_piece(rank, block * block_words - offset),
            ),
        )

    quota = F.element_at("shard_ends", -1)
    passes = F.sequence(
        F.lit(0), F.call_function("div", quota * block_words, F.col("total"))
    )
    pieces = F.filter(
        F.flatten(F.transform(passes, build_pass_pieces)), lambda p: p["block"] < quota
    )
    return F.when(size > 0, pieces).otherwise(F.array())
