"""Near-duplicate clustering using an exact n-gram Jaccard join with multiple global orderings.

Follows Rong et al., "Efficient and Scalable Processing of String Similarity Join" (2013):
candidate pairs share a prefix token under the first ordering, and must also share one under every
other ordering before their sets are compared.

Rows that share a prefix token form a bucket. A bucket of near-duplicates can be huge, so its pairs
are never enumerated. Instead, pivots are compared with members outside their own component and then
removed, and the bucket is dropped once all its members are connected. Every pair is thus either
checked or already connected, and a bucket of near-duplicates costs about one comparison per member.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.blocks import BLOCK_BYTES, Blocks
from stallbook.llm.shingles import Shingling
from stallbook.llm.tables import Stage, row_key, unpack_row, pack_row, workspace
from stallbook.operators.components import with_component
from stallbook.operators.keyed import join_aggregated
from stallbook.sources.scratch import materialize

# Factor by which the number of pivots per bucket grows on each iteration.
_PIVOT_GROWTH = 32

_PIVOT_COLUMNS = ("node", "component", "size", "reach")


def jaccard_components(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    Text is tokenised on ASCII whitespace with A-Z lowercased, and represented as its set of distinct
    ``width``-word shingles, stored as 64-bit hashes. A shorter text forms a single shingle. Two rows
    share an edge if their Jaccard similarity is at least ``threshold``, using exact arithmetic.

    Null or blank text has no shingles and no edges. Long text is not truncated. Rows with the same
    id are treated as one document with the union of their edges. A row with a null id has no edges
    and a null component. Extra columns are ignored, and empty input yields empty output.
    """
    shingling = Shingling.of(width, threshold, orders)
    with workspace(docs.sparkSession) as stage:
        profiles = stage(shingling.profiles(Blocks.of(docs, block_bytes)))
        valid_profiles = profiles.dropna(subset=["doc_id", "digest"])
        labels = _connected_components(
            stage(_distinct_sets(valid_profiles)), shingling.threshold, stage
        )
        return materialize(_assign_component_ids(profiles, valid_profiles, labels))


def jaccard_pairs(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8, orders: int = 3
) -> DataFrame:
    """Return the edges of ``jaccard_components`` as ids ``a`` and ``b`` with their ``similarity``.

    Documents with identical sets are represented by the smallest id, which is paired with each of
    the others. Every edge between distinct sets is returned, so output is quadratic in the size of
    a near-duplicate cluster. Prefer ``jaccard_components`` when clusters are enough. Nulls, blank
    text and duplicate ids are handled as in that function.
    """
    shingling = Shingling.of(width, threshold, orders)
    with workspace(docs.sparkSession) as stage:
        valid_profiles = stage(
            shingling.profiles(Blocks.of(docs)).dropna(subset=["doc_id", "digest"])
        )
        sets = stage(_distinct_sets(valid_profiles))
        doc_nodes = valid_profiles.select("doc_id", F.col("digest").alias("node"))
        labels = stage(
            doc_nodes.groupBy("node").agg(F.min("doc_id").alias("component"))
        )
        members = stage(
            _filter_active_buckets(
                _build_postings(sets, shingling.threshold).join(labels, "node")
            )
        )
        pivots = members.select("token", F.struct(*_PIVOT_COLUMNS).alias("pivot"))
        edges = _links(_candidate_pairs(members, pivots), sets, shingling.threshold)
        exact_matches = doc_nodes.join(labels, "node").select(
            "component", "doc_id", F.lit(1.0)
        )
        pairs = edges.union(exact_matches).filter(F.col("a") != F.col("b"))
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        return materialize(
            pairs.groupBy(*endpoints).agg(F.max("similarity").alias("similarity"))
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per ``jaccard_components`` cluster, choosing the smallest id.

    Rows with a null id are deduplicated by exact text.
    """
    duplicates = jaccard_components(docs, **options).filter(
        F.col("doc_id") != F.col("component_id")
    )
    text_key = F.when(F.col("doc_id").isNull(), F.col("row_key"))
    dedup_key = F.array("doc_id", text_key).alias("identity")
    keyed = docs.select(pack_row(), "doc_id", row_key()).select("*", dedup_key)
    duplicate_keys = duplicates.select(F.array("doc_id", F.lit(None)).alias("identity"))
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("row_key"))
    ranked = keyed.join(duplicate_keys, "identity", "left_anti").withColumn(
        "place", row_number
    )
    return unpack_row(ranked.filter(F.col("place") == 1))


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles by shingle set, using the digest as the ``node`` id."""
    return (
        profiles.drop("doc_id")
        .dropDuplicates(["digest"])
        .withColumnRenamed("digest", "node")
    )


def _assign_component_ids(
    profiles: DataFrame, valid_profiles: DataFrame, labels: DataFrame
) -> DataFrame:
    """Label each component with its smallest id, merging components that share a ``doc_id``."""
    members = valid_profiles.select("doc_id", F.col("digest").alias("node")).join(
        labels, "node"
    )
    min_ids = members.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    edges = join_aggregated(members, min_ids, ["component"]).select(
        "doc_id", "smallest"
    )
    return with_component(
        profiles.select("doc_id", "n_shingles"), "doc_id", edges, "component_id"
    )


def _connected_components(
    sets: DataFrame, threshold: Fraction, stage: Stage
) -> DataFrame:
    """Return the ``component`` label of each ``node``."""
    labels = sets.select("node", F.col("node").alias("component"))
    postings = _build_postings(sets, threshold)
    n_pivots = 1
    while True:
        members = stage(_filter_active_buckets(postings.join(labels, "node")))
        max_outsiders = members.agg(F.max("n_outsiders")).first()[0]
        if not max_outsiders:
            return labels
        pivots = _select_pivots(members, n_pivots)
        edges = stage(
            _links(_candidate_pairs(members, pivots), sets, threshold).select("a", "b")
        )
        if not edges.isEmpty():
            merged = with_component(labels, "component", edges, "merged")
            labels = stage(merged.select("node", F.col("merged").alias("component")))
        if max_outsiders <= n_pivots:
            return labels
        remaining = members.join(
            pivots.select("token", "pivot.node"), ["token", "node"], "left_anti"
        )
        postings = remaining.select(*postings.columns)
        n_pivots = n_pivots * _PIVOT_GROWTH


def _build_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index with one posting per token in each set's first prefix.

    If a token is the first that two sets share, its position bounds their overlap. This positional
    filter gives the posting's ``reach``: the maximum size of a set that can still match.
    """
    p, q = threshold.as_integer_ratio()
    min_overlap = f"(n_shingles * {p} + {q - 1}) DIV {q}"
    max_overlap = f"({min_overlap} + length - 1 - position)"
    return sets.select(
        "node",
        "n_shingles",
        F.size("prefix").alias("length"),
        F.posexplode("prefix").alias("position", "token"),
    ).select(
        "token",
        "node",
        F.col("n_shingles").alias("size"),
        F.expr(f"{max_overlap} * {p + q} DIV {p} - n_shingles").alias("reach"),
    )


def _filter_active_buckets(postings: DataFrame) -> DataFrame:
    """Keep postings that may match another component, adding the bucket's ``largest`` component."""
    component_stats = postings.groupBy("token", "component").agg(
        F.count("*").alias("n"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    sort_key = F.struct("n", F.col("size") - F.col("reach"), "component")
    buckets = component_stats.groupBy("token").agg(
        F.max(sort_key)["component"].alias("largest"),
        (F.sum("n") - F.max("n")).alias("n_outsiders"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    members = join_aggregated(
        postings, buckets.filter(F.col("n_outsiders") > 0), ["token"]
    )
    size_filter = (F.col("reach") >= F.col("least_size")) & (
        F.col("size") <= F.col("most_reach")
    )
    return members.filter(size_filter).drop("least_size", "most_reach")


def _select_pivots(members: DataFrame, n_pivots: int) -> DataFrame:
    """Select up to ``n_pivots`` members per bucket from outside its largest component.

    Members with few rare shingles are preferred.
    """
    within_limit = F.col("n_outsiders") <= n_pivots
    slot = F.struct(
        F.when(within_limit, F.col("node")), F.pmod(F.xxhash64("node"), F.lit(n_pivots))
    )
    slack = (F.col("reach") - F.col("size")).alias("slack")
    return (
        members.filter(F.col("component") != F.col("largest"))
        .groupBy("token", slot.alias("draw"))
        .agg(F.max(F.struct(slack, *_PIVOT_COLUMNS)).alias("pivot"))
        .drop("draw")
    )


def _candidate_pairs(members: DataFrame, pivots: DataFrame) -> DataFrame:
    pairs = members.join(pivots, "token").filter(
        (F.col("component") != F.col("pivot.component"))
        & (F.col("size") <= F.col("pivot.reach"))
        & (F.col("pivot.size") <= F.col("reach"))
    )
    endpoints = F.struct("node", "component"), F.struct("pivot.node", "pivot.component")
    return pairs.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    ).distinct()


def _links(candidates: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return component edges for candidates that pass the other prefix filters and the threshold."""

    def join_profiles(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            profile = sets.select("node", F.struct(*columns).alias(f"of_{side}"))
            pairs = pairs.join(profile, F.col(f"{side}.node") == F.col("node")).drop(
                "node"
            )
        return pairs

    prefix_matches = F.zip_with(
        "of_a.other_prefixes", "of_b.other_prefixes", F.arrays_overlap
    )
    filtered = join_profiles(candidates, "other_prefixes").filter(
        ~F.array_contains(prefix_matches, False)
    )
    overlap = F.size(F.array_intersect("of_a.shared", "of_b.shared")).cast("long")
    total_size = F.col("of_a.n_shingles") + F.col("of_b.n_shingles")
    p, q = threshold.as_integer_ratio()
    with_shingles = join_profiles(filtered.select("a", "b"), "n_shingles", "shared")
    matches = with_shingles.filter(overlap * (p + q) >= total_size * p)
    similarity = overlap / (total_size - overlap)
    return matches.select("a.component", "b.component", similarity).toDF(
        "a", "b", "similarity"
    )
