"""Build a gazetteer that maps raw city names from points and sellers to canonical places.

A place is identified by name and state, so same-named cities in different states stay separate.
Matching ignores case, accents, punctuation, qualifiers and a trailing state code. A one-letter
difference is treated as a typo only if the rarer name mostly occurs in prefixes that also contain
the more common name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.columns import SELLER_ZIP
from stallbook.functions.names import STATE_NAMES, UNMAPPED_STATE
from stallbook.functions.text import normalize_text
from stallbook.operators.components import with_component
from stallbook.operators.geolocation import pad_zip_prefix, rename_point_columns
from stallbook.operators.keyed import join_aggregated, deduplicate_by_key
from stallbook.sources.scratch import materialize

# Text after a comma, slash, backslash, opening parenthesis or spaced dash is a qualifier.
_CITY_QUALIFIER_PATTERN = r"(?s)(?<=\S)\s*(?:[,/\\(]|\s-\s).*"

# Below this length, a one-letter edit often produces another valid name. A short name is a typo
# only if both names share a zip prefix and the other is more frequent by at least this ratio.
SHORT_NAME_LENGTH = 5
SHORT_NAME_FREQUENCY_RATIO = 10

_RAW_CITY_KEYS = ["zip_prefix", "state", "city"]


def city_gazetteer(points: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return one row per raw zip_prefix, state and city, with its canonical place.

    ``place_name`` is the canonical spelling, and ``match`` describes how the raw city matches it:
    'exact', 'spelling', 'annotated' or 'typo'. ``n_points`` and ``n_sellers`` count occurrences.
    """
    mentions = materialize(
        _with_resolved_state(materialize(_count_city_mentions(points, sellers)))
    )
    name_stats = materialize(
        mentions.groupBy("name_id", "place_state", "name").agg(
            F.count_distinct(F.when(F.col("n_points") > 0, F.col("area"))).alias(
                "n_areas"
            ),
            F.sum("n_uses").alias("n_uses"),
        )
    )
    clusters = with_component(
        name_stats, "name_id", _find_typo_pairs(mentions, name_stats), "group"
    )
    clusters = clusters.select("name_id", "group", _name_rank_key().alias("standing"))
    spellings = mentions.groupBy("name_id", "spelling").agg(
        F.sum("n_uses").alias("n_uses")
    )
    canonical_places = deduplicate_by_key(
        spellings.join(clusters, "name_id"),
        ["group"],
        ["standing", "n_uses", "spelling"],
    ).select(
        "group",
        F.col("name_id").alias("place_id"),
        F.col("spelling").alias("place_name"),
    )
    place_lookup = join_aggregated(clusters, canonical_places, ["group"])
    return join_aggregated(mentions, place_lookup, ["name_id"]).select(
        *_RAW_CITY_KEYS,
        "place_id",
        "place_name",
        "place_state",
        F.when(F.col("city") == F.col("place_name"), "exact")
        .when(F.col("name_id") != F.col("place_id"), "typo")
        .when(F.trim("city") != F.col("spelling"), "annotated")
        .otherwise("spelling")
        .alias("match"),
        "n_points",
        "n_sellers",
    )


def _count_city_mentions(points: DataFrame, sellers: DataFrame) -> DataFrame:
    """Count each raw city, adding its ``spelling`` without qualifiers and normalized ``name``."""
    mentions = rename_point_columns(points).select(
        *_RAW_CITY_KEYS, F.lit(True).alias("is_point")
    )
    mentions = mentions.union(
        sellers.select(SELLER_ZIP, "seller_state", "seller_city", F.lit(False))
    )
    state_code = F.upper(F.trim("state"))
    return (
        mentions.filter(F.col("city").isNotNull())
        .groupBy(*_RAW_CITY_KEYS)
        .agg(F.count("*").alias("n_uses"), F.count_if("is_point").alias("n_points"))
        .withColumn(
            "spelling", F.trim(F.regexp_replace("city", _CITY_QUALIFIER_PATTERN, ""))
        )
        .withColumns(
            {
                "n_sellers": F.col("n_uses") - F.col("n_points"),
                "area": pad_zip_prefix("zip_prefix"),
                "state_code": F.when(state_code.isin(*STATE_NAMES), state_code),
                "name": F.trim(
                    F.regexp_replace(normalize_text("spelling"), r"[^\p{L}\p{N}]+", " ")
                ),
            }
        )
    )


def _with_resolved_state(mentions: DataFrame) -> DataFrame:
    """Resolve each row's state, given that either its state or its prefix may be wrong.

    Keep the reported state if the city name occurs in a prefix of that state. Otherwise fall back
    to the prefix's most frequent state, the reported state, then the name's most frequent state.
    """
    reported_state = F.col("state_code")
    modal_state = F.max_by(reported_state, F.struct("n_uses", reported_state))
    prefix_states = (
        mentions.dropna(subset=["area", "state_code"])
        .groupBy("area", reported_state)
        .agg(F.sum("n_uses").alias("n_uses"))
        .groupBy("area")
        .agg(modal_state.alias("area_state"))
    )
    enriched = _strip_state_suffix(
        join_aggregated(mentions, prefix_states, ["area"], "left")
    )
    name_states = (
        enriched.filter(reported_state.isNotNull())
        .groupBy("name", reported_state)
        .agg(
            F.sum("n_uses").alias("n_uses"),
            F.bool_or(reported_state == F.col("area_state")).alias("is_borne_out"),
        )
        .groupBy("name")
        .agg(
            modal_state.alias("name_state"),
            F.collect_set(F.when(F.col("is_borne_out"), reported_state)).alias(
                "states_of_name"
            ),
        )
    )
    verified_state = F.when(
        F.array_contains("states_of_name", reported_state), reported_state
    )
    state = F.coalesce(
        verified_state,
        "area_state",
        reported_state,
        "name_state",
        F.lit(UNMAPPED_STATE),
    )
    return join_aggregated(enriched, name_states, ["name"], "left").select(
        *mentions.columns,
        state.alias("place_state"),
        F.concat_ws("/", state, "name").alias("name_id"),
    )


def _strip_state_suffix(mentions: DataFrame) -> DataFrame:
    """Strip a trailing state code that matches the row's or prefix's state, as in "natal-rn"."""
    suffix = F.upper(F.regexp_extract("name", r" (..)$", 1))
    has_state_suffix = suffix.isin(F.col("state_code"), F.col("area_state"))

    def strip_suffix(column: str) -> Column:
        stripped = F.regexp_replace(column, r"[\s\p{P}]++[A-Za-z]{2}[\s\p{P}]*+$", "")
        return F.when(has_state_suffix, stripped).otherwise(F.col(column))

    return mentions.withColumns(
        {column: strip_suffix(column) for column in ("name", "spelling")}
    )


def _name_rank_key() -> Column:
    """Return a sort key that ranks names by prefix count, then by frequency."""
    return F.struct("n_areas", "n_uses", "name_id", "name")


def _find_typo_pairs(mentions: DataFrame, name_stats: DataFrame) -> DataFrame:
    """Pair each misspelled name with its best higher-ranked match.

    Names that differ by one deleted, inserted, substituted or moved letter share a deletion
    variant. The variants serve as blocking keys, and each name is compared only with the top-ranked
    name in its block. A name with no points in any prefix is matched across its whole state.
    """
    state_scopes = name_stats.select(
        "name_id", F.lit(None).cast("string").alias("area")
    )
    prefix_scopes = mentions.dropna(subset=["area"]).groupBy("name_id", "area")
    prefix_scopes = prefix_scopes.agg((F.sum("n_points") > 0).alias("has_points"))
    scopes = prefix_scopes.unionByName(
        state_scopes.withColumn("has_points", F.lit(True))
    )
    variant_hashes = F.transform(
        F.sequence(F.lit(1), F.length("name") + 1),
        lambda position: F.xxhash64(F.overlay("name", F.lit(""), position, 1)),
    )
    variants = (
        scopes.join(name_stats.filter(F.col("name") != ""), "name_id")
        .filter(F.col("has_points") | (F.col("n_areas") == 0))
        .withColumn("form", F.explode(F.array_distinct(variant_hashes)))
        .withColumn("digits", F.regexp_replace("name", r"\D", ""))
    )
    blocking_keys = ["place_state", "area", "digits", "form"]
    top_names = variants.groupBy(*blocking_keys).agg(
        F.max(_name_rank_key()).alias("leader")
    )
    is_short = F.least(F.length("name"), F.length("leader.name")) < SHORT_NAME_LENGTH
    is_much_rarer = F.col("n_uses") * SHORT_NAME_FREQUENCY_RATIO <= F.col(
        "leader.n_uses"
    )
    candidates = (
        join_aggregated(variants, top_names, blocking_keys)
        .filter(F.col("leader.name_id") != F.col("name_id"))
        .groupBy("name_id", "name", "n_areas", "n_uses", "leader")
        .agg(F.count_distinct("area").alias("n_shared"))
        .filter(F.col("n_shared") * 2 >= F.col("n_areas"))
        .filter(~is_short | (is_much_rarer & (F.col("n_shared") > 0)))
    )
    best_matches = deduplicate_by_key(candidates, ["name_id"], ["n_shared", "leader"])
    return best_matches.select("name_id", F.col("leader.name_id").alias("meant"))
