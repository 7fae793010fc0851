"""Build the programme guide: resolve each currently showing title to one film and join its details."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    trim,
    when,
)

from reelmill.functions.binding import let
from reelmill.functions.text import WHITESPACE
from reelmill.operators.edit_distance import find_nearest_within_two_edits
from reelmill.operators.joins import salted_join, skew_join, union_by_name
from reelmill.operators.picking import first_per_key
from reelmill.plans.matching.titles import (
    get_catalogue_keys,
    get_ids_for_listings,
    match_priority_order,
    get_aliases_for_listings,
)
from reelmill.sources.scratch import materialize

# Prefixes and suffixes that describe the screening rather than the film, matched against lower-cased titles.
PREFIX_ANNOTATION_PATTERN = r"\A(?:sneak preview|preview|premiere): "
SUFFIX_ANNOTATION_PATTERN = r" \([^()]*+\)| - (?:matinee|late night)| (?:2d|3d|imax)"

# Numbering distinguishes sequels, so a difference in it is never treated as a typo.
NUMBERING_PATTERN = r"[0-9]+|(?<= )[ivx]+\z"
LETTERS_PER_TYPO = 5

FILM_DETAIL_COLUMNS = ("release_year", "minutes", "genres", "rating", "votes")


def title_variants(key: Column) -> Column:
    """Return a title key's variants: the key itself, and its normalised form with annotations stripped one by one.

    Each variant is a struct of ``title_key`` and the ``year``, if any, parsed from the stripped annotations.
    """

    def build_variant(title: Column, stripped_suffix: Column) -> Column:
        year = regexp_extract(stripped_suffix, r"\(([0-9]{4})\)", 1).try_cast("int")
        return struct(title.alias("title_key"), year.alias("year"))

    def build_stripped_variants(title: Column) -> Column:
        def strip_suffix(suffix: Column) -> Column:
            return build_variant(left(title, length(title) - length(suffix)), suffix)

        def build_suffixes(parts: Column) -> Column:
            return transform(
                parts,
                lambda _, index: array_join(F.slice(parts, index + 1, size(parts)), ""),
            )

        annotations = regexp_extract_all(
            regexp_extract(title, rf"(?:{SUFFIX_ANNOTATION_PATTERN})++\z", 0),
            lit(SUFFIX_ANNOTATION_PATTERN),
            0,
        )
        return transform(
            let(array_append(annotations, ""), build_suffixes), strip_suffix
        )

    normalised = trim(
        regexp_replace(
            replace(key, lit("\N{ZERO WIDTH SPACE}")), f"[{WHITESPACE}]+", " "
        )
    )
    titles = array(
        normalised, regexp_replace(normalised, PREFIX_ANNOTATION_PATTERN, "")
    )
    return array_union(
        array(build_variant(key, lit(""))),
        flatten(transform(titles, build_stripped_variants)),
    )


def _disambiguation_hints(year: Column, region: Column) -> Column:
    """Return hints for disambiguating films that share a title, in priority order: year, region, then a wildcard."""
    return array_compact(
        array(concat(lit("year "), year), concat(lit("region "), region), lit("any"))
    )


def _find_best_matches(
    variants: DataFrame, candidates: DataFrame, title_attributes: DataFrame
) -> DataFrame:
    """Return the best id for each listing's longest matching variant, preferring catalogue titles to local ones.

    Candidates are reduced to one per title, source and hint before the join, so common titles cause no fan-out.
    """
    enriched = skew_join(candidates, title_attributes, ["title_id"], "left")
    candidate_hints = enriched.withColumn(
        "hint", explode(_disambiguation_hints(col("known_year"), col("region_code")))
    )
    best_candidates = (
        candidate_hints.drop("region_code")
        .distinct()
        .groupBy("title_key", "is_local", "hint")
        .agg(
            F.min(match_priority_order())["title_id"].alias("title_id"),
            count("*").alias("n_candidates"),
        )
    )
    variant_hints = variants.select(
        "*",
        posexplode(
            _disambiguation_hints(col("year"), col("listing.region_code"))
        ).alias("rank", "hint"),
    )
    matches = skew_join(variant_hints, best_candidates, ["title_key", "hint"])
    order_by = [
        -length("title_key"),
        col("title_key") != col("listing.key"),
        "is_local",
        "rank",
        "title_key",
    ]
    return first_per_key(matches, ["listing"], order_by)


def _correct_typos(unmatched: DataFrame, ids: DataFrame) -> DataFrame:
    """Map each listing's shortest variant to the nearest catalogue title, keeping only likely typos."""
    shortest_variants = materialize(
        first_per_key(unmatched, ["listing"], [length("title_key"), "title_key"])
    )
    distinct_titles = (
        materialize(keys.select("title_key").distinct().toDF("text"))
        for keys in (shortest_variants, get_catalogue_keys(ids))
    )
    query_numbers, entry_numbers = (
        regexp_extract_all(column, lit(NUMBERING_PATTERN), 0)
        for column in ("query", "entry")
    )
    is_typo = (col("distance") * LETTERS_PER_TYPO <= length("entry")) & (
        query_numbers == entry_numbers
    )
    nearest = (
        find_nearest_within_two_edits(*distinct_titles)
        .filter(is_typo)
        .withColumnRenamed("query", "title_key")
    )
    corrected = skew_join(shortest_variants, nearest, ["title_key"]).select(
        "listing", col("entry").alias("title_key"), "year"
    )
    return materialize(corrected)


def _resolve_listings(
    listings: DataFrame, ids: DataFrame, akas: DataFrame, title_attributes: DataFrame
) -> DataFrame:
    """Return the ``title_id`` and match type of each distinct listing that has a match."""
    variants = materialize(
        listings.select("listing", inline(title_variants(col("listing.key")))).filter(
            "title_key != ''"
        )
    )
    catalogue_defaults = {
        "is_local": lit(False),
        "region_code": lit(None).cast("string"),
    }
    aliases = get_aliases_for_listings(akas, variants).select(
        "title_key", col("titleid").alias("title_id"), "region_code"
    )
    candidates = union_by_name(
        get_ids_for_listings(ids, variants).withColumns(catalogue_defaults),
        aliases.withColumn("is_local", lit(True)),
    )
    direct_matches = materialize(
        _find_best_matches(variants, candidates, title_attributes)
    )
    corrected = _correct_typos(
        variants.join(direct_matches, "listing", "left_anti"), ids
    )
    fuzzy_matches = _find_best_matches(
        corrected,
        get_ids_for_listings(ids, corrected).withColumns(catalogue_defaults),
        title_attributes,
    )
    is_exact = col("title_key") == col("listing.key")
    match_type = (
        when(col("is_local"), "local_name")
        .when(is_exact, "exact")
        .otherwise("without_notes")
    )
    resolved = union_by_name(
        direct_matches.withColumn("matched_by", match_type),
        fuzzy_matches.withColumn("matched_by", lit("typo")),
    )
    return resolved.select("listing", "matched_by", "title_id", "n_candidates")


def build_programme_guide(
    listings: DataFrame,
    cinemas: DataFrame,
    ids: DataFrame,
    akas: DataFrame,
    kinds: DataFrame,
    typed_films: DataFrame,
) -> DataFrame:
    """Enrich each distinct (cinema, key) listing with its cinema, matched film and film details, where available."""
    listing_key = struct(col("title_key").alias("key"), "region_code")
    cinema_listings = materialize(
        skew_join(listings, cinemas, ["cinema_id"], "left").withColumn(
            "listing", listing_key
        )
    )
    films = materialize(typed_films.select("title_id", *FILM_DETAIL_COLUMNS))
    known_year = coalesce("start_year", "release_year").alias("known_year")
    title_attributes = kinds.join(films, "title_id", "full").select(
        *kinds.columns, known_year
    )
    resolved = _resolve_listings(
        cinema_listings.select("listing").distinct(), ids, akas, title_attributes
    )
    enriched = materialize(skew_join(resolved, films, ["title_id"], "left"))
    return (
        salted_join(cinema_listings, enriched, ["listing"], ["cinema_id"], "left")
        .fillna({"matched_by": "none", "n_candidates": 0})
        .select(
            "cinema_id",
            "cinema_name",
            "city",
            "title_key",
            "matched_by",
            "title_id",
            "n_candidates",
            *FILM_DETAIL_COLUMNS,
        )
    )
