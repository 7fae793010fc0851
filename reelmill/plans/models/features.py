"""Feature engineering. Each example has a fixed-length ``numbers`` array and one or more token array columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_join,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    length,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    substring,
    tanh,
    when,
    xxhash64,
)

from reelmill.functions import film_values
from reelmill.functions.ids import is_title_id
from reelmill.functions.text import (
    NULL_MARKER,
    parse_comma_list,
    nullify_markers,
    words,
)
from reelmill.operators.columns import with_column_computed_once
from reelmill.operators.joins import salted_join, skew_join
from reelmill.plans.dumps.cleaning import (
    get_first_occurrences,
    is_original,
    get_original_titles,
)

# Centring and scaling constants that bring year and runtime to roughly the scale of the other features.
USUAL_YEAR, YEAR_SPREAD = 2005, 20
USUAL_MINUTES, MINUTES_SPREAD = 100, 25

# Relative error of approximate distinct counts. A coarse estimate is enough, as the counts are log-transformed.
COUNT_RELATIVE_ERROR = 0.15

# Number of characters in a word's prefix and suffix tokens.
AFFIX_LENGTH = 4

# Token array columns of each feature set.
PAIR_TOKEN_COLUMNS = ("added_ending",)
ID_TOKEN_COLUMNS = ("name_types", "title_words")
FILM_TOKEN_COLUMNS = ("genres", "directors", "actors", "countries", "plot_words")


def _assemble_numeric_features(*values: Column) -> Column:
    return array(*(coalesce(value.cast("double"), lit(0.0)) for value in values)).alias(
        "numbers"
    )


def _extract_title_tokens(titles: DataFrame) -> DataFrame:
    """Explode ``title`` into one row per token: the full title, each word, and each word's prefix and suffix.

    ``clue`` is a join key hashed from the id, token type and token. A single typo in a long word leaves
    its prefix or suffix intact.
    """
    index = col("index")
    tokenized = with_column_computed_once(titles, "words", words("title"))
    word_rows = tokenized.select(
        "*", posexplode("words").alias("index", "word")
    ).withColumns(
        {
            "is_first": index == 0,
            "is_last": index == size("words") - 1,
            "whole": when(index == 0, array_join("words", " ")),
            "head": substring("word", 1, AFFIX_LENGTH),
            "tail": substring("word", -AFFIX_LENGTH, AFFIX_LENGTH),
        }
    )
    tokens = word_rows.unpivot(
        [*titles.columns, "is_first", "is_last"],
        ["whole", "word", "head", "tail"],
        "sort",
        "piece",
    )
    return tokens.dropna(subset="piece").withColumn(
        "clue", xxhash64("title_id", "sort", "piece")
    )


def _compute_name_overlap(labels: DataFrame, dumps: DataFrame) -> DataFrame:
    """Compute the token overlap between each label's listing title and the aliases of its id.

    Labels whose title has no words are omitted. Tokens are pooled across an id's aliases rather than
    compared pairwise, so the cost per id is O(aliases + labels) instead of O(aliases * labels).
    """
    aliases = dumps.select(col("titleid").alias("title_id"), "title", "row_no").filter(
        col("title") != NULL_MARKER
    )
    labelled_ids = labels.select("title_id").distinct()
    aliases = (
        salted_join(aliases, labelled_ids, ["title_id"], ["row_no"], "left_semi")
        .drop("row_no")
        .distinct()
    )
    alias_tokens = (
        _extract_title_tokens(aliases)
        .groupBy("clue")
        .agg(F.max("is_first").alias("opens"), F.max("is_last").alias("closes"))
    )
    listing_tokens = _extract_title_tokens(
        labels.select("label_id", "title_id", col("listing_title").alias("title"))
    )
    token_type = col("sort")

    def match_rate(condition: Column) -> Column:
        return avg(when(condition, col("opens").isNotNull().cast("int")))

    return (
        skew_join(listing_tokens, alias_tokens.hint("merge"), ["clue"], "left")
        .groupBy("label_id")
        .agg(
            match_rate(token_type == "whole").alias("is_a_name"),
            match_rate(token_type == "word").alias("word_share"),
            match_rate(token_type.isin("head", "tail")).alias("end_share"),
            match_rate(col("is_last")).alias("last_word_share"),
            F.max("opens").alias("has_first_word"),
            F.max("closes").alias("has_last_word"),
        )
    )


def build_pair_features(
    labels: DataFrame, dumps: DataFrame, kinds: DataFrame
) -> DataFrame:
    """Build features for each labelled pair from title overlap, the id's kind and year agreement.

    A last word found in no alias is kept as a token: "OV" denotes the same film, but "II" denotes a sequel.
    """
    overlap = _compute_name_overlap(labels, dumps)
    pairs = skew_join(labels, kinds, ["title_id"], "left").join(
        overlap, "label_id", "left"
    )
    listing_year = regexp_extract("listing_title", r"\(([0-9]{4})\)", 1).try_cast("int")
    return pairs.select(
        "label_id",
        "title_id",
        "is_match",
        _assemble_numeric_features(
            *(col(name) for name in overlap.columns if name != "label_id"),
            lower("kind") == "movie",
            lower("kind") != "movie",
            listing_year == col("start_year"),
            listing_year != col("start_year"),
        ),
        when(col("last_word_share") == 0, F.slice(words("listing_title"), -1, 1)).alias(
            "added_ending"
        ),
    )


def build_id_features(dumps: DataFrame) -> DataFrame:
    """Build features for each valid id from its release statistics, alias types and original title words.

    Distinct counts use mergeable sketches, which need a single shuffle of one small row per id, even for a
    series with millions of aliases.
    """
    count_cols = ("title", "region_code", "lang_code", "types")
    release_stats = (
        dumps.filter(is_title_id("titleid"))
        .groupBy(col("titleid").alias("title_id"))
        .agg(
            *(
                approx_count_distinct(
                    nullify_markers(name), COUNT_RELATIVE_ERROR
                ).alias(f"n_{name}")
                for name in count_cols
            ),
            (count_if(is_original()) / count("*")).alias("original_share"),
            collect_set(nullify_markers("types")).alias("name_types"),
        )
    )
    log_counts = [log1p(f"n_{name}") for name in count_cols]
    return release_stats.join(
        get_first_occurrences(get_original_titles(dumps)), "title_id", "left"
    ).select(
        "title_id",
        _assemble_numeric_features(
            *log_counts, col("original_share"), log1p(length("title"))
        ),
        "name_types",
        words(regexp_replace("title", "[0-9]+", "0")).alias("title_words"),
    )


def build_film_features(films: DataFrame) -> DataFrame:
    """Build film features from year, runtime, genres, people, countries and plot. None is derived from votes."""

    def scale_and_soft_clip(value: Column, centre: int, scale: int) -> Column:
        return 3 * tanh((value - centre) / (3 * scale))

    year = film_values.parse_year("year")
    minutes = film_values.parse_runtime_minutes("runtime")
    return films.select(
        "title_id",
        "rating",
        _assemble_numeric_features(
            scale_and_soft_clip(year, USUAL_YEAR, YEAR_SPREAD),
            scale_and_soft_clip(minutes, USUAL_MINUTES, MINUTES_SPREAD),
            year.isNull(),
            minutes.isNull(),
        ),
        film_values.genres("genre").alias("genres"),
        film_values.parse_person_names("director").alias("directors"),
        film_values.parse_person_names("actors").alias("actors"),
        parse_comma_list("country", film_values.UNKNOWN).alias("countries"),
        words(nullify_markers("plot", [film_values.UNKNOWN])).alias("plot_words"),
    )
