"""Tests that the programme guide matches cinema listings to the correct films."""

from datetime import datetime

from reelmill.plans.matching.jobs import now_playing_guide, resolve_listing_film
from reelmill.plans.movies.sql import TYPED_MOVIES_SQL
from reelmill.plans.shared_sql import ON_SHOW_CTE
from tests.support import assert_same_rows, to_multiset, write_input_tables, run_sql

# (film number, title, year); the last film's year is only available in the movie table.
FILMS = [
    (1, "Shark", 1975),
    (2, "Shark 3D", 1983),
    (3, "Dune", 1984),
    (4, "Dune", 2021),
    (5, "The Long Voyage", 2001),
]
FILMS += [(6, "The Long Voyage II", 2003), (7, "Dune", None)]
LOCALIZED_TITLES = [
    (1, "De Haai", "NL"),
    (2, "De Haai", "BE"),
    (5, "Shark (Extended)", "US"),
]

EXPECTED_MATCHES = {
    "Shark": ("exact", 1, 1),
    "Shark 3D": ("exact", 2, 1),
    "Shark 3D (OV)": ("without_notes", 2, 1),
    "Preview:\xa0 Shark\u200b IMAX - Matinee": ("without_notes", 1, 1),
    "Dune": ("exact", 4, 3),
    "Dune (1984)": ("without_notes", 3, 1),
    "Premiere: Dune (2000) (OV)": ("without_notes", 7, 1),
    "Dune (1950)": ("without_notes", 4, 3),
    "De Haai (NL)": ("local_name", 1, 1),
    "De Haai (1983)": ("local_name", 2, 1),
    "Shark (Extended)": ("local_name", 5, 1),
    "The Lnog Voyage (OV)": ("typo", 5, 1),
    "Sharc": ("typo", 1, 1),
    "June": ("none", None, 0),
    "The Long Voyage 2": ("none", None, 0),
    "The Long Voyage III": ("none", None, 0),
    "Shark - The Return": ("none", None, 0),
    "(OV)": ("none", None, 0),
}


def title_id(film_no: int | None) -> str | None:
    return film_no and f"tt{film_no:07}"


def test_matching_handles_annotations_years_localized_titles_and_typos(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        showing_log=[(1, datetime(2024, 3, 1), title) for title in EXPECTED_MATCHES],
        cinemas=[(1, "Cinema", "City", "NL")],
        title_ids=[(title_id(film_no), title) for film_no, title, _ in FILMS],
        title_kinds=[
            (title_id(film_no), "movie", year) for film_no, _, year in FILMS[:-1]
        ],
        title_akas=[
            {"titleid": title_id(n), "title": title, "region_code": region}
            for n, title, region in LOCALIZED_TITLES
        ],
        movie_records=[{"record_no": 1, "titleid": title_id(7), "year": "2000"}],
    )
    matches_df = now_playing_guide(spark, data_dir).select(
        "title_key", "matched_by", "title_id", "n_candidates"
    )
    assert_same_rows(
        matches_df,
        [
            (title.lower(), matched_by, title_id(n), n_candidates)
            for title, (matched_by, n, n_candidates) in EXPECTED_MATCHES.items()
        ],
    )


def test_guide_has_one_row_per_listing_with_film_metadata(spark, data):
    guide = now_playing_guide(spark, data).collect()
    current_listings = run_sql(data, f"WITH {ON_SHOW_CTE} FROM on_show").to_pylist()
    assert_same_rows(
        [(row.cinema_id, row.title_key) for row in guide], current_listings
    )
    exact_matches = {
        row.title_key: ("exact", *row[1:3])
        for row in resolve_listing_film(spark, data).collect()
    }
    assert all(
        row[4:7] == exact_matches[row.title_key]
        for row in guide
        if row.title_key in exact_matches
    )
    metadata_query = f"SELECT title_id, release_year, minutes, genres, rating, votes FROM ({TYPED_MOVIES_SQL})"
    actual_metadata = to_multiset(
        (row.title_id, *row[7:]) for row in guide if row.genres is not None
    )
    assert (
        actual_metadata
        and actual_metadata.keys()
        <= to_multiset(run_sql(data, metadata_query).to_pylist()).keys()
    )
