"""Small input tables of edge-case values. All data is synthetic, including the corrupt text.

Values are sampled from short lists with a fixed seed to produce key collisions, tied timestamps and duplicate rows.
"""

import gzip
import json
import random
from datetime import date, datetime, timedelta

IDS = [f"tt{number:07}" for number in range(1, 41)] + ["TT0000001", "xy12345678"]
INVALID_IDS = [
    None,
    "",
    "\\N",
    "tt123456",
    "tt123456789",
    " tt0000001",
    "tt0000001\n",
    "té1234567",
    "tt١٢٣٤٥٦٧",
]
TITLES = [
    *(
        "Alpha",
        "ALPHA",
        " alpha\xa0",
        "\x1cAlpha\u2003",
        "Alpha\u200b",
        "Alpha (OV)",
        "Alphb",
        "Beta Gamma",
    ),
    *(
        "beta  gamma",
        "Épisode 1.1",
        "Ünë",
        "🎬 Reel",
        "～",
        "🎬",
        "a",
        "ab",
        "None",
        "NA",
        "null",
        "N/A",
    ),
    *(
        'Say "Hi"',
        '"',
        "Tab\there",
        "Two\nLines",
        "Two\r\nLines",
        "Back\\slash\\",
        "#hash",
        "long " * 300,
    ),
    *(f"Film {letter}" for letter in "ABCDEFGH"),
]
NEAR_MATCH_TITLES = [
    "Beta Gamma 3D",
    "eta gama",
    "Film Z",
    "🎬 Real",
    "x",
    "long " * 150 + "gone " + "long " * 149,
]
MISSING_TITLES = [None, "", " \t", "\\N"]
FLAGS = ["1"] * 6 + ["0"] * 4 + ["1.0", "01", " 1 ", "0.0", "2", "yes", "", "\\N", None]
REGIONS = ["NL", "BE", "NA", "US", "", "\\N", None]
DUMP_DATES = [date(2024, 3, day) for day in (1, 2, 5, 6, 9)]

RATINGS = [
    "7.1",
    "7.10",
    "8",
    "0",
    "10",
    "10.0",
    "010",
    "10.1",
    "7,4",
    "74",
    ".5",
    "5.",
    " 6",
    "N/A",
    "",
    None,
]
VOTES = ["1,297", "100", "99", "1,,0,0,", "1.2k", ",100", "9" * 20, "N/A", None]
YEARS = ["1999", "2019", "2020", "0999", "2019–", "19", "N/A", None]
RELEASES = [
    "07 Mar 2019",
    "29 Feb 2020",
    "29 Feb 2019",
    "7 Mar 2019",
    "07 mar 2019",
    "00 Jan 2000",
    "N/A",
    None,
]
RUNTIMES = [
    "95 min",
    "0 min",
    "095 min",
    "95min",
    "9" * 12 + " min",
    "1 h",
    "N/A",
    None,
]
GENRES = [
    "Drama",
    "drama, Action,\xa0DRAMA",
    "Action,,n/a",
    "All, Unknown",
    "N/A",
    "",
    None,
]
PEOPLE = [
    "Ann Lee",
    "Ann Lee, Bo Ek,Ann Lee ",
    "ann lee, N/A",
    "n/a",
    "N/A",
    " , ",
    None,
]
SCORES = [
    "7.1/10",
    "85%",
    "74/100",
    "11/10",
    "1/0",
    "101%",
    "3/4.5",
    "85 %",
    "N/A",
    None,
]
MALFORMED_BODIES = [
    *(
        None,
        "",
        "null",
        "[]",
        '[{"Type":"movie"}]',
        "try later",
        '{"Type":"movie","Title":"Cut',
    ),
    *(
        '{"Type":"movie"} x',
        '{"Type":"movie"}{}',
        "{'Type':'movie'}",
        '{"Type":"movie","TYPE":"movie"}',
    ),
    *(
        '{"Type":"movie","Type":"movie"}',
        "{}",
        '{"Response":"False","Error":"not found"}',
        '{"Type":null}',
    ),
]
TILE_TEMPLATES = [
    '<div class="poster__footer">\n {} </div>',
    '<DIV CLASS="big poster__footer"><p>{}</p> <b>&amp; Co</b></DIV>',
    "<div data-note='a > b' class='poster__footer'><div>{}</div><!-- x --><script>1<2</script>!</div>",
    "<div id=t class=poster__footer>{}&#x27;s&nbsp;</div>",
    '<div class="poster__footer"></div><span class="poster__footer">{}</span>',
    '<!-- <div class="poster__footer">{}</div> --><div class="Poster__Footer">No</div>',
]

# This timestamp falls in New York's DST gap, when clocks skip from 02:00 to 03:00.
BASE_TIMESTAMP = datetime(2024, 3, 10, 2, 0)


def _random_timestamp(rng: random.Random) -> datetime:
    return BASE_TIMESTAMP + timedelta(
        days=rng.choice([-9, -1, 0, 0, 1, 7, 8]),
        minutes=rng.choice([-120, -1, 0, 30, 240]),
    )


def _random_response_body(rng: random.Random, requested_id: str) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(MALFORMED_BODIES)
    optional_fields = {
        "Title": rng.choice([*TITLES, "", None]),
        "Year": rng.choice([*YEARS, 2021]),
        "Released": rng.choice(RELEASES),
        "Runtime": rng.choice(RUNTIMES),
        "userRating": rng.choice([*RATINGS, 7.5, 9]),
        "userVotes": rng.choice(VOTES),
        "Ratings": rng.choice([[], [{"Source": "Poll", "Value": "7/10"}], "N/A", None]),
        "new.key `1`": rng.choice(
            [True, "true", "[1]", [1, None], {"a": {"B": 'é"'}}, 12, "12"]
        ),
    }
    record = {
        "titleID": rng.choice([requested_id] * 4 + [rng.choice(IDS)] * 3 + [None]),
        "Type": rng.choice(["movie"] * 6 + ["Movie", "series", 3]),
        **{key: value for key, value in optional_fields.items() if rng.random() < 0.85},
    }
    if rng.random() < 0.15:
        record = {key.lower(): value for key, value in record.items()}
    text = json.dumps(
        record, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return text.replace('"movie"', '"\\u006dovie"') if rng.random() < 0.1 else text


def _random_movie(rng: random.Random, record_no: int) -> dict:
    ratings = [
        {"source": "Poll", "value": rng.choice(SCORES)} for _ in range(rng.randrange(4))
    ]
    return {
        "record_no": record_no,
        "titleid": rng.choice([*IDS[:16], "tt9999999", "", None]),
        "title": rng.choice([*TITLES, *MISSING_TITLES]),
        "year": rng.choice(YEARS),
        "released": rng.choice(RELEASES),
        "runtime": rng.choice(RUNTIMES),
        "genre": rng.choice(GENRES),
        "director": rng.choice(PEOPLE),
        "actors": rng.choice(PEOPLE),
        "ratings": rng.choice([ratings, ratings, [None, *ratings], None]),
        "userrating": rng.choice(RATINGS[:7] + RATINGS),
        "uservotes": rng.choice(VOTES),
        "type": "movie",
        "boxoffice": rng.choice(["$4,277,160", "$", "4,277", "$1.5", "N/A", None]),
    }


def _random_attempts(rng: random.Random) -> list[tuple]:
    attempts = []
    for account_id, n_attempts in ((1, 330), (2, 40), (-7, 3)):
        attempted_at = BASE_TIMESTAMP - timedelta(hours=2, minutes=4)
        for _ in range(n_attempts):
            attempted_at += timedelta(
                seconds=rng.choice(
                    [0, 0.05, 0.099999, 0.1, 0.15, 30, 60, 60.000001, 400]
                )
            )
            title_id = rng.choice(IDS[8:26])
            statuses = ["error", "missing", "unparsable", "stored", "other_type"][
                : 3 + int(title_id[2:]) % 3
            ]
            attempts.append((title_id, rng.choice(statuses), attempted_at, account_id))
    return [*attempts, (IDS[0], "stored", BASE_TIMESTAMP + timedelta(days=-8), 3)]


def _random_title_file(rng: random.Random) -> str | None:
    headers = [
        "titleId\ttitle\tisOriginalTitle",
        'isOriginalTitle\t"title"\ttitleId',
        "titleId\ttitle\ttitle",
    ]
    fields = [
        "tt0000001",
        "1",
        "",
        "\\N",
        "a b",
        '"a\tb"',
        '"a\r\nb"',
        '"a""b"c',
        'a"b',
        '""',
        "a\rb",
        "\\",
        '"open',
    ]
    lines = [
        "\t".join(rng.choices(fields, k=rng.choice([3, 3, 3, 3, 0, 1, 4])))
        for _ in range(rng.randrange(6))
    ]
    text = rng.choice(["\n", "\r\n"]).join([rng.choice(headers), *lines])
    return rng.choice(
        [text] * 6 + ["\n" + text + "\n", headers[0] + "\na\tb\t1", "", None]
    )


def _random_download(rng: random.Random) -> bytes | None:
    header = rng.choice(
        ["titleId\ttitle\tisOriginalTitle"] * 6
        + ['\n"titleId"\ttitle\tisOriginalTitle', "a\tb\tc"]
    )
    titles = [
        "Alpha",
        "Ünë",
        "",
        "\\N",
        "None",
        '"a\tb\r\nc"',
        '"a""b"c',
        'a"b',
        "a\tb",
    ] * 3 + ['"open']
    lines = [
        "\t".join(map(rng.choice, (IDS + INVALID_IDS[1:6], titles, FLAGS[:-1])))
        for _ in range(rng.randrange(40))
    ]
    content = rng.choice(["\n", "\r\n"]).join([header, *lines]).encode()
    compressed = gzip.compress(content, mtime=0)
    corrupt_files = [
        compressed[:-9],
        compressed[:-8] + b"xxxx" + compressed[-4:],
        gzip.compress(content + b"\xff", mtime=0),
    ]
    return rng.choice([compressed] * 12 + [None, b"", content, *corrupt_files])


def _random_page(rng: random.Random) -> str | None:
    tiles = "".join(
        rng.choice(TILE_TEMPLATES[:1] * 4 + TILE_TEMPLATES).format(rng.choice(TITLES))
        for _ in range(rng.randrange(9))
    )
    return rng.choice(
        [tiles] * 6 + [tiles + '<div class="poster__footer"> Cut of', "", None]
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every input table, in no particular order."""
    rng = random.Random(seed)
    id_pool = IDS * 2 + INVALID_IDS
    title_pool = TITLES * 2 + MISSING_TITLES

    def with_duplicates(rows: list) -> list:
        return rows + rng.sample(rows, len(rows) // 6)

    tables = {
        "title_akas": [
            (
                *(row_no, rng.choice(DUMP_DATES), rng.choice(id_pool + IDS[:1] * 40)),
                rng.choice(["1", "007", "1234567890", "-1", "x", None]),
                rng.choice(title_pool + TITLES[:1] * 60),
                *(
                    rng.choice(REGIONS),
                    rng.choice(REGIONS),
                    rng.choice(MISSING_TITLES),
                    None,
                    rng.choice(FLAGS),
                ),
            )
            for row_no in range(-5, 600)
        ],
        "title_files": [
            (file_id, "titles.tsv", rng.random() < 0.6, _random_title_file(rng))
            for file_id in range(150)
        ],
        "title_kinds": [
            (
                title_id,
                rng.choice(["movie"] * 5 + ["Movie", "series", None]),
                rng.choice([2001, 2020, 2020, None]),
            )
            for title_id in rng.sample(IDS, 34)
        ],
        "title_ids": with_duplicates(
            [
                (rng.choice(IDS[3:38] * 2 + INVALID_IDS), rng.choice(title_pool))
                for _ in range(110)
            ]
        ),
        "detail_responses": with_duplicates(
            [
                (
                    response_id,
                    requested_id,
                    _random_timestamp(rng),
                    _random_response_body(rng, requested_id),
                )
                for response_id, requested_id in enumerate(rng.choices(IDS[:36], k=260))
            ]
        ),
        "movie_records": [_random_movie(rng, record_no) for record_no in range(40)],
        "lookup_ledger": with_duplicates(_random_attempts(rng)),
        "cinemas": [
            (
                cinema_id,
                "Cinema",
                rng.choice(["Aston", "Aston", "aston", None]),
                REGIONS[cinema_id],
            )
            for cinema_id in range(7)
        ],
        "cinema_pages": [
            (
                page_id,
                page_id % 8,
                f"https://site{page_id % 3}.example/{page_id}",
                _random_timestamp(rng),
                status,
                _random_page(rng),
            )
            for page_id, status in enumerate(
                rng.choices([200] * 6 + [203, 404, None], k=70)
            )
        ],
        "showing_log": with_duplicates(
            [
                (
                    cinema_id,
                    scraped_at,
                    rng.choice(title_pool + NEAR_MATCH_TITLES + TITLES[:8] * 6),
                )
                for cinema_id in range(9)
                for scraped_at in [_random_timestamp(rng) for _ in range(9)]
                for _ in range(rng.choice([1, 8, 14]))
            ]
        ),
        "match_labels": [
            (
                label_id,
                rng.choice([*TITLES, ""]),
                rng.choice([*IDS, "x"]),
                rng.choice([True, False, None]),
            )
            for label_id in range(80)
        ],
    }
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    downloads = [
        (file_id, rng.choice(DUMP_DATES), "titles.tsv.gz", _random_download(rng))
        for file_id in range(60)
    ]
    return shuffled | {"published_dumps": downloads}
