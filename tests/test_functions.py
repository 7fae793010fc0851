"""Edge-case tests for column expressions. The malformed JSON and HTML are synthetic test data."""

import json
import random
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, map_values, transform

from reelmill.functions import film_values, ids, markup, records, tabular, text, times
from tests import brute_force
from tests.odd_tables import MALFORMED_BODIES
from tests.support import create_df


def apply(spark, function, values, data_type="string") -> list:
    df = create_df(spark, f"number int, value {data_type}", enumerate(values))
    return [
        row[1] for row in sorted(df.select("number", function(col("value"))).collect())
    ]


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            text.strip,
            {
                "\t\n\xa0\u2003\x1c a b\x85\u3000": "a b",
                "\u200ba\u200b": "\u200ba\u200b",
                " ": "",
            },
        ),
        (
            text.strip,
            {"a\xa0": "a", "\xa0a": "a", "~é ": "~é", "!": "!", "": "", None: None},
        ),
        (
            text.is_not_blank,
            {"a": True, " é": True, "\0": True, "\x1c\xa0": False, "": False},
        ),
        (text.title_key, {" ÉCOLE  Две ": "école  две", None: None}),
        (
            text.nullify_markers,
            {"": None, "\\N": None, "NA": "NA", "None": "None", " ": " "},
        ),
        (
            text.trigrams,
            {"ab": [], "a🎬\nb": ["a🎬\n", "🎬\nb"], "aaaa": ["aaa"], "🎬🎬": []},
        ),
        (text.words, {"Léon: Part-2": ["léon", "part", "2"], None: []}),
        (
            ids.is_title_id,
            {
                "tt0000001": True,
                "XY12345678": True,
                "tt0000001\n": False,
                "tt123456": False,
                "tt١٢٣٤٥٦٧": False,
            },
        ),
        (
            ids.parse_flag,
            {
                "1": True,
                " 01.00 ": True,
                "0.0": False,
                "2": None,
                "1d": None,
                "\t1": None,
                "\\N": None,
                None: None,
            },
        ),
        (
            film_values.rating,
            {
                "7.10": 7.1,
                "010.0": 10.0,
                "10.000000000000000000001": None,
                ".5": None,
                "7\n": None,
            },
        ),
        (
            film_values.parse_votes,
            {
                "1,297": 1297,
                "9223372036854775807": 2**63 - 1,
                "9223372036854775808": None,
            },
        ),
        (
            film_values.parse_runtime_minutes,
            {"95 min": 95, "95  min": None, "3000000000 min": None},
        ),
        (film_values.parse_dollars, {"$1,000": 1000, "1,000": None, "$": None}),
        (
            film_values.parse_release_date,
            {
                "29 Feb 2020": date(2020, 2, 29),
                "31 Feb 2019": None,
                "01 Jan 0000": None,
            },
        ),
        (
            film_values.genres,
            {"Drama,\xa0ACTION, drama,,N/A": ["action", "drama"], None: []},
        ),
        (
            film_values.normalize_rating,
            {"0.07/0.07": 100.0, "3/4": 75.0, "85%": 85.0, "0/0": None, "5/4": None},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_column_functions_return_expected_values(spark, function, cases):
    assert dict(zip(cases, apply(spark, function, cases))) == cases


def test_time_buckets_ignore_dst_transitions(spark):
    timestamps = [datetime(2024, 3, 10, hour, 30) for hour in (1, 2, 3)]
    buckets = apply(
        spark,
        lambda ts: times.time_bucket(ts, timedelta(hours=1)),
        timestamps,
        "timestamp_ntz",
    )
    assert buckets == [buckets[0], buckets[0] + 1, buckets[0] + 2]


def test_timestamp_ntz_lit_converts_to_utc(spark):
    noon = datetime(2024, 3, 10, 12, tzinfo=UTC).astimezone(
        timezone(timedelta(hours=5))
    )
    assert spark.range(1).select(times.timestamp_ntz_lit(noon)).first()[0] == datetime(
        2024, 3, 10, 12
    )


def test_record_parsing_matches_strict_json_parser_on_malformed_bodies(spark):
    rng = random.Random(5)
    valid_body = (
        '{"a": "x\\"\\u00e9", "B": [1, {"c": null}], "b2": -12, "d": true, "e": null}'
    )
    bodies = [
        *MALFORMED_BODIES,
        '{"a":1}]',
        '{"a":1},{"checksum":1}]',
        '{"a":NaN}',
        '{"a":1,}',
        ' {"a":{"b":1,"B":2}}\n',
    ]
    for _ in range(4000):
        offset = rng.randrange(len(valid_body) + 1)
        bodies.append(
            valid_body[:offset]
            + rng.choice(["", *'{}[]",:\\ \n\tAb0'])
            + valid_body[offset + rng.choice([0, 1, 1, 99]) :]
        )

    def serialize_value(value):
        is_null_or_string = value is None or isinstance(value, str)
        return (
            value
            if is_null_or_string
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )

    for body, fields in zip(bodies, apply(spark, records.parse_record_fields, bodies)):
        record = brute_force.parse_json_record(body)
        assert fields == (
            record and {key: serialize_value(value) for key, value in record.items()}
        ), body


def test_preserves_numeric_literals_and_rejects_bodies_with_invalid_numbers(spark):
    literals = ["7.10", "12345678.5", "0.0005", "1e0", "-0", "1E+400", "9" * 2000]
    bodies = [
        f'{{"a": {text}, "b": [{text} ,{{"c":{text}}}, "x\\": 1.50,"], "d": "{text}"}}'
        for text in literals
    ]
    nested_template = '[{0},{{"c":{0}}},"x\\": 1.50,"]'
    expected = [
        {"A": text, "B": nested_template.format(text), "D": text} for text in literals
    ]
    assert apply(spark, records.parse_record_fields, bodies) == expected
    invalid_bodies = [
        f'{{"a":1.5,"b":{text}}}'
        for text in ("01.5", "1.", ".5", "+1.5", "1.2.3", "1e", "1 2", "{1.5:1}", "-")
    ]
    assert apply(spark, records.parse_record_fields, invalid_bodies) == [None] * len(
        invalid_bodies
    )


def test_out_of_range_numeric_entity_decodes_to_replacement_character():
    extract = markup.make_element_extractor("b", "x")
    assert extract(
        f'<b class="x">&#{"9" * 5000};&#{"0" * 5000}65;&#{"0" * 9};</b>'
    ) == ["\ufffdA\ufffd"]


def test_allows_duplicate_keys_in_nested_objects(spark):
    assert apply(spark, records.parse_record_fields, ['{"a":{"b":1,"b":2}}']) == [
        {"A": '{"b":1,"b":2}'}
    ]


def test_rejection_reason_lists_colliding_keys(spark):
    reasons = apply(
        spark,
        records.get_rejection_reason,
        ['{"Type":1,"x":2,"TYPE":3}', "{", None, "{}"],
    )
    assert reasons == [
        "keys equal ignoring case: Type, TYPE",
        "not one complete JSON object",
        "no body",
        None,
    ]


def json_types(body):
    type_hints = records.extract_type_hints(body)
    return transform(
        map_values(records.parse_json_members(body)),
        lambda value, i: records.infer_json_type(value, type_hints[i]),
    )


def test_type_hints_distinguish_json_types_and_preserve_numeric_literals(spark):
    body = '{"a":"7","b":1.12345678901234567890,"c":"true","d":false,"e":"[\\"","f":[1],"g":{},"h":null}'
    assert apply(spark, json_types, [body]) == [
        ["string", "number", "string", "boolean", "string", "array", "object", "null"]
    ]
    assert (
        apply(spark, records.extract_type_hints, [body])[0][1]
        == "1.12345678901234567890"
    )


def test_infers_json_type_in_single_field_bodies(spark):
    cases = {
        "string": [
            '""',
            '"7"',
            '"true"',
            '"[1]"',
            '"{}"',
            '"\\u005b1]"',
            '"\\u007B}"',
            '" [1]"',
            '"null"',
        ],
        "number": ["0", "-1.5", "\n 7"],
        "boolean": ["true", "false"],
        "array": ["[]", '["a", 1]'],
        "object": ["{}", '{"b": "c"}'],
        "null": ["null"],
    }
    bodies = [f'{{"a" :{value}}}' for values in cases.values() for value in values]
    assert apply(spark, json_types, bodies) == [
        [json_type] for json_type, values in cases.items() for _ in values
    ]


@pytest.mark.parametrize("quoted", [True, False])
def test_tsv_splitting_matches_reference_parser(spark, quoted):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices('ab🎬""\t\t\n\r\\', k=rng.randrange(14)))
        for _ in range(5000)
    ]
    texts += [
        None,
        '"' + 'long ""field"" \n' * 20_000 + '"\tend',
        "x\t" * 20_000 + '"y"',
    ]
    is_quoted = lit(quoted)

    def parse_fields(record):
        return transform(
            tabular.split_fields(record, is_quoted),
            lambda field: tabular.unquote(field, is_quoted),
        )

    results = apply(
        spark,
        lambda content: transform(
            tabular.split_records(content, is_quoted), parse_fields
        ),
        texts,
    )
    for content, actual_records in zip(texts, results):
        assert actual_records == brute_force.split_records(content, quoted), repr(
            content
        )


HTML_FRAGMENTS = [
    *(
        '<div class="x">',
        "<DIV CLASS='y x'>",
        "<div id=a class=x>",
        '<div class="X">',
        '<div class="x_y">',
        "<div>",
    ),
    *(
        '<div data-class="x">',
        '<div title="class=x">',
        "<div title='a > b' class = \"x\">",
        '<div class="x"/>',
    ),
    *(
        '<div\nclass="&#120;">',
        '<divider class="x">',
        '<span class="x">',
        '<a title="<div class=x>">',
        "<br/>",
    ),
    *(
        "</div>",
        "</div>",
        "</DIV >",
        "</span>",
        "<!-- <div class=x> -->",
        "<!DOCTYPE html>",
        "<?note?>",
    ),
    *('<script>"</div><div class=x>"</script>', "<STYLE>a > b {}</STYLE>"),
    *(
        "Film",
        " ",
        "\n",
        "1 < 2 ",
        "é🎬",
        "&amp;",
        "&amp;lt;",
        "&#x27;",
        "&nbsp;",
        "R&D ",
        "&eacute ",
    ),
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=14).map("".join))
def test_element_extractor_matches_standard_html_parser(html):
    assert markup.make_element_extractor("div", "x")(html) == brute_force.element_texts(
        html, "div", "x"
    )


@pytest.mark.parametrize(
    "cut", ["</di", "<!-- open", "<script>open", '<a href="x', '<div class="x']
)
def test_element_extractor_ignores_truncated_markup(cut):
    assert markup.make_element_extractor("div", "x")(f'<div class="x">Film{cut}') == [
        "Film"
    ]


def test_extract_element_texts_handles_null_empty_and_large_pages(spark):
    pages = [None, "", '<p class="x">a</p>' * 50_000]
    assert apply(
        spark, lambda html: markup.extract_element_texts(html, "p", "x"), pages
    ) == [[], [], ["a"] * 50_000]
