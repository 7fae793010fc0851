"""Synthetic training sentences for when no real annotated data is available. All values are generated from hashes."""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    create_map,
    get,
    greatest,
    length,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from reelmill.functions.binding import let
from reelmill.llm.pii.candidates import CONTEXT_KEYWORDS, luhn_remainder, keep_chars

# In the templates below, each wildcard expands to one random character, and "!" to the Luhn check digit.
WILDCARDS = {
    "#": digits,
    "%": digits + "abcdef",
    "~": ascii_lowercase,
    "^": ascii_uppercase,
    "&": ascii_uppercase + "234567",
    "*": ascii_letters + digits,
}

# Formats that are PII regardless of context.
UNAMBIGUOUS_FORMATS = {
    "email": (
        "~~~~.~~~~~ [at] ~~~~~~ [dot] ~~",
        "~~~~~(at)~~~~(dot)org",
        "~~~~~~ at ~~~~~ dot com",
    ),
    "ip": ("2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%", "fe80::%%%%:%%%%", "2001:db8::%"),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###-####-####-###!",
        "37############!",
    ),
    "phone": (
        "(###) ###-####",
        "+1 (###) ###-####",
        "###-###-####",
        "0## ### ####",
        "0# ## ## ## ##",
    ),
    "national_id": ("###-##-####",),
    "account": (
        "DE## #### #### #### #### ##",
        "NL##^^^^##########",
        "GB## ^^^^ #### #### #### ##",
    ),
    "secret": (
        "AKIA" + "&" * 16,
        "ASIA" + "^" * 16,
        "ghp_" + "*" * 36,
        "sk_live_" + "*" * 24,
    ),
    "address": (
        "## ^~~~~ Street",
        "7### ^~~ ^~~~~~ Rd",
        "^~~~~straße ##",
        "^~~~weg #",
        "#, rue de ^~~~~",
        "Calle ^~~~~ ##",
    ),
}
# Formats that are PII only after a context keyword of the same kind.
AMBIGUOUS_FORMATS = {
    "card": ("1###############", "9### #### #### ####", "4###############"),
    "phone": ("##########", "0########"),
    "national_id": ("#########", "### ## ####"),
    "birth_date": ("19##-0#-1#", "2#.0#.19##", "0#/1#/20##"),
    "secret": ("%" * 16, "%" * 24, "%" * 32, "%" * 40, "%" * 64, "#" + "*" * 19),
    "address": ("19## ^~~~ Street", "20## ^~~~~~~ Avenue"),
    "name": ("^~ ^~~", "^~~~ ^~~~~~", "^~~~~ ^~~ ^~~~~~~", "^~~~~~~~ ^~~~-^~~~~~"),
}
# Kinds whose keywords carry no signal for the formats of other kinds.
NARROW_CONTEXT_KINDS = ("birth_date", "address", "name")
# Hard negatives: formats that resemble PII but never are.
NON_PII_FORMATS = (
    "1#:##:##",
    "#.##.##",
    "#.#.####",
    "^" * 16,
    "^" * 20,
    "^" * 26,
    "~~~~~_~~~~~~_~~~#",
    "look at the dot ~~~~~",
    "978##########",
    "17###########",
    "^^##" + "^" * 14,
)
# A surname alone is PII only after a title, and a name keyword no longer applies once other words follow it.
TITLES = ("Mr ", "Mrs. ", "Dr. ", "Frau ", "Madame ", "Señora ")
SURNAME_FORMATS = ("^~~", "^~~~~~~")
FILLER_PHRASES = (" Doe saw", " Doe went to", " friend has left for")
# Separators between a keyword and its value, and the text that surrounds them.
KEYWORD_SEPARATORS = (" ", ": ", "=", ' = "', " is ", " number ")
TEXT_SUFFIXES = (" ~~~~~ ~~~", ". ^~~~ ~~", ", ~~ ~~~~~~", "\n^~~~~", '" ~~~', "")
TEXT_PREFIXES = (
    "",
    "^~~ ~~~~~ ",
    "~~~~~~ ~~ ~~~~~~~~ ~~~, ~~~~ ~~~~~~~ ~~ ~~~~~ ",
    "~~~~.\n",
    "^^^^ ^^^^^^ ",
)


def _build_example_cases() -> list[tuple[str, tuple[str, ...], bool]]:
    """Return ``(template, keywords, is_pii)`` cases. One of the keywords, if there are any, precedes the value."""
    cases = [
        (template, keywords, False)
        for template in NON_PII_FORMATS
        for keywords in ((), CONTEXT_KEYWORDS["impersonal"])
    ]
    for kind, templates in UNAMBIGUOUS_FORMATS.items():
        cases += [
            (template, keywords, True)
            for template in templates
            for keywords in ((), (), CONTEXT_KEYWORDS.get(kind, ()))
        ]
    for kind, templates in AMBIGUOUS_FORMATS.items():
        unrelated_keywords = tuple(
            keyword
            for other_kind in NARROW_CONTEXT_KINDS
            if other_kind != kind
            for keyword in CONTEXT_KEYWORDS[other_kind]
        )
        contexts = (
            (CONTEXT_KEYWORDS[kind], True),
            ((), False),
            (CONTEXT_KEYWORDS["impersonal"], False),
            (unrelated_keywords, False),
        )
        cases += [
            (template, *context) for template in templates for context in contexts
        ]
    keywords_with_filler = tuple(
        keyword + filler
        for keyword in CONTEXT_KEYWORDS["name"]
        for filler in FILLER_PHRASES
    )
    cases += [
        (template, keywords_with_filler, False)
        for template in AMBIGUOUS_FORMATS["name"]
    ]
    return cases + [(template, TITLES, True) for template in SURNAME_FORMATS]


def _choose(options: Column, salt: str) -> Column:
    return get(options, pmod(F.hash("id", lit(salt)), greatest(size(options), lit(1))))


def _fill_template(template: Column, salt: str) -> Column:
    alphabets = create_map(*(lit(part) for pair in WILDCARDS.items() for part in pair))

    def sample_char(char: Column, index: Column) -> Column:
        alphabet = coalesce(alphabets[char], char)
        return substring(
            alphabet, pmod(F.hash("id", lit(salt), index), length(alphabet)) + 1, 1
        )

    def with_check_digit(value: Column) -> Column:
        check_digit = pmod(
            -luhn_remainder(concat(keep_chars(value, "0-9"), lit("0"))), lit(10)
        )
        return replace(value, lit("!"), check_digit.cast("string"))

    return let(
        array_join(
            transform(regexp_extract_all(template, lit("(?s)."), 0), sample_char), ""
        ),
        with_check_digit,
    )


def generate_synthetic_examples(spark: SparkSession, per_case: int = 40) -> DataFrame:
    """Generate deterministic rows of ``text`` and its PII ``spans``, each with a ``start`` and an ``end``."""
    cases = _build_example_cases()
    templates, keywords, labels = zip(
        *((template, "|".join(keywords), label) for template, keywords, label in cases)
    )
    case_index = (col("id") % len(cases)).cast("int")
    keyword = _choose(
        array_remove(split(lit(list(keywords))[case_index], r"\|"), ""), "cue"
    )
    separator = when(keyword.endswith(" "), "").otherwise(
        _choose(lit(list(KEYWORD_SEPARATORS)), "joint")
    )
    value_prefix = coalesce(concat(keyword, separator), lit(""))
    parts_df = spark.range(per_case * len(cases)).select(
        concat(
            _fill_template(_choose(lit(list(TEXT_PREFIXES)), "opening"), "opening"),
            value_prefix,
        ).alias("before"),
        _fill_template(lit(list(templates))[case_index], "value").alias("value"),
        _fill_template(_choose(lit(list(TEXT_SUFFIXES)), "ending"), "ending").alias(
            "after"
        ),
        lit(list(labels))[case_index].alias("is_personal"),
    )
    span = struct(
        length("before").alias("start"),
        (length("before") + length("value")).alias("end"),
    )
    spans = array_repeat(span, col("is_personal").cast("int"))
    return parts_df.select(
        concat("before", "value", "after").alias("text"), spans.alias("spans")
    )
