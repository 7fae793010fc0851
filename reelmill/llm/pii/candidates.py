"""Candidate span generation and feature extraction for PII detection."""

from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    concat,
    element_at,
    flatten,
    forall,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from reelmill.functions.binding import let
from reelmill.llm.pii.expressions import paged_substring, prefix_scan

CONTEXT_CHARS = 40


class CandidateGenerator(NamedTuple):
    """Generates candidates matching ``pattern``. ``clue`` is a much cheaper prefilter regex that must match first."""

    kind: str
    clue: str
    pattern: str


DIGIT_PATTERN = "[0-9]"

# Formats whose valid matches are always PII. The possessive quantifiers and lookbehinds do not change the matches; they
# keep the search linear and avoid stack overflows on very long runs.
BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", DIGIT_PATTERN, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
    ),
    CandidateGenerator("card", DIGIT_PATTERN, r"[0-9](?:[ -]?[0-9])++"),
    CandidateGenerator("phone", DIGIT_PATTERN, r"\+[0-9][ ().0-9-]+[0-9]"),
)

# Honorifics and street addresses in English, German, French and Spanish.
_WORD_PATTERN = r"\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?+"
_TITLE_PATTERN = "(?:Mr|Mrs|Ms|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora)"
_STREET_PATTERNS = (
    rf"[0-9]{{1,5}}[A-Za-z]? (?:{_WORD_PATTERN} ){{1,3}}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard)",
    r"\p{Lu}\p{Ll}{2,30}(?:straße|strasse|weg|platz|allee|gasse) [0-9]{1,4}[a-z]?",
    rf"[0-9]{{1,4}},? (?:rue|avenue|boulevard) (?:de la |de |du |des )?{_WORD_PATTERN}(?: {_WORD_PATTERN})?",
    rf"(?:Calle|Avenida) (?:de la |de |del )?{_WORD_PATTERN}(?: {_WORD_PATTERN})?,? [0-9]{{1,4}}",
)
_NAME_PATTERN = rf"(?!(?:{_TITLE_PATTERN}|Dear)[. ])(?:{_WORD_PATTERN}(?: {_WORD_PATTERN}){{1,2}}|(?<={_TITLE_PATTERN}\.? ){_WORD_PATTERN})"

# Loose formats that also match order numbers, versions, checksums, ordinary dates and place names.
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_DATE_PATTERN = (
    r"[0-9]{4}(?:[./-][0-9]{1,2}){2}|(?:[0-9]{1,2}[./-]){2}(?:[0-9]{2}){1,2}"
)
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email", r"dot[\]) ]", rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++"
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        DIGIT_PATTERN,
        r"(?<!\w)[0-9]{4}(?:[0-9]{9,15}|(?: [0-9]{4}){3}|(?:-[0-9]{4}){3})(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        DIGIT_PATTERN,
        r"(?<![\w+])(?:\+[0-9]{1,3} ?)?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        DIGIT_PATTERN,
        r"(?<![\w.-])0[0-9](?:[ ./-]?[0-9]){6,11}(?![ ./-]?[0-9]|\w)",
    ),
    CandidateGenerator(
        "national_id",
        DIGIT_PATTERN,
        r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
    ),
    CandidateGenerator(
        "account",
        DIGIT_PATTERN,
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "birth_date", DIGIT_PATTERN, rf"(?<![\w./-])(?:{_DATE_PATTERN})(?![./-]?\w)"
    ),
    CandidateGenerator(
        "secret", "[0-9]|[A-Z]{16}", r"(?<!\w)(?=[A-Za-z_]*+[0-9]|[A-Z]{16})\w{16,}+"
    ),
    CandidateGenerator(
        "address",
        DIGIT_PATTERN,
        rf"(?=[0-9\p{{Lu}}])(?<![0-9\p{{L}}])(?:{'|'.join(_STREET_PATTERNS)})(?![0-9\p{{L}}])",
    ),
    CandidateGenerator("name", r" \p{Lu}", rf"(?=\p{{Lu}})(?<!\p{{L}}){_NAME_PATTERN}"),
)
GENERATORS = BASE_GENERATORS + LOOSE_GENERATORS
BASE_KINDS = tuple(generator.kind for generator in BASE_GENERATORS)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))

# English, German, French and Spanish keyword prefixes that indicate the kind of value that follows.
CONTEXT_KEYWORDS = {
    "phone": (
        "phone",
        "tel.",
        "tel:",
        "telefon",
        "téléphone",
        "teléfono",
        "call",
        "mobile",
        "fax",
    ),
    "card": ("card", "visa", "mastercard", "kreditkarte", "carte", "tarjeta"),
    "national_id": ("ssn", "social security", "passport", "tax id"),
    "account": ("iban", "account", "konto", "compte", "cuenta"),
    "birth_date": (
        "born",
        "birth",
        "dob:",
        "dob ",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "secret": ("password", "passwort", "pwd", "secret", "token", "key", "bearer"),
    "email": ("mail", "email", "contact", "write"),
    "address": ("address", "lives at", "adresse", "wohnt", "habite", "dirección"),
    "name": (
        "my name",
        "name:",
        "dear ",
        "regards,",
        "signed by",
        "mr.",
        "mr ",
        "mrs",
        "ms.",
        "ms ",
        "dr.",
        "dr ",
        "herr ",
        "frau ",
        "ich heiße",
        "monsieur",
        "madame",
        "m'appelle",
        "señor",
        "me llamo",
    ),
    "impersonal": (
        "order",
        "invoice",
        "isbn",
        "serial",
        "version",
        "commit",
        "checksum",
        "sha256",
        "tracking",
        "published",
        "total",
        "bestellung",
        "commande",
        "pedido",
    ),
}

# Shape features, matched against the span's own text.
SHAPE_PATTERNS = {
    "dialled": r"\A[+(0]",
    "card_issuer": r"\A[3-6]",
    "three_two_four": r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\z",
    "hexadecimal": r"\A[0-9a-f]++\z",
    "key_prefix": r"\A(?:A[KS]IA[A-Z0-9]{16}\z|gh[pos]_|[sp]k_)",
    "bracketed": r"[\[(]",
    "common_domain": r"\W(?:com|org|net|edu)\z",
    "address_group": r"::|:[0-9A-Fa-f]{3}",
    "year_first": r"\A(?:19|20)[0-9]{2} \p{L}",
}
COUNTED_CHAR_CLASSES = {
    "digits": "0-9",
    "capitals": "A-Z",
    "small_letters": "a-z",
    "separators": " ./:-",
}


def keep_chars(text: Column, char_class: str) -> Column:
    """Remove all characters outside the given regex character class."""
    return regexp_replace(text, f"[^{char_class}]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""
    doubled = translate(
        regexp_replace(reverse(digits), ".(.?)", "$1"), "0123456789", "0246813579"
    )
    terms = regexp_extract_all(
        concat(regexp_replace(reverse(digits), "(.).?", "$1"), doubled), lit("."), 0
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term.cast("int")) % 10


def _is_valid_card_number(digits: Column) -> Column:
    return when(length(digits).between(13, 19), luhn_remainder(digits) == 0).otherwise(
        False
    )


def get_kind_index(span: Column) -> Column:
    """Return the index in ``KINDS`` of the kind assigned by the span's generator."""
    return lit([KINDS.index(generator.kind) for generator in GENERATORS])[
        span["generator"]
    ]


def is_base(span: Column) -> Column:
    return span["generator"] < len(BASE_GENERATORS)


def is_valid(span: Column) -> Column:
    """Check whether a base-format match passes that format's validation."""
    kind = lit(list(BASE_KINDS))[span["generator"]]
    digits = keep_chars(span["value"], "0-9")
    return (
        when(
            kind == "ip",
            forall(
                split(span["value"], r"\."), lambda octet: octet.try_cast("int") <= 255
            ),
        )
        .when(kind == "card", let(digits, _is_valid_card_number))
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(True)
    )


def _matches_to_spans(matches: Column) -> Column:
    """Convert a generator's matches to spans. End offsets are the cumulative sum of gap and match lengths."""
    lengths = transform(
        matches["values"],
        lambda value, index: length(matches["gaps"][index]) + length(value),
    )
    return zip_with(
        matches["values"],
        prefix_scan(lengths, add),
        lambda value, end: struct(
            (end - length(value)).alias("start"),
            end.alias("end"),
            matches["generator"].alias("generator"),
            value.alias("value"),
        ),
    )


def find_candidate_spans(text: Column) -> Column:
    """Return each generator's leftmost non-overlapping matches as ``start``, ``end``, ``generator`` and ``value``."""
    prefilters = list(dict.fromkeys(generator.clue for generator in GENERATORS))

    def find_matches(index: int, prefilter_hits: Column) -> Column:
        _, prefilter, pattern = GENERATORS[index]
        values = regexp_extract_all(text, lit(pattern), 0)
        gaps = split(text, pattern)
        matches = struct(
            lit(index).alias("generator"), values.alias("values"), gaps.alias("gaps")
        )
        return when(
            prefilter_hits[prefilters.index(prefilter)] & text.rlike(pattern), matches
        )

    def run_generators(prefilter_hits: Column) -> Column:
        return array_compact(
            array(
                *(
                    find_matches(index, prefilter_hits)
                    for index in range(len(GENERATORS))
                )
            )
        )

    return flatten(
        transform(
            let(array(*map(text.rlike, prefilters)), run_generators), _matches_to_spans
        )
    )


def _keyword_distance(left_context: Column, keywords: tuple[str, ...]) -> Column:
    """Count the characters between the last keyword and the span, or return ``CONTEXT_CHARS`` if none is found."""
    alternatives = "|".join(rf"\Q{keyword}\E" for keyword in keywords)
    split_context = split(left_context, rf"(?<!\p{{L}})(?:{alternatives})")
    return let(
        split_context,
        lambda parts: when(size(parts) > 1, length(element_at(parts, -1))).otherwise(
            CONTEXT_CHARS
        ),
    )


def extract_span_features(span: Column, pages: Column) -> Column:
    """Return integer features for a span's format and context. ``pages`` is the output of ``split_into_pages``."""
    value = span["value"]

    def build_features(context: Column) -> Column:
        left_context = context[0]
        right_context = context[1]
        features = [
            *(
                span["generator"] == index
                for index in range(len(BASE_GENERATORS), len(GENERATORS))
            ),
            length(value),
            *(
                length(keep_chars(value, char_class))
                for char_class in COUNTED_CHAR_CLASSES.values()
            ),
            *map(value.rlike, SHAPE_PATTERNS.values()),
            let(keep_chars(value, "0-9"), _is_valid_card_number),
            *(
                _keyword_distance(left_context, keywords)
                for keywords in CONTEXT_KEYWORDS.values()
            ),
            left_context.rlike(r"""[=:] ?["']?\z"""),
            left_context.rlike(r"[#$€£/]\z"),
            right_context.rlike(r"\A ?(?:%|€|(?:usd|eur|bytes|km)\b)"),
        ]
        return array(*(feature.cast("int") for feature in features))

    context_bounds = (span["start"] - CONTEXT_CHARS, span["start"]), (
        span["end"],
        span["end"] + CONTEXT_CHARS,
    )
    return let(
        array(*(lower(paged_substring(pages, *bounds)) for bounds in context_bounds)),
        build_features,
    )
