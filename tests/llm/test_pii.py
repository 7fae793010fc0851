"""Test PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from reelmill.llm import queries
from reelmill.llm.pii import redaction
from reelmill.llm.pii.boosting import TreeEnsemble
from reelmill.llm.pii.examples import generate_synthetic_examples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, create_df, load


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_valid_card_number(text: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}

REDACTION_CASES = {
    "😀 a.b@example.com, 192.0.2.7 and +1 (555) 010-0199.": "😀 [EMAIL], [IP] and [PHONE].",
    "Reach jo.doe [at] example [dot] org today": "Reach [EMAIL] today",
    "Ring (555) 010-0123 or 555-010-0124": "Ring [PHONE] or [PHONE]",
    "+1 (555) 010-0199 4111111111111111 stand side by side": "[PHONE] [CARD] stand side by side",
    "She was born 1984-03-12, SSN 900-12-3456": "She was born [BIRTH_DATE], SSN [NATIONAL_ID]",
    "my phone: 5550100123": "my phone: [PHONE]",
    "IBAN DE00 1234 5678 9012 3456 78 please": "IBAN [ACCOUNT] please",
    "host 2001:db8::8a2e:7334 is up": "host [IP] is up",
    "set password=0123456789abcdef01 now": "set password=[SECRET] now",
    "root@192.0.2.7 overlaps": "[EMAIL] overlaps",
    "Dear Jo Doe, my name is Sam Roe-Poe and I know Mr. Bloggs": "Dear [NAME], my name is [NAME] and I know Mr. [NAME]",
    "Frau Müster wohnt im Musterweg 3a": "Frau [NAME] wohnt im [ADDRESS]",
    "Dr. Jo Doe flew to New York": "Dr. [NAME] flew to New York",
    "send it to 12 Sample Street or 4, rue de la Fable.": "send it to [ADDRESS] or [ADDRESS].",
    "my address is 1984 Sample Street": "my address is [ADDRESS]",
}
NON_PII_TEXTS = [
    "Your order 5550100123 was published 1984-03-12 at 12:30:45",
    "commit 0123456789abcdef0123456789abcdef01234567 of version 2.0",
    "ISBN 9780000000001, 999.1.1.1 and INTERNATIONALISATION",
    "In 2008 Wall Street fell, said the New York Times",
    "Licensed under the Apache License or Creative Commons Attribution terms",
]


def find_baseline_spans(text: str | None) -> list[tuple]:
    matches = (
        (pii_type, match)
        for pii_type, (pattern, _) in PII_FORMATS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (pii_type, *match.span())
        for pii_type, match in matches
        if PII_FORMATS[pii_type][1](match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return redaction.train(generate_synthetic_examples(spark))


def test_base_spans_match_reference_regexes(spark, detector):
    fragments = [
        *"@..-- +()a_😀\n07",
        "25",
        "256",
        "1.2.3",
        "a@b.c",
        "4111111111111111",
        "+31 20 123",
        "0" * 13,
    ]
    rng = random.Random(4)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    detections = collect_by_id(
        redaction.detect_pii(create_documents_df(spark, texts), detector)
    )
    for doc_id, text in enumerate(texts):
        assert sorted(
            span[:3] for span in detections[doc_id].spans if span.is_base
        ) == sorted(find_baseline_spans(text)), text


def test_redacts_pii_based_on_format_and_context(spark, detector):
    redacted = redaction.redact(
        create_documents_df(spark, [*REDACTION_CASES, *NON_PII_TEXTS]), detector
    )
    assert [row.text for row in redacted.orderBy("doc_id").collect()] == [
        *REDACTION_CASES.values(),
        *NON_PII_TEXTS,
    ]
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(redacted))


def test_accuracy_on_unseen_examples(spark, detector):
    unseen = (
        generate_synthetic_examples(spark, per_case=50)
        .subtract(generate_synthetic_examples(spark))
        .collect()
    )
    detections = collect_by_id(
        redaction.detect_pii(
            create_documents_df(spark, [row.text for row in unseen]), detector
        )
    )
    assert (
        np.mean(
            [
                bool(detections[doc_id].spans) == bool(row.spans)
                for doc_id, row in enumerate(unseen)
            ]
        )
        >= 0.95
    )


def test_redact_handles_long_repetitive_text_and_many_spans(spark, detector):
    repetitive_texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a." * 150_000 + "@",
        "+1" + " " * 300_000,
        "a" * 300_000 + " dot 1",
    ]
    repetitive_texts += ["1 A" + "a" * 300_000, "1 " + "Ab" * 150_000]
    texts = [*repetitive_texts, "é a@b.c " * 20_000, "a@" + "b." * 100_000 + "c"]
    redacted = (
        redaction.redact(create_documents_df(spark, texts), detector)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted] == [
        *repetitive_texts,
        "é [EMAIL] " * 20_000,
        "[EMAIL]",
    ]


def test_redact_preserves_edge_case_rows_and_extra_columns(spark, detector):
    rows = [(None, text) for text in EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "spans", "paged", "given_0", "vector"
    )
    redacted = redaction.redact(docs, detector)
    assert redacted.columns == docs.columns
    assert_same_rows(redacted, docs)
    assert redaction.redact(create_documents_df(spark, []), detector).collect() == []


def test_untrained_detector_redacts_only_base_formats(spark):
    untrained = redaction.train(generate_synthetic_examples(spark, per_case=0))
    assert (
        redaction.redact(create_documents_df(spark, ["a@b.c 900-12-3456"]), untrained)
        .first()
        .text
        == "[EMAIL] 900-12-3456"
    )


def test_ensemble_learns_feature_interaction_and_sql_matches_numpy(spark):
    features = np.random.default_rng(0).integers(0, 10, (600, 3))
    labels = ((features[:, 0] > 2) != (features[:, 1] > 6)).astype(int)
    ensemble = TreeEnsemble.fit(features[:400], labels[:400])
    df = create_df(
        spark, "vector array<int>", [(vector,) for vector in features.tolist()]
    )
    log_odds = np.array(
        [row[0] for row in df.selectExpr(ensemble.sql("vector")).collect()]
    )
    assert (
        log_odds == pytest.approx(ensemble.odds(features))
        and ((log_odds > 0) == labels).all()
    )


def test_sample_spans_match_reference(spark, sample):
    detections = collect_by_id(queries.pii_spans(spark, sample))
    for doc in load(sample, "documents"):
        spans, row = find_baseline_spans(doc["text"]), detections[doc["doc_id"]]
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == pii_type for span in spans) for pii_type in PII_FORMATS
        ]
        assert list(row[1:6]) == [
            *counts,
            sha256(",".join(span_strings).encode()).hexdigest(),
        ]
        assert [
            span_string
            for span_string in row.spans.split(",")
            if span_string in span_strings
        ] == span_strings
        assert not row.spans or re.search("[0-9]{2}|AKIA", doc["text"])
