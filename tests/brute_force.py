"""Brute-force Python reference implementations, used as test oracles for logic that SQL cannot express."""

import gzip
import json
import re
import zlib
from html.parser import HTMLParser


def title_key(title: str | None) -> str:
    return (title or "").strip().lower()


class _ElementTextParser(HTMLParser):
    def __init__(self, tag: str, css_class: str):
        super().__init__()
        self.tag, self.css_class = tag, css_class
        self.found, self.unclosed = [], []

    def handle_starttag(self, tag, attrs):
        if tag == self.tag:
            self.unclosed.append([])
            if self.css_class in (dict(attrs).get("class") or "").split():
                self.found.append(self.unclosed[-1])

    def handle_endtag(self, tag):
        if tag == self.tag and self.unclosed:
            self.unclosed.pop()

    def handle_data(self, data):
        if not self.cdata_elem:
            for fragments in self.unclosed:
                fragments.append(data)


def element_texts(
    html: str | None, tag: str = "div", css_class: str = "poster__footer"
) -> list[str]:
    """Extract the text of matching elements using the standard library's HTML parser."""
    parser = _ElementTextParser(tag, css_class)
    parser.feed(html or "")
    parser.close()
    return ["".join(fragments) for fragments in parser.found]


def current_programmes(pages: list[dict]) -> list[tuple]:
    """Return (cinema_id, title_key, page_id, scraped_at) tuples from each cinema's latest successfully fetched page."""
    sorted_pages = sorted(pages, key=lambda page: (page["scraped_at"], page["page_id"]))
    latest_pages = {
        page["cinema_id"]: page for page in sorted_pages if page["status"] == 200
    }
    return [
        (cinema_id, key, page["page_id"], page["scraped_at"])
        for cinema_id, page in latest_pages.items()
        for key in set(map(title_key, element_texts(page["html"]))) - {""}
    ]


def split_records(content: str | None, quoted: bool) -> list[list[str] | None]:
    """Parse TSV character by character into each record's fields, or None for a record with an unclosed quote."""
    text, index, records = content or "", 0, []
    fields = [""]
    record_start = 0
    at_field_start = True
    in_quotes = False
    while index < len(text):
        char = text[index]
        pair = text[index : index + 2]
        step = 1
        is_opening_quote = quoted and at_field_start and char == '"'
        at_field_start = False
        if in_quotes and pair == '""':
            fields[-1], step = fields[-1] + '"', 2
        elif is_opening_quote or (in_quotes and char == '"'):
            in_quotes = is_opening_quote
        elif not in_quotes and char == "\t":
            fields, at_field_start = [*fields, ""], True
        elif not in_quotes and (char == "\n" or pair == "\r\n"):
            records += [fields] if index > record_start else []
            step = 2 if pair == "\r\n" else 1
            fields = [""]
            record_start = index + step
            at_field_start = True
        else:
            fields[-1] += char
        index += step
    return records + ([None if in_quotes else fields] if index > record_start else [])


def parse_json_record(body: str | None) -> dict | None:
    """Parse a body into a dict with upper-cased keys. Return None unless it is one JSON object with no key collisions."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        pairs = json.loads(
            body, object_pairs_hook=tuple, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return None
    if not isinstance(pairs, tuple) or len({key.upper() for key, _ in pairs}) < len(
        pairs
    ):
        return None
    return {key.upper(): value for key, value in json.loads(body).items()}


def edit_distance(left: str, right: str, max_distance: int = 3) -> int:
    """Return the Levenshtein distance over code points, capped at ``max_distance``."""
    if abs(len(left) - len(right)) >= max_distance:
        return max_distance
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (left_char != right_char),
                )
            )
        if min(row) >= max_distance:
            return max_distance
    return min(row[-1], max_distance)


def find_nearest_match(query: str, candidates) -> tuple[str | None, int | None]:
    """Return the nearest candidate within two edits and its distance, or ``(None, None)`` if there is none."""
    distance, candidate = min(
        ((edit_distance(query, candidate), candidate) for candidate in candidates),
        default=(3, None),
    )
    return (candidate, distance) if distance <= 2 else (None, None)


def similar_pairs(queries, candidates, threshold: float) -> set[tuple[str, str, float]]:
    """Return (query, candidate, similarity) for all pairs whose trigram Jaccard similarity is at least ``threshold``."""
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in {*queries, *candidates}
    }
    return {
        (query, candidate, similarity)
        for query in queries
        for candidate in candidates
        if (intersection_size := len(trigrams[query] & trigrams[candidate]))
        and (
            similarity := intersection_size / len(trigrams[query] | trigrams[candidate])
        )
        >= threshold
    }


def parse_download(content: bytes | None) -> list[dict | None] | None:
    """Parse a gzipped TSV into one dict per record (None if malformed). Return None if the whole file is invalid."""
    try:
        header, *records = split_records(
            gzip.decompress(content or b"").decode(), True
        ) or [None]
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None
    if not {"titleId", "title", "isOriginalTitle"} <= set(header or ()):
        return None
    return [
        dict(zip(header, fields)) if fields and len(fields) == len(header) else None
        for fields in records
    ]


def first_originals(downloads: list[dict]) -> dict[str, tuple]:
    """Map each valid title ID to the (title, dump_date, file_id) of its first original-title record."""
    first_occurrences = {}
    for file in sorted(
        downloads, key=lambda file: (file["dump_date"], file["file_id"])
    ):
        for record in filter(None, parse_download(file["content"]) or ()):
            is_original = re.fullmatch(r" *0*1(\.0*)? *", record["isOriginalTitle"])
            if is_original and re.fullmatch("[a-zA-Z]{2}[0-9]{7,8}", record["titleId"]):
                title = None if record["title"] in ("", "\\N") else record["title"]
                first_occurrences.setdefault(
                    record["titleId"], (title, file["dump_date"], file["file_id"])
                )
    return first_occurrences
