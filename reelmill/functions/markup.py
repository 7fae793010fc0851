"""Extract text from HTML elements by tag and class.

Matching nested end tags needs a stack, which SQL expressions lack, so this runs in Python on Arrow
batches. A regex skips everything but the target tag, so Python only has to maintain the stack.
"""

import re
from collections.abc import Callable
from functools import lru_cache
from html import unescape as unescape_short

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

REGEX_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE

TAG_NAME_END_PATTERN = r"(?=[\s/>])"
ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
COMMENT_PATTERN = r"<!--.*?(?:--!?>|\Z)"
SCRIPT_OR_STYLE_PATTERN = "|".join(
    rf"<{name}{TAG_NAME_END_PATTERN}{ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</{name}{TAG_NAME_END_PATTERN}[^>]*+>|\Z)"
    for name in ("script", "style")
)
TAG_PATTERN = rf"</?[a-z]{ATTRIBUTES_PATTERN}(?:>|\Z)"
DECLARATION_PATTERN = r"<[!?/][^>]*+(?:>|\Z)"
MARKUP_RE = re.compile(
    f"{COMMENT_PATTERN}|{SCRIPT_OR_STYLE_PATTERN}|{TAG_PATTERN}|{DECLARATION_PATTERN}",
    REGEX_FLAGS,
)
ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", REGEX_FLAGS
)
LONG_NUMERIC_ENTITY_RE = re.compile("(?<=&#)[0-9]{9,}")


def unescape(text: str) -> str:
    """Decode HTML entities.

    Python rejects very long integers, so numeric entities are truncated to eight significant digits,
    which still decode as U+FFFD.
    """
    return unescape_short(
        LONG_NUMERIC_ENTITY_RE.sub(lambda match: match[0].lstrip("0")[:8] or "0", text)
    )


def _inner_text(html: str) -> str:
    fragments = MARKUP_RE.split(html) if "<" in html else (html,)
    return "".join(map(unescape, fragments) if "&" in html else fragments)


def make_element_extractor(
    tag: str, css_class: str
) -> Callable[[str | None], list[str]]:
    """Build a function that extracts the text of each matching element in a page, in start-tag order."""
    target_pattern = f"{re.escape(tag)}{TAG_NAME_END_PATTERN}"
    skip_pattern = f"(?:[^<]++|(?!</?{target_pattern})(?:{MARKUP_RE.pattern}|<))*+"
    match_next_tag = re.compile(
        f"{skip_pattern}<(/?){target_pattern}({ATTRIBUTES_PATTERN})>", REGEX_FLAGS
    ).match

    @lru_cache(maxsize=4096)
    def parse_start_tag(attributes: str) -> tuple[bool, bool]:
        values = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_RE.findall(attributes)
        }
        is_self_closing = ATTRIBUTE_RE.sub(" ", attributes).endswith("/")
        return css_class in unescape(values.get("class", "")).split(), is_self_closing

    def extract(html: str | None) -> list[str]:
        spans, open_spans, position = [], [], 0
        while html and (match := match_next_tag(html, position)):
            position = match.end()
            if not match[1]:
                has_class, is_self_closing = parse_start_tag(match[2])
                span = [position, position if is_self_closing else len(html)]
                if has_class:
                    spans.append(span)
                if not is_self_closing:
                    open_spans.append(span)
            elif open_spans:
                open_spans.pop()[1] = match.start(1) - 1
        return [_inner_text(html[start:end]) for start, end in spans]

    return extract


def extract_element_texts(html: Column | str, tag: str, css_class: str) -> Column:
    """Extract the untrimmed text of every ``tag`` element that has ``css_class`` among its classes.

    Descendant text is concatenated and entities are decoded. The contents of comments, scripts and
    styles are ignored, and an unclosed element extends to the end of the page.
    """

    @arrow_udf("array<string>")
    def read_elements(pages: pa.Array) -> pa.Array:
        extract = make_element_extractor(tag, css_class)
        return pa.array(
            [extract(page.as_py()) for page in pages], pa.list_(pa.string())
        )

    return read_elements(html)
