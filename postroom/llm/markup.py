"""Text and link extraction from web pages, tolerant of malformed HTML."""

import html
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from postroom.llm.words import chunk_ranges

# Elements whose content is not rendered, and elements that introduce a line break.
_HIDDEN_ELEMENTS = "script style noscript template".split()
_BLOCK_ELEMENTS = """
    address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr li main nav ol option p pre section summary table td th title tr ul
""".split()

# The hidden, block-tag and any-tag patterns run in RE2, which is linear in the page length.
_HIDDEN_PATTERN = "(?is)" + "|".join(
    [
        r"<!--.*?(?:-->|$)",
        *[rf"<{tag}[\s>].*?(?:</{tag}\s*>|$)" for tag in _HIDDEN_ELEMENTS],
    ]
)
_TAG_ATTRIBUTES_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^<>])*"""
_BLOCK_TAG_PATTERN = (
    rf"(?i)</?(?:{'|'.join(_BLOCK_ELEMENTS)})(?:[\s/]{_TAG_ATTRIBUTES_PATTERN})?>"
)
_ANY_TAG_PATTERN = rf"<[A-Za-z/!?]{_TAG_ATTRIBUTES_PATTERN}>"

# The attribute that holds each element's URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}
_METADATA_TAG_PATTERN = re.compile(
    rf"""<(title|meta|base|{"|".join(_LINK_ATTRIBUTES)})((?:\s(?:[^<>"']++|"[^<"]*+"|'[^<']*+'|["'])*+)?)>([^<]*)""",
    re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


def strip_hidden_elements(pages: pa.Array) -> pa.Array:
    """Remove comments and hidden elements such as scripts and styles. Unclosed ones extend to the end of the page."""
    return pc.replace_substring_regex(pages, _HIDDEN_PATTERN, "")


def _normalize_whitespace(text: str) -> str:
    return " ".join(text.split())


def extract_text(visible_html: pa.Array) -> list[str | None]:
    """Extract plain text from the output of `strip_hidden_elements`.

    Each block element starts a new line, entities are decoded and whitespace is normalized.
    """
    stripped = pc.replace_substring_regex(
        pc.replace_substring_regex(visible_html, _BLOCK_TAG_PATTERN, "\n"),
        _ANY_TAG_PATTERN,
        "",
    )
    return [
        page
        and "\n".join(
            filter(None, map(_normalize_whitespace, _unescape(page).split("\n")))
        )
        for page in stripped.to_pylist()
    ]


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A character reference with thousands of digits exceeds Python's integer string conversion limit.
        return text


def page_text(page: Column | str) -> Column:
    """Extract the visible text of an HTML column with `extract_text`. Nulls are preserved."""

    def html_to_text(pages: pa.Array) -> pa.Array:
        texts = [
            pa.array(extract_text(strip_hidden_elements(pages[chunk])), pa.string())
            for chunk in chunk_ranges(pages)
        ]
        return pa.concat_arrays(texts)

    return arrow_udf(html_to_text, "string")(page)


def extract_page_metadata(visible_html: str) -> dict:
    """Extract the title, base URL, meta tags and links from a page cleaned by `strip_hidden_elements`.

    URLs are not resolved or normalized.
    """
    head, links = {}, []
    for tag, raw_attrs, text in _METADATA_TAG_PATTERN.findall(visible_html):
        tag = tag.lower()
        text = _normalize_whitespace(_unescape(text))
        attrs = {
            name.lower(): _unescape("".join(groups))
            for name, *groups in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        if tag == "title":
            head.setdefault("Title", text)
        elif tag == "base":
            head.setdefault("Base", attrs.get("href"))
        elif tag == "meta":
            head.setdefault("Metas", []).append(attrs)
        elif (url_attr := _LINK_ATTRIBUTES[tag]) in attrs:
            link = {"path": f"{tag.upper()}@/{url_attr}", "url": attrs[url_attr]}
            links.append(link | {"text": text} if tag == "a" else link)
    return {"Head": head, "Links": links}
