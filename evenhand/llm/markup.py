"""Extract the readable text, title and links from an HTML page in linear time."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame

from evenhand.llm.batches import map_column

# Elements that begin or end a line of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th tr ul".split()
)
# Unclosed markup matches to the end of the page, so no span is scanned twice.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | (script|style|template|title)\b[^>]*+>?((?:[^<]++|<(?!/\1\b))*+)[^>]*+>?
        | /?([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|=)*+)>?
        | [!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_HREF = re.compile(
    r"""\shref\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and int() rejects strings of thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_SPACES = re.compile("   *")


@dataclass(frozen=True)
class Page:
    """A parsed page's title, visible text and unresolved link targets."""

    title: str | None
    text: str
    links: list[str]


def _unescape_entities(text: str) -> str:
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _normalize_whitespace(text: str) -> str:
    text = _unescape_entities(text)
    for space in "\t\r\f\v\xa0":
        if space in text:
            text = text.replace(space, " ")
    if "  " in text:
        text = _SPACES.sub(" ", text)
    return "\n".join(filter(None, map(str.strip, text.split("\n"))))


@lru_cache(maxsize=256)
def _line_break(tag: str | None) -> str:
    return "\n" if tag and tag.lower() in _BLOCK_TAGS else ""


def parse_page(html: str) -> Page:
    """Parse HTML, stripping tags, comments, scripts and styles.

    Block elements and line feeds end a line. Blank lines are dropped.
    """
    parts = _MARKUP.split(html)
    texts, hidden_tags, contents, tags, attributes = (
        parts[offset::5] for offset in range(5)
    )
    fragments = texts + tags
    fragments[::2], fragments[1::2] = texts, map(_line_break, tags)
    links = [
        _unescape_entities(href[href.lastindex])
        for tag, raw_attributes in compress(zip(tags, attributes), attributes)
        if tag in ("a", "A") and (href := _HREF.search(raw_attributes))
    ]
    titles = (
        _normalize_whitespace(content).replace("\n", " ")
        for name, content in compress(zip(hidden_tags, contents), hidden_tags)
        if name.lower() == "title"
    )
    return Page(next(titles, None), _normalize_whitespace("".join(fragments)), links)


def extract_text(
    pages: DataFrame, html: str = "html", keep: list[str] | None = None
) -> DataFrame:
    """Append each page's readable ``text`` to the columns in ``keep``. Null HTML yields null."""

    def extract_batch(html_batch: pa.Array) -> list:
        return [
            [
                raw_html and parse_page(raw_html).text
                for raw_html in html_batch.to_pylist()
            ]
        ]

    return map_column(pages, html, extract_batch, "text string", keep)
