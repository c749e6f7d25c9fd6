"""Main text extraction from web pages using the line-block distribution (Chen, 2010).

Stripping the markup leaves one line per text block and blank lines at container boundaries. The
sliding-window sum of line lengths (text density) rises sharply where the article starts and drops
to zero where it ends. Pages are often minified, so lines are split on tags rather than newlines.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from towerlake.llm.words import apply_text_udf

# HTML tags grouped by their effect on text flow.
_CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav section".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol
    p pre summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav noscript select svg".split()
)

# If a page uses semantic content tags, only lines inside the most specific tag are considered.
_CONTENT_TAG_PRIORITY = {"main": 1, "article": 2}

# Keywords in class, id or role attributes that identify boilerplate and article content.
_BOILERPLATE_NAMES = frozenset(
    """ad advert advertisement banner breadcrumb comment complementary consent contentinfo cookie
    footer masthead menu nav navbar navigation newsletter notice popup promo related reply share
    sidebar social sponsor sponsored subscribe teaser widget""".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())

_NAME = re.compile(r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)([a-z]+?)s?(?![a-z])")
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|template|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    |<[!?][^>]*+>?
    |\Z""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")

# Allowance for separators between menu links, such as " | ".
_SEPARATOR_CHARS = 3


@dataclass(frozen=True)
class LineBlockConfig:
    """Lines per block (``window``) and density threshold as a fraction of the peak (``surge``)."""

    window: int = 3
    surge: float = 0.5


class _ElementContext(NamedTuple):
    """State inherited from the open elements; ``focus`` comes from ``_CONTENT_TAG_PRIORITY``."""

    tag: str = ""
    furniture: bool = False
    focus: int = 0
    in_body: bool = False
    link: bool = False

    def enter(self, tag: str, raw_attrs: str) -> _ElementContext:
        attrs = dict(
            _ATTRIBUTE.findall(_CAMEL_CASE_BOUNDARY.sub("-", raw_attrs).lower())
        )
        if tag in ("html", "body"):
            return _ElementContext(tag)
        if tag == "main" or "main" in attrs.get("role", ""):
            return _ElementContext(
                tag, focus=_CONTENT_TAG_PRIORITY["main"], in_body=True
            )
        names = _NAME.findall(
            " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        )
        return _ElementContext(
            tag,
            furniture=self.furniture
            or tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_NAMES.isdisjoint(names)
            or ("header" in (tag, *names) and not self.in_body)
            or "hidden" in attrs
            or "display:none" in attrs.get("style", "").replace(" ", ""),
            focus=max(self.focus, _CONTENT_TAG_PRIORITY.get(tag, 0)),
            in_body=self.in_body or not _CONTENT_NAMES.isdisjoint((tag, *names)),
            link=self.link or (tag == "a" and "href" in attrs),
        )


class _Line(NamedTuple):
    """A line of text. ``weight`` is its length excluding links, so menus count as blank."""

    text: str = ""
    weight: int = 0
    setting: _ElementContext = _ElementContext()
    is_headline: bool = False


def _normalize_text(parts: list[str]) -> str:
    decoded = (html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", part)) for part in parts)
    return " ".join("".join(decoded).split())


def _iter_text_runs(
    page: str,
) -> Iterator[tuple[str, _ElementContext, str, _ElementContext]]:
    """Yield each text run, its context, the next tag (``p`` or ``/p``) and the context after it."""
    stack = [_ElementContext()]
    depths = Counter()
    position = 0
    for markup in _MARKUP.finditer(page):
        context = stack[-1]
        closing = markup["closing"] or ""
        tag = (markup["tag"] or "").lower()
        if depths[tag] and (
            closing or (tag == context.tag and tag in _IMPLICITLY_CLOSED_TAGS)
        ):
            while (closed_tag := stack.pop().tag) != tag:
                depths[closed_tag] -= 1
            depths[tag] -= 1
        is_self_closing = tag in _VOID_TAGS or (
            tag == "svg" and markup[0].endswith("/>")
        )
        if tag and not closing and not is_self_closing:
            stack.append(stack[-1].enter(tag, markup["attributes"]))
            depths[tag] += 1
        yield page[position : markup.start()], context, closing + tag, stack[-1]
        position = markup.end()
    yield "", stack[-1], "/body", stack[0]


def _extract_lines(page: str) -> list[_Line]:
    """Split a page into lines, stripping markup and elements marked as boilerplate.

    A container adds two blank lines at each end if it holds blocks, or a single one if it holds
    only inline text. Containers inside an element marked as the article body add none.
    """
    lines = []
    parts = []
    link_chars = 0
    last_block = ""
    last_gap = None
    for text, context, tag, next_context in _iter_text_runs(page):
        if text and not context.furniture:
            parts.append(text)
            link_chars += (len(text) + _SEPARATOR_CHARS) * context.link
        if tag.lstrip("/") not in _BLOCK_TAGS:
            continue
        if line := parts and _normalize_text(parts):
            lines.append(
                _Line(line, max(len(line) - link_chars, 0), context, last_block == "h1")
            )
        is_gap = tag.lstrip("/") in _CONTAINER_TAGS and not (
            context.in_body and next_context.in_body
        )
        if is_gap:
            is_inline_only = last_gap is not None and tag == f"/{last_block}"
            lines += [lines.pop(last_gap)] if is_inline_only else [_Line()] * 2
        parts = []
        link_chars = 0
        last_block = tag
        last_gap = len(lines) - 1 if is_gap else None
    return lines


def main_text(page: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Return the text from the start of the first dense region to the end of the last.

    Regions in a marked article body extend to its boundaries. A headline just above is included.
    """
    lines = _extract_lines(page)
    max_priority = max(line.setting.focus for line in lines)
    lines = [line if line.setting.focus == max_priority else _Line() for line in lines]
    # The window at index i ends at line i, so a region's start index is that of its first line.
    density = np.convolve(
        [line.weight for line in lines], np.ones(config.window, dtype=int)
    )
    bounds = np.flatnonzero(np.diff(density > 0, prepend=False, append=False)).reshape(
        -1, 2
    )
    regions = [range(start, end - config.window + 1) for start, end in bounds]
    threshold = config.surge * density.max()
    dense_regions = [region for region in regions if density[region].max() >= threshold]
    if not dense_regions:
        return ""
    first, last = dense_regions[0][0], dense_regions[-1][-1]
    while first > 0 and lines[first - 1].setting.in_body:
        first -= 1
    while lines[last + 1].setting.in_body:
        last += 1
    selected = [
        i for region in regions for i in region if first <= i <= last and lines[i].text
    ]
    preceding = range(max(selected[0] - 2 * config.window, 0), selected[0])
    headline = [i for i in preceding if lines[i].is_headline][-1:]
    has_headline = any(lines[i].is_headline for i in selected)
    return "\n".join(
        lines[i].text for i in (selected if has_headline else headline + selected)
    )


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Extract each full ``html`` page's article as ``text``: one line per block, whitespace collapsed.

    Null and boilerplate-only pages yield empty text. Unclosed or truncated markup runs to the end
    of the page. Rows are processed independently, and an existing ``text`` column is overwritten.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, config) for page in batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", apply_text_udf(pages, extract_batch, "string", "html")
    )
