"""Extract the main text of web pages using their line-block distribution.

Stripping the markup produces one line per text block and blank lines for layout tags. Text
density, the sum of line lengths over a sliding window, rises sharply where an article begins and
drops to zero where it ends. The text between those points is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.llm.columns import with_kernel_columns

# Elements that end a line of text. Layout elements also emit a blank line.
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary "
    "td th tr".split()
)
LAYOUT_TAGS = frozenset(
    "article aside body center details dialog div dl fieldset figure footer form header html "
    "main menu nav ol section table ul".split()
)
# Void elements, and elements implicitly closed by the next start tag of the same name.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())
ARTICLE_TAGS = frozenset(["article", "main"])
# Boilerplate tags, and keywords that mark boilerplate in a class, id or role attribute.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu nav navbar "
    "navigation newsletter notice popup promo related share sidebar sponsor sponsored".split()
)
# Boilerplate types that some sites use as a page wrapper or layout name, or leave unclosed.
WRAPPER_TYPES = frozenset("form header nav sidebar".split())
# A class such as "has-sidebar" or "tag-cookies" describes content, not boilerplate.
MODIFIER_KEYWORDS = frozenset("category has no tag with".split())

_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:--!?>|\Z)
      | <(?P<raw>script|style|title|noscript|template|textarea|iframe)(?=[\s>])
        .*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*)
        (?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)(?:>|\Z)
      | <[!?][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
# Eight digits already exceed the Unicode range, and Python rejects integers with thousands of digits.
_LONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class Line(NamedTuple):
    """A block of text. Its ``length`` excludes whitespace and link text."""

    text: str = ""
    length: int = 0
    in_article: bool = False


def extract_main_text(
    pages_df: DataFrame,
    html_col: str = "html",
    window_size: int = 3,
    min_density: int = 80,
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``.

    Text is dense where ``window_size`` consecutive lines contain at least ``min_density``
    characters. On a sparser page without articles, the threshold drops to the page's peak density.
    Text inside ``article`` or ``main`` elements is kept regardless of density. All other dense
    regions are also kept, including ties, unless an article is dense or the articles have at least
    as many words. Character references are decoded, whitespace within a block is collapsed, and
    blocks are joined with newlines.

    Boilerplate and hidden elements are treated as blank, except for the headline in an article's
    own header. If no article or dense text remains, fall back to articles inside ``WRAPPER_TYPES``.

    Null or empty HTML produces an empty string. Unclosed elements end with their parent, and
    unmatched end tags are ignored. Pages are never truncated, and duplicate rows are processed
    independently. Empty input returns no rows. Existing ``text`` and ``n_chars`` columns are
    overwritten, and other columns are preserved.
    """

    def extract_batch(batch: list[bytes]) -> list[list[str]]:
        return [
            [
                extract_page_text(
                    page.decode(errors="replace"), window_size, min_density
                )
                for page in batch
            ]
        ]

    extracted_df = with_kernel_columns(pages_df, html_col, "text string", extract_batch)
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, window_size: int = 3, min_density: int = 80) -> str:
    """Extract the main text from a single HTML page."""
    lines = _HtmlLineParser(window_size).strip(html)
    densities = _window_sums(lines, window_size)
    if max(densities, default=0) < min_density and not any(
        line.in_article for line in lines
    ):
        lines = _HtmlLineParser(window_size, WRAPPER_TYPES).strip(html)
        densities = _window_sums(lines, window_size)
    article_lines = [line for line in lines if line.in_article]
    threshold = (
        min_density if article_lines else min(min_density, max(densities, default=0))
    )
    content_lines = [
        line
        for start, end in _find_nonzero_ranges(densities)
        if max(densities[start:end]) >= threshold
        or any(line.in_article for line in lines[start:end])
        for line in dropwhile(lambda line: not line.length, lines[start:end])
        if line.text
    ]
    # A short article may be just a teaser, so it must not replace longer text outside article tags.
    has_dense_article = any(
        line.in_article and density >= min_density
        for line, density in zip(lines, densities)
    )
    if has_dense_article or _words(article_lines) >= _words(
        [line for line in content_lines if not line.in_article]
    ):
        content_lines = article_lines
    return "\n".join(line.text for line in content_lines)


def _words(lines: list[Line]) -> int:
    return sum(line.text.count(" ") + 1 for line in lines)


def _window_sums(lines: list[Line], window_size: int) -> list[int]:
    lengths = [line.length for line in lines]
    return [sum(lengths[start : start + window_size]) for start in range(len(lines))]


def _find_nonzero_ranges(sums: list[int]) -> Iterator[tuple[int, int]]:
    """Yield the half-open ``(start, end)`` range of each run of nonzero sums."""
    start = None
    for position, total in enumerate([*sums, 0]):
        if total and start is None:
            start = position
        elif not total and start is not None:
            yield start, position
            start = None


class _Element(NamedTuple):
    """An open element, with the ``block`` and boilerplate types (``furniture``) enclosing its text."""

    name: str = ""
    block: str = ""
    furniture: frozenset[str] = frozenset()
    link: bool = False
    article: bool = False


class _HtmlLineParser:
    """Parses a page into lines, inserting ``gap_lines`` blank lines at each article boundary.

    An article counts as content even when nested in the boilerplate types in ``wrapper_types``.
    """

    def __init__(
        self, gap_lines: int, wrapper_types: frozenset[str] = frozenset()
    ) -> None:
        self._gap = gap_lines
        self._wrappers = wrapper_types
        self._lines: list[Line] = []
        self._open = [_Element()]
        self._open_counts: Counter[str] = Counter()
        self._parts: list[str] = []
        self._length = 0

    def strip(self, html: str) -> list[Line]:
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            if match["name"]:
                self._add_tag(
                    match["name"].lower(), match["attributes"], bool(match["closing"])
                )
        self._add_text(html[position:])
        self._end_line()
        return self._lines

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].furniture:
            self._parts.append(unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text)))
            if not self._open[-1].link:
                self._length += sum(map(len, self._parts[-1].split()))

    def _add_tag(self, name: str, attributes: str, is_closing: bool) -> None:
        previous = self._open[-1]
        if name in TEXT_BLOCK_TAGS or name in LAYOUT_TAGS:
            self._end_line()
            if previous.block == "p" and name != "br":
                self._close("p")
        innermost = self._open[-1]
        if is_closing or (
            name in IMPLICITLY_CLOSED_TAGS and name in (innermost.name, innermost.block)
        ):
            self._close(name)
        if (
            not is_closing
            and name not in VOID_TAGS
            and not _is_self_closing(attributes)
        ):
            self._enter(name, attributes)
        current = self._open[-1]
        if previous.article != current.article:
            self._lines += [Line()] * self._gap
        elif name in LAYOUT_TAGS and not current.article:
            self._lines.append(Line())

    def _enter(self, name: str, attributes: str) -> None:
        parent = self._open[-1]
        boilerplate = parent.furniture
        if name == "article":
            boilerplate -= self._wrappers
        elif name == "h1" and parent.article:
            boilerplate -= {"header"}
        is_page_root = name in ("html", "body", "main")
        boilerplate = (
            frozenset()
            if is_page_root
            else boilerplate.union(_get_boilerplate_types(name, attributes))
        )
        is_block = (
            name in TEXT_BLOCK_TAGS or name in LAYOUT_TAGS or name in BOILERPLATE_TAGS
        )
        block = name if is_block else parent.block
        in_link = parent.link or name == "a"
        in_article = parent.article or name in ARTICLE_TAGS
        self._open.append(_Element(name, block, boilerplate, in_link, in_article))
        self._open_counts[name] += 1

    def _close(self, name: str) -> None:
        target_count = max(self._open_counts[name] - 1, 0)
        while self._open_counts[name] > target_count:
            self._open_counts[self._open.pop().name] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            in_article = self._open[-1].article
            # Inside an article, even link-only lines count as content.
            self._lines.append(
                Line(text, max(self._length, int(in_article)), in_article)
            )
        self._parts, self._length = [], 0


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    if not attributes.endswith("/"):
        return False
    last_token = attributes.rsplit(maxsplit=1)[-1]
    return "=" not in last_token or last_token[-2] in "\"'"


def _get_boilerplate_types(name: str, attributes: str) -> Iterator[str]:
    """Yield the boilerplate types indicated by an element's tag name and attributes."""
    if name in BOILERPLATE_TAGS:
        yield name
    for attribute, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if attribute == "hidden" or (
            attribute == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            yield "hidden"
        elif attribute in ("class", "id", "role"):
            for token in value.strip("\"'").split():
                words = set(re.split(r"[^a-z]+", token))
                if not MODIFIER_KEYWORDS & words:
                    yield from BOILERPLATE_KEYWORDS & words
