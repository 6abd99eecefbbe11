"""Strip the HTML from a web page and remove the content that its markup identifies as boilerplate."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

# HTML tag names, grouped by layout or content type.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr legend li ol p pre summary "
    "table tbody tfoot thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav section td th".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS
_CLOSED_BY_SIBLING = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav noscript object select svg template video".split()
)

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert[a-z]*|adsense|adslot|sponsor[a-z]*|promo[a-z]*|banner|nav|navbar|navigation|menu|"
    r"menubar|breadcrumbs?|pagination|pager|topbar|toolbar|masthead|footer|contentinfo|copyright|sidebar|aside|"
    r"complementary|widgets?|related|recommended|share|sharing|social|cookies?|consent|gdpr|notice|alert|popup|"
    r"modal|dialog|newsletter|subscribe|signup|login|search|comments?|replies|reply|respond)(?![a-z])"
)
_HEADER_NAMES = re.compile(r"(?<![a-z])header(?![a-z])")
_ARTICLE_NAMES = re.compile(
    r"(?<![a-z-])(?:main|article|(?:article|post|entry|story)[-_]+(?:body|content|text))(?!\S)"
)
_STATE_NAMES = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_COMMENTS_HEADING = re.compile(
    r"(?i)\s*(?:\d+ |reader )?(?:comments?|responses?|replies|leave a \w+)\W*\d*\W*"
)

# Matches a comment, non-content element, tag or declaration. If unclosed, each extends to the end of the page.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|iframe)(?=[\s>])[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?
      | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# No code point has this many digits, and far longer references exceed Python's integer conversion limit.
_OVERLONG_NUMBER = re.compile(r"&#[0-9]{100,};?")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDING_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")

# Minimum link density at which an element with multiple links is treated as a menu.
_MENU_LINK_SHARE = 0.75


class Line(NamedTuple):
    """A block of text.

    Attributes:
        prose: The number of characters outside links.
        marks: The number of article signals: being in an article element, and sharing a container with the headline.
        after_gap: Whether a multi-line container, outside any article, starts or ends just before this block.
    """

    text: str
    prose: int
    marks: int
    after_gap: bool


class _Fragment(NamedTuple):
    text: str
    line: int
    size: int
    linked: bool


@dataclass(slots=True)
class _Element:
    """An HTML element spanning the page's text fragments from ``first`` (inclusive) to ``end`` (exclusive)."""

    name: str
    role: str
    first: int
    end: int = 0

    def holds(self, other: "_Element | None") -> bool:
        return other is not None and self.first <= other.first and other.end <= self.end


def extract_text_lines(page: str) -> list[Line]:
    """Return the page's text blocks with boilerplate removed, HTML entities decoded and whitespace collapsed."""
    fragments, elements = _read(page)
    fragment_count = len(fragments)
    in_article = _coverage_mask(
        fragment_count, (element for element in elements if element.role == "article")
    )
    in_boilerplate = _coverage_mask(
        fragment_count, _find_boilerplate(fragments, elements, in_article)
    )

    blocks = []
    is_line_start = [False] * fragment_count
    for _, group in groupby(
        (i for i in range(fragment_count) if not in_boilerplate[i]),
        lambda i: fragments[i].line,
    ):
        indices = list(group)
        if text := " ".join("".join(fragments[i].text for i in indices).split()):
            first = next(i for i in indices if fragments[i].size)
            blocks.append(
                (
                    first,
                    text,
                    sum(fragments[i].size for i in indices if not fragments[i].linked),
                )
            )
            is_line_start[first] = True

    lines_before = [0, *accumulate(is_line_start)]
    spans = [
        (element, range(lines_before[element.first], lines_before[element.end]))
        for element in elements
    ]
    containers = [
        (element, lines)
        for element, lines in spans
        if element.name in _CONTAINER_TAGS and len(lines) > 1
    ]
    headline = _find_headline(
        [element for element, lines in spans if lines], in_article
    )
    headline_section = next(
        (lines for element, lines in containers if element.holds(headline)), range(0)
    )
    gaps = set()
    for element, lines in containers:
        under_headline = (
            lines != headline_section
            and lines[0] in headline_section
            and lines[-1] in headline_section
        )
        if element.role == "article" or not (
            under_headline or in_article[element.first]
        ):
            gaps.update((lines.start, lines.stop))
    return [
        Line(
            text,
            non_link_chars,
            in_article[first] + (line_number in headline_section),
            line_number in gaps,
        )
        for line_number, (first, text, non_link_chars) in enumerate(blocks)
    ]


def _read(page: str) -> tuple[list[_Fragment], list[_Element]]:
    """Parse the page into text fragments and the elements that contain them, with children before their parents."""
    fragments = []
    elements = []
    stack = []
    depth = Counter()
    line_number = position = 0

    def add_text(end: int) -> None:
        if end > position:
            text = html.unescape(
                _OVERLONG_NUMBER.sub("\N{REPLACEMENT CHARACTER}", page[position:end])
            )
            fragments.append(
                _Fragment(text, line_number, len(text.strip()), depth["a"] > 0)
            )

    def close_element(name: str | None) -> None:
        while stack:
            element = stack.pop()
            depth[element.name] -= 1
            element.end = len(fragments)
            if element.end > element.first:
                elements.append(element)
            if element.name == name:
                break

    for tag in _MARKUP.finditer(page):
        add_text(tag.start())
        position = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        line_number += name in _BLOCK_TAGS
        if tag["closing"]:
            if depth[name]:
                close_element(name)
        elif name not in _VOID_TAGS:
            if name in _BLOCK_TAGS and depth["p"]:
                close_element("p")
            if name in _CLOSED_BY_SIBLING and stack and stack[-1].name == name:
                close_element(name)
            if name == "a" or not tag["attributes"].endswith("/"):
                stack.append(
                    _Element(
                        name, _classify_element(name, tag["attributes"]), len(fragments)
                    )
                )
                depth[name] += 1
    add_text(len(page))
    close_element(None)
    return fragments, elements


def _classify_element(tag_name: str, attributes: str) -> str:
    """Return the element's role: ``furniture`` (boilerplate), ``header``, ``article`` or an empty string."""
    labels, hidden = "", False
    if attributes and tag_name not in ("html", "body"):
        values = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        hidden = "hidden" in values or _HIDING_STYLE.search(values.get("style", ""))
        labels = " ".join(
            values[key] for key in ("class", "id", "role", "itemprop") if key in values
        )
        labels = labels and _STATE_NAMES.sub(
            "", _CAMEL_CASE_BOUNDARY.sub("-", labels).lower()
        )
    if hidden or tag_name in _BOILERPLATE_TAGS or _BOILERPLATE_NAMES.search(labels):
        return "furniture"
    if tag_name == "header" or _HEADER_NAMES.search(labels):
        return "header"
    return (
        "article"
        if tag_name in ("article", "main") or _ARTICLE_NAMES.search(labels)
        else ""
    )


def _find_boilerplate(
    fragments: list[_Fragment], elements: list[_Element], in_article: list[bool]
) -> Iterable[_Element]:
    """Yield the elements to remove. Those with the headline and most of the page are kept as article wrappers."""
    offsets = [0, *accumulate(fragment.size for fragment in fragments)]
    link_offsets = [
        0,
        *accumulate(fragment.size * fragment.linked for fragment in fragments),
    ]
    link_counts = [
        0,
        *accumulate(fragment.linked and fragment.size > 0 for fragment in fragments),
    ]
    comment_offsets = {
        offsets[i]
        for i, f in enumerate(fragments)
        if 0 < f.size < 30 and _COMMENTS_HEADING.fullmatch(f.text)
    }
    headline = _find_headline(elements, in_article)
    for element in elements:
        first, end = element.first, element.end
        size = offsets[end] - offsets[first]
        has_boilerplate_role = (
            element.role == "furniture"
            or element.role == "header"
            and not in_article[first]
        )
        is_link_dense = (
            link_counts[end] - link_counts[first] > 1
            and link_offsets[end] - link_offsets[first] >= _MENU_LINK_SHARE * size
        )
        is_menu = is_link_dense and (
            element.name in _CONTAINER_TAGS or element.name in ("ul", "ol")
        )
        is_comment_section = (
            element.name in _CONTAINER_TAGS and offsets[first] in comment_offsets
        )
        if element.holds(headline):
            if has_boilerplate_role and 2 * size <= offsets[-1]:
                yield element
        elif has_boilerplate_role or is_menu or is_comment_section:
            yield element


def _find_headline(elements: list[_Element], in_article: list[bool]) -> _Element | None:
    """Return the first ``h1`` inside an article, falling back to the last ``h1`` on the page, if any."""
    headings = [element for element in elements if element.name == "h1"]
    return next(
        (heading for heading in headings if in_article[heading.first]),
        headings[-1] if headings else None,
    )


def _coverage_mask(fragment_count: int, elements: Iterable[_Element]) -> list[bool]:
    """Return a mask of the fragments contained in any of the elements."""
    depth_deltas = [0] * (fragment_count + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas)]
