"""Lenient HTML parser that extracts an element tree and blocks of visible text.

Accepts any string. Parsing is iterative and takes linear time, even for malformed or deeply
nested HTML.
"""

import re
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"

# Element categories, following the HTML standard.
BLOCK_TAGS = frozenset("""
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section select summary table tbody td tfoot th thead tr ul
""".split())
HIDDEN_TAGS = frozenset(
    "script style title textarea noscript template iframe svg".split()
)
BREAK_TAGS = frozenset({"br", "hr", "option"})
CELL_TAGS = {"td", "th"}
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": CELL_TAGS,
    "th": CELL_TAGS,
}
IMPLICITLY_CLOSED_BY["tr"] = {"tr", *CELL_TAGS}

_TEXT_BOUNDARY_TAGS = BLOCK_TAGS | BREAK_TAGS
# Matches a run of text followed by a tag, comment or declaration.
_MARKUP_PATTERN = re.compile(
    r"([^<]*+(?:<(?![a-zA-Z!?/])[^<]*+)*+)"
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in HIDDEN_TAGS
}


@dataclass(slots=True)
class Node:
    """A block element, or a text node tagged `TEXT_TAG`. Parents precede their children."""

    tag: str
    parent: int
    attributes: str = ""
    text: str = ""
    link_chars: int = 0


@dataclass
class Page:
    """A parsed page: its node tree, title, and non-block start tags with their raw attributes."""

    nodes: list[Node] = field(default_factory=lambda: [Node("html", -1)])
    title: str | None = None
    other_tags: list[tuple[str, str]] = field(default_factory=list)

    def blocks(self) -> list[str]:
        return [node.text for node in self.nodes if node.text]


def attributes(raw_attrs: str) -> dict[str, str]:
    matches = _ATTRIBUTE_PATTERN.findall(raw_attrs)
    return {
        name.lower(): _unescape_html(a or b or c) for name, a, b, c in reversed(matches)
    }


def parse(html: str) -> Page:
    """Parse HTML into a `Page`, decoding character references and collapsing whitespace in text."""
    page = Page()
    stack = [0]
    open_counts = dict.fromkeys(BLOCK_TAGS, 0)
    nodes, text_parts, link_chars, in_link, pos = page.nodes, [], 0, False, 0

    def flush_text() -> None:
        if text := _normalize_whitespace("".join(text_parts)):
            nodes.append(
                Node(TEXT_TAG, stack[-1], "", text, min(link_chars, len(text)))
            )
        text_parts.clear()

    def close_element() -> str:
        open_counts[closed_tag := nodes[stack.pop()].tag] -= 1
        return closed_tag

    while match := _MARKUP_PATTERN.match(html, pos):
        pos = match.end()
        text, is_end_tag, tag, raw_attrs = match.groups("")
        if text:
            text_parts.append(text := _unescape_html(text))
            link_chars += in_link and len(text)
        tag = tag.lower()
        if text_parts and tag in _TEXT_BOUNDARY_TAGS:
            flush_text()
            link_chars = 0
        if tag not in BLOCK_TAGS:
            if tag == "a":
                in_link = not is_end_tag and "href" in raw_attrs.lower()
            if tag and not is_end_tag:
                page.other_tags.append((tag, raw_attrs))
                if tag in HIDDEN_TAGS and not raw_attrs.endswith("/"):
                    pos = _END_TAG_PATTERNS[tag].search(html, pos).start()
                    if tag == "title" and page.title is None:
                        page.title = _normalize_whitespace(
                            _unescape_html(html[match.end() : pos])
                        )
        elif is_end_tag:
            in_link = False
            while open_counts[tag] and close_element() != tag:
                continue
        else:
            while (
                open_tag := nodes[stack[-1]].tag
            ) == "p" or open_tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
                close_element()
            nodes.append(Node(tag, stack[-1], raw_attrs))
            stack.append(len(nodes) - 1)
            open_counts[tag] += 1
    text_parts.append(_unescape_html(html[pos:]))
    flush_text()
    return page


def _normalize_whitespace(text: str) -> str:
    """Trim and collapse whitespace, skipping the split in the common case of only single spaces."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _unescape_html(text: str) -> str:
    """Decode HTML character references. Overlong numeric references become U+FFFD."""
    return (
        unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )
