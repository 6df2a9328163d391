"""Extract language-independent features from a page's nodes for the tree model."""

import re
import zlib
from functools import lru_cache

from tillworks.llm.markup import TEXT_TAG, Node, attributes
from tillworks.llm.tree_model import N_FEATURES

FEATURES_PER_NODE = 9

# Keywords in tags, ids, classes and roles that indicate an element's purpose.
BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs button comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    discussion disqus fieldset footer form gdpr legal login masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo recommended related replies reply respond
    responses search select share side sidebar signup social sponsor sponsored subscribe tags
    toolbar topbar widget
""".split())
ARTICLE_WORDS = frozenset("article content entry main post story text".split())

_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_CONTAINERS = frozenset(
    "article aside body div footer form header html main nav section".split()
)


def extract_features(nodes: list[Node]) -> tuple[list[int], list[tuple[int, ...]]]:
    """Return each node's depth and its `FEATURES_PER_NODE` hashed feature indices."""
    text_chars = [len(node.text) for node in nodes]
    link_chars = [node.link_chars for node in nodes]
    contains_landmark = [False] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        node = nodes[i]
        text_chars[node.parent] += text_chars[i]
        link_chars[node.parent] += link_chars[i]
        contains_landmark[node.parent] |= contains_landmark[i] or node.tag in (
            "h1",
            "main",
        )

    depths = [0]
    hints = ["none"]
    in_boilerplate = [False]
    in_article = [False]
    for i, node in enumerate(nodes[1:], start=1):
        hint = _semantic_hint(node.tag, node.attributes)
        # A page wrapper is not boilerplate, even if it is a form or is named after its sidebar.
        is_page_wrapper = (
            node.tag == "body"
            or contains_landmark[i]
            and 2 * text_chars[i] > text_chars[0]
        )
        hints.append("none" if hint == "furniture" and is_page_wrapper else hint)
        depths.append(depths[node.parent] + 1)
        in_boilerplate.append(in_boilerplate[node.parent] or hints[i] == "furniture")
        in_article.append(in_article[node.parent] or node.tag == "article")

    positions = _positions_relative_to_main(nodes, in_boilerplate)
    features = [
        _hash_features(
            node.tag,
            nodes[max(node.parent, 0)].tag,
            hints[i],
            "furniture" if in_boilerplate[i] else positions[i],
            in_article[i],
            min(text_chars[i].bit_length(), 10),
            4 * link_chars[i] // (text_chars[i] + 1),
        )
        for i, node in enumerate(nodes)
    ]
    return depths, features


def _positions_relative_to_main(
    nodes: list[Node], in_boilerplate: list[bool]
) -> list[str]:
    """Label each node's position relative to the main content container.

    The main container is the one scoring highest on non-link, non-boilerplate text.
    """
    containers = [0] * len(nodes)
    text_scores = [0.0] * len(nodes)
    for i, node in enumerate(nodes[1:], start=1):
        containers[i] = container_idx = (
            i if node.tag in _CONTAINERS else containers[node.parent]
        )
        if node.tag == TEXT_TAG and not in_boilerplate[i]:
            text_scores[container_idx] += (
                non_link_chars := len(node.text) - node.link_chars
            )
            text_scores[containers[max(nodes[container_idx].parent, 0)]] += (
                0.6 * non_link_chars
            )
    weighted_scores = [
        score * (10 if nodes[i].tag == "article" else 1)
        for i, score in enumerate(text_scores)
    ]
    main_idx = weighted_scores.index(max(weighted_scores))

    positions, i = {main_idx: "core"}, main_idx
    while i > 0:
        positions[nodes[i].parent] = "parent" if i == main_idx else "above"
        i = nodes[i].parent
    child_positions = {"core": "inside", "parent": "beside", "above": "far"}
    for i, node in enumerate(nodes):
        if i not in positions:
            position = child_positions.get(
                positions[node.parent], positions[node.parent]
            )
            if positions[node.parent] == "parent":
                matches_main = (node.tag, node.attributes) == (
                    nodes[main_idx].tag,
                    nodes[main_idx].attributes,
                )
                position = (
                    "twin" if matches_main else "before" if i < main_idx else "after"
                )
            positions[i] = position
    return [positions[i] for i in range(len(nodes))]


@lru_cache(maxsize=1024)
def _semantic_hint(tag: str, unparsed: str) -> str:
    attrs = attributes(unparsed)
    names = " ".join(
        [tag, *(attrs.get(name, "") for name in ("id", "class", "role", "itemprop"))]
    )
    words = {word.lower() for word in _WORD_PATTERN.findall(names)}
    if (
        words & BOILERPLATE_WORDS
        or "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        return "furniture"
    return (
        "header"
        if "header" in words
        else "article" if words & ARTICLE_WORDS else "none"
    )


@lru_cache(maxsize=2**16)
def _hash_features(
    tag: str,
    parent_tag: str,
    hint: str,
    place: str,
    in_article: bool,
    size: int,
    linked: int,
) -> tuple[int, ...]:
    element_type = parent_tag if tag == TEXT_TAG else tag
    element_type = (
        element_type
        if element_type == "h1" or element_type not in _HEADINGS
        else "heading"
    )
    features = (
        ("bias", size > 0),
        ("place", place, in_article, size > 0),
        ("furniture", place == "furniture"),
        ("kind", element_type, tag == TEXT_TAG),
        ("kind there", element_type, place),
        ("hint", hint, in_article),
        ("size", size, place),
        ("links", linked),
        ("links there", linked, place, element_type == "p"),
    )
    return tuple(
        zlib.crc32(repr(feature).encode()) % N_FEATURES for feature in features
    )
