"""Vectorized DOM node feature extraction and decoding of node scores into keep/drop labels."""

import numpy as np

from anaquel.llm.arrays import sizes_to_offsets
from anaquel.llm.dom import HEADINGS, Node

LANDMARK_TAGS = frozenset({"article", "main"})
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
# Keywords in class names, ids and roles that commonly indicate main content or boilerplate.
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = ARTICLE_WORDS | frozenset("body content main prose text".split())
HEADER_WORDS = frozenset({"head", "header"})
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising alert aside banner bottom breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
    " crumbs dialog disclaimer discussion disqus feedback foot footer gdpr head header legal links"
    " login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination"
    " popup promo promotion rail recommended related replies reply respond responses search share"
    " sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar trending"
    " widget".split()
)
_TAG_KINDS = {
    "text": {""},
    "paragraph": {"p"},
    "title": {"h1"},
    "heading": HEADINGS,
    "list": {"ul", "ol", "dl", "li", "dt", "dd"},
    "table": {"table", "tr", "td", "th", "caption"},
    "inset": {"blockquote", "pre", "figure", "figcaption"},
    "landmark": LANDMARK_TAGS,
    "furniture_tag": BOILERPLATE_TAGS,
}
_KIND_BITS = {
    tag: sum(1 << bit for bit, tags in enumerate(_TAG_KINDS.values()) if tag in tags)
    for tag in frozenset().union(*_TAG_KINDS.values())
}

Features = dict[str, np.ndarray]


def is_header(node: Node) -> bool:
    """Return whether the node is marked as a header and as no other kind of boilerplate."""
    keywords = BOILERPLATE_WORDS & node.tokens
    return keywords <= HEADER_WORDS if keywords else node.tag == "header"


class Forest:
    """The DOM nodes of multiple pages, flattened into one array.

    Each subtree occupies a contiguous index range, so subtree and ancestor aggregates use prefix
    sums and need no recursion, regardless of page depth.
    """

    def __init__(self, pages: list[list[Node]]):
        self.nodes = [node for page in pages for node in page]
        sizes = [len(page) for page in pages]
        self.page_offsets = sizes_to_offsets(np.array(sizes))
        self.number = np.arange(len(self.nodes))
        self.root = np.repeat(self.page_offsets[:-1], sizes)
        self.parent = self.root + np.array([node.parent for node in self.nodes])
        self.end = self.root + np.array([node.end for node in self.nodes])

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, flags: np.ndarray) -> np.ndarray:
        """Count each node's flagged ancestors, including the node itself."""
        end_counts = np.bincount(self.end[flags], minlength=len(flags) + 1)
        return np.cumsum(flags - end_counts[:-1])

    def features(self) -> np.ndarray:
        """Return a matrix of language-independent features with one row per node."""
        features = self._markup_features()
        for extract in (
            self._subtree_features,
            self._ancestor_features,
            self._sibling_features,
        ):
            features |= extract(features)
        return np.array(list(features.values()), np.float32).T

    def _markup_features(self) -> Features:
        bits = np.array([_KIND_BITS.get(node.tag, 0) for node in self.nodes])
        kinds = {kind: bits & (1 << bit) > 0 for bit, kind in enumerate(_TAG_KINDS)}

        def has_keyword(keywords: frozenset[str]) -> np.ndarray:
            return np.array(
                [not keywords.isdisjoint(node.tokens) for node in self.nodes]
            )

        return {
            **kinds,
            **{f"parent_{kind}": flags[self.parent] for kind, flags in kinds.items()},
            "content_name": has_keyword(CONTENT_WORDS),
            "story_name": has_keyword(ARTICLE_WORDS),
            "furniture_name": has_keyword(BOILERPLATE_WORDS),
            "header": np.array([is_header(node) for node in self.nodes]),
        }

    def _subtree_features(self, features: Features) -> Features:
        chars = self.below(np.array([len(node.text) for node in self.nodes]))
        non_link_chars = chars - self.below(
            np.array([node.link_chars for node in self.nodes])
        )
        counted_kinds = ("text", "paragraph", "title", "landmark", "content_name")
        return {
            "chars": chars,
            "prose": non_link_chars,
            "link_density": 1 - _safe_fraction(non_link_chars, chars),
            "text_density": chars / (self.end - self.number),
            "page_share": _safe_fraction(non_link_chars, non_link_chars[self.root]),
            **{f"{kind}s_below": self.below(features[kind]) for kind in counted_kinds},
        }

    def _ancestor_features(self, features: Features) -> Features:
        root, chars = self.root, features["chars"]
        is_boilerplate = features["furniture_tag"] | features["furniture_name"]
        # A page-level wrapper can look like boilerplate: it may be a form or have a sidebar class.
        char_ratio = _safe_fraction(chars, chars[root])
        n_landmarks = features["landmarks_below"]
        is_dominant = (char_ratio > 0.5) | (
            _safe_fraction(n_landmarks, n_landmarks[root]) == 1
        )
        is_page_wrapper = ((features["titles_below"] > 0) & is_dominant) | (
            char_ratio > 0.98
        )
        is_peripheral = is_boilerplate & ~(
            is_page_wrapper & (features["texts_below"] > 1)
        )
        # An article's header is boilerplate, but the headline inside it is content.
        in_article = self.above(features["landmark"] | features["story_name"]) > 0
        article_headers = self.above(is_peripheral & features["header"] & in_article)
        peripheral_depth = self.above(is_peripheral) - article_headers * (
            self.above(features["title"]) > 0
        )
        outside_boilerplate = peripheral_depth == 0
        is_headline = features["title"] & outside_boilerplate
        has_headline = self.below(is_headline) > 0
        cumulative_headlines = np.cumsum(is_headline)
        content_landmarks = self.below(features["landmark"] & outside_boilerplate)
        return {
            "depth": self.above(self.number != root),
            "furniture_above": self.above(is_boilerplate),
            "side_furniture_above": peripheral_depth,
            "landmarks_above": self.above(features["landmark"]),
            "content_names_above": self.above(features["content_name"]),
            "chars_in_the_open": self.below(
                chars * (features["text"] & outside_boilerplate)
            ),
            "landmarks_elsewhere": content_landmarks[root] - content_landmarks,
            "holds_headline": has_headline,
            "page_has_headline": has_headline[root],
            "steps_from_headline": self.above(~has_headline),
            "headlines_before": cumulative_headlines - cumulative_headlines[root],
            "place_in_page": _safe_fraction(self.number - root, self.end[root] - root),
        }

    def _sibling_features(self, features: Features) -> Features:
        parent = self.parent
        non_link_chars = features["prose"]
        max_child_chars = np.zeros_like(non_link_chars)
        np.maximum.at(
            max_child_chars, parent, non_link_chars * (self.number != self.root)
        )
        n_children = np.bincount(parent, minlength=len(parent))
        n_paragraphs = np.bincount(parent, features["paragraph"], len(parent))
        return {
            "children": n_children,
            "child_paragraphs": n_paragraphs,
            "siblings": n_children[parent],
            "sibling_paragraphs": n_paragraphs[parent],
            "paragraphs_beside_parent": n_paragraphs[parent[parent]],
            "is_first": self.number == parent + 1,
            "is_last": self.end == self.end[parent],
            "share_of_largest_sibling": _safe_fraction(
                non_link_chars, max_child_chars[parent]
            ),
            "share_of_parent": _safe_fraction(non_link_chars, non_link_chars[parent]),
            "parent_link_density": features["link_density"][parent],
            "parent_page_share": features["page_share"][parent],
            "grandparent_page_share": features["page_share"][parent[parent]],
        }

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the most likely keep mask in which every kept node's parent is also kept.

        A bottom-up pass adds positive subtree scores to their parents, then a top-down pass prunes
        subtrees with non-positive scores. High-confidence paragraphs thus retain an uncertain
        wrapper, while an uncertain paragraph is dropped along with a high-confidence sidebar.
        """
        scores = log_odds.tolist()
        parents = self.parent.tolist()
        for node in reversed(range(len(scores))):
            if scores[node] > 0 and parents[node] != node:
                scores[parents[node]] += scores[node]
        return self.above(np.array(scores) <= 0) == 0


def _safe_fraction(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
