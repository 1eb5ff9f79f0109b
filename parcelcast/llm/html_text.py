"""Main content extraction from web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

Density alone cannot distinguish a long notice or comment from the article, so elements whose markup identifies them as
boilerplate are always excluded. The rest are selected by density; ``article`` and ``main`` only expand that selection.
"""

import math
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from parcelcast.llm.batches import with_arrow_columns
from parcelcast.llm.dom import BLOCKS, CONTAINERS, HEADINGS, Node, parse_page
from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Tags and class, id or role keywords that indicate boilerplate. A header is boilerplate only outside the article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply search share sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_LANDMARKS = ("article", "main")
_LISTS = ("ul", "ol", "dl")
_TEXT_BLOCKS = BLOCKS - CONTAINERS
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")

# A container with several links is a menu if they make up this share of its text and the rest is a title and separators.
_MENU_LINK_SHARE = 0.8
_MENU_TITLE_CHARS = 20
_MENU_SEPARATOR_CHARS = 3
# Minimum fraction of the highest density sum for a subtree to count as additional article content.
_PART_SHARE = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with a ``text`` column extracted by :func:`main_text`, overwriting any existing ``text``."""
    return with_arrow_columns(pages, ["html"], _extract_text_batch, "text string")


def main_text(html: str | None) -> str:
    """Extract the article text, one block per line, with HTML entities decoded and whitespace collapsed.

    Null, empty and boilerplate-only pages return an empty string. Malformed markup is parsed on a best-effort basis.
    """
    page = _Page(parse_page(html or ""))
    content_nodes = (
        page.nodes[idx]
        for root in page.content_roots()
        for idx in page.kept_below(root)
    )
    blocks = groupby(
        (node for node in content_nodes if node.text), lambda node: node.block
    )
    lines = (
        " ".join("".join(node.text for node in block).split()) for _, block in blocks
    )
    return "\n".join(filter(None, lines))


def _extract_text_batch(pages: pa.Array) -> list[list[str]]:
    return [list(map(main_text, pages.to_pylist()))]


class _Page:
    """A page's DOM nodes with per-subtree counts and text densities."""

    def __init__(self, nodes: list[Node]) -> None:
        self.nodes = nodes
        self.chars = [len(node.text.strip()) for node in nodes]
        self.link_chars, self.tags, self.links = ([0] * len(nodes) for _ in range(3))
        self.has_headline = [node.tag in ("h1", "main") for node in nodes]
        for idx in range(len(nodes) - 1, 0, -1):
            node = nodes[idx]
            is_link = node.tag == "a" and "href" in node.attributes
            if is_link:
                self.link_chars[idx] = self.chars[idx]
            self.chars[node.parent] += self.chars[idx]
            self.link_chars[node.parent] += self.link_chars[idx]
            self.tags[node.parent] += self.tags[idx] + bool(node.tag)
            self.links[node.parent] += self.links[idx] + is_link
            self.has_headline[node.parent] |= self.has_headline[idx]

        self.is_furniture = [False] * len(nodes)
        in_article = [False] * len(nodes)
        self.density = list(map(self._composite_density, range(len(nodes))))
        self.density_sum = [0.0] * len(nodes)
        # Index of each node's innermost enclosing article, or 0 if there is none.
        self.article = [0] * len(nodes)
        for idx, node in enumerate(nodes[1:], 1):
            self.article[idx] = (
                idx if node.tag == "article" else self.article[node.parent]
            )
            in_article[idx] = in_article[node.parent] or node.tag in _LANDMARKS
            self.is_furniture[idx] = self.is_furniture[
                node.parent
            ] or self._names_furniture(idx, in_article[idx])
            if not self.is_furniture[idx]:
                self.density_sum[node.parent] += self.density[idx]

    def kept_below(self, root: int) -> Iterator[int]:
        """Iterate over a subtree's node indices in document order, skipping boilerplate."""
        return (
            idx
            for idx in range(root, self.nodes[root].end)
            if not self.is_furniture[idx]
        )

    def content_roots(self) -> list[int]:
        """Return the subtree with the highest density sum and related content, as disjoint roots in document order."""
        containers = (
            idx for idx in self.kept_below(0) if self.nodes[idx].tag in CONTAINERS
        )
        best = max(containers, key=self.density_sum.__getitem__)
        path = self._path(best)
        threshold = min(self.density[idx] for idx in path)
        roots = [best]
        for idx in path[:-1]:
            for sibling in self._children(self.nodes[idx].parent):
                if sibling != idx:
                    roots += (
                        [sibling]
                        if self._belongs(sibling, idx, best)
                        else self._parts(sibling, best, threshold)
                    )
        roots = self._outermost([self.article[idx] or idx for idx in roots])
        return self._outermost(roots + self._missing_opening(roots))

    def _belongs(self, sibling: int, path_idx: int, best: int) -> bool:
        """Check whether a path node's sibling is a heading or another section of the article, regardless of length."""
        node = self.nodes[sibling]
        path_node = self.nodes[path_idx]
        if node.tag in HEADINGS:
            return (
                node.tag == "h1"
                and sibling < best
                or node.parent > 0
                and path_idx == best
            )
        selector = (node.tag, node.attributes.get("class"))
        is_same_type = node.tag in CONTAINERS and selector == (
            path_node.tag,
            path_node.attributes.get("class"),
        )
        return is_same_type and (
            node.tag == "section" or bool(selector[1]) and path_idx == best
        )

    def _parts(self, sibling: int, best: int, threshold: float) -> Iterator[int]:
        """Yield the sibling if it is a text block, or else its prose containers, subject to the density threshold."""
        stack = [sibling]
        while stack:
            idx = stack.pop()
            if self.density[idx] < threshold:
                continue
            if (
                self._is_prose_box(idx, best)
                or idx == sibling
                and self.nodes[idx].tag in _TEXT_BLOCKS
            ):
                yield idx
            else:
                stack += self._children(idx)

    def _is_prose_box(self, idx: int, best: int) -> bool:
        """Check whether a container is an article, has a high density sum, or is structured as paragraphs.

        This distinguishes prose from bare-text notices and comments with a byline.
        """
        if self.nodes[idx].tag not in CONTAINERS:
            return False
        is_dense = (
            self.density_sum[idx] >= _PART_SHARE * self.density_sum[best]
            and self.tags[idx] > 1
        )
        child_tags = {self.nodes[child].tag for child in self._children(idx)}
        return (
            self.article[idx] == idx
            or is_dense
            or "p" in child_tags
            and child_tags <= BLOCKS
        )

    def _missing_opening(self, roots: list[int]) -> list[int]:
        """If ``roots`` lack an ``h1``, find the first one in an ``article`` or ``main`` and return that landmark."""
        if any(
            self.nodes[idx].tag == "h1"
            for root in roots
            for idx in self.kept_below(root)
        ):
            return []
        landmarks = self._outermost(
            [idx for idx in self.kept_below(0) if self.nodes[idx].tag in _LANDMARKS]
        )
        candidates = (
            idx
            for root in landmarks
            for idx in self.kept_below(root)
            if self.chars[idx] > self.link_chars[idx]
        )
        headline = next((idx for idx in candidates if self.nodes[idx].tag == "h1"), 0)
        return [
            idx for idx in self._path(headline) if self.nodes[idx].tag in _LANDMARKS
        ][:1]

    def _outermost(self, roots: list[int]) -> list[int]:
        outermost = []
        for idx in sorted(roots):
            if not outermost or idx >= self.nodes[outermost[-1]].end:
                outermost.append(idx)
        return outermost

    def _path(self, idx: int) -> list[int]:
        path = [idx]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        return path

    def _children(self, parent: int) -> Iterator[int]:
        """Yield the children that contain text and are not boilerplate."""
        child = parent + 1
        while child < self.nodes[parent].end:
            if self.chars[child] and not self.is_furniture[child]:
                yield child
            child = self.nodes[child].end

    def _composite_density(self, idx: int) -> float:
        """Compute characters per tag, weighted to favour subtrees with low link density relative to the page."""
        chars = self.chars[idx]
        link_chars = self.link_chars[idx]
        tags = max(self.tags[idx], 1)
        if not chars:
            return 0.0
        expected_link_chars = self.link_chars[0] / self.chars[0] * chars
        base = math.log(
            chars / max(chars - link_chars, 1) * max(link_chars, 1)
            + expected_link_chars
            + math.e
        )
        return (
            chars
            / tags
            * math.log(
                chars / max(link_chars, 1) * tags / max(self.links[idx], 1), base
            )
        )

    def _names_furniture(self, idx: int, in_article: bool) -> bool:
        node, chars = self.nodes[idx], self.chars[idx]
        if node.tag not in BLOCKS:
            return False
        is_container = node.tag in CONTAINERS or node.tag in _LISTS
        is_link_heavy = (
            self.links[idx] >= 3 and self.link_chars[idx] >= _MENU_LINK_SHARE * chars
        )
        has_little_prose = (
            chars - self.link_chars[idx]
            <= _MENU_TITLE_CHARS + _MENU_SEPARATOR_CHARS * self.links[idx]
        )
        if (
            is_container
            and is_link_heavy
            and has_little_prose
            and not self.has_headline[idx]
        ):
            return True
        allowed = {"header"} if in_article else set()
        if node.tag in _BOILERPLATE_TAGS - allowed:
            return True
        labels = " ".join(
            node.attributes.get(name) or "" for name in ("class", "id", "role")
        )
        if node.tag != "form" and _BOILERPLATE_WORDS.isdisjoint(
            {*map(str.lower, _NAME_PART.findall(labels))} - allowed
        ):
            return False
        # A form or a class such as "with-sidebar" may wrap the whole article.
        prose_chars = chars - self.link_chars[idx]
        page_prose_chars = self.chars[0] - self.link_chars[0]
        return not (
            self.has_headline[idx]
            and 2 * prose_chars > page_prose_chars
            or self.links[idx]
            and chars == self.chars[0]
        )
