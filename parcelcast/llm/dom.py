"""A lenient HTML parser that stores the DOM as a flat list in document order, so traversal needs no recursion."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML tags grouped by category.
CONTAINERS = frozenset(
    "article aside body center dialog div footer form header main nav section td".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = CONTAINERS.union(
    HEADINGS,
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr li menu".split(),
    "ol p pre summary table tbody tfoot th thead tr ul".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())

# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG_OPENING = re.compile(r"<[A-Za-z/!?]|<\Z")
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass
class Node:
    """An element, or a text node if ``tag`` is empty. Its subtree spans from its own index to ``end`` (exclusive)."""

    tag: str
    parent: int
    end: int
    attributes: dict[str, str | None] = field(default_factory=dict)
    is_unseen: bool = False
    text: str = ""
    # Text nodes with the same block number are rendered as one line.
    block: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into a list of nodes under a single ``body`` root, omitting text that a browser would not display."""
    if truncated_tag := _TAG_OPENING.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    builder = _TreeBuilder()
    # Truncate character references: eight digits exceed the Unicode range, and int() rejects thousands of digits.
    builder.feed(
        _DECIMAL_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    builder.close()
    builder.close_from(0)
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", -1, 1)]
        self._open = [0]
        self._block_depths = [0]
        self._depths_by_tag = defaultdict(list, body=[0])
        self._block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        self._block += tag in BLOCKS or tag == "br"
        while tag in BLOCKS and self.nodes[self._open[self._block_depths[-1]]].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.close_from(self._block_depths[-1])
        if tag == "a":
            self.handle_endtag(tag)
        attributes = dict(attrs)
        parent_idx = self._open[-1]
        node_idx = len(self.nodes)
        is_hidden = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
        self.nodes.append(
            Node(
                tag,
                parent_idx,
                node_idx + 1,
                attributes,
                is_hidden or self.nodes[parent_idx].is_unseen,
            )
        )
        if tag not in _VOID_TAGS:
            self._depths_by_tag[tag].append(len(self._open))
            if tag in BLOCKS:
                self._block_depths.append(len(self._open))
            self._open.append(node_idx)

    def handle_endtag(self, tag: str) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        self._block += tag in BLOCKS
        depths = self._depths_by_tag[tag]
        if depths and (
            tag in BLOCKS
            or tag in _INVISIBLE_TAGS
            or depths[-1] > self._block_depths[-1]
        ):
            self.close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        if not self.nodes[self._open[-1]].is_unseen:
            self.nodes.append(
                Node(
                    "",
                    self._open[-1],
                    len(self.nodes) + 1,
                    text=data,
                    block=self._block,
                )
            )

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close_from(self, depth: int) -> None:
        """Close all open elements at ``depth`` or deeper."""
        while len(self._open) > depth:
            node = self.nodes[self._open.pop()]
            node.end = len(self.nodes)
            self._depths_by_tag[node.tag].pop()
            if node.tag in BLOCKS:
                self._block_depths.pop()
