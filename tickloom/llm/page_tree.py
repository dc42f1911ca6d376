"""Parse a web page into a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements. Custom (hyphenated) elements also count as blocks outside running text.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table td th tr ul".split()
)
# Elements whose content is never part of the main text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Items and cells nested in these containers never implicitly close elements outside them.
_CONTAINER_TAGS = ("dl", "menu", "ol", "table", "ul")
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,}")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """An element with its `classes` and `other_names`, such as its id, or a block of `text`."""

    tag: str
    parent: int
    depth: int
    classes: str = ""
    other_names: str = ""
    text: str = ""
    link_chars: int = 0
    controls: int = 0


class PageTree(HTMLParser):
    """A parsed page, with its `title` and its `nodes` in document order (root first).

    Accepts any string: missing end tags are inferred and unmatched ones are ignored. Character
    references are decoded, and whitespace within a block is collapsed to single spaces.
    """

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [Node("body", parent=-1, depth=0)]
        self.title = ""
        self._open, self._open_tags = [0], Counter()
        self._parts = []
        self._link_chars = 0
        self._link_depth = 0
        self._unseen, self._unseen_tags = "", Counter()
        self.feed(_OVERLONG_CHAR_REF.sub("&#0", html))
        # Flush buffered input as text, unless the page was truncated inside a tag or comment.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen and not self._ends_unseen(tag):
            self._unseen_tags[tag] += 1
            return
        self._unseen = ""
        attr_map = {name: value or "" for name, value in attrs}
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self._open[-1]].controls += 1
        is_hidden = attr_map and (
            "hidden" in attr_map or _INVISIBLE_STYLE.search(attr_map.get("style", ""))
        )
        if (
            tag in _NON_CONTENT_TAGS
            or is_hidden
            and tag not in _VOID_TAGS
            and tag not in ("html", "body")
        ):
            self._unseen, self._unseen_tags = tag, Counter([tag])
        elif tag in _BLOCK_TAGS or "-" in tag and not self._in_running_text():
            names = (
                attr_map[key] for key in ("id", "role", "itemprop") if key in attr_map
            )
            self._open_element(
                tag, attr_map.get("class", ""), " ".join(names) if attr_map else ""
            )
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag == "a" and "href" in attr_map:
            self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen and self._unseen_tags[tag]:
            self._unseen_tags[tag] -= 1
            if not self._unseen_tags[self._unseen]:
                self._unseen = ""
        elif self._open_tags[tag]:
            self._unseen = ""
            self._end_block()
            while self._close_element() != tag:
                pass
        elif tag == "a":
            self._link_depth = 0
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._parts.append(data)
            if self._link_depth:
                self._link_chars += len(data.strip())
        elif self._unseen == "title" and not self.title:
            self.title = " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do, where the standard parser would raise an error."""
        return self.parse_bogus_comment(i, report)

    def _ends_unseen(self, tag: str) -> bool:
        """Return whether a start tag implicitly closes the hidden element or its paragraph."""
        if self._unseen in _NON_CONTENT_TAGS or any(
            self._unseen_tags[name] for name in _CONTAINER_TAGS
        ):
            return False
        block_tag = (
            self._unseen
            if self._unseen in _BLOCK_TAGS
            else self.nodes[self._open[-1]].tag
        )
        return (
            tag in _BLOCK_TAGS
            if block_tag == "p"
            else block_tag in _IMPLIED_END_TAGS.get(tag, ())
        )

    def _in_running_text(self) -> bool:
        current_tag = self.nodes[self._open[-1]].tag
        return (
            current_tag == "p"
            or current_tag in HEADINGS
            or any(map(str.strip, self._parts))
        )

    def _open_element(self, tag: str, classes: str, other_names: str) -> None:
        self._end_block()
        tags_to_close = (
            HEADINGS
            if tag == "p" or tag in HEADINGS
            else _IMPLIED_END_TAGS.get(tag, ())
        )
        while (
            current_tag := self.nodes[self._open[-1]].tag
        ) == "p" or current_tag in tags_to_close:
            self._close_element()
        self.nodes.append(
            Node(tag, self._open[-1], len(self._open), classes, other_names)
        )
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def _close_element(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(TEXT, self._open[-1], len(self._open), "", "", text, link_chars)
            )
        self._parts, self._link_chars = [], 0
