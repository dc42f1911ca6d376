"""Per-node features for the content extraction model. Its weights are learned, not set here."""

import re
import zlib
from collections import Counter

import numpy as np

from tickloom.llm.page_names import FURNITURE, name_signs
from tickloom.llm.page_tree import HEADINGS, TEXT, Node, PageTree
from tickloom.llm.tree_field import Forest

FEATURES_PER_NODE = 24
FEATURE_SPACE = FEATURES_PER_NODE << 10

_PROSE_CHARS = 80
# Phrases typical of notices, ads and footers.
_BOILERPLATE_TEXT = re.compile(
    "©|advertisement|all rights reserved|cookies|sponsored|subscribe"
)


class _SubtreeStats:
    """Aggregate statistics for the subtree rooted at each node.

    `plain` counts non-link characters, and `free` counts those that are also outside elements
    marked as boilerplate. `prose` counts the `free` characters in the node's direct paragraphs.
    The `twin` attributes describe groups of siblings with the same tag and classes.
    """

    def __init__(self, nodes: list[Node], in_boilerplate: list[bool]):
        self.chars = [len(node.text) for node in nodes]
        self.plain = [len(node.text) - node.link_chars for node in nodes]
        self.free = [
            0 if is_boilerplate else plain
            for is_boilerplate, plain in zip(in_boilerplate, self.plain)
        ]
        self.blocks = [int(node.tag == TEXT) for node in nodes]
        self.controls = [node.controls for node in nodes]
        self.opening_chars = list(self.chars)
        self.last = list(range(len(nodes)))
        self.prose = [0] * len(nodes)
        self.most_twin_chars = [0] * (len(nodes) + 1)
        self.twins, self.twin_chars = Counter(), Counter()
        additive_stats = (self.chars, self.plain, self.free, self.blocks, self.controls)
        for i in range(len(nodes) - 1, 0, -1):
            parent = nodes[i].parent
            group_key = _sibling_group_key(nodes[i])
            for stat in additive_stats:
                stat[parent] += stat[i]
            self.last[parent] = max(self.last[parent], self.last[i])
            self.opening_chars[parent] = (
                self.opening_chars[i] or self.opening_chars[parent]
            )
            if self.blocks[i] == 1 or nodes[i].tag == "p":
                self.prose[parent] += self.free[i]
            self.twins[group_key] += 1
            self.twin_chars[group_key] += self.free[i]
            self.most_twin_chars[parent] = max(
                self.most_twin_chars[parent], self.twin_chars[group_key]
            )


def page_forest(page: PageTree) -> Forest:
    """Encode a page as a one-tree forest with `FEATURES_PER_NODE` categorical features per node."""
    nodes, headline = page.nodes, _find_headline(page)
    name_features = [
        name_signs(node.tag, node.classes, node.other_names) for node in nodes
    ]
    marks = [node_features.mark for node_features in name_features]
    in_boilerplate = _boilerplate_flags(nodes, marks, headline)
    stats = _SubtreeStats(nodes, in_boilerplate)
    after_headline = range(headline + 1, len(nodes))
    lead_paragraph = next(
        (i for i in after_headline if nodes[i].text and stats.free[i] >= _PROSE_CHARS),
        -1,
    )
    max_prose = max(stats.prose)
    main_content = stats.prose.index(max_prose) if max_prose else -1

    rows = []
    for i, node in enumerate(nodes):
        chars = stats.chars[i]
        blocks = stats.blocks[i]
        end = stats.last[i]
        group_key = _sibling_group_key(node)
        tag = nodes[node.parent].tag if node.text else node.tag
        in_dominant_group = (
            stats.twin_chars[group_key] == stats.most_twin_chars[node.parent]
        )
        headline_pos = _relative_position(i, end, headline)
        lead_pos = _relative_position(i, end, lead_paragraph)
        short_text = nodes[end].text if chars < 4 * _PROSE_CHARS else ""
        rows.append(
            (
                0 if node.text else 1 + (blocks > 1),
                zlib.crc32(tag.encode()) % 331,
                *name_features[i],
                in_boilerplate[i],
                4 * marks[i] + headline_pos,
                4 * marks[i] + 2 * (tag == "div") + in_dominant_group,
                4 * marks[i] + 3 * stats.prose[i] // (stats.free[i] or 1),
                chars.bit_length(),
                blocks.bit_length(),
                (chars // (blocks or 1)).bit_length(),
                stats.opening_chars[i].bit_length(),
                6 * stats.plain[i] // (chars or 1),
                -(-8 * stats.free[i] // (stats.free[0] or 1)),
                4 * stats.prose[i] // (max_prose or 1),
                headline_pos,
                lead_pos,
                4 * _relative_position(i, end, main_content) + lead_pos,
                2 * min(stats.twins[group_key], 3) + in_dominant_group,
                min(stats.controls[i], 2),
                _BOILERPLATE_TEXT.search(short_text.lower()) is not None,
            )
        )
    # Cross every feature with the node type (text, single-block element or multi-block element),
    # because the same value means something different for each.
    values = np.array(rows)
    features = (np.arange(FEATURES_PER_NODE) << 10) + 3 * values + values[:, :1]
    parents, depths = np.array([(node.parent, node.depth) for node in nodes]).T
    return Forest(parents, depths, features.astype(np.int16))


def _find_headline(page: PageTree) -> int:
    """Return the index of the text block most likely to be the headline, or -1 if there is none.

    Top-level headings and text that appears in the page title score highest.
    """
    best_rank, best_index = (0, 0), -1
    for i, node in enumerate(page.nodes):
        if node.text:
            tag = page.nodes[node.parent].tag
            matches_title = node.text in page.title and 3 * len(node.text) > len(
                page.title
            )
            score = (
                2 * matches_title
                + (tag in HEADINGS)
                + (tag == "h1")
                - (node.link_chars > 0)
            )
            if score >= 2 and (score, len(node.text)) > best_rank:
                best_rank, best_index = (score, len(node.text)), i
    return best_index


def _boilerplate_flags(
    nodes: list[Node], marks: list[int], headline: int
) -> list[bool]:
    """Flag each node inside a boilerplate element, ignoring elements that contain the headline."""
    headline_ancestors, flags = set(), [False]
    while headline > 0:
        headline_ancestors.add(headline := nodes[headline].parent)
    for i in range(1, len(nodes)):
        is_boilerplate = marks[i] == FURNITURE and i not in headline_ancestors
        flags.append(is_boilerplate or flags[nodes[i].parent])
    return flags


def _relative_position(first: int, last: int, target: int) -> int:
    """Return whether `target` is absent (0), or before (1), within (2) or after (3) a subtree."""
    return (target >= 0) + (target >= first) + (target > last)


def _sibling_group_key(node: Node) -> tuple[int, str, str]:
    return node.parent, node.tag, node.classes
