"""Extract the main text of web pages with a tree-structured graphical model over the DOM.

Each node is classified as an article wrapper, content or boilerplate. Learned potentials link each
node to its parent, so a one-word paragraph inside the article is kept while a long reader comment
next to it is dropped. Sum-product message passing gives each block's probability of being content.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import (
    bounded_sample,
    slice_by_size,
    store,
    text_or_empty,
    with_computed,
)
from tickloom.llm.page_features import FEATURE_SPACE, FEATURES_PER_NODE, page_forest
from tickloom.llm.page_layouts import generate_training_page
from tickloom.llm.page_tree import HEADINGS, TEXT, PageTree
from tickloom.llm.tree_field import Forest, edge_marginals, fit_weights
from tickloom.sources.tables import create_local_df

WRAPPER, CONTENT, BOILERPLATE = range(3)

_SLICE_BYTES = 1 << 20
_PROSE_TAGS = HEADINGS | {TEXT, "p", "blockquote", "pre"}


@dataclass(frozen=True)
class ExtractionModel:
    """Log potentials indexed by node feature, parent state and node state."""

    weights: np.ndarray

    def content_chances(self, pages: list[PageTree]) -> list[np.ndarray]:
        """Return each node's marginal probability of being content, as one array per page."""
        joint_probs = edge_marginals(
            Forest.join([page_forest(page) for page in pages]), self.weights
        )
        page_ends = np.cumsum([len(page.nodes) for page in pages])
        return np.split(joint_probs[:, :, CONTENT].sum(axis=1), page_ends[:-1])


def extract_main_text(pages: DataFrame, model: ExtractionModel) -> DataFrame:
    """Add or replace `text` with the blocks of the full `html` that are classified as content.

    Blocks are joined with newlines in document order. Each is trimmed, with character references
    decoded and whitespace collapsed. Null or empty pages, and pages without content, produce an
    empty string. Rows are processed independently, without a shuffle, at any page depth or length.
    """

    @F.arrow_udf("string")
    def extract_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for trees in _parse_batches(batches):
            yield pa.array(
                map(_select_content_text, trees, model.content_chances(trees)),
                pa.string(),
            )

    return with_computed(pages, text=extract_text(text_or_empty("html")))


def fit_extraction_model(
    labelled_df: DataFrame, max_pages: int = 2000
) -> ExtractionModel:
    """Fit a model on pages with `page_id`, `html` and the expected main `text` as the label.

    Up to `max_pages` pages are sampled by id hash and parsed on the executors. A block counts as
    content if it matches a line of the label. Rows with a null id or label are ignored, and a model
    fitted on an empty dataset extracts no text.
    """

    @F.arrow_udf("array<int>")
    def featurize(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for htmls, texts in batches:
            pages = map(PageTree, htmls.to_pylist())
            rows = [
                np.column_stack([_label_node_states(page, text), *page_forest(page)])
                .astype(np.int32)
                .ravel()
                for page, text in zip(pages, texts.to_pylist())
            ]
            yield pa.array(rows, pa.list_(pa.int32()))

    valid_df = labelled_df.select("page_id", "html", "text").filter(
        F.col("text").isNotNull()
    )
    features_df = bounded_sample(valid_df, "page_id", max_pages).select(
        "page_id", featurize(text_or_empty("html"), "text").alias("nodes")
    )
    examples = []
    for row in features_df.toArrow().sort_by("page_id")["nodes"]:
        nodes = row.values.to_numpy().reshape(-1, 3 + FEATURES_PER_NODE)
        examples.append((Forest(nodes[:, 1], nodes[:, 2], nodes[:, 3:]), nodes[:, 0]))

    # Content is never nested in boilerplate, and a wrapper is never nested in either.
    initial_weights = np.zeros((FEATURE_SPACE, 3, 3))
    initial_weights[:, :, BOILERPLATE] = 1 / FEATURES_PER_NODE
    initial_weights[:, CONTENT, WRAPPER] = initial_weights[
        :, BOILERPLATE, :BOILERPLATE
    ] = -4
    return ExtractionModel(fit_weights(examples, initial_weights))


def fit_weakly_supervised(
    pages: DataFrame, max_markup_pages: int = 300, made_up_pages: int = 1500
) -> ExtractionModel:
    """Fit a model on synthetic pages plus up to `max_markup_pages` of `pages` labelled by markup."""
    markup_df = label_by_markup(bounded_sample(pages, "page_id", max_markup_pages))
    synthetic_rows = [
        (-1 - seed, *generate_training_page(seed)) for seed in range(made_up_pages)
    ]
    synthetic_df = create_local_df(
        pages.sparkSession, synthetic_rows, "page_id long, html string, text string"
    )
    weak_labels_df = store(
        markup_df.select("page_id", F.col("html").cast("string"), "text")
    )
    return fit_extraction_model(
        synthetic_df.union(weak_labels_df), max_markup_pages + made_up_pages
    )


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Add or replace `text` with the main text where the markup is unambiguous, otherwise null.

    A page qualifies if it has a single `article` element containing only headings and paragraphs
    without classes or other identifiers. This provides training data without manual labelling.
    """

    @F.arrow_udf("string")
    def extract_labels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(map(_extract_text_by_markup, trees), pa.string())
            for trees in _parse_batches(batches)
        )

    return with_computed(pages, text=extract_labels(text_or_empty("html")))


def _parse_batches(batches: Iterator[pa.Array]) -> Iterator[list[PageTree]]:
    for batch in batches:
        for htmls in slice_by_size(batch, _SLICE_BYTES):
            yield [PageTree(html) for html in htmls.to_pylist()]


def _select_content_text(page: PageTree, chances: np.ndarray) -> str:
    content_texts = (page.nodes[i].text for i in np.flatnonzero(chances > 0.5))
    return "\n".join(filter(None, content_texts))


def _extract_text_by_markup(page: PageTree) -> str | None:
    article_indices = [i for i, node in enumerate(page.nodes) if node.tag == "article"]
    if len(article_indices) != 1:
        return None
    subtree = {article_indices[0]: page.nodes[article_indices[0]]}
    for i, node in enumerate(page.nodes):
        if node.parent in subtree:
            if node.classes or node.other_names or node.tag not in _PROSE_TAGS:
                return None
            subtree[i] = node
    text = "\n".join(node.text for node in subtree.values() if node.text)
    return text if any(node.tag == "h1" for node in subtree.values()) else None


def _label_node_states(page: PageTree, main_text: str) -> np.ndarray:
    """Label nodes, marking content from the matched blocks up to their lowest common ancestor."""
    texts = [node.text for node in page.nodes]
    line_counts = Counter(filter(None, main_text.split("\n")))
    # An ad or footer may repeat a line, so match the label to the tightest range of blocks.
    last_match = max(_first_matches(texts, range(len(texts)), line_counts), default=0)
    match_counts = np.zeros(len(texts), int)
    match_counts[list(_first_matches(texts, range(last_match, 0, -1), line_counts))] = 1
    for i in range(len(match_counts) - 1, 0, -1):
        match_counts[page.nodes[i].parent] += match_counts[i]
    states = np.where(match_counts > 0, CONTENT, BOILERPLATE)
    common_ancestors = [
        i
        for i in np.flatnonzero(match_counts == max(1, match_counts[0]))
        if page.nodes[i].tag != TEXT
    ]
    states[common_ancestors[:-1] if common_ancestors else 0] = WRAPPER
    return states


def _first_matches(
    texts: list[str], indices: range, line_counts: Counter
) -> Iterator[int]:
    remaining = line_counts.copy()
    for i in indices:
        if remaining[texts[i]] > 0:
            remaining[texts[i]] -= 1
            yield i
