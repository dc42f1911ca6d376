"""Categorical features from an element's tag, class and id, whose weights the model learns.

No keyword is decisive on its own: `comment-body` is a comment, but `article-body with-sidebar` is
the article. The features therefore encode both which keywords occur and their positions.
"""

import re
import zlib
from typing import NamedTuple

from tickloom.llm.workers import worker_cache

# Tags and keywords that sites commonly use to mark the article or the surrounding boilerplate.
_ARTICLE_TAGS = frozenset(("article", "main"))
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
ARTICLE_WORDS = "article body content entry main post prose story text".split()
BOILERPLATE_WORDS = (
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus "
    "foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply respond responses search "
    "share sharing side sidebar signup social sponsor sponsored subscribe tags teaser toolbar "
    "topbar widget"
).split()
# Boilerplate keywords that could also be the topic of a section within the article.
TOPIC_WORDS = (
    "consent cookies copyright discussion legal related responses search social".split()
)

UNNAMED, NAMED, ARTICLE, FURNITURE, DISPUTED = range(5)


class NameSignals(NamedTuple):
    """An overall category (`mark`) and integer-encoded detail features, where 0 means absent."""

    mark: int
    article_word: int
    furniture_word: int
    preceding_word: int
    arrangement: int


@worker_cache(1 << 14)
def name_signs(tag: str, classes: str, other_names: str) -> NameSignals:
    """Extract features from an element's tag, `class` attribute and other names (id, role etc.)."""
    n_classes = len(classes.split())
    names = [_words(name) for name in f"{classes} {other_names}".split()]
    non_boilerplate = (
        words for words in names if set(words).isdisjoint(BOILERPLATE_WORDS)
    )
    article = next(
        (word for words in non_boilerplate for word in words if word in ARTICLE_WORDS),
        "",
    )
    tokens = (
        (i, j, word) for i, words in enumerate(names) for j, word in enumerate(words)
    )
    name_idx, word_idx, boilerplate = next(
        (t for t in tokens if t[2] in BOILERPLATE_WORDS), (0, 0, "")
    )

    is_id = name_idx >= n_classes
    suggests_article = bool(article) or tag in _ARTICLE_TAGS
    if tag in _BOILERPLATE_TAGS:
        category = FURNITURE
    elif boilerplate:
        is_modifier = suggests_article and (name_idx, word_idx) > (0, 0)
        category = (
            DISPUTED
            if is_modifier or is_id and boilerplate in TOPIC_WORDS
            else FURNITURE
        )
    else:
        category = ARTICLE if suggests_article else NAMED if names else UNNAMED
    position_code = (
        1 + (name_idx > 0) + 2 * (word_idx > 0) + 4 * is_id if boilerplate else 0
    )
    word_code = (
        1 + 2 * BOILERPLATE_WORDS.index(boilerplate) + (category == DISPUTED)
        if boilerplate
        else 0
    )
    return NameSignals(
        category,
        article_word=1 + ARTICLE_WORDS.index(article) if article else 0,
        furniture_word=word_code,
        preceding_word=(
            1 + zlib.crc32(names[name_idx][word_idx - 1].encode()) % 331
            if word_idx
            else 0
        ),
        arrangement=4 * position_code + 2 * bool(article) + (tag in _ARTICLE_TAGS),
    )


def _words(name: str) -> list[str]:
    return [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
