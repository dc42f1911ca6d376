"""Synthetic pages in many common layouts, whose main text is known by construction.

They provide training data that helps the extraction model distinguish articles from boilerplate on
sites outside the input corpus, so that it can be used without manual labelling.
"""

import random

from tickloom.llm.page_names import ARTICLE_WORDS, BOILERPLATE_WORDS, TOPIC_WORDS

_FILLER_WORDS = "a of the and with from river market window harbour lantern afternoon remarkable".split()
# Maps each page part to its typical HTML tags and class or id names.
_LAYOUT_PARTS = {
    "wrapper": (
        ["div"],
        ["page", "wrapper", "container", "row", "layout has-sidebar", "content"],
    ),
    "main": (["main", "div"], ["main", "content", "column", "primary"]),
    "article": (
        ["article", "article", "section", "main"],
        ["post", "story", "entry", "item"],
    ),
    "body": (["div", "section"], ["post-body", "entry-content", "text", "inner"]),
    "header": (["header"], ["header", "masthead", "topbar", "top"]),
    "menu": (["nav"], ["menu", "nav", "breadcrumb", "links"]),
    "sidebar": (["aside"], ["sidebar", "widget", "rail", "sidebar-content", "box"]),
    "related": (
        ["aside", "nav", "div", "section"],
        ["related", "share", "tags", "more"],
    ),
    "advert": (
        ["div", "div", "aside"],
        ["ad", "promo", "sponsored", "banner", "ad-content"],
    ),
    "notice": (["div", "dialog"], ["cookie-notice", "consent", "alert", "bar"]),
    "form": (["form"], ["newsletter", "search", "signup", "box"]),
    "comments": (["section", "div"], ["comments", "discussion", "replies", "thread"]),
    "comment": (
        ["article", "div", "li"],
        ["comment", "comment-body", "reply", "item", "post"],
    ),
    "footer": (["footer"], ["footer", "legal", "bottom"]),
}
_ARTICLE_CONTAINERS = ("wrapper", "main", "article", "body")
# Modifier classes describe an element's features or topic rather than its role.
_MODIFIER_CLASS_TEMPLATES = "{} tag-{} category-{} topic-{} has-{} with-{} no-{} is-{} {}-free {}-enabled".split()
_SECTION_NAMES = ("intro", "background", "methods", "results", *TOPIC_WORDS)
_BRIEF_PAGE_INTERVAL = 5


def generate_training_page(seed: int) -> tuple[str, str]:
    """Return a page's HTML and main text. Most seeds give a full layout, the rest a short page."""
    page = SyntheticPage(seed)
    return page.build() if seed % _BRIEF_PAGE_INTERVAL else page.build_brief()


class SyntheticPage:
    """A random page using semantic tags, descriptive names, opaque names or plain markup."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._style = self._pick(
            "semantic", "both", "named", "named", "opaque", "opaque", "bare"
        )
        self._main_text: list[str] = []
        self._mixes_names = self._style in (
            "semantic",
            "both",
            "named",
        ) and self._chance(0.5)

    def build(self) -> tuple[str, str]:
        """Generate the page and return its HTML and main text."""
        title = self._words(2, 12)
        site = self._words(1, 2)
        logo = self._pick(
            "<h1><a href=/>{}</a></h1>", "<div>{}</div>", "<h1>{}</h1>"
        ).format(site)
        header = self._part(
            "header", logo + self._some(0.4, self._line, self._menu, self._form)
        )
        before = self._some(0.3, self._notice) + self._pick(header, header, "")
        before += self._some(0.6, self._menu) + self._some(
            0.3, self._advert, self._notice
        )
        content = self._article(title) if self._chance(0.9) else ""
        content += self._some(
            0.35, self._related, self._advert, self._comments, self._form
        )
        if self._chance(0.5):
            content = self._part(
                "main", self._some(0.2, self._menu, self._advert) + content
            )
        columns = [
            self._some(0.3, self._sidebar),
            content,
            self._some(0.45, self._sidebar),
        ]
        if self._chance(0.12):
            cells = "".join(f"<td>{column}</td>" for column in columns if column)
            top = self._pick(before, self._links(2))
            bottom = self._pick(self._footer, self._legal)()
            body = f"<table><tr><td>{top}</td><tr>{cells}<tr><td>{bottom}</table>"
        else:
            after = self._some(0.15, self._comments) + self._some(0.9, self._footer)
            after += self._some(0.2, self._notice)
            body = self._wrapped(before + self._wrapped("".join(columns)) + after)
        page_title = self._pick(
            title, title, f"{title} | {site}", f"{site} - {title}", site, ""
        )
        html = (
            f"<html><head><title>{page_title}</title></head><body>{body}</body></html>"
        )
        if self._main_text and self._chance(0.06):
            self._main_text = []
            builders = (
                lambda: self._kept(1, 60),
                self._prose,
                lambda: self._article(title),
            )
            html = self._pick(*builders)()
        return html, "\n".join(self._main_text)

    def build_brief(self) -> tuple[str, str]:
        """Like `build`, but with ambiguous class names and an article too short to spot by size."""
        self._style, self._mixes_names = self._pick("semantic", "both", "named"), True
        heading = f"<h1>{self._kept(2, 3)}</h1>"
        paragraphs = "".join(
            f"<p>{self._kept(8, 60)}</p>" for _ in range(self._count(1, 4))
        )
        inner = heading + self._part("body", paragraphs)
        inner += self._some(0.25, self._advert, self._comments, self._sidebar)
        article = self._part("article", inner)
        html = self._some(0.7, self._menu) + article + self._some(0.7, self._footer)
        return html, "\n".join(self._main_text)

    def _article(self, title: str) -> str:
        heading = ""
        if self._chance(0.75):
            self._main_text.append(title)
            tag = self._pick("h1", "h1", "h1", "h1", "h2", "div")
            heading = f"<{tag}{self._pick('', '', ' class=title')}>{title}</{tag}>"
            if self._style in ("semantic", "both") and self._chance(0.15):
                heading = f"<header>{heading}</header>"
        layout = self._pick(
            *["flat"] * 4, "body", "body", "sections", "chapters", "chapters"
        )
        if layout == "chapters":
            prose = self._some(0.6, self._prose) + self._chapter()
            prose += self._some(0.4, *[self._chapter] * 3)
        elif layout == "sections":
            start_tag, end_tag = self._part("body", "|").split("|")
            sections = [
                start_tag + self._prose() + end_tag for _ in range(self._count(2, 4))
            ]
            prose = "".join(
                s + self._some(0.25, self._advert, self._related) for s in sections
            )
        else:
            prose = (
                self._prose() if layout == "flat" else self._part("body", self._prose())
            )
        inner = (
            heading
            + prose
            + self._some(0.12, self._related, self._form, self._comments)
        )
        if self._style in ("semantic", "both", "named"):
            inner += self._some(0.15, self._sidebar, self._advert, self._footer)
        return self._part("article", inner) if self._chance(0.88) else inner

    def _chapter(self) -> str:
        heading = f"<h2>{self._kept(1, 4)}</h2>" if self._chance(0.5) else ""
        prose = self._prose() if self._chance(0.5) else f"<p>{self._kept(8, 120)}</p>"
        return f"<section id={self._pick(*_SECTION_NAMES)}>{heading}{prose}</section>"

    def _prose(self) -> str:
        template = self._pick(
            *["<p>{}</p>"] * 6, "<p>{}", "<div>{}</div>", "{}<br><br>"
        )
        template = template.replace(
            ">{}", self._pick(">{}", ">{}", ">{}", " class=t7>{}")
        )
        max_words = self._pick(3, 12, 40, 120, 120, 120)
        blocks = []
        for _ in range(self._count(1, 24)):
            blocks.append(
                template.format(self._kept(self._pick(1, max_words // 3), max_words))
            )
            if self._chance(0.12):
                blocks.append(self._inset())
            if self._chance(0.05):
                builders = (self._related, self._form)
                blocks.append(
                    self._pick(
                        *builders, *[self._advert] * 3 * (self._style != "bare")
                    )()
                )
        return "".join(blocks)

    def _inset(self) -> str:
        tag = self._pick(
            "h2", "h2", "h3", "blockquote", "pre", "ul", "ol", "table", "dl", "figure"
        )
        if tag in ("h2", "h3"):
            inner = self._kept(1, 8)
        elif tag in ("ul", "ol", "dl"):
            item_tag = "dd" if tag == "dl" else "li"
            inner = "".join(
                f"<{item_tag}>{self._kept(1, 30)}" for _ in range(self._count(1, 6))
            )
        elif tag == "table":
            rows = [
                f"<tr><td>{self._kept(1, 5)}<td>{self._kept(1, 9)}" for _ in range(3)
            ]
            inner = "".join(rows)
        elif tag == "figure":
            inner = f"<img src=x><figcaption>{self._kept(2, 16)}</figcaption>"
        else:
            inner = self._pick("{}", "<p>{}</p>").format(self._kept(4, 60))
        return f"<{tag}>{inner}</{tag}>"

    def _kept(self, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words).split()
        if self._chance(0.01):
            words.append(
                self._pick("cookies", "All rights reserved.", "©", "subscribe")
            )
        self._main_text.append(" ".join(words))
        if len(words) > 3 and self._chance(0.2):
            words[1] = f"<a href=x>{words[1]}"
            words[self._count(1, 2 * len(words) // 3)] += "</a>"
        return " ".join(words)

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _related(self) -> str:
        return self._part("related", self._some(0.5, self._heading) + self._links(10))

    def _advert(self) -> str:
        text = self._pick("", "", "Advertisement ", "Sponsored: ") + self._words(2, 60)
        template = self._pick(
            "{}", "{}", "<p>{}</p>", "<a href=x>{}</a>", "{} <a href=x>more</a>"
        )
        if self._style in ("both", "named") and self._chance(0.15):
            return f"<p class=ad>{text}</p>"
        return self._part("advert", template.format(text))

    def _notice(self) -> str:
        text = self._pick("", "We use cookies ") + self._words(6, 50)
        action = self._pick("", "<button>OK</button>", "<a href=x>More</a>")
        return self._part("notice", self._pick("{}", "<p>{}</p>").format(text) + action)

    def _form(self) -> str:
        fields = f"{self._line()}<label>{self._words(1, 3)}</label><input><button>Go</button>"
        return self._pick(f"<form>{fields}</form>", self._part("form", fields))

    def _sidebar(self) -> str:
        def build_teasers() -> str:
            template = "<div><h4><a href=x>{}</a></h4><p>{}</p></div>"
            return "".join(
                template.format(self._words(3, 9), self._words(8, 40)) for _ in range(3)
            )

        def build_about() -> str:
            return "".join(
                f"<p>{self._words(10, 80)}</p>" for _ in range(self._count(1, 3))
            )

        builders = (
            self._heading,
            build_about,
            build_teasers,
            self._advert,
            lambda: self._links(8),
        )
        return self._part("sidebar", self._some(0.45, *builders) or build_about())

    def _comments(self) -> str:
        byline = self._pick(
            "<div>{}</div>", "<a href=x>{}</a> ", "<h4>{}</h4>", "<b>{}</b> ", ""
        )
        start_tag, end_tag = self._part("comment", "|").split("|")
        template = self._pick("<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}")
        if self._style != "bare" and self._chance(0.2):
            byline, start_tag, end_tag, template = "", "", "", "<p>{}</p>"
        max_words = self._pick(30, 140)
        comments = [
            start_tag
            + byline.format(self._words(1, 4))
            + "".join(
                template.format(self._words(6, max_words))
                for _ in range(self._count(1, 2))
            )
            + end_tag
            for _ in range(self._count(1, 10))
        ]
        inner = (
            self._some(0.6, self._heading)
            + "".join(comments)
            + self._some(0.3, self._form)
        )
        return self._part("comments", inner)

    def _footer(self) -> str:
        content = self._some(0.4, lambda: self._links(2), self._line)
        return self._part("footer", content + self._legal())

    def _legal(self) -> str:
        return self._pick("{}", "<p>{}</p>").format(
            self._pick("&copy; ", "") + self._words(1, 50)
        )

    def _links(self, max_words: int) -> str:
        links = [
            f"<a href=x>{self._words(1, max_words)}</a>"
            for _ in range(self._count(2, 9))
        ]
        return self._pick(f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links))

    def _heading(self) -> str:
        return self._pick("<h2>{}</h2>", "<h3>{}</h3>").format(self._words(1, 4))

    def _line(self) -> str:
        return f"<p>{self._words(3, 24)}</p>"

    def _wrapped(self, inner: str) -> str:
        return (
            self._wrapped(self._part("wrapper", inner)) if self._chance(0.35) else inner
        )

    def _part(self, part: str, inner: str) -> str:
        tags, names = _LAYOUT_PARTS[part]
        tag = self._pick(*tags) if self._style in ("semantic", "both") else "div"
        is_semantic_tag = self._style == "semantic" and tag not in ("div", "section")
        if self._style == "bare" or is_semantic_tag and not self._mixes_names:
            return f"<{tag}>{inner}</{tag}>"
        name = (
            f"x{self._random.randrange(999)}"
            if self._style == "opaque"
            else self._pick(*names)
        )
        if self._mixes_names and self._chance(0.5):
            name = self._mixed_name(part, name)
        elif part not in ("body", "comment") and self._chance(0.2):
            return f"<{tag} id='{name}'>{inner}</{tag}>"
        return f"<{tag} class='{name}'>{inner}</{tag}>"

    def _mixed_name(self, part: str, name: str) -> str:
        """Mix article and boilerplate keywords, as in `post tag-social` or `post-share`."""
        if part not in _ARTICLE_CONTAINERS:
            template = self._pick(
                "{0}-{1}", "{1}-{0}", "{0} {1}", "site-{0}", "box {0}"
            )
            return template.format(name, self._pick(*ARTICLE_WORDS))
        modifiers = (
            self._pick(*_MODIFIER_CLASS_TEMPLATES) for _ in range(self._count(1, 3))
        )
        return " ".join(
            [name, *(m.format(self._pick(*BOILERPLATE_WORDS)) for m in modifiers)]
        )

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _words(self, min_words: int, max_words: int) -> str:
        # A random numeric suffix keeps block texts distinct, so that labels are unambiguous.
        words = self._random.choices(_FILLER_WORDS, k=self._count(min_words, max_words))
        return " ".join(words) + str(self._random.randrange(1000))

    def _count(self, low: int, high: int) -> int:
        return int(low * ((high + 1) / low) ** self._random.random())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick(self, *options):
        return self._random.choice(options)
