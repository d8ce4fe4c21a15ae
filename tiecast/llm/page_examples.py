"""Synthetic labelled HTML pages in varied layouts, for corpora with no labels or only one layout.

The text is placeholder content, since the model weights depend only on markup and text lengths.
"""

import random
import re
from collections.abc import Iterator
from itertools import count

# Boilerplate found around or inside an article. Each kind maps to the tags, ARIA roles and class
# keywords that sites commonly use for it.
_BOILERPLATE = {
    "menu": (
        "nav menu",
        "navigation menu",
        "breadcrumb breadcrumbs menu nav navbar navigation",
    ),
    "tools": ("nav button", "toolbar", "pagination share sharing social toolbar"),
    "header": ("header", "banner", "header masthead topbar"),
    "footer": ("footer", "contentinfo", "copyright footer imprint legal"),
    "sidebar": (
        "aside",
        "complementary",
        "popular recommended related sidebar trending",
    ),
    "widget": ("aside", "complementary", "teaser widget"),
    "notice": (
        "dialog",
        "alert alertdialog dialog",
        "consent cookie cookies modal notice popup",
    ),
    "advert": (
        "aside",
        "complementary",
        "ad ads advert advertisement advertising adverts",
    ),
    "offer": ("aside", "complementary", "banner promo sponsor sponsored"),
    "form": ("form", "form search", "login newsletter search signup subscribe"),
    "comments": (
        "aside",
        "feed",
        "comment comments discussion replies reply responses",
    ),
}
_INSERT_KINDS = [kind for kind in _BOILERPLATE if kind not in ("header", "widget")]
_BOILERPLATE_WORDS = [
    word for *_, words in _BOILERPLATE.values() for word in words.split()
]

# Generic class name affixes, followed by class name patterns for article containers. In a pattern,
# `?` stands for any boilerplate keyword and `*` for a random content word.
_CLASS_PREFIXES = "article bottom entry js main page post site top user".split()
_CLASS_SUFFIXES = (
    "area bar block box container content links list posts section slot wrapper".split()
)
_LAYOUT_CLASSES = (
    "container page row wrapper content-sidebar-wrap has-? no-? with-? layout-?".split()
)
_ARTICLE_CLASSES = "article content entry hentry post story".split()
_STATE_CLASSES = "comments-open comments-closed category-? has-? tag-?".split()
_BODY_CLASSES = "article-body entry-content post-text text-widget rich-text widget-container *".split()
_CODE_SPAN_CLASSES = "comment keyword string tag hljs-comment".split()
_COMMENT_TAGS = ["div", "div class=comment", "article", "article class=comment", "li"]

_SEMANTIC_TAG = re.compile(
    r"<(/?)(?:article|aside|dialog|footer|header|main|menu|nav)\b", re.I
)
_SEMANTIC_ATTRIBUTE = re.compile(r"(?<=\s)(?=(?:class|id|role)\s*=)", re.I)


def generate_synthetic_pages(n_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Generate `n_pages` pairs of page HTML and ground-truth main text."""
    generator = _PageGenerator(seed)
    return (generator.page() for _ in range(n_pages))


def mask_semantic_markup(html: str) -> str:
    """Replace semantic tags with `div` and prefix class, id and role attributes with `data-`."""
    return _SEMANTIC_ATTRIBUTE.sub("data-", _SEMANTIC_TAG.sub(r"<\1div", html))


class _PageGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._numbers = count()

    def page(self) -> tuple[str, str]:
        """Generate one page and its main text.

        Most pages are an article surrounded by boilerplate, with or without semantic markup. A few
        contain only boilerplate or only a text fragment.
        """
        kind = self._pick(["named"] * 15 + ["plain"] * 3 + ["furniture", "fragment"])
        if kind == "fragment":
            text = self._words(1, 30)
            return (
                self._wrap(self._pick(["p", "div", "body", "main", "article"]), text),
                text,
            )
        if kind == "furniture":
            return (
                "".join(
                    map(self._furniture, self._random.sample(list(_BOILERPLATE), 3))
                ),
                "",
            )
        html, main_text = self._article(
            n_inserts=self._pick([0, 0, 1, 3]) * (kind == "named")
        )
        html += self._some(
            "comments tools sidebar advert" if kind == "named" else "tools"
        )
        if self._chance(0.3):
            html = self._wrap(self._pick(["main", "div role=main"]), html)
        for _ in range(self._pick([0, 1, 1, 2])):
            side_html = self._some("sidebar widget form offer")
            layout_tag = self._pick(
                ["form", "div", *[f"div class={self._name(_LAYOUT_CLASSES)}"] * 6]
            )
            html = self._wrap(
                layout_tag, self._pick([side_html + html, html + side_html])
            )
        top_html = self._some("notice header header menu menu advert offer")
        if self._chance(0.1) and "<article" in html.partition(main_text.split()[0])[0]:
            top_html += f"<{self._pick(['nav', 'header', 'aside', 'div class=menu'])}>{self._links()}"
        html = f"<body>{top_html}{html}{self._some('advert form footer footer notice')}</body>"
        return mask_semantic_markup(html) if kind == "plain" else html, main_text

    def _article(self, n_inserts: int) -> tuple[str, str]:
        container_tag = self._pick(["article"] * 4 + ["main", "div", "div", "section"])
        is_semantic = container_tag in ("article", "main")
        paragraph_tag = self._pick(["p"] * 7 + ["div", "", ""])
        blocks = [self._block(paragraph_tag) for _ in range(self._pick([0, 1, 3, 5]))]
        blocks = [self._paragraph(paragraph_tag), *blocks]
        if self._chance(0.2):
            blocks += [self._links(), self._paragraph(paragraph_tag, 40)]
        if self._chance(0.8):
            title = self._wrap("a href=/" * self._chance(0.15), self._words(1, 12))
            headline = self._wrap(
                self._pick(["h1", "h1", "h1", "h1 class=title", "h2"]), title
            )
            header_tag = self._pick(
                ["", "", "div class=entry-header", "header" * is_semantic]
            )
            blocks.insert(0, self._wrap(header_tag, headline))
        main_text = " ".join(re.sub("<[^>]*>", " ", "".join(blocks)).split())
        allows_boilerplate = len(blocks) > 1 or container_tag == "article"
        for _ in range(n_inserts * allows_boilerplate):
            index = self._random.randint(1, len(blocks))
            blocks.insert(index, self._furniture(self._pick(_INSERT_KINDS)))
        if allows_boilerplate and self._chance(0.25):
            reply = self._wrap("article", self._paragraph(self._pick(["p", ""])))
            blocks.append(
                reply
                if container_tag == "article" and self._chance(0.4)
                else self._links()
            )
        if self._chance(0.3):
            index = self._pick([0, 1])
            blocks[index:] = [
                self._wrap(
                    f"div class={self._name(_BODY_CLASSES)}", "".join(blocks[index:])
                )
            ]
        if self._chance(0.4 if is_semantic else 0.85):
            container_tag += f" class='{self._name(_ARTICLE_CLASSES)} {self._name(_STATE_CLASSES) * self._chance(0.5)}'"
        return self._wrap(container_tag, "".join(blocks)), main_text

    def _block(self, paragraph_tag: str) -> str:
        kind = self._pick(
            ["text"] * 4 + ["section", "section", "list", "table", "code", "quote"]
        )
        if kind == "section":
            id_attr = f" id={self._name(['?-*', '*-?', '?_*', '*-*'])}"
            outer_tag, heading_attr = self._pick(
                [("section" + id_attr, ""), ("section", ""), ("", id_attr)]
            )
            heading = self._wrap(
                self._pick(["h2", "h3", "h4"]) + heading_attr, self._words(1, 6)
            )
            return self._wrap(
                outer_tag, heading * self._chance(0.8) + self._paragraph(paragraph_tag)
            )
        if kind == "list":
            items = self._paragraph("li") + self._paragraph("li")
            return self._wrap(self._pick(["ul", "ol"]), items)
        if kind == "table":
            cells = "".join(
                self._wrap(cell_tag, self._words(1, 6))
                for cell_tag in ("th", "td", "td")
            )
            return f"<table><tbody><tr>{cells}</tr></tbody></table>"
        if kind == "code":
            span = self._wrap(
                f"span class={self._name(_CODE_SPAN_CLASSES)}", self._words(1, 8)
            )
            return f"<pre><code>{self._words(1, 9)} {span}</code></pre>"
        if kind == "quote":
            outer_tag, inner_tag = self._pick(
                [("blockquote", "p"), ("figure", "figcaption"), ("dl", "dd")]
            )
            return self._wrap(outer_tag, self._paragraph(inner_tag))
        return self._paragraph(paragraph_tag)

    def _paragraph(self, tag: str, min_words: int = 1) -> str:
        text = self._words(min_words, 160)
        if self._chance(0.3):
            inline_tag = self._pick(
                ["a href=/", "a href=/", "b", "em", "i", "span", "strong"]
            )
            text += f" {self._wrap(inline_tag, self._words(1, 4))} {self._words(3, 20)}"
        return self._wrap(tag, text + " <br>" * self._chance(0.15 if tag else 1))

    def _furniture(self, kind: str) -> str:
        tags, roles, keywords = (names.split() for names in _BOILERPLATE[kind])
        keyword = self._pick(keywords)
        container_tag = self._pick(["div"] * 4 + ["section"])
        name = self._pick(
            [
                keyword,
                keyword,
                f"{self._pick(_CLASS_PREFIXES)}-{keyword}",
                f"{keyword}-{self._pick(_CLASS_SUFFIXES)}",
            ]
        )
        named_tags = [f"{container_tag} class={name}"] * 2 + [
            f"{container_tag} class='{name} {self._name(_ARTICLE_CLASSES)}'"
        ]
        named_tags += [f"div id={name}", f"{container_tag} id={keyword}"]
        start_tag = self._pick(
            [*named_tags, *[self._pick(tags)] * 2, f"div role={self._pick(roles)}"]
        )
        if kind == "comments":
            comment_tag = self._pick(_COMMENT_TAGS)
            comments = [
                self._wrap(comment_tag, self._paragraph("p"))
                for _ in range(self._pick([1, 3]))
            ]
            return self._wrap(
                start_tag, self._pick(["".join(comments), self._paragraph("p")])
            )
        if kind in ("menu", "tools"):
            return self._wrap(
                start_tag, self._links() if self._chance(0.9) else self._words(1, 20)
            )
        heading = self._wrap(
            self._pick(["h2", "h3", "h4"]), self._words(1, 4)
        ) * self._chance(0.2)
        text = self._wrap(self._pick(["", "", "p", "span"]), self._words(2, 50))
        if kind in ("sidebar", "widget") and self._chance(0.2):
            text = self._wrap("article", text)
        return self._wrap(start_tag, heading + text + self._links() * self._chance(0.2))

    def _some(self, kinds: str) -> str:
        return "".join(
            self._furniture(kind) for kind in kinds.split() if self._chance(0.25)
        )

    def _links(self) -> str:
        links = [
            self._wrap("a href=/", self._words(1, 4)) for _ in range(self._pick([2, 3]))
        ]
        if self._chance(0.25):
            return self._wrap("div", " ".join(links))
        return self._wrap("ul", "".join(self._wrap("li", link) for link in links))

    def _name(self, patterns: list[str]) -> str:
        random_word = "".join(self._random.choices("bcdfghjklm", k=5))
        return (
            self._pick(patterns)
            .replace("?", self._pick(_BOILERPLATE_WORDS))
            .replace("*", random_word)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self._random.random())
        return f"[{next(self._numbers)}]" + " x" * (n_words - 1)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _wrap(start_tag: str, content: str) -> str:
        return (
            f"<{start_tag}>{content}</{start_tag.split()[0]}>" if start_tag else content
        )
