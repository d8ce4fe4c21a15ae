"""Extract name, position and structural features for each element of an HTML page.

This module only generates features. The learned weights determine which ones indicate content.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import attrgetter

from tiecast.llm.html_tokens import INLINE_TAGS, Element, Page

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IGNORED_TAGS = frozenset(["", "html", "body"])
_MAX_LENGTH_BUCKET = 7


def element_features(page: Page) -> Iterator[tuple[list[str], list[str]]]:
    """Yield, for each element, the features its descendants inherit and its local features.

    Features already inherited from an ancestor are not repeated.
    """
    outline, scope_ends = _PageOutline(page), {}
    for element in page.elements:
        name_features = _extract_name_features(
            element.name, *map(element.attributes.get, ("role", "class", "id"))
        )
        zone = outline.zone(element)
        features = [f"{zone} {feature}" for feature in name_features]
        if zone not in ("around", "principal"):
            features += name_features
        inheritable = [
            feature
            for feature in features
            if scope_ends.get(feature, 0) <= element.first
        ]
        scope_ends.update(dict.fromkeys(inheritable, element.end))
        yield inheritable, outline.shape(element, zone)


@lru_cache(maxsize=4_096)
def _extract_name_features(
    tag: str, role: str | None, classes: str | None, identifier: str | None
) -> list[str]:
    """Return features for the tag, role, and class and id words (prefixed by element kind)."""
    if tag in _IGNORED_TAGS:
        return []
    kind = (
        "heading" if tag in _HEADING_TAGS else "inline" if tag in INLINE_TAGS else "box"
    )
    features = [
        f"<{tag}>",
        *(f"role={value}" for value in (role or "").lower().split()),
    ]
    for attribute, labels in (("class", classes), ("id", identifier)):
        for label in (labels or "").split():
            words = [word.lower() for word in _NAME_WORD.findall(label)]
            features += [f"{kind} {word}" for word in words]
            if len(words) > 1:
                features += [
                    f"{kind} {words[0]}-",
                    f"{kind} -{words[-1]}",
                    f"<{tag}> {attribute}-",
                ]
    return list(dict.fromkeys(features))


class _PageOutline:
    """Per-block word counts and landmark elements of a page.

    The principal element is the `article` containing the headline or, failing that, the one with
    the most non-link words. If there is a `main` element, only articles inside it are considered,
    and `main` itself is chosen if it contains the headline and no article does.
    """

    def __init__(self, page: Page):
        self._elements = elements = page.elements
        self._n_words = [0] * len(elements)
        self._n_linked = [0] * len(elements)
        non_link_counts = [0] * len(page.tokens)
        for token_index, (_, n_words, element_index) in enumerate(page.tokens):
            if n_words:
                element = elements[element_index]
                self._n_words[element.block] += n_words
                self._n_linked[element.block] += n_words * element.in_link
                non_link_counts[token_index] = 0 if element.in_link else n_words
        self._plain_before = [0, *accumulate(non_link_counts)]
        self._longest = elements[
            max(range(len(elements)), key=self._n_words.__getitem__)
        ]
        self._n_blocks = len(elements) - self._n_words.count(0)
        headlines = [e for e in elements if e.name == "h1" and self._n_words[e.block]]
        self._headline = headlines[-1] if headlines else None
        self._headed = self._headline or elements[0]
        while self._headed.first and not self._plain(
            self._headline.end, self._headed.end
        ):
            self._headed = elements[self._headed.parent]
        main = self._foremost(
            e for e in elements if "main" in (e.name, e.attributes.get("role"))
        )
        scope = main or elements[0]
        article = self._foremost(
            e for e in elements if e.name == "article" and scope.holds(e)
        )
        self._principal = max(
            filter(None, (article, main)), key=self._has_headline, default=None
        )

    def zone(self, element: Element) -> str:
        """Classify an element's position relative to the principal element."""
        if element is self._principal:
            return "principal"
        if self._principal and element.holds(self._principal):
            return "around"
        return (
            "inside"
            if self._principal and self._principal.holds(element)
            else "elsewhere"
        )

    def shape(self, element: Element, zone: str) -> list[str]:
        """Return features for an element's position and its block's length and link density."""
        block = self._elements[element.block]
        principal = self._principal
        headline = self._headline
        n_words = self._n_words[element.block]
        n_linked = self._n_linked[element.block]
        is_inside = zone in ("principal", "inside")
        region = "inside" if is_inside else "beside" if principal else "unmarked"
        longest_parent = self._elements[self._longest.parent]
        containers = (
            self._elements[0],
            self._headed,
            longest_parent,
            principal if is_inside else None,
        )
        container = max(
            (e for e in containers if e and e.holds(block)), key=attrgetter("first")
        )
        n_before = self._plain(container.first, block.first)
        n_after = self._plain(block.end, container.end)
        link_density_bucket = 2 * n_linked // n_words if n_words else None
        features = [
            region,
            f"{zone} has words {n_words > 0}",
            f"{region} words {min(n_words.bit_length(), _MAX_LENGTH_BUCKET)}",
            f"{region} links {link_density_bucket}, text before {n_before > 0}, after {n_after > 0} {container.first > 0}",
            f"{region} <{block.name}> like the longest {block.name == self._longest.name}",
            f"{region} near the longest {longest_parent.holds(block)}",
        ]
        if principal:
            has_headline = headline and self._has_headline(principal)
            features.append(f"{region} <{principal.name}> with headline {has_headline}")
        if headline:
            is_near_headline = self._headed.holds(block)
            features.append(
                f"{region} headline passed {block.first >= headline.first} {is_near_headline}"
            )
        if self._n_blocks == 1:
            features.append("only block")
        return features

    def _plain(self, start: int, end: int) -> int:
        return self._plain_before[end] - self._plain_before[start]

    def _has_headline(self, element: Element) -> bool:
        return self._headline is not None and element.holds(self._headline)

    def _foremost(self, candidates: Iterator[Element]) -> Element | None:
        def rank_key(element: Element) -> tuple[bool, int]:
            return self._has_headline(element), self._plain(element.first, element.end)

        return max(
            (e for e in candidates if any(rank_key(e))), key=rank_key, default=None
        )
