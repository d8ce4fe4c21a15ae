"""Web page main text extraction by maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, and a linear scan finds the token span with the
highest sum. Scores are learned from labelled pages by a logistic model over the tags, roles, class
words and shapes of the surrounding elements. The model predicts the probability that each element
is *content*, an *insert* such as an advert between two paragraphs, or *outside* the article. A word
is scored by its content probability, and a tag is penalized by its outside probability. Both are
squared so that many low-confidence tokens do not outweigh a few high-confidence ones. The selected
span can therefore extend across inserts, whose words are then excluded from the extracted text.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit

from tiecast.llm.arrays import split_batches
from tiecast.llm.html_features import element_features
from tiecast.llm.html_tokens import INLINE_TAGS, Page
from tiecast.llm.page_examples import mask_semantic_markup, generate_synthetic_pages
from tiecast.llm.sampling import bounded_sample
from tiecast.llm.softmax import fit_log_odds

_CONTENT, _INSERT, _OUTSIDE = range(3)
_ClassProbabilities = list[tuple[float, float, float]]

# Elements that structure prose rather than the page layout.
_PROSE_TAGS = INLINE_TAGS | frozenset(
    "blockquote br h1 h2 h3 h4 h5 h6 hr p pre".split()
)

# Probability thresholds for accepting a span as an article and an element as an insert, respectively.
_UNLIKELY, _NEGLIGIBLE = 0.1, 0.01
_TAG_COSTS = (0.5, 1.0, 2.0)


@dataclass(frozen=True)
class TokenWeights:
    """Per-feature log-odds weights for the content and insert classes, plus the tag penalty."""

    odds: dict[str, tuple[float, float]] = field(default_factory=dict)
    tag_cost: float = 1.0

    def chances(self, page: Page) -> _ClassProbabilities:
        """Return the (content, insert, outside) probabilities of each element.

        Descendants of a likely insert inherit its probabilities.
        """
        inherited_logits, probs = [], []
        for element, (inheritable_features, own_features) in zip(
            page.elements, element_features(page)
        ):
            inherited_logits.append(
                self._add(
                    inherited_logits[element.parent] if inherited_logits else (0, 0),
                    inheritable_features,
                )
            )
            if probs and probs[element.parent][_INSERT] > 1 - _UNLIKELY:
                probs.append(probs[element.parent])
                continue
            content_logit, insert_logit = self._add(inherited_logits[-1], own_features)
            max_logit = max(content_logit, insert_logit, 0)
            exp_logits = (
                math.exp(content_logit - max_logit),
                math.exp(insert_logit - max_logit),
                math.exp(-max_logit),
            )
            total = sum(exp_logits)
            probs.append(
                (exp_logits[0] / total, exp_logits[1] / total, exp_logits[2] / total)
            )
        return probs

    def scores(self, page: Page, probs: _ClassProbabilities) -> list[float]:
        """Return the score of each token."""
        return [
            (
                -self.tag_cost * probs[element][_OUTSIDE] ** 2
                if n_words is None
                else n_words * probs[element][_CONTENT] ** 2
            )
            for _, n_words, element in page.tokens
        ]

    def _add(
        self, logits: tuple[float, float], features: list[str]
    ) -> tuple[float, float]:
        content_logit, insert_logit = logits
        for content_weight, insert_weight in filter(None, map(self.odds.get, features)):
            content_logit = content_logit + content_weight
            insert_logit = insert_logit + insert_weight
        return content_logit, insert_logit


def best_subsequence(scores: Iterable[float]) -> tuple[int, int]:
    """Return the bounds of the maximum-sum span, or an empty span if no sum is positive.

    Uses Kadane's algorithm. Ties go to the first, shortest span.
    """
    best_sum = 0.0
    bounds = (0, 0)
    current_sum = 0.0
    start = 0
    for index, score in enumerate(scores):
        if current_sum <= 0:
            current_sum, start = 0.0, index
        current_sum += score
        if current_sum > best_sum:
            best_sum, bounds = current_sum, (start, index + 1)
    return bounds


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of the full `html` per row, without a shuffle.

    Character references are decoded, and blocks and words are separated by a single space. Ties
    between spans go to the first. Null HTML, or HTML without content, gives empty text. Time and
    memory are linear in page length, regardless of nesting depth. Null and duplicate IDs pass
    through, other columns are dropped, and empty input gives empty output.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "html"):
            texts = [
                extract_page_text(html, weights) for html in chunk["html"].to_pylist()
            ]
            yield chunk.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    return pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", "coalesce(html, '') AS html"
    ).mapInArrow(extract_partition, "page_id long, url string, text string")


def extract_page_text(html: str, weights: TokenWeights) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    return _select_best_text(page, weights.chances(page), weights)


def fit_token_weights(
    pages: DataFrame,
    label: str | None = None,
    max_pages: int = 200,
    max_page_chars: int = 100_000,
    n_synthetic: int = 2_500,
) -> TokenWeights:
    """Fit weights on at most `max_pages` labelled pages of at most `max_page_chars` each.

    The `label` column holds the ground-truth main text. Without it, labels are derived from pages
    that have exactly one `article` containing only prose. The training set is augmented with a copy
    of each page with its semantic markup masked, and with `n_synthetic` generated pages that cover
    layouts missing from the sample. Sampling is based on a hash of the HTML.
    """
    label_col = col(label) if label else lit(None)
    is_labelled = (
        label_col.isNotNull() if label else col("html").rlike(r"(?i)<article\b")
    )
    labelled_df = pages.filter(is_labelled & (length("html") <= max_page_chars))
    sample = bounded_sample(
        labelled_df.select("html", label_col.cast("string").alias("truth")), max_pages
    )
    raw_examples = [
        (html, text if label else _extract_article_text(Page(html)))
        for html, text in sample
    ]
    raw_examples += [(mask_semantic_markup(html), text) for html, text in raw_examples]
    examples = [
        (Page(html), text)
        for html, text in (*raw_examples, *generate_synthetic_pages(n_synthetic))
        if text is not None
    ]
    log_odds = fit_log_odds(
        Counter(
            row for example in examples for row in _generate_training_rows(*example)
        ),
        3,
    )
    scored_examples = [
        (page, TokenWeights(log_odds).chances(page), text.split())
        for page, text in examples
    ]

    def count_exact_matches(weights: TokenWeights) -> int:
        return sum(
            _select_best_text(*page_and_probs, weights).split() == words
            for *page_and_probs, words in scored_examples
        )

    return max(
        (TokenWeights(log_odds, cost) for cost in _TAG_COSTS), key=count_exact_matches
    )


def _select_best_text(
    page: Page, probs: _ClassProbabilities, weights: TokenWeights
) -> str:
    start, end = best_subsequence(weights.scores(page, probs))
    parts, content_margin = [], 0.0
    for text, n_words, element in page.tokens[start:end]:
        content_prob, insert_prob, _ = probs[element]
        if not n_words or insert_prob <= max(content_prob, _NEGLIGIBLE):
            parts.append(text)
            content_margin += (n_words or 0) * (content_prob - _UNLIKELY)
    return " ".join("".join(parts).split()) if content_margin > 0 else ""


def _extract_article_text(page: Page) -> str | None:
    articles = [element for element in page.elements if element.name == "article"]
    if len(articles) != 1:
        return None
    (article,) = articles
    if any(
        e.name not in _PROSE_TAGS
        for e in page.elements
        if article.holds(e) and e is not article
    ):
        return None
    return "".join(token.text for token in page.tokens[article.first : article.end])


def _generate_training_rows(
    page: Page, label_text: str
) -> Iterator[tuple[tuple[str, ...], int]]:
    """Yield (features, class) for each visible element, or nothing if `label_text` is not found.

    The container is the `article` that encloses all the content or, failing that, the smallest
    element that does. Elements inside it that have words but no content are labelled as inserts.
    """
    content_indices = _find_matching_text_runs(page, label_text)
    if content_indices is None:
        return
    first = min(content_indices, default=-1)
    last = max(content_indices, default=-1)
    enclosing_elements = [
        e for e in reversed(page.elements) if e.first <= first and last < e.end
    ]
    container = max(
        enclosing_elements, key=lambda element: element.name == "article", default=None
    )
    text_prefix_sums = [0, *accumulate(bool(token.n_words) for token in page.tokens)]
    content_prefix_sums = [
        0,
        *accumulate(i in content_indices for i in range(len(page.tokens))),
    ]
    content_blocks = {
        page.elements[page.tokens[i].element].block for i in content_indices
    }
    inherited_features: list[tuple[str, ...]] = []
    for element, (inheritable_features, own_features) in zip(
        page.elements, element_features(page)
    ):
        inherited_features.append(
            (
                *(inherited_features[element.parent] if inherited_features else ()),
                *inheritable_features,
            )
        )
        has_content = (
            content_prefix_sums[element.end] > content_prefix_sums[element.first]
        )
        if container and container.holds(element) and element is not container:
            has_words = text_prefix_sums[element.end] > text_prefix_sums[element.first]
            class_label = _INSERT if has_words and not has_content else _CONTENT
        else:
            class_label = (
                _CONTENT
                if has_content and element.block in content_blocks
                else _OUTSIDE
            )
        if not element.hidden:
            yield (*inherited_features[-1], *own_features), class_label


def _find_matching_text_runs(page: Page, label_text: str) -> set[int] | None:
    """Return the indices of text tokens that concatenate to `label_text`, ignoring whitespace."""
    target = "".join(label_text.split())
    # Next expected character -> matched prefix length -> linked list of matched token indices.
    partial_matches: dict[str, dict[int, tuple]] = defaultdict(
        dict, {target[:1]: {0: ()}}
    )
    for index, token in enumerate(page.tokens):
        if token.n_words and not partial_matches[""]:
            token_text = "".join(token.text.split())
            for prefix_length, path in list(partial_matches[token_text[0]].items()):
                if target.startswith(token_text, prefix_length):
                    end = prefix_length + len(token_text)
                    partial_matches[target[end : end + 1]][end] = (index, path)
    if not partial_matches[""]:
        return None
    matched_indices = set()
    path = partial_matches[""][len(target)]
    while path:
        index, path = path
        matched_indices.add(index)
    return matched_indices
