"""Identify the article slots in a site's wrapper and extract their text from a page.

The *core* of an article is the container with the most body text of its own (text that is neither
linked nor recurring), weighted by how closely it follows the headline. Scores are computed across
all of a site's pages, so very short articles are found in the same place as long ones.
"""

from collections import Counter
from collections.abc import Iterator

from tillwatch.llm.html_tokens import CONTAINERS, BOILERPLATE_TAGS, HEADINGS, TEXT, Node
from tillwatch.llm.wrappers import COMMON_SHARE, Term, Wrapper

# Give recurring text a small weight so that sites with near-duplicate pages still yield an article.
_RECURRING_WEIGHT = 0.02

# Score multipliers: a boost for containers inside <article> or <main>, and a penalty for those that
# precede the headline or look like a comment thread.
_MARKED, _UNLIKELY = 3, 0.03

# Number of characters between the headline and a container at which its score is halved.
_WEIGHT_HALF_LIFE = 100

# Ratio of linked or recurring text above which part of the article region is dropped as noise.
_NOISY, _NOISY_PROSE = 0.5, 0.95

# Elements that are kept or dropped as a unit.
_COMPOUND_TAGS = frozenset({"table", "ul", "ol", "dl", "blockquote"})


class ArticleExtractor:
    """Extracts the main content from the pages of a single site."""

    def __init__(self, wrapper: Wrapper):
        self._wrapper = wrapper
        self._names = {term.label.name for term in wrapper.root.walk()}
        self._furniture: set[Term] = set()
        self._noise: set[Term] = set()
        self._running: set[Term] = set()
        self._scores: dict[Term, float] = {}
        self._mark_furniture(wrapper.root)
        self._headline = self._find_headline()
        self._distances = self._distances_from_headline()
        self._weigh(wrapper.root, [], factor=1)

    def read(self, page: Node) -> str:
        """Return the article's text blocks in document order, joined by spaces.

        If much of the text is unmatched, retry with a copy of the wrapper generalized to the page.
        """
        self._forget_rare_names(page)
        matches = self._wrapper.match(page)
        text = self._article(matches)
        matched = (
            node for node, term in matches.items() if term not in self._furniture
        )
        unmatched = (
            child for node in matched for child in node.children if child not in matches
        )
        blocks = (block for node in unmatched for block in self._blocks(node, matches))
        if 2 * sum(len(block.text) for block in blocks) <= len(text):
            return text
        generalized = Wrapper.from_json(self._wrapper.to_json())
        generalized.generalise(page)
        return ArticleExtractor(generalized)._article(generalized.match(page))

    def _forget_rare_names(self, page: Node) -> None:
        """Clear names that are rare on the site so those elements match by tag, as in training."""
        if COMMON_SHARE * self._wrapper.root.pages > 1:
            for node in page.walk():
                if node.label.name not in self._names:
                    node.label = node.label._replace(name="")

    def _mark_furniture(self, term: Term) -> None:
        """Mark boilerplate, except forms or misleadingly named elements that wrap the article."""
        if term.label.is_furniture and (
            term.label.tag in BOILERPLATE_TAGS or not _has_article(term)
        ):
            self._furniture.update(term.walk())
        else:
            for child in term.terms:
                self._mark_furniture(child)

    def _find_headline(self) -> Term | None:
        """Find the heading repeated in page titles, falling back to an <h1> that varies by page."""
        terms = list(self._wrapper.root.walk())
        articles = (
            t for t in terms if t.label.tag == "article" and t not in self._furniture
        )
        site_boilerplate = self._furniture.difference(
            *(article.walk() for article in articles)
        )

        def score_heading(heading: Term) -> tuple[int, int]:
            text_score = sum(
                s.characters - 2 * (s.recurring + s.linked) for s in heading.walk()
            )
            if text_score <= 0 or (heading in site_boilerplate and heading.pages == 1):
                return 0, 0
            return heading.titles, text_score * (
                heading.label.tag == "h1" and heading not in site_boilerplate
            )

        headings = (term for term in terms if term.label.tag in HEADINGS)
        best = max(headings, key=score_heading, default=None)
        return best if best and any(score_heading(best)) else None

    def _distances_from_headline(self) -> dict[Term, float]:
        """Map each term from the headline onward to the mean intervening text length per page."""
        root = self._wrapper.root
        distances = {}
        cumulative_length = 0
        headline_terms = set(self._headline.walk()) if self._headline else set()
        for term in root.walk():
            if distances or term is self._headline:
                distances[term] = cumulative_length / root.pages
                cumulative_length += _content_score(term) * (
                    term not in self._furniture and term not in headline_terms
                )
        return distances

    def _weigh(self, term: Term, siblings: list[Term], factor: float) -> float:
        """Score containers, mark noise, and return the body text weight to add to the parent."""
        if term in self._furniture:
            return 0
        tag = term.label.tag
        is_thread = _is_comment_thread(term) and self._headline not in term.walk()
        if is_thread or (tag in ("article", "main") and not _is_repeated(term)):
            factor *= _UNLIKELY if is_thread else _MARKED
        weights = {
            child: self._weigh(child, term.terms, factor) for child in term.terms
        }
        weight = _content_score(term) + sum(weights.values())
        self._mark_noise(term, is_thread, weights)

        if tag not in CONTAINERS | {"form"} or (
            _is_passage(term, siblings) and not is_thread
        ):
            self._running.add(term)
            return 0 if term is self._headline else weight
        if self._headline:
            first = next(
                (subterm for subterm in term.walk() if subterm in self._distances), None
            )
            factor *= (
                1 / (1 + self._distances[first] / _WEIGHT_HALF_LIFE)
                if first
                else _UNLIKELY
            )
        self._scores[term] = factor * weight / term.occurrences
        return 0

    def _mark_noise(
        self, term: Term, is_thread: bool, weights: dict[Term, float]
    ) -> None:
        tag = term.label.tag
        content_terms = [
            subterm for subterm in term.walk() if subterm not in self._furniture
        ]
        noise_chars = sum(slot.linked + slot.recurring for slot in content_terms)
        threshold = (
            _NOISY_PROSE if tag in (TEXT, "p") and not term.label.name else _NOISY
        )
        is_noisy = noise_chars > threshold * sum(
            slot.characters for slot in content_terms
        )
        if is_thread or (is_noisy and tag not in HEADINGS):
            self._noise.add(term)
        elif tag in HEADINGS | _COMPOUND_TAGS:
            self._noise.difference_update(
                subterm for subterm in content_terms if subterm not in self._scores
            )

        # When most text is in real paragraphs, treat named text-only divs between them as noise.
        text_divs = [child for child in weights if _is_text_box(child)]
        if 2 * sum(weights[div] for div in text_divs) < sum(weights.values()):
            self._noise.update(div for div in text_divs if div.label.name)

    def _article(self, matches: dict[Node, Term]) -> str:
        core = max(matches, key=lambda node: self._scores.get(matches[node], -1))
        paths = [
            set(node.lineage())
            for node, term in matches.items()
            if term is matches[core]
        ]
        common_ancestors = set.intersection(*paths)
        candidates = [
            node
            for node in core.lineage()
            if node in common_ancestors and not _is_repeated(matches[node])
        ]
        region = next(
            (node for node in candidates if node.label.tag == "article"), candidates[0]
        )
        blocks = list(self._region_blocks(region, set.union(*paths), matches))
        headline = next(
            (node for node, term in matches.items() if term is self._headline), None
        )
        if headline:
            blocks[:0] = [
                node for node in headline.walk() if node.text and node not in blocks
            ]
        return " ".join(block.text for block in blocks)

    def _region_blocks(
        self, node: Node, path: set[Node], matches: dict
    ) -> Iterator[Node]:
        """Yield text blocks around the ``path`` to the core, except containers after the body."""
        path_terms = {matches[child] for child in node.children if child in path}
        children = list(node.children)
        while children and (last_term := matches.get(children[-1])):
            if last_term in path_terms or last_term in self._running:
                break
            children.pop()
        for child in children:
            if child in path:
                yield from self._region_blocks(child, path, matches)
            else:
                yield from self._blocks(child, matches)

    def _blocks(self, node: Node, matches: dict[Node, Term]) -> Iterator[Node]:
        """Yield text blocks under a node, skipping boilerplate, noise and template literals."""
        if term := matches.get(node):
            if term in self._furniture:
                return
            if term in self._noise:
                if _is_text_in_place_of_links(node, term):
                    yield from self._blocks(node, {})
                return
        elif node.label.is_furniture or node.linked > _NOISY_PROSE * len(node.text):
            return
        is_literal = self._wrapper.is_literal
        if node.text and (
            node.parent.label.tag in HEADINGS or not is_literal(node.text)
        ):
            yield node
        for child in node.children:
            yield from self._blocks(child, matches)


def _content_score(slot: Term) -> float:
    return slot.characters - slot.linked - (1 - _RECURRING_WEIGHT) * slot.recurring


def _count_tags(term: Term) -> Counter:
    return Counter(subterm.label.tag for subterm in term.walk())


def _has_article(term: Term) -> bool:
    paragraph_count = sum(
        subterm.occurrences for subterm in term.walk() if subterm.label.tag == "p"
    )
    tag_counts = _count_tags(term)
    return tag_counts["main"] > 0 or (
        tag_counts["h1"] > 0 and paragraph_count > term.occurrences
    )


def _is_repeated(term: Term) -> bool:
    return term.occurrences > 1.2 * term.pages


def _is_text_in_place_of_links(node: Node, term: Term) -> bool:
    """Check whether a compound element has high link density site-wide but low on this page."""
    if term.label.tag not in _COMPOUND_TAGS:
        return False
    site_link_excess = sum(
        slot.linked - _NOISY * slot.characters for slot in term.walk()
    )
    page_link_excess = sum(
        subnode.linked - _NOISY * len(subnode.text) for subnode in node.walk()
    )
    return site_link_excess > 0 > page_link_excess


def _is_text_box(term: Term) -> bool:
    return term.label.tag == "div" and [child.label.tag for child in term.terms] == [
        TEXT
    ]


def _is_passage(term: Term, siblings: list[Term]) -> bool:
    """Check whether a container is one of several paragraphs or sections of the enclosing text."""
    if _is_text_box(term):
        heading_flags = (sibling.label.tag in HEADINGS for sibling in siblings)
        return _is_repeated(term) or (not term.label.name and any(heading_flags))
    tag_counts = _count_tags(term)
    is_section = term.label.tag == "section" or (
        tag_counts["h2"] + tag_counts["h3"] > 0 and term.repeated
    )
    if _is_repeated(term):
        return is_section or tag_counts[TEXT] == 1
    return is_section and any(
        sibling is not term and sibling.label == term.label for sibling in siblings
    )


def _is_comment_thread(term: Term) -> bool:
    """Check whether a container looks like comments: repeated records or a reply form section."""

    def is_record(candidate: Term) -> bool:
        if candidate.label.tag not in ("div", "article") or not (
            candidate.repeated and _is_repeated(candidate)
        ):
            return False
        tag_counts = _count_tags(candidate)
        return tag_counts[TEXT] > 1 and not (tag_counts["h2"] or tag_counts["h3"])

    child_tags = [child.label.tag for child in term.terms]
    if term.label.tag not in ("div", "section", "article") or not child_tags:
        return False
    body = [
        t
        for t in term.terms
        if t.label.tag not in HEADINGS and not t.label.is_furniture
    ]
    has_reply_form = child_tags[0] in HEADINGS - {"h1"} and "form" in child_tags
    return (
        has_reply_form or is_record(term) or (bool(body) and all(map(is_record, body)))
    )
