"""Infer a site's template as a union-free regular expression over its token streams.

This follows Crescenzi, Mecca and Merialdo, "RoadRunner". The expression starts empty and is aligned
with each page in turn. A text mismatch produces a *slot*. A tag mismatch produces a *repeated*
group if previously matched content recurs, or an *optional* term if only one side has the content.
Alternation is not supported. Expressions learned from different pages of a site are merged by
aligning them with each other.
"""

import json
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from tillwatch.llm.html_tokens import CONTAINERS, TEXT, Label, Node, Page

# Maximum number of terms that alignment searches back for a repeat, or ahead past optional terms.
_MAX_SEARCH_DISTANCE = 48

# Minimum structural similarity for two container elements to match, and to count as a repeat.
_MATCHING, _REPEATING = 0.25, 0.6

# Minimum fraction and number of pages that must contain a text for it to be a template literal.
_LITERAL_SHARE, _LITERAL_PAGES = 0.8, 5

# Minimum fraction of pages for a text or element name to count as common. On a large site, two
# pages can share a table cell or anchor by chance, which says nothing about the template.
COMMON_SHARE = 0.03

# A page's structure without its text. One tuple per non-root node: parent index, label, text
# checksum, text length, linked character count and count of characters repeated in the title.
Outline = list[tuple[int, Label, int, int, int, int]]


@dataclass(eq=False)
class Term:
    """A text slot or an element with child terms, along with its match statistics.

    All terms in a repeated group have ``repeated`` set, and all but the first have ``continues``
    set. Of a slot's ``characters``, ``linked`` counts those in links and ``recurring`` the unlinked
    ones that recur across pages. ``titles`` counts a heading's characters found in the page title.
    """

    label: Label
    terms: list["Term"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    continues: bool = False
    pages: int = 0
    occurrences: int = 0
    characters: int = 0
    linked: int = 0
    recurring: int = 0
    titles: int = 0

    def __str__(self) -> str:
        if self.label.tag == TEXT:
            return "#TEXT"
        body = ""
        for term, next_term in zip(self.terms, [*self.terms[1:], None]):
            body += "(" * (term.repeated and not term.continues)
            body += f"({term})?" if term.optional else str(term)
            body += ")+" * (term.repeated and not (next_term and next_term.continues))
        tag, name, _ = self.label
        return body if tag == "#page" else f"<{f'{tag} {name}'.strip()}>{body}</{tag}>"

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in pre-order."""
        yield self
        for term in self.terms:
            yield from term.walk()


@dataclass
class Wrapper:
    """A site's template expression and the checksums of its literal texts."""

    root: Term
    literals: frozenset[int]

    @classmethod
    def infer(cls, pages: list[Page]) -> "Wrapper":
        """Infer a wrapper from the pages of one site."""
        outlines = list(map(outline_of, pages))
        return cls.of_part(outlines, len(pages), *page_counts(outlines))

    @classmethod
    def of_part(
        cls,
        outlines: list[Outline],
        total_pages: int,
        text_counts: dict[int, int],
        name_counts: dict[int, int],
    ) -> "Wrapper":
        """Infer a wrapper from a subset of a site's pages, given site-wide :func:`page_counts`."""
        min_common_pages = COMMON_SHARE * total_pages
        recurring = {
            checksum
            for checksum, count in text_counts.items()
            if count >= max(min_common_pages, 2)
        }
        min_literal_pages = max(_LITERAL_SHARE * total_pages, _LITERAL_PAGES)
        wrapper = cls(
            Term(Label("#page")),
            frozenset(c for c in recurring if text_counts[c] >= min_literal_pages),
        )
        for outline in outlines:
            nodes = [Node(wrapper.root.label)]
            for parent, (tag, name, is_boilerplate), *_ in outline:
                is_rare = (
                    name and name_counts.get(_checksum(name), 0) < min_common_pages
                )
                nodes.append(
                    Node(
                        Label(tag, "" if is_rare else name, is_boilerplate),
                        nodes[parent],
                    )
                )
            wrapper._learn(nodes, outline, recurring)
        return wrapper

    def generalise(self, page: Page) -> None:
        """Minimally generalise the expression to match an additional page."""
        self._learn(list(page.walk()), outline_of(page), self.literals)

    def merge(self, other: "Wrapper") -> "Wrapper":
        """Merge in the terms and statistics of a wrapper for other pages of the same site."""
        _merge(self.root, other.root)
        return self

    def _learn(self, nodes: list[Node], outline: Outline, recurring: set[int]) -> None:
        matches = {}
        _align(self.root, nodes[0], matches, learn=True)
        for node, (_, _, checksum, length, linked_chars, title_chars) in zip(
            nodes[1:], outline
        ):
            if length:
                term = matches[node]
                term.characters += length
                term.linked += linked_chars
                term.recurring += (length - linked_chars) * (checksum in recurring)
                matches[node.parent].titles += title_chars
        for term in set(matches.values()):
            term.pages += 1

    def match(self, page: Node) -> dict[Node, Term]:
        """Map each node of a page to its term, in document order. Unmatched nodes are omitted."""
        matches = {}
        _align(self.root, page, matches, learn=False)
        return matches

    def is_literal(self, text: str) -> bool:
        """Return whether this exact text appears on nearly every page of the site."""
        return bool(self.literals) and _checksum(text) in self.literals

    def to_json(self) -> str:
        """Serialize the wrapper to JSON for storage in a table."""
        return json.dumps(
            [self.root, sorted(self.literals)], default=lambda t: [*vars(t).values()]
        )

    @classmethod
    def from_json(cls, serialized: str) -> "Wrapper":
        """Deserialize a wrapper written by :meth:`to_json`."""

        def parse_term(label: list, children: list, *rest) -> Term:
            return Term(
                Label(*label), [parse_term(*child) for child in children], *rest
            )

        root, literals = json.loads(serialized)
        return cls(parse_term(*root), frozenset(literals))


def outline_of(page: Page) -> Outline:
    """Extract the page structure and text statistics needed for wrapper inference."""
    node_indices = {node: index for index, node in enumerate(page.walk())}
    outline = []
    for node in list(node_indices)[1:]:
        checksum = _checksum(node.text)
        length = len(node.text)
        title_chars = length * (node.text in page.title)
        outline.append(
            (
                node_indices[node.parent],
                node.label,
                checksum,
                length,
                node.linked,
                title_chars,
            )
        )
    return outline


def page_counts(outlines: Iterable[Outline]) -> tuple[Counter, Counter]:
    """Count the pages containing each text and each element name, keyed by checksum."""
    text_counts, name_counts = Counter(), Counter()
    for outline in outlines:
        text_counts.update(
            {checksum for _, _, checksum, length, _, _ in outline if length}
        )
        name_counts.update({_checksum(name) for _, (_, name, _), *_ in outline if name})
    return text_counts, name_counts


def _checksum(text: str) -> int:
    return zlib.crc32(text.encode())


def _align(term: Term, node: Node, matches: dict[Node, Term], learn: bool) -> None:
    """Align a node's children with a term's children, resolving mismatches if ``learn`` is set."""
    matches[node] = term
    terms, cursor, visited = term.terms, -1, set()
    for index, child in enumerate(node.children):
        target = _find_best_match(terms, cursor, node.children, index)
        if target is None:
            if not learn:
                continue
            target = cursor + 1
            inside_group = target < len(terms) and terms[target].continues
            optional = term.occurrences > 0 or inside_group
            terms.insert(
                target, Term(child.label, [], optional, inside_group, inside_group)
            )
        elif learn:
            _record_jump(terms, cursor, target)
        cursor = target
        visited.add(terms[cursor])
        _align(terms[cursor], child, matches, learn)
    if learn:
        term.occurrences += 1
        for child_term in terms:
            child_term.optional |= child_term not in visited
        _record_jump(terms, cursor, _group_range(terms, cursor).stop)


def _merge(term: Term, other: Term) -> None:
    """Merge ``other`` into ``term``. Children match one-to-one, so no page is counted twice."""
    terms, cursor, visited = term.terms, -1, set()
    for child, matched_term in zip(other.terms, _match_terms(terms, other.terms)):
        if matched_term:
            target = terms.index(matched_term)
            _record_jump(terms, cursor, target)
            _merge(matched_term, child)
        else:
            target = cursor + 1
            child.optional = True
            if target < len(terms) and terms[target].continues:
                child.repeated = child.continues = True
            terms.insert(target, child)
        if child.continues and cursor < target:
            _record_jump(terms, target, cursor)
        cursor = target
        visited.add(terms[cursor])
    for child in terms:
        child.optional |= child not in visited
    term.optional |= other.optional
    term.repeated |= other.repeated
    for name in ("pages", "occurrences", "characters", "linked", "recurring", "titles"):
        setattr(term, name, getattr(term, name) + getattr(other, name))


def _match_terms(terms: list[Term], other_terms: list[Term]) -> list[Term | None]:
    """Greedily match ``other_terms`` one-to-one to ``terms``, most similar pairs first."""
    signatures = {term: _signature_frequencies(term) for term in terms + other_terms}
    pairs = []
    for index, other in enumerate(other_terms):
        for position, term in enumerate(terms):
            if term.label == other.label:
                left, right = signatures[term], signatures[other]
                overlap = sum(
                    min(freq, left.get(feature, 0)) for feature, freq in right.items()
                )
                union = sum(left.values()) + sum(right.values()) - overlap
                similarity = (overlap + 0.1) / (union + 0.1)
                matches_by_label = term.label.tag not in CONTAINERS or _is_distinctive(
                    term.label
                )
                if (
                    matches_by_label
                    or similarity >= _MATCHING
                    or right.keys() <= left.keys()
                ):
                    pairs.append((-similarity, abs(position - index), index, position))
    matches = [None] * len(other_terms)
    matched_positions = set()
    for _, _, index, position in sorted(pairs):
        if not matches[index] and position not in matched_positions:
            matches[index] = terms[position]
            matched_positions.add(position)
    return matches


def _is_distinctive(label: Label) -> bool:
    return bool(label.name) or label.tag in ("article", "main")


def _group_range(terms: list[Term], position: int) -> range:
    """Return the range of the repeated group at ``position``, or just that position if ungrouped."""
    start, stop = position, position + 1
    while start > 0 and terms[start].continues:
        start -= 1
    while stop < len(terms) and terms[stop].continues:
        stop += 1
    return range(start, stop)


def _record_jump(terms: list[Term], cursor: int, target: int) -> None:
    """Mark terms skipped by a jump as optional. A backward jump also forms a repeated group."""
    skipped = terms[cursor + 1 : target]
    if target <= cursor:
        for position in range(target, cursor + 1):
            terms[position].repeated = True
            terms[position].continues |= position > target
        group = _group_range(terms, cursor)
        skipped = terms[cursor + 1 : group.stop] + terms[group.start : target]
    for term in skipped:
        term.optional = True


def _find_best_match(
    terms: list[Term], cursor: int, nodes: list[Node], index: int
) -> int | None:
    """Return the position of the best term for a node, given the previous match at ``cursor``."""
    node = nodes[index]
    search_range = range(
        max(0, cursor - _MAX_SEARCH_DISTANCE),
        min(len(terms), cursor + 1 + _MAX_SEARCH_DISTANCE),
    )
    candidates = [
        position for position in search_range if terms[position].label == node.label
    ]
    if node.label.tag not in CONTAINERS or not candidates:
        return candidates[-1] if candidates else None
    is_distinctive = _is_distinctive(node.label)
    if is_distinctive and len(candidates) == 1 and candidates[0] > cursor:
        return candidates[0]

    signature = _node_signature(node)
    scored_matches = []
    for position in candidates:
        frequencies = _signature_frequencies(terms[position])
        overlap = sum(frequencies.get(feature, 0) for feature in signature)
        similarity = (overlap + 0.1) / (
            len(signature) + sum(frequencies.values()) - overlap + 0.1
        )
        if position > cursor or (
            terms[position].repeated and position in _group_range(terms, cursor)
        ):
            is_match = (
                is_distinctive
                or similarity >= _MATCHING
                or signature <= frequencies.keys()
            )
        else:
            pattern = [term.label for term in terms[position : cursor + 1]]
            is_repeat = pattern == [
                other.label for other in nodes[index : index + len(pattern)]
            ]
            is_match = similarity >= _REPEATING and (is_distinctive or is_repeat)
        if is_match:
            scored_matches.append(
                (similarity, position > cursor, -abs(position - cursor), position)
            )
    return max(scored_matches)[-1] if scored_matches else None


def _node_signature(node: Node) -> set:
    """Return a node's child labels and (child, grandchild) label pairs."""
    pairs = {
        (child.label, grandchild.label)
        for child in node.children
        for grandchild in child.children
    }
    return pairs | {child.label for child in node.children}


def _signature_frequencies(term: Term) -> dict:
    """Map each signature feature to the smoothed fraction of the term's pages that contain it."""
    features = [(child.label, child) for child in term.terms]
    features += [
        ((child.label, grandchild.label), grandchild)
        for child in term.terms
        for grandchild in child.terms
    ]
    frequencies = {}
    for feature, descendant in features:
        frequencies[feature] = max(
            frequencies.get(feature, 0), (descendant.pages + 1) / (term.pages + 1)
        )
    return frequencies
