"""Derive per-line content weights and clustering positions from a page's HTML markup.

Text density ratios alone cannot distinguish an article from comments or ads, which are equally
dense. Hints down-weight a line's ratio before clustering; they never remove a line.
"""

from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from reelbook.llm.workers.element_names import ElementHint
from reelbook.llm.workers.html_lines import HEADING_TAGS, PROSE_TAGS, Element, Line

# Weights for lines whose markup indicates boilerplate, and for lines whose markup is ambiguous.
_UNLIKELY_WEIGHT = 0.01
_AMBIGUOUS_WEIGHT = 0.5

# Weight for lines that share an enclosing element with the article but are outside its container.
_NEARBY_WEIGHT = 0.25

# Score multipliers for an element that is marked up as an article, contains a headline,
# or only follows a headline.
_ARTICLE_WEIGHT = 8
_HEADLINE_WEIGHT = 8
_AFTER_HEADLINE_WEIGHT = 3

# Distance between adjacent lines in different containers, inside and outside the main article.
_INNER_STEPS, _OUTER_STEPS = 1, 4

_ROOT_TAGS = ("html", "body")
_CELL_TAGS = ("td", "th")
_TABLE_STRUCTURE_TAGS = ("tr", "thead", "tbody", "tfoot", "table")


class Hints(NamedTuple):
    """Per-line ratio weights and positions. Adjacent lines in a container share a position."""

    factors: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls, lines: list[Line], blocks: list[Element], prose: np.ndarray
    ) -> "Hints | None":
        """Build hints from the amount of dense `prose` per line; None if it is all boilerplate."""
        page = _Page(lines, blocks)
        weights = page.factors_by_name(prose)
        is_content = weights > _UNLIKELY_WEIGHT
        if not prose[is_content].any():
            return None
        weighted_prose = prose * weights * is_content
        anchor, core, nearby = page.likeliest_article(weighted_prose, is_content)
        proximity = np.full(len(lines), _UNLIKELY_WEIGHT)
        proximity[nearby], proximity[core] = _NEARBY_WEIGHT, 1
        proximity[page.asides(anchor)] *= _UNLIKELY_WEIGHT
        return cls(weights * proximity, page.places(core))


class _Page:
    def __init__(self, lines: list[Line], blocks: list[Element]):
        self._lines, self._blocks = lines, blocks
        containers: dict[Element, Element] = {}
        self._articles: dict[Element | None, Element | None] = {None: None}
        for block in blocks:
            containers[block] = (
                containers[block.parent] if _is_in_text_flow(block) else block
            )
            self._articles[block] = (
                block if block.is_article else self._articles[block.parent]
            )
        self._containers = [containers[line.block] for line in lines]
        self._headlines = [i for i, line in enumerate(lines) if line.block.tag == "h1"]

    def factors_by_name(self, prose: np.ndarray) -> np.ndarray:
        """Return a weight for each line based on the name hints of its enclosing elements.

        Boilerplate hints are ignored on elements that wrap the article, and headings in an
        article's own header are not penalized.
        """
        hinted = [
            block
            for block in self._blocks
            if block.naming and _allows_name_hints(block)
        ]
        boilerplate = [
            block for block in hinted if ElementHint.FURNITURE in block.naming
        ]
        prefix_sums = [0, *accumulate(prose.tolist())]
        is_unflagged = np.append(~self._inside(boilerplate) & (prose > 0), False)
        unflagged_prose = prose[is_unflagged[:-1]].sum()
        has_unflagged_article = any(
            is_unflagged[i] and is_unflagged[i + 1] for i in self._headlines
        )

        def wraps_article(block: Element) -> bool:
            block_prose = prefix_sums[block.stop] - prefix_sums[block.first]
            has_headline = bool(self._between(self._headlines, block.first, block.stop))
            if ElementHint.WRAPPER in block.naming and not self._in_article(block):
                return has_headline or (
                    block_prose > unflagged_prose and not has_unflagged_article
                )
            has_most_prose = 2 * block_prose > prefix_sums[-1]
            return (
                has_headline
                and has_most_prose
                and ElementHint.HEADER not in block.naming
            )

        article_headers, penalized = [], []
        for block in boilerplate:
            if ElementHint.HEADER in block.naming and self._articles[block] is not None:
                article_headers.append(block)
            elif not wraps_article(block):
                penalized.append(block)
        is_body_text = np.array(
            [line.block.tag not in HEADING_TAGS for line in self._lines], bool
        )
        is_ambiguous = self._inside(
            [block for block in hinted if block.naming is ElementHint.DOUBTFUL]
        )
        is_boilerplate = self._inside(penalized) | (
            self._inside(article_headers) & is_body_text
        )
        return np.where(
            is_boilerplate,
            _UNLIKELY_WEIGHT,
            np.where(is_ambiguous, _AMBIGUOUS_WEIGHT, 1.0),
        )

    def likeliest_article(
        self, prose: np.ndarray, is_content: np.ndarray
    ) -> tuple[Element, slice, slice]:
        """Return the container with the most `prose`, its core line range and its nearby range.

        The core is the container's `<article>` or, if there is none, the span of its own text. A
        core that does not start with a heading is extended back to the preceding headline.
        """
        headlines = [i for i in self._headlines if is_content[i]]
        anchor = self._densest_container(prose, [i for i in headlines if prose[i]])
        enclosing = self._articles[anchor] or anchor
        if enclosing.tag == "article":
            first, stop = enclosing.first, enclosing.stop
        else:
            anchor_lines = self._own_lines(anchor, is_content, headlines)
            first = anchor_lines[0]
            stop = anchor_lines[-1] + 1

        has_headline = bool(self._between(headlines, first, stop))
        preceding = self._between(headlines, 0, first)
        if preceding and not has_headline:
            ancestor = _holding(anchor, preceding[-1])
            if (
                ancestor.tag not in _ROOT_TAGS
                or self._lines[first].block.tag not in HEADING_TAGS
            ):
                first, has_headline = preceding[-1], True
        enclosing = _holding(enclosing, first)
        if not (has_headline or self._articles[anchor]):
            return anchor, slice(first, stop), slice(None)
        nearby = (
            (first, stop)
            if enclosing.tag in _ROOT_TAGS
            else (enclosing.first, enclosing.stop)
        )
        return anchor, slice(first, stop), slice(*nearby)

    def asides(self, anchor: Element) -> np.ndarray:
        """Return a mask of lines in an `<article>` that does not contain `anchor`, or in a
        multi-line list or `<div>` with high link density."""
        non_link = [0, *accumulate(line.n_own_chars for line in self._lines)]
        total = [0, *accumulate(len(line.text) for line in self._lines)]

        def is_aside(block: Element) -> bool:
            first, stop = block.first, block.stop
            if block.tag == "article":
                return not (first <= anchor.first and anchor.stop <= stop)
            return (
                stop - first > 1
                and 5 * (non_link[stop] - non_link[first]) < total[stop] - total[first]
            )

        candidates = (
            block
            for block in self._blocks
            if block.tag in ("article", "ul", "ol", "div")
        )
        return self._inside(list(filter(is_aside, candidates)))

    def places(self, core: slice) -> np.ndarray:
        """Return each line's position, which advances whenever the container template changes."""
        steps = [0]
        for i, (previous, current) in enumerate(pairwise(self._containers), start=1):
            distance = _INNER_STEPS if core.start < i < core.stop else _OUTER_STEPS
            steps.append(0 if _is_same_template(previous, current) else distance)
        return np.cumsum(steps)

    def _densest_container(self, prose: np.ndarray, headlines: list[int]) -> Element:
        scores = Counter()
        weights = {}
        dense_lines = np.flatnonzero(prose).tolist()
        for i in dense_lines:
            container = self._containers[i]
            scores[container] += prose[i] * (
                _ARTICLE_WEIGHT if self._articles[container] else 1
            )
        for headline in headlines:
            if (next_index := bisect_right(dense_lines, headline)) < len(dense_lines):
                container = self._containers[dense_lines[next_index]]
                has_headline = container.first <= headline
                weights[container] = (
                    _HEADLINE_WEIGHT if has_headline else _AFTER_HEADLINE_WEIGHT
                )
        return max(
            scores, key=lambda container: scores[container] * weights.get(container, 1)
        )

    def _own_lines(
        self, anchor: Element, is_content: np.ndarray, headlines: list[int]
    ) -> list[int]:
        """Return the indices of content lines directly in `anchor`, in its tables, or in siblings
        that have the same template, or the same tag under a shared headline."""
        parent = anchor.parent
        is_root = anchor.tag in _ROOT_TAGS
        has_headline = any(self._containers[i] is parent for i in headlines)
        shares_headline = has_headline and parent.tag not in _ROOT_TAGS

        @cache
        def belongs_to_anchor(container: Element) -> bool:
            if container.tag in _CELL_TAGS and not is_root:
                if anchor.first <= container.first and container.stop <= anchor.stop:
                    return True
            is_sibling = (container.parent, container.tag) == (parent, anchor.tag)
            return _is_same_template(container, anchor) or (
                shares_headline and is_sibling
            )

        return [
            i
            for i in np.flatnonzero(is_content).tolist()
            if belongs_to_anchor(self._containers[i])
        ]

    def _inside(self, blocks: list[Element]) -> np.ndarray:
        depth_deltas = np.zeros(len(self._lines) + 1, np.int64)
        for block in blocks:
            depth_deltas[block.first] += 1
            depth_deltas[block.stop] -= 1
        return depth_deltas.cumsum()[:-1] > 0

    def _in_article(self, block: Element) -> bool:
        article = self._articles[block.parent]
        return article is not None and article.tag == "article"

    @staticmethod
    def _between(line_numbers: list[int], first: int, stop: int) -> list[int]:
        """Return the last of the sorted `line_numbers` in [first, stop) as a list, or []."""
        end = bisect_left(line_numbers, stop)
        return line_numbers[max(bisect_left(line_numbers, first), end - 1) : end]


def _holding(element: Element, line_number: int) -> Element:
    """Return the nearest ancestor-or-self of `element` that starts at or before `line_number`."""
    while element.first > line_number:
        element = element.parent
    return element


def _is_in_text_flow(block: Element) -> bool:
    """Return whether a block is part of its parent's text flow, e.g. a table of one-line cells."""
    if block.tag == "section":
        return not block.classes and block.parent.tag not in _ROOT_TAGS
    return (
        block.tag in PROSE_TAGS
        or block.tag in _TABLE_STRUCTURE_TAGS
        or _is_data_cell(block)
    )


def _is_data_cell(block: Element) -> bool:
    return block.tag in _CELL_TAGS and block.stop - block.first <= 1


def _allows_name_hints(block: Element) -> bool:
    """Return False for table rows and data cells, whose names describe the table, not the page."""
    return block.tag not in _TABLE_STRUCTURE_TAGS[:-1] and not _is_data_cell(block)


def _is_same_template(left: Element, right: Element) -> bool:
    """Return whether two containers are the same element or siblings from the same template."""
    is_paragraph = left.stop - left.first == right.stop - right.first == 1
    is_match = (left.parent, left.tag, left.classes) == (
        right.parent,
        right.tag,
        right.classes,
    )
    return left is right or (is_match and (bool(right.classes) or is_paragraph))
