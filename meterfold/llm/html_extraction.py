"""Extract the main text of web pages by scoring each page's element tree.

Paragraphs are scored by length and comma count, and the scores propagate to their ancestors. Each
container's score is discounted by its link density. The top-scoring container is kept, along with
any siblings that continue the article. Pages are processed independently, so there is no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from meterfold.llm.documents import readable
from meterfold.llm.html_tree import (
    HEADINGS,
    PARAGRAPHS,
    SUBHEADINGS,
    Block,
    Element,
    parse_page,
)
from meterfold.llm.tasks import apply_in_slices

# The Latin, Arabic, ideographic and full-width commas.
_COMMAS = ",،、，"


@dataclass(frozen=True)
class ScoringConfig:
    """Weights and thresholds for selecting the main text.

    A paragraph scores one point for reaching ``paragraph_chars``, one per comma and one per
    ``chars_per_point``. Its ancestors receive those points weighted by ``ancestor_shares``, nearest
    first. There are two content signals: a content tag or class, and a headline accompanied by at
    least ``article_chars`` other characters. Each signal adds ``content_bonus`` to a container's
    score and then multiplies it by ``content_factor``. To qualify by score, a sibling needs
    ``sibling_share`` of the best container's points. Text above ``max_link_density`` is treated
    as a menu.
    """

    paragraph_chars: int = 25
    chars_per_point: int = 100
    ancestor_shares: tuple[float, ...] = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
    article_chars: int = 80
    content_bonus: float = 5.0
    content_factor: float = 2.0
    sibling_share: float = 0.2
    max_link_density: float = 0.5

    def main_text(self, html: str) -> str:
        """Return the text blocks of one page's article, joined by spaces."""
        elements, blocks = parse_page(html)
        self._pass_points_up(elements, blocks)
        best = max(elements, key=self._score)
        if not self._score(best):
            return ""
        selected = self._with_siblings(_find_article_root(best), best.points, elements)
        for element in elements:
            if element.parent in selected:
                selected.add(element)
        content = [
            block
            for block in blocks
            if block.element in selected and not self._is_menu(block)
        ]
        return " ".join(block.text for block in _drop_orphan_subheadings(content))

    def _pass_points_up(self, elements: list[Element], blocks: list[Block]) -> None:
        for block in blocks:
            chars, element = len(block.text), block.element
            element.chars += chars
            element.link_chars += block.link_chars
            commas = sum(map(block.text.count, _COMMAS))
            points = (
                min(chars / self.paragraph_chars, 1)
                + commas
                + chars / self.chars_per_point
            )
            container = element.parent if element.tag in PARAGRAPHS else element
            for share in self.ancestor_shares:
                if container is not None:
                    container.points += share * points
                    container = container.parent
        for element in reversed(elements[1:]):
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.frame_chars += element.frame_chars
        headlines = (
            node
            for node in elements
            if node.tag == "h1" and node.chars > 2 * node.link_chars
        )
        for parent, chars in {
            headline.parent: headline.chars for headline in headlines
        }.items():
            if parent.content_signs or parent.chars - chars >= self.article_chars:
                parent.content_signs += parent.tag not in ("", "body")

    def _score(self, element: Element) -> float:
        points = element.points
        for _ in range(element.content_signs if points else 0):
            points = (points + self.content_bonus) * self.content_factor
        return points * (1 - _link_density(element))

    def _with_siblings(
        self, best: Element, best_points: float, elements: list[Element]
    ) -> set[Element]:
        """Return the best container, siblings that continue it and headings directly above them."""
        selected, next_is_selected = set(), False
        for sibling in reversed(elements):
            if sibling.parent is best.parent and sibling.chars:
                if sibling.tag not in HEADINGS:
                    next_is_selected = sibling is best or self._continues(
                        sibling, best, best_points
                    )
                if next_is_selected:
                    selected.add(sibling)
        return selected

    def _continues(self, sibling: Element, best: Element, best_points: float) -> bool:
        """Return whether ``sibling`` continues the article in ``best``.

        If ``best`` has content signals, a sibling container without any cannot qualify by score
        or length.
        """
        is_prose = _link_density(sibling) < self.max_link_density / 2
        if sibling.tag in PARAGRAPHS:
            return is_prose and best.tag not in ("article", "main")
        is_similar = is_prose and (sibling.tag, sibling.classes) == (
            best.tag,
            best.classes,
        )
        if is_similar and (best.classes or best.tag == "section"):
            return True
        if best.content_signs and not sibling.content_signs:
            return False
        meets_threshold = (
            is_prose and sibling.points >= self.sibling_share * best_points
        )
        return meets_threshold or (is_similar and sibling.chars >= self.article_chars)

    def _is_menu(self, block: Block) -> bool:
        """Return whether a block is a menu entry, based on link density.

        A link-heavy paragraph or table cell counts only if its parent is also link-heavy.
        """
        element = block.element
        if block.link_chars <= self.max_link_density * len(block.text):
            return False
        if element.tag in PARAGRAPHS or element.tag in ("td", "th"):
            return _link_density(element.parent) > self.max_link_density
        return True


def extract_main_text(
    pages: DataFrame, scoring: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Add a ``text`` column with the article from each row's ``html``, without boilerplate.

    Character references are decoded, whitespace is collapsed and blocks are joined by one space.
    Pages that are null, empty or have no article produce an empty string. Pages of any length or
    depth are parsed in full, even with malformed markup, and ties go to the first container. Rows
    are processed independently, including duplicates. Other columns pass through, but an existing
    ``text`` is replaced. Empty input produces empty output.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(list(map(scoring.main_text, htmls.to_pylist())), pa.string())

    return pages.withColumn(
        "text", apply_in_slices(extract_batch, "string", readable("html"))
    )


def _link_density(element: Element) -> float:
    return element.link_chars / element.chars if element.chars else 0.0


def _drop_orphan_subheadings(blocks: list[Block]) -> Iterator[Block]:
    """Drop subheadings left over after their container's links, comments or fields are removed."""
    prose_elements = set()
    for block in blocks:
        element = None if block.element.tag in SUBHEADINGS else block.element
        while element is not None and element not in prose_elements:
            prose_elements.add(element)
            element = element.parent
    for block in blocks:
        container = (
            block.element.parent if block.element.tag in SUBHEADINGS else block.element
        )
        if (
            container in prose_elements
            or container.link_chars + container.frame_chars <= 2 * len(block.text)
        ):
            yield block


def _find_article_root(container: Element) -> Element:
    """Return the enclosing ``article``, or else the outermost wrapper that adds no text."""
    ancestor = container
    while ancestor is not None and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor is not None:
        return ancestor
    while (
        not container.content_signs
        and container.parent is not None
        and container.parent.chars == container.chars
    ):
        container = container.parent
    return container
