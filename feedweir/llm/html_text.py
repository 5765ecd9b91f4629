"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line is scored by its text-to-tag ratio, excluding link text and boilerplate. Gaussian
smoothing raises the score of a short line among long ones and lowers that of a long line among
menus. Two-means clustering then gives a per-page content threshold. Lines above the threshold are
used to score layout regions, and the best region is extracted, including its short lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedweir.llm.html_lines import HEADING_TAGS, PROSE_TAGS, Element, Line, parse_page
from feedweir.llm.texts import TextArray, map_texts, lengths_to_offsets

# Weight multiplier for text that is marked up as an article or as main content.
_SEMANTIC_TAG_WEIGHT = 8

# Maximum distance in lines from the headline to the article body, allowing for a byline and date.
_MAX_HEADLINE_DISTANCE = 4

# Score multiplier for a region just below the headline, applied again in the headline's container.
_HEADLINE_WEIGHT = 3


class _LayoutRegion(NamedTuple):
    """A line's layout ``container``, and the tag and classes of its wrapper (``box``), if any."""

    container: Element
    box: tuple[str, str] | None = None

    @property
    def shape(self) -> tuple[Element | None, str, str]:
        """The (parent, tag, classes) signature that article sections share regardless of size."""
        container, wrapper = self
        return (
            (container, *wrapper)
            if wrapper
            else (container.parent, container.tag, container.classes)
        )


def extract_main_text(
    pages: DataFrame, html: str = "html", output: str = "text", sigma: float = 1.0
) -> DataFrame:
    """Add an ``output`` column with the article text of the full ``html``, one block per line.

    Character references are decoded, and whitespace within a block is collapsed. A single ``<br>``
    counts as whitespace and two in a row end a block. ``sigma`` is the smoothing width in lines.
    Null or empty pages, and pages with only links and boilerplate, produce an empty string. Rows
    are processed independently, and an existing ``output`` column is replaced.
    """

    def extract_batch(batch: TextArray) -> pa.Array:
        sources = (batch[row].decode(errors="replace") for row in range(len(batch)))
        return pa.array(
            [extract_article(source, sigma) for source in sources], pa.string()
        )

    return pages.withColumn(output, map_texts(html, extract_batch, "string"))


def extract_article(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single HTML page."""
    title, lines = parse_page(html)
    weights = np.array(
        [len(line.text(links=False)) * _get_block_weight(line.block) for line in lines]
    )
    if not weights.any():
        return ""
    # Use a log scale so that one very long paragraph does not form its own cluster.
    density = gaussian_smooth(
        np.log1p(weights / [max(line.tags, 1) for line in lines]), sigma
    )
    threshold = min(compute_content_threshold(density), density[weights > 0].max())
    scorer = _RegionScorer(
        lines, np.where(density >= threshold, weights, 0), _headline(title, lines)
    )
    return "\n".join(filter(None, (lines[index].text() for index in scorer.article())))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve ``values`` with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def compute_content_threshold(values: np.ndarray) -> float:
    """Return the optimal two-means boundary for ``values``, with the lower centroid fixed at 0."""
    sums = np.cumsum(np.sort(values)[::-1])
    sizes = np.arange(1, len(values) + 1)
    best_split = np.argmax(sums**2 / sizes)
    return sums[best_split] / sizes[best_split] / 2


def _headline(title: str, lines: Sequence[Line]) -> int | None:
    """Return the line index of the longest heading matching the title, or of the first ``h1``."""
    texts = {
        i: line.text() for i, line in enumerate(lines) if line.block.tag in HEADING_TAGS
    }
    headings = {index: text for index, text in texts.items() if text}
    title_matches = [
        i
        for i, text in headings.items()
        if len(title) < 3 * len(text) and text in title
    ]
    first_h1 = next(
        (index for index in headings if lines[index].block.tag == "h1"), None
    )
    return max(title_matches, key=lambda index: len(headings[index]), default=first_h1)


class _RegionScorer:
    """Scores a page's layout regions by the weights (``votes``) of their high-density lines."""

    def __init__(self, lines: Sequence[Line], votes: np.ndarray, headline: int | None):
        self._lines = lines
        self._headline = headline
        self._places = _places(lines)
        self._is_heading = np.array([line.block.tag in HEADING_TAGS for line in lines])
        self._is_links = np.array([_is_links(line) for line in lines])
        has_text = np.array([bool(line.text()) for line in lines])
        self._is_prose = has_text & ~self._is_heading & ~self._is_links
        self._votes = np.where(self._is_heading, np.minimum(votes, 1), votes).tolist()
        self._members: dict[_LayoutRegion, list[int]] = {}
        for index, region in enumerate(self._places):
            self._members.setdefault(region, []).append(index)

    def article(self) -> list[int]:
        """Return the line indices of the best region and its headline, excluding navigation."""
        best_region = max(self._members, key=self._score)
        first, last = self._extent(best_region)
        prose_cumsum = lengths_to_offsets(self._is_prose)
        links_cumsum = lengths_to_offsets(self._is_links)

        def is_navigation(index: int) -> bool:
            if not self._is_heading[index] or index == self._headline:
                return self._is_links[index]
            parent = self._lines[index].block.parent
            start = parent.first_line
            end = parent.last_line + 1
            return (
                prose_cumsum[start] == prose_cumsum[end]
                and links_cumsum[start] < links_cumsum[end]
            )

        indices = [*self._headline_above(best_region, first), *range(first, last + 1)]
        return [index for index in indices if not is_navigation(index)]

    def _score(self, region: _LayoutRegion) -> int:
        indices = self._members[region]
        votes = sum(self._votes[index] for index in indices)
        if self._headline is None:
            return votes
        first = region.container.first_line
        last = region.container.last_line
        headline_container = self._places[self._headline].container
        in_container = (
            headline_container.first_line <= first
            and last <= headline_container.last_line
        )
        if region.box:
            first = indices[0]
            last = indices[0]
            in_container = self._is_story(region.container)
        has_headline = first - _MAX_HEADLINE_DISTANCE <= self._headline <= last
        return votes * _HEADLINE_WEIGHT ** (has_headline + in_container)

    def _extent(self, best_region: _LayoutRegion) -> tuple[int, int]:
        """Return the first and last line index of ``best_region`` and its related sections."""
        if best_region.container.article:
            return best_region.container.first_line, best_region.container.last_line
        parent, tag, classes = best_region.shape
        is_marked_section = classes or tag == "section"
        is_article = self._is_story(parent)
        selected = list(self._members[best_region])
        for region, indices in self._members.items():
            dense_indices = [
                index
                for index in indices
                if self._is_prose[index] and self._votes[index]
            ]
            if region.shape == best_region.shape:
                is_plain_prose = (
                    self._is_prose[indices].any() and not self._is_links[indices].any()
                )
                selected += (
                    indices
                    if (is_marked_section and dense_indices)
                    or (is_article and is_plain_prose)
                    else []
                )
            elif region == _LayoutRegion(parent) and (best_region.box or is_article):
                selected += indices if best_region.box else dense_indices
        return min(selected), max(selected)

    def _headline_above(self, region: _LayoutRegion, first: int) -> list[int]:
        """Return the page headline's index if just above ``first``, else the parent heading's."""
        if (
            self._headline is not None
            and first - _MAX_HEADLINE_DISTANCE <= self._headline
        ):
            return [self._headline] if self._headline < first else []
        parent = None if region.container.article else region.shape[0]
        has_heading = (
            parent and parent.first_line == first - 1 and self._is_heading[first - 1]
        )
        return [first - 1] if has_heading else []

    def _is_story(self, element: Element | None) -> bool:
        """Return whether ``element`` starts with the headline and spans only part of the page."""
        if (
            self._headline is None
            or element is not self._places[self._headline].container
        ):
            return False
        is_partial_page = element.last_line - element.first_line < len(self._lines) - 1
        return (
            is_partial_page
            and self._headline - element.first_line < _MAX_HEADLINE_DISTANCE
        )


def _places(lines: Sequence[Line]) -> list[_LayoutRegion]:
    """Return each line's region: its article, or else the nearest multi-line layout container."""
    region_cache: dict[Element, _LayoutRegion] = {}
    regions = []
    for line in lines:
        path = []
        element = line.block.article or line.block
        while element not in region_cache and not _is_container(element):
            path.append(element)
            element = element.parent
        has_wrapper = path and path[-1].tag not in PROSE_TAGS
        wrapper = (path[-1].tag, path[-1].classes) if has_wrapper else None
        regions.append(region_cache.get(element) or _LayoutRegion(element, wrapper))
        region_cache.update(dict.fromkeys(path, regions[-1]))
    return regions


def _is_container(element: Element) -> bool:
    if element.article or not element.parent:
        return True
    # A table cell containing several blocks is treated as a layout container.
    is_layout_tag = element.tag not in PROSE_TAGS or element.tag == "td"
    return is_layout_tag and element.last_line > element.first_line


def _get_block_weight(block: Element) -> int:
    return _SEMANTIC_TAG_WEIGHT ** (bool(block.article) + block.in_main)


def _is_links(line: Line) -> bool:
    """Return whether a non-heading line is mostly links. Paragraphs allow a higher link density."""
    if line.block.tag in HEADING_TAGS:
        return False
    min_non_link_ratio = 0.1 if line.block.tag == "p" else 0.3
    return len(line.text(links=False)) < min_non_link_ratio * len(line.text())
