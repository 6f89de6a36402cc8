"""Extract the main text of web pages using line-based text density.

Once markup is stripped, an article is a dense run of long lines, while boilerplate is short, link-heavy
or isolated. Line lengths are summed over a sliding window, and the page is split into regions wherever
the sum drops to zero. The main text is selected from the regions whose peak sum reaches a threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from vaultwright.llm.page_lines import Element, Line, extract_page_lines
from vaultwright.llm.workers import compute_fields

# Score multiplier for a region containing the title, to favor the article over other dense regions.
_TITLE_MULTIPLIER = 3


class _Region(NamedTuple):
    """Lines between two zero-density gaps, with their peak window sum, total length and longest line's container."""

    lines: list[Line]
    peak: int
    length: int
    box: Element


@dataclass(frozen=True)
class LineBlocks:
    """``window`` lines are summed at a time. A surge is a sum of ``surge_length`` characters, or of
    ``surge_share`` of the page's highest sum if that is less, so that a short article has one too.
    """

    window: int = 3
    surge_length: int = 200
    surge_share: float = 0.3

    def main_text(self, html: str) -> str:
        regions = list(
            self._regions(
                *self._distribution(self._candidates(extract_page_lines(html)))
            )
        )
        if not regions:
            return ""
        threshold = min(
            self.surge_length, self.surge_share * max(region.peak for region in regions)
        )
        main_region = max(
            (region for region in regions if region.peak >= threshold),
            key=_score_region,
        )
        # Ads can split an article, so include regions in matching containers. Reader comments use different ones.
        article_regions = (
            region
            for region in regions
            if region.box is main_region.box
            or (
                region.box.look == main_region.box.look
                and (region.peak >= threshold or region.box.tag == "section")
            )
        )
        return "\n".join(
            line.text for region in article_regions for line in region.lines
        )

    def _candidates(self, lines: list[Line]) -> list[Line]:
        """Return the lines in article elements, falling back to the main element and then to all lines.

        Teasers often use article elements too, so the semantic markup is overridden if the title is
        outside it, in a region that reaches ``surge_length`` and is longer than any region inside.
        """
        semantic_lines = [line for line in lines if line.box.article] or [
            line for line in lines if line.box.in_main
        ]
        if not semantic_lines or any(line.is_title for line in semantic_lines):
            return semantic_lines or lines
        max_length = max(
            (
                region.length
                for region in self._regions(*self._distribution(semantic_lines))
            ),
            default=0,
        )
        semantic_containers = {line.box for line in semantic_lines}
        other_lines = [line for line in lines if line.box not in semantic_containers]
        should_override = any(
            _has_title(region)
            and region.peak >= self.surge_length
            and region.length > max_length
            for region in self._regions(*self._distribution(lines))
            if semantic_containers.isdisjoint(line.box for line in region.lines)
        )
        return other_lines if should_override else semantic_lines

    def _distribution(self, lines: list[Line]) -> tuple[list[Line | None], list[int]]:
        """Return the lines and their lengths, padded with blank lines where the markup separates blocks.

        Outside an article element, a non-title line that is mostly link text has length zero.
        """
        padded_lines, lengths = [], []
        for prev_line, line in pairwise([None, *lines]):
            num_blanks = self._blanks_between(prev_line, line) if prev_line else 0
            padded_lines += [None] * num_blanks + [line]
            lengths += [0] * num_blanks + [
                max(
                    len(line.text) - 2 * line.linked,
                    bool(line.box.article or line.is_title),
                )
            ]
        return padded_lines, lengths

    def _blanks_between(self, prev_line: Line, line: Line) -> int:
        """Return the number of blank lines to insert between two lines.

        Closing one container and opening another splits the region, unless they only act as paragraphs.
        """
        if line.box.article or prev_line.box.article:
            return 0 if line.box.article is prev_line.box.article else self.window
        are_matching_siblings = (
            line.box.parent is prev_line.box.parent
            and line.box.look == prev_line.box.look
        )
        if (prev_line.is_title and not prev_line.linked) or (
            are_matching_siblings and line.box.lines == prev_line.box.lines == 1
        ):
            return 0
        return self.window if line.gap > 1 else line.gap

    def _regions(
        self, lines: list[Line | None], lengths: list[int]
    ) -> Iterator[_Region]:
        """Yield regions of nonzero density, including leading lines below the threshold to preserve short titles."""
        prefix_sums = [0, *accumulate(lengths)]
        window_sums = [
            prefix_sums[min(i + self.window, len(lines))] - prefix_sums[i]
            for i in range(len(lines))
        ]
        for has_text, indices in groupby(
            range(len(lines)), key=lambda i: window_sums[i] > 0
        ):
            if has_text:
                nonzero_indices = [i for i in indices if lengths[i]]
                span = slice(nonzero_indices[0], nonzero_indices[-1] + 1)
                longest = lines[max(nonzero_indices, key=lengths.__getitem__)]
                yield _Region(
                    list(filter(None, lines[span])),
                    max(window_sums[span]),
                    sum(lengths[span]),
                    longest.box,
                )


def _has_title(region: _Region) -> bool:
    return any(line.is_title for line in region.lines)


def _score_region(region: _Region) -> int:
    return region.length * (_TITLE_MULTIPLIER if _has_title(region) else 1)


def extract_main_text(
    pages: DataFrame, line_blocks: LineBlocks = LineBlocks(), html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's article, excluding menus, headers, footers, sidebars,
    notices, ads, forms, scripts, styles and reader comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null, empty and boilerplate-only pages produce an empty string.
    If regions tie on score, the first is selected as the article. No shuffle is required.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[line_blocks.main_text(html) for html in html_batch.to_pylist()]]

    return compute_fields(pages, html_col, extract_batch, "text string")
