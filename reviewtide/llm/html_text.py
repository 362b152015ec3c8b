"""Main content extraction from web pages, based on line-block text density.

With its markup stripped, a page is a sequence of mostly blank lines. The article is a long run of dense lines,
while boilerplate appears as short fragments. Line lengths are summed over a sliding window. A *run* of lines ends
where that sum drops to zero, and has a *surge* if the sum reaches a given fraction of the page's maximum. The
extracted text spans from the article's first run to the end of its last.

Source line breaks are meaningless in minified pages, so lines are synthesized here: one per text block, plus blank
lines for the layout between blocks. Length alone cannot distinguish an advert or a user comment from a paragraph,
so each line is weighted by its block's markup. These weights never zero out a line: an element that contains the
page's main surge is treated as the article regardless of its name.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.llm.markup import Block, Element, Page
from reviewtide.llm.tasks import map_texts
from reviewtide.operators.layout import repartition_small_input

WINDOW_LINES = 3
SURGE_RATIO = 0.25

# Line lengths are capped at this many characters. Titles always count as this length.
_FULL_LINE_LENGTH = 400

# Weights applied to a line's length, depending on its markup.
_IN_LANDMARK = 4
_DOUBTFUL = 0.5
_OUTSIDE_PROSE = 0.25
_IN_FURNITURE = 0.1
_LINKED = 0.25

# Minimum size of a titled run, relative to the page's largest run, to count as the article and not a site tagline.
_TITLED_SURGE_RATIO = 1 / 16


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, and its length ``n_chars``. See ``main_text``.

    All rows and other columns are preserved; existing ``text`` and ``n_chars`` columns are replaced. A page that
    is null, empty or has no article gives an empty text. Long or malformed pages are processed in full. Extraction
    is deterministic: when surges tie, the first starts the article. Empty input gives empty output.
    """

    def extract_batch(sources: list[bytes]) -> pa.Array:
        return pa.array(
            [main_text(source.decode(errors="replace")) for source in sources],
            pa.string(),
        )

    texts = repartition_small_input(pages).withColumn(
        "text", map_texts(pages.sparkSession, extract_batch, "string", "html")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def main_text(source: str) -> str:
    """Return the article's text blocks, from its first run to its last, separated by blank lines.

    Character references are decoded, and consecutive whitespace within a block is collapsed to a single space.
    """
    page = Page(source)
    lines = _blocks_to_lines(page.blocks)
    runs = _find_line_runs(lines)
    if not runs:
        return ""
    first = _select_first_content_run([run for run in runs if run.surges])
    if _is_only_boilerplate(page, first):
        return ""

    body = first.body
    body_runs = [
        run
        for run in runs
        if run is first
        or _is_body_continuation(run, body, is_later=run.begin > first.begin)
    ]
    blocks = [
        line
        for line in lines[body_runs[0].begin : body_runs[-1].end]
        if line and _belongs_to_body(line.element, body)
    ]
    preceding_title_runs = [
        run
        for run in runs
        if run.titles and 0 <= body_runs[0].begin - run.end <= 3 * WINDOW_LINES
    ]
    if preceding_title_runs and not any(run.titles for run in body_runs):
        blocks = [
            title
            for title in preceding_title_runs[-1].titles
            if _belongs_to_body(title.element, body)
        ] + blocks
    return "\n\n".join(block.text for block in blocks)


def window_sums(lengths: list[float]) -> list[float]:
    """Return the trailing window sum at each line, including the partial windows that extend past the last line."""
    return [
        sum(lengths[max(end - WINDOW_LINES, 0) : end])
        for end in range(1, len(lengths) + WINDOW_LINES)
    ]


@dataclass(frozen=True)
class _LineRun:
    """The lines in ``[begin, end)``, their non-zero weighted lengths, and whether they reach the surge threshold."""

    begin: int
    end: int
    lengths: dict[Block, float]
    surges: bool

    @cached_property
    def titles(self) -> list[Block]:
        return [line for line in self.lengths if line.element.in_title]

    @cached_property
    def mass(self) -> float:
        return sum(
            length for line, length in self.lengths.items() if not line.element.in_title
        )

    @cached_property
    def body(self) -> Element:
        return max(
            self.lengths,
            key=lambda line: (not line.element.in_title, self.lengths[line]),
        ).element


def _blocks_to_lines(blocks: list[Block]) -> list[Block | None]:
    """Convert blocks to lines, adding a blank line per layout tag.

    A change of layout, prose container or boilerplate element adds a full window of blank lines.
    """
    lines: list[Block | None] = []
    for prev_block, block in zip([None, *blocks], blocks):
        prev = (prev_block or block).element
        current = block.element
        is_prose_boundary = prev.container is not current.container and (
            prev.in_prose or current.in_prose
        )
        is_break = (
            is_prose_boundary
            or prev.layout != current.layout
            or prev.furniture is not current.furniture
        )
        lines += [
            *[None] * (WINDOW_LINES if is_break else min(block.gap, WINDOW_LINES)),
            block,
        ]
    return lines


def _length(line: Block) -> float:
    """Return the line's weighted length. Link text is down-weighted in paragraphs and ignored elsewhere (menus)."""
    element = line.element
    link_length = min(line.linked, len(line.text))
    length = min(
        len(line.text) - link_length + link_length * _LINKED * element.in_paragraph,
        _FULL_LINE_LENGTH,
    )
    length = _FULL_LINE_LENGTH if element.in_title else length
    length *= _IN_LANDMARK if element.in_landmark else 1
    length *= _DOUBTFUL if element.doubtful else 1
    length *= 1 if element.in_prose else _OUTSIDE_PROSE
    return length * _IN_FURNITURE**element.furniture_depth


def _find_line_runs(lines: list[Block | None]) -> list[_LineRun]:
    lengths = [_length(line) if line else 0 for line in lines]
    windows, runs = window_sums(lengths), []
    threshold = SURGE_RATIO * max(windows)
    for has_text, indices in groupby(
        range(len(windows)), lambda index: windows[index] > 0
    ):
        if has_text:
            begin, *_, last = indices
            end = last - WINDOW_LINES + 2
            line_lengths = {
                line: length
                for line, length in zip(lines[begin:end], lengths[begin:end])
                if length
            }
            runs.append(
                _LineRun(
                    begin,
                    end,
                    line_lengths,
                    max(windows[begin : last + 1]) >= threshold,
                )
            )
    return runs


def _select_first_content_run(surge_runs: list[_LineRun]) -> _LineRun:
    """Select the run that starts the article.

    Prefer the largest titled run if it has enough body text, then the first large run after that title, and
    otherwise the first large run on the page.
    """
    max_mass = max(run.mass for run in surge_runs)
    titled_run = max(
        (run for run in surge_runs if run.titles),
        key=lambda run: run.mass,
        default=None,
    )
    if titled_run and titled_run.mass >= _TITLED_SURGE_RATIO * max_mass:
        return titled_run
    large_runs = [run for run in surge_runs if run.mass >= SURGE_RATIO * max_mass]
    return next(
        (run for run in large_runs if titled_run and run.begin > titled_run.begin),
        large_runs[0],
    )


def _is_only_boilerplate(page: Page, first: _LineRun) -> bool:
    """Check whether the best run is a boilerplate fragment, or is boilerplate or non-prose beside an empty article."""
    body = first.body
    is_fragment = (
        not (first.titles and first.mass)
        and first.mass < _IN_FURNITURE * _FULL_LINE_LENGTH
    )
    if body.furniture and is_fragment:
        return True
    has_article = any(element.is_article for element in page.elements)
    is_article_empty = has_article and not any(
        block.element.article for block in page.blocks
    )
    return is_article_empty and (body.furniture is not None or not body.in_prose)


def _is_body_continuation(run: _LineRun, body: Element, is_later: bool) -> bool:
    """Check whether ``run`` continues the text containing ``body`` across a gap, such as one left by an advert."""
    candidate = run.body
    if not _belongs_to_body(candidate, body):
        return False
    is_similar = (candidate.layout, candidate.in_prose) == (body.layout, body.in_prose)
    if body.article:
        return candidate.article is body.article and (
            run.surges or candidate.in_prose or is_similar
        )
    container = body.container
    if candidate.container is container or run.surges and is_similar and is_later:
        return True
    if not candidate.in_prose or container.is_page:
        return False
    is_sibling = is_similar and candidate.container.parent is container.parent
    return (
        container.holds(candidate)
        or is_sibling
        and (container.name == "section" or not container.parent.is_page)
    )


def _belongs_to_body(element: Element, body: Element) -> bool:
    """Check whether an element within the article's line range is part of the main text.

    Boilerplate hints on an ancestor that also contains ``body`` are uninformative, so they are ignored.
    """
    if element.furniture and not element.furniture.holds(body):
        return False
    if element.in_prose:
        return True
    if element.doubtful and not element.doubtful.holds(body):
        return False
    is_similar = element.layout == body.layout and not body.in_prose
    return is_similar or element.container is body.container or body.article is not None
