"""Extract the main text of web pages using composite text density.

The method follows Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). An element's density is
its characters per tag, penalised by its link ratio. The main text is in the element whose children have the largest
density sum. The minimum density on the path from that element to the body is the threshold that other regions with
similar markup must reach to count as content.

Density alone can't distinguish an article from a long comment or notice. Elements marked up as boilerplate or
structured like a comment thread therefore count as link text and are excluded from the output. If a page explicitly
marks its main content, that markup takes precedence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.dom import HEADING_TAGS, INLINE_TAGS, Element, parse
from tillhouse.llm.furniture import (
    is_article,
    is_boilerplate,
    is_main,
    is_hidden,
    owns_header,
)
from tillhouse.llm.words import to_valid_utf8

# Tags used within body text. The main content region is always their container, never one of these elements alone.
TEXT_TAGS = INLINE_TAGS.union(
    HEADING_TAGS,
    "blockquote br dd dl dt figcaption figure li ol p pre table tbody tfoot thead tr ul".split(),
)

# An additional unnamed region needs this fraction of the best region's density sum, which filters out isolated notices.
MIN_REGION_RATIO = 0.5
MAX_BYLINE_CHARS = 60


@dataclass(slots=True)
class ElementStats:
    """Counts, flags and derived density scores for an element's subtree."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    links: int = 0
    has_title: bool = False
    has_main: bool = False
    is_left_out: bool = False
    density: float = 0.0
    density_sum: float = 0.0


def extract_main_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add a column with each page's main text: one block per line, in document order, with whitespace collapsed.

    Character references are decoded. Pages are parsed in full, even if very long, deeply nested or malformed. Null HTML
    or a page without main text gives an empty string, and density ties go to the first element. Rows are processed
    independently, without a shuffle. Other columns are preserved, but an existing `output_col` is overwritten.
    """

    @arrow_udf("string")
    def main_text_udf(sources: pa.Array) -> pa.Array:
        return pa.array([main_text(source.as_py()) for source in sources], pa.string())

    return pages.withColumn(output_col, main_text_udf(to_valid_utf8(html_col)))


def main_text(html: str) -> str:
    elements = parse(html.removeprefix("\N{BYTE ORDER MARK}"))
    all_stats = compute_element_stats(elements)
    blocks = (
        block
        for region in _find_content_regions(elements, all_stats)
        for block in _iter_text_blocks(region, all_stats)
    )
    return "\n".join(
        block for block in map(_collapse_whitespace, blocks) if block.strip()
    )


def composite_density(stats: ElementStats, body_stats: ElementStats) -> float:
    """Return characters per tag, times a log factor that grows with fewer links in the element and more on the page."""
    non_link_chars = stats.chars - stats.link_chars
    tags = max(stats.tags, 1)
    if not non_link_chars:
        return 0.0
    link_penalty = (
        stats.chars / non_link_chars * stats.link_chars
        + max(body_stats.link_chars, 1) / body_stats.chars * stats.chars
    )
    inverse_link_ratio = (
        stats.chars / max(stats.link_chars, 1) * tags / max(stats.link_tags, 1)
    )
    return (
        stats.chars
        / tags
        * math.log(inverse_link_ratio, math.log(link_penalty + math.e))
    )


def compute_element_stats(elements: list[Element]) -> list[ElementStats]:
    """Return the statistics of every element, in the same order as `elements`."""
    all_stats = _compute_subtree_counts(elements)
    for element, stats in zip(elements, all_stats):
        stats.is_left_out |= (
            bool(element.parent) and all_stats[element.parent.place].is_left_out
        )
        if stats.is_left_out or stats.chars == stats.link_chars:
            continue
        stats.density = composite_density(stats, all_stats[0])
        if element.parent:
            all_stats[element.parent.place].density_sum += stats.density
        if element.tag not in TEXT_TAGS:
            text_node_stats = (
                ElementStats(chars=len(text.strip()))
                for text in element.content
                if isinstance(text, str)
            )
            stats.density_sum += sum(
                composite_density(node_stats, all_stats[0])
                for node_stats in text_node_stats
            )
    return all_stats


def _compute_subtree_counts(elements: list[Element]) -> list[ElementStats]:
    """Propagate flags down in a forward pass and sum counts up in a backward pass, as parents precede children."""
    all_stats = [ElementStats() for _ in elements]
    keep_header = [False] * len(elements)
    for element, stats in zip(elements, all_stats):
        parent_idx = element.parent.place if element.parent else 0
        keep_header[element.place] = keep_header[parent_idx] or owns_header(element)
        stats.is_left_out = all_stats[parent_idx].is_left_out or is_hidden(element)
        if not stats.is_left_out:
            stats.chars = sum(
                len(text.strip()) for text in element.content if isinstance(text, str)
            )
    page_chars = sum(stats.chars for stats in all_stats)
    title_idx = next(
        (node.place for node in elements if node.tag == "h1"), len(elements)
    )
    first_paragraph_idx = next(
        (node.place for node in elements[title_idx:] if node.tag == "p"), len(elements)
    )

    for element in reversed(elements[1:]):
        stats, parent_stats = all_stats[element.place], all_stats[element.parent.place]
        if stats.is_left_out:
            continue
        stats.has_main |= is_main(element) or is_article(element) and stats.has_title
        # An element that wraps the page's main content is never boilerplate, regardless of its name.
        wraps_page = (
            stats.has_main
            or stats.has_title
            and 2 * stats.chars > page_chars
            and element.tag != "header"
        )
        is_thread = (
            element.place > first_paragraph_idx
            and stats.tags > 4
            and _is_comment_thread(element, all_stats)
        )
        stats.is_left_out = not wraps_page and (
            is_thread or is_boilerplate(element, keep_header[element.place])
        )
        if stats.is_left_out or element.tag == "a" and "href" in element.attributes:
            stats.link_chars, stats.link_tags, stats.links = (
                stats.chars,
                stats.tags + 1,
                int(not stats.is_left_out),
            )
        parent_stats.chars += stats.chars
        parent_stats.link_chars += stats.link_chars
        parent_stats.tags += stats.tags + 1
        parent_stats.link_tags += stats.link_tags
        parent_stats.links += stats.links
        parent_stats.has_title |= not stats.is_left_out and (
            stats.has_title or element.tag == "h1"
        )
        parent_stats.has_main |= stats.has_main and stats.chars > stats.link_chars
    return all_stats


def _find_content_regions(
    elements: list[Element], all_stats: list[ElementStats]
) -> list[Element]:
    """Return the subtrees that contain the main text, in document order."""
    # If the page marks its main content, the best element must be inside it.
    in_main = [not all_stats[0].has_main] * len(elements)
    # An element's region is its enclosing article, or else its nearest ancestor-or-self outside TEXT_TAGS.
    regions = list(elements)
    for element in elements[1:]:
        is_marked_main = all_stats[element.place].has_main and (
            is_main(element) or is_article(element)
        )
        in_main[element.place] = in_main[element.parent.place] or is_marked_main
        parent_region = regions[element.parent.place]
        if not is_article(element) and (
            is_article(parent_region) or element.tag in TEXT_TAGS
        ):
            regions[element.place] = parent_region

    def rank_key(element: Element) -> tuple:
        return (
            in_main[element.place],
            all_stats[element.place].density_sum,
            -element.place,
        )

    densest = list(elements)
    for element in reversed(elements[1:]):
        densest[element.parent.place] = max(
            densest[element.parent.place], densest[element.place], key=rank_key
        )
    threshold = min(all_stats[element.place].density for element in _path(densest[0]))
    best_region = regions[densest[0].place]

    def matches_best_region(element: Element) -> bool:
        """Check that the element's region has the best region's markup, and its name or a comparable density sum."""
        region = regions[element.place]
        has_same_markup = (
            _element_signature(region) == _element_signature(best_region)
            and region.depth == best_region.depth
        )
        is_named = (
            region.tag == "section"
            or "class" in region.attributes
            and not is_article(region)
        )
        is_dense = (
            all_stats[element.place].density_sum
            >= MIN_REGION_RATIO * all_stats[densest[0].place].density_sum
        )
        return in_main[region.place] and has_same_markup and (is_named or is_dense)

    selected = {
        _expand_region(best_region, all_stats),
        *_find_titles(best_region, elements, all_stats),
    }
    idx = 1
    while idx < len(elements):
        is_content = all_stats[idx].density >= threshold
        if is_content and matches_best_region(densest[idx]):
            selected.add(regions[densest[idx].place])
        idx = idx + 1 if is_content else elements[idx].end

    outermost: list[Element] = []
    for region in sorted(selected, key=lambda node: node.place):
        if not outermost or region.place >= outermost[-1].end:
            outermost.append(region)
    return outermost


def _expand_region(region: Element, all_stats: list[ElementStats]) -> Element:
    """Expand a region to its parent if that contains the title and otherwise only text and matching containers."""
    parent = region.parent
    if (
        parent is None
        or parent.parent is None
        or is_article(region)
        or region.tag in TEXT_TAGS
    ):
        return region
    content_children = [
        child
        for child in _children_with_text(parent, all_stats)
        if all_stats[child.place].density
    ]
    signatures = {
        _element_signature(child)
        for child in content_children
        if child.tag not in TEXT_TAGS
    }
    has_own_title = any(child.tag == "h1" for child in content_children)
    return (
        parent
        if has_own_title and signatures == {_element_signature(region)}
        else region
    )


def _find_titles(
    best_region: Element, elements: list[Element], all_stats: list[ElementStats]
) -> list[Element]:
    """Return the nearest preceding `h1` in a list, unless the region is an article or has its own title."""
    if all_stats[best_region.place].has_title or is_article(best_region):
        return []
    return [
        node
        for node in elements[: best_region.place]
        if node.tag == "h1" and all_stats[node.place].density
    ][-1:]


def _iter_text_blocks(region: Element, all_stats: list[ElementStats]) -> Iterator[str]:
    fragments: list[str] = []
    stack: list[Element | str | None] = [None, region]
    while stack:
        item = stack.pop()
        if item is None:
            yield "".join(fragments)
            fragments.clear()
        elif isinstance(item, str):
            fragments.append(item)
        else:
            children = (
                []
                if all_stats[item.place].is_left_out or _is_link_list(item, all_stats)
                else reversed(item.content)
            )
            stack += children if item.tag in INLINE_TAGS else [None, *children, None]


def _collapse_whitespace(text: str) -> str:
    """Collapse only ASCII whitespace, as HTML does, so non-breaking spaces are preserved."""
    return b" ".join(text.encode().split()).decode()


def _path(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _children_with_text(
    element: Element, all_stats: list[ElementStats]
) -> list[Element]:
    """Return the child elements that contain visible text."""
    return [
        item
        for item in element.content
        if isinstance(item, Element) and all_stats[item.place].chars
    ]


def _element_signature(element: Element) -> tuple:
    return element.tag, element.attributes.get("class")


def _is_comment_thread(element: Element, all_stats: list[ElementStats]) -> bool:
    """Detect an unlabelled comment thread: only containers with the same markup, each with text and a short byline."""

    def has_byline(container: Element) -> bool:
        children = _children_with_text(container, all_stats)
        candidates = (
            child
            for child in children[:1] + children[-1:]
            if child.tag != "p" and child.tag not in HEADING_TAGS
        )
        return len(children) > 1 and any(
            all_stats[child.place].chars <= MAX_BYLINE_CHARS for child in candidates
        )

    containers = [
        child
        for child in _children_with_text(element, all_stats)
        if child.tag not in HEADING_TAGS
    ]
    has_repeated_markup = (
        len(containers) > 1
        and containers[0].tag in ("div", "article")
        and len(set(map(_element_signature, containers))) == 1
    )
    return (
        has_repeated_markup
        and not all_stats[element.place].has_title
        and all(map(has_byline, containers))
    )


def _is_link_list(element: Element, all_stats: list[ElementStats]) -> bool:
    """Detect an unlabelled menu: a container or list with several links and almost no other text."""
    stats = all_stats[element.place]
    is_container = element.tag in ("div", "ul", "ol", "section")
    return (
        is_container
        and stats.links > 2
        and stats.chars - stats.link_chars <= stats.links
    )
