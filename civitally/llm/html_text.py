"""Extract the main text of web pages using composite text density.

The method is that of Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (SIGIR
2011). Each element gets a density (characters per tag, penalised for links) and the sum of its
children's densities. The element with the highest sum is marked as content. The minimum density on
its path to the body is the threshold for searching other subtrees for more content.

Density cannot distinguish a long reader comment or cookie notice from an article, so elements whose
markup identifies them as boilerplate are removed first.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.llm.corpus import coalesce_to_empty
from civitally.llm.dom import BLOCKS, HEADINGS, Element, parse_page
from civitally.llm.tasks import Rows, map_rows

# Elements that render no body text.
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist dialog iframe noscript object script select style svg template
    textarea title video""".split()
)
# Tags, ARIA roles and words in class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disclaimer disqus footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Class names such as "has-sidebar" describe a layout or a topic, not the element's own purpose.
_MODIFIER_CLASS = re.compile(r"(?<![^\s_-])(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z]+(?![a-z])|[0-9][a-z0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_CONTAINERS = frozenset("article body center div form main section td".split())
_MAX_LINK_DENSITY = 0.8


@dataclass(slots=True)
class DensityStats:
    """Character, tag and link counts and density scores for an element's subtree."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0
    composite: float = 0.0
    child_sum: float = 0.0


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the extracted article ``text`` and ``n_chars`` for each row.

    Null or empty HTML and pages without an article produce empty text. Pages are parsed in full,
    regardless of length or depth. Null ids, null URLs and duplicate rows pass through, other
    columns are ignored, and empty input produces an empty result.
    """

    def extract_partition(rows: Rows) -> Rows:
        for page_id, url, html in rows:
            text = extract_article_text(html)
            yield page_id, url, text, len(text)

    html_df = pages.select(
        "page_id", F.col("url").cast("string"), coalesce_to_empty("html")
    )
    return map_rows(
        html_df,
        extract_partition,
        "page_id bigint, url string, text string, n_chars bigint",
    )


def extract_article_text(html: str) -> str:
    """Return a page's article text, one line per block, with whitespace collapsed."""
    body = parse_page(html)
    _remove_boilerplate(body)
    densities = compute_densities(body)
    lines = (" ".join(block.split()) for block in _extract_text_blocks(body, densities))
    return "\n".join(filter(None, lines))


def compute_densities(body: Element) -> dict[Element, DensityStats]:
    """Return counts and densities for every element, with parents ordered before children."""
    densities = {element: DensityStats() for element in body.subtree()}
    direct_chars = {}
    for element, stats in reversed(densities.items()):
        text_lengths = (
            len(item.strip()) for item in element.content if isinstance(item, str)
        )
        direct_chars[element] = sum(text_lengths)
        stats.chars += direct_chars[element]
        if element.tag == "a" and "href" in element.attributes:
            stats.link_chars, stats.links = stats.chars, stats.links + 1
        if parent_stats := densities.get(element.parent):
            parent_stats.chars += stats.chars
            parent_stats.tags += stats.tags + 1
            parent_stats.link_chars += stats.link_chars
            parent_stats.links += stats.links
    page_link_density = densities[body].link_chars / max(densities[body].chars, 1)
    for element, stats in densities.items():
        stats.composite = _composite_density(stats, page_link_density)
        if parent_stats := densities.get(element.parent):
            parent_stats.child_sum += stats.composite
        if element.tag in _CONTAINERS:
            # Treat text directly inside a container as an additional child paragraph.
            stats.child_sum += _composite_density(
                DensityStats(direct_chars[element]), page_link_density
            )
    return densities


def _composite_density(stats: DensityStats, page_link_density: float) -> float:
    if not stats.chars:
        return 0.0
    tags = max(stats.tags, 1)
    non_link_chars = max(stats.chars - stats.link_chars, 1)
    link_weight = (
        stats.chars / non_link_chars * stats.link_chars
        + page_link_density * stats.chars
    )
    # The +1 terms keep the logarithms positive when there are no links or only one character.
    base = math.log(link_weight + math.e + 1)
    text_to_link_ratio = (
        stats.chars / max(stats.link_chars, 1) * tags / max(stats.links, 1)
    )
    return stats.chars / tags * math.log(text_to_link_ratio + 1, base)


def _remove_boilerplate(body: Element) -> None:
    # Keep elements that wrap the whole article, even if they are marked up as boilerplate.
    elements = body.subtree()
    heading_container = next(
        filter(None, (_find_heading_container(x) for x in elements if x.tag == "h1")),
        body,
    )
    wrappers = {
        x
        for inner in [heading_container, *filter(_is_main, elements)]
        for x in inner.path_up()
    }
    queue = [(body, False)]
    for element, in_article in queue:
        in_article |= element.tag == "article" or (
            element is heading_container and element is not body
        )
        content = []
        for item in element.content:
            if isinstance(item, str) or item in wrappers or not _is_boilerplate(item):
                content.append(item)
            elif in_article and _is_header(item):
                content += _extract_headlines(item)
            elif item.tag in BLOCKS:
                content.append(Element("hr", {}, element))
        element.content = content
        for child in element.children():
            child.parent = element
            queue.append((child, in_article))


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _is_header(element: Element) -> bool:
    matched_words = _BOILERPLATE_WORDS.intersection(_tokenize_names(element))
    return element.tag == "header" or matched_words == {"header"}


def _find_heading_container(heading: Element) -> Element | None:
    """Return the article or multi-paragraph container of a top-level heading, if any."""
    container = next(x for x in heading.parent.path_up() if not _is_header(x))
    n_paragraphs = sum(child.tag == "p" for child in container.children())
    is_article = container.tag == "article" or _is_main(container) or n_paragraphs > 1
    return container if is_article else None


def _extract_headlines(header: Element) -> Iterator[Element]:
    """Yield the headings in an article's header, skipping the byline and date."""
    stack = header.children()[::-1]
    while stack:
        element = stack.pop()
        if element.tag in HEADINGS:
            yield element
        elif _is_header(element) or not _is_boilerplate(element):
            stack += element.children()[::-1]


def _tokenize_names(element: Element) -> list[str]:
    names = (
        f"{element.attributes.get('class') or ''} {element.attributes.get('id') or ''}"
    )
    return [word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))]


def _is_boilerplate(element: Element) -> bool:
    if element.tag in _NON_TEXT_TAGS or element.tag in _BOILERPLATE_TAGS:
        return True
    attributes = element.attributes
    if element.tag in HEADINGS and _is_header(element):
        return False
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        or not _BOILERPLATE_WORDS.isdisjoint(_tokenize_names(element))
    )


def _select_content_elements(
    body: Element, densities: dict[Element, DensityStats]
) -> set[Element]:
    """Select the densest subtree of the page and of each element that meets the threshold."""
    densest = {element: element for element in densities}
    for element in reversed(densities):
        best, parent = densest[element], element.parent
        if parent and densities[best].child_sum > densities[densest[parent]].child_sum:
            densest[parent] = best
    path = list(densest[body].path_up())
    if not densities[path[0]].child_sum:
        return set()
    threshold = min(densities[element].composite for element in path)
    # Select the enclosing article even if a list, quotation or section inside it is denser.
    article = next((element for element in path if element.tag == "article"), None)
    content = {
        article or next(element for element in path if element.tag in _CONTAINERS)
    }
    queue = [article or next(filter(_is_main, path), body)]
    for element in queue:
        if element not in content and densities[element].composite >= threshold:
            # Treat a single block outside the article as a teaser or notice, regardless of density.
            if sum(densities[x].chars > 0 for x in densest[element].children()) > 1:
                content.add(densest[element])
            queue += element.children()
    return content


def _extract_text_blocks(
    body: Element, densities: dict[Element, DensityStats]
) -> Iterator[str]:
    """Yield the text of each content block in document order, skipping link-heavy containers."""
    content = _select_content_elements(body, densities)
    block: list[str] = []
    stack: list[tuple[Element | str | None, bool]] = [(body, False)]
    while stack:
        item, in_content = stack.pop()
        if item is None:
            yield "".join(block)
            block = []
        elif isinstance(item, str):
            if in_content:
                block.append(item)
        elif item.tag == "br":
            block.append(" ")
        else:
            in_content = item in content or (
                in_content and not _is_link_heavy_container(item, densities[item])
            )
            boundary = [(None, in_content)] if item.tag in BLOCKS else []
            stack += [
                *boundary,
                *((child, in_content) for child in reversed(item.content)),
                *boundary,
            ]


def _is_link_heavy_container(element: Element, stats: DensityStats) -> bool:
    is_container = element.tag in ("div", "ol", "section", "table", "ul")
    return is_container and stats.link_chars > _MAX_LINK_DENSITY * stats.chars
