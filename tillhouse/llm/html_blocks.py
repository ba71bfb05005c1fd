"""Parse a web page into text blocks, dropping anything its markup identifies as boilerplate or non-text content."""

from __future__ import annotations

import bisect
import html
import math
import re
import zlib
from collections import Counter
from typing import NamedTuple

# Elements whose content is not page text and may contain anything up to the end tag.
_RAW_TAGS_PATTERN = "script|style|title|textarea|noscript|template|svg|iframe"
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
          | (?P<raw>{_RAW_TAGS_PATTERN})(?=[\s>])[^>]*+(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)
          | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
          | [!?][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w:-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?"""
)
# Auto-generated names such as "x3ad7f" only contain keywords by coincidence.
_GENERATED_NAME_PATTERN = re.compile(
    r"(?<![a-z0-9])[a-z]*+(?:[0-9]++[a-z]|[0-9]{3})[a-z0-9]*+", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tag categories: void, block-level, possible article containers, and implicitly closed by a sibling.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = frozenset("article body div main td".split())
_SIBLING_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_SIBLING_TAGS["tr"] = {"td", "th", "tr"}
# Boilerplate indicators: tags, ARIA roles, and keywords in class names and ids.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright discussion disqus foot footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply respond share sharing
    side sidebar signup social sponsor sponsored subscribe teaser toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Matches comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ |readers?'? )?(comments|responses|kommentare|commentaires|comentarios)\W*\d*\W*|leave a (comment|reply)",
    re.IGNORECASE,
)


class PageBlocks(NamedTuple):
    """A page's text blocks in document order, and whether they are explicitly marked up as an article.

    ``distances`` holds the number of container levels above the headline needed to include each block. All are 0 in
    a marked-up article or on a page without a headline. ``layout`` is a hash of the headline's tag path.
    ``box_sizes`` holds the section's block count for a block that starts a section, and 1 for any other block.
    ``traits`` holds layout features that distinguish a host's templates: hashes of the declared language, the tag
    path, and the tag path with CSS classes. They come from the headline, falling back to the first block.
    """

    texts: list[str]
    distances: list[int]
    box_sizes: list[int]
    is_article: bool
    layout: int
    traits: list[int]


class _Element:
    """An HTML element and the context it inherits from its ancestors."""

    def __init__(
        self, tag: str, attributes: str, parent: _Element | None, first_run: int
    ):
        self.tag, self.style = tag, ""
        self.first_run, self.end_run = first_run, math.inf
        self.box = self if tag in _CONTAINER_TAGS or tag == "section" else parent.box
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.container = self if tag in _CONTAINER_TAGS else parent.container
        self.outer_container = parent and parent.container
        self.zones = parent.zones if parent else frozenset()
        self.article = parent and parent.article
        self.layout = zlib.crc32(tag.encode(), parent.layout if parent else 0)
        # The nearest enclosing boilerplate candidate: an element flagged only by its name or for being a form.
        self.suspect = self.outer_suspect = parent and parent.suspect
        self.length, self.holds = 0, set()
        self.language = parent.language if parent else ""
        if attributes or tag not in ("p", "li", "div"):
            self._classify(
                {
                    name.lower(): "".join(values)
                    for name, *values in _ATTRIBUTE_PATTERN.findall(attributes)
                }
            )

    def _classify(self, attributes: dict[str, str]) -> None:
        tag = self.tag
        role = attributes.get("role", "").lower()
        self.style, self.language = attributes.get("class", ""), attributes.get(
            "lang", self.language
        )
        name_tokens = set(
            map(
                str.lower,
                _NAME_PART_PATTERN.findall(
                    _GENERATED_NAME_PATTERN.sub(
                        "", f"{self.style} {attributes.get('id')}"
                    )
                ),
            )
        )
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        if (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or is_hidden
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        ):
            self.zones |= {"furniture"}
        elif tag == "article" or (
            attributes.get("itemprop") == "articleBody" and not self.article
        ):
            self.zones, self.article = self.zones | {"article"}, self
        elif tag in ("main", "h1") or role == "main":
            self.zones |= {"h1" if tag == "h1" else "main"}
        elif tag == "a" and "href" in attributes:
            self.zones |= {"link"}
        belongs_to_article = name_tokens & _ARTICLE_WORDS or self.zones & {
            "article",
            "main",
        }
        is_page_header = (
            tag == "header" or "header" in name_tokens
        ) and not belongs_to_article
        if (
            name_tokens & _BOILERPLATE_WORDS or is_page_header or tag == "form"
        ) and tag not in ("html", "body", "main"):
            self.suspect = self


class _Block(NamedTuple):
    """A visible text block, the element it starts in, and its index among the page's text runs."""

    text: str
    element: _Element
    run: int


def _runs(page: str) -> list[list[tuple[str, _Element]]]:
    """Parse a page into one run of (text, element) fragments per block. Tolerates missing or unmatched end tags."""
    root = _Element("body", "", None, 0)
    stack = [root]
    open_tags = Counter()
    runs = [[]]
    position = 0

    def close_element(element: _Element) -> None:
        while True:
            open_tags[stack[-1].tag] -= 1
            stack[-1].end_run = len(runs) - 1
            if stack.pop() is element:
                return

    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            runs[-1].append((page[position : match.start()], stack[-1]))
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS and runs[-1]:
            runs.append([])
        if is_end_tag:
            if open_tags[tag]:
                close_element(
                    next(element for element in reversed(stack) if element.tag == tag)
                )
        elif tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            while tag in _BLOCK_TAGS and (
                stack[-1].block.tag == "p"
                or stack[-1].block.tag in _SIBLING_TAGS.get(tag, ())
            ):
                close_element(stack[-1].block)
            stack.append(_Element(tag, attributes, stack[-1], len(runs) - 1))
            open_tags[tag] += 1
    runs[-1].append((page[position:], stack[-1]))
    return [
        [fragment for fragment in run if "furniture" not in fragment[1].zones]
        for run in runs
    ]


def _find_page_wrappers(runs: list[list[tuple[str, _Element]]]) -> set[_Element | None]:
    """Find boilerplate candidates that are really page wrappers, such as a "with-sidebar" layout or a page-wide form.

    A wrapper contains either the main element, or the headline together with an article or most of the text.
    """
    total_length, candidates = 0, {}
    for text, element in (fragment for run in runs for fragment in run):
        length = len(text.strip())
        unvisited = []
        candidate = element.suspect
        total_length += length
        if candidate:
            candidate.length += length
            candidate.holds |= element.zones
        while candidate and candidate not in candidates:
            unvisited.append(candidate)
            candidate = candidate.outer_suspect
        candidates.update(dict.fromkeys(reversed(unvisited)))
    for candidate in reversed(candidates):
        if parent := candidate.outer_suspect:
            parent.length += candidate.length
            parent.holds |= candidate.holds

    wrappers = {None}
    for candidate in candidates:
        has_article = "h1" in candidate.holds - candidate.zones and (
            "article" in candidate.holds or 2 * candidate.length > total_length
        )
        if candidate.outer_suspect in wrappers and (
            has_article or "main" in candidate.holds - candidate.zones
        ):
            wrappers.add(candidate)
    return wrappers


def _is_menu(fragments: list[tuple[str, _Element]]) -> bool:
    """Detect menus by link density. In an article or paragraph, only list items or blocks of several links qualify."""
    link_texts = [text for text, element in fragments if "link" in element.zones]
    element = fragments[0][1]
    if not link_texts or "h1" in element.zones:
        return False
    link_density = len("".join(link_texts).strip()) / sum(
        len(text.strip()) for text, _ in fragments
    )
    if "article" in element.zones or element.block.tag == "p":
        return link_density > 0.8 and (len(link_texts) > 2 or element.block.tag == "li")
    return link_density > 0.5


def _distances(elements: list[_Element], headline: _Element) -> list[int]:
    ancestors = [headline.container]
    while ancestors[-1].outer_container:
        ancestors.append(ancestors[-1].outer_container)
    distances = {container: distance for distance, container in enumerate(ancestors)}
    # A sibling with the same CSS class as one of the headline's containers is another section of the article.
    section_distances = {
        (ancestor.outer_container, ancestor.style): distances[ancestor]
        for ancestor in ancestors
        if ancestor.style
    }
    for element in elements:
        path, container = [], element.container
        while (
            container not in distances
            and (container.outer_container, container.style) not in section_distances
        ):
            path.append(container)
            container = container.outer_container
        distance = distances.get(
            container,
            section_distances.get((container.outer_container, container.style)),
        )
        distances.update(dict.fromkeys([*path, container], distance))
    return [distances[element.container] for element in elements]


def _compute_section_sizes(blocks: list[_Block]) -> list[int]:
    run_indices = [block.run for block in blocks]
    sizes = []
    for i, section in enumerate(block.element.box for block in blocks):
        start = bisect.bisect_left(run_indices, section.first_run)
        stop = bisect.bisect_left(run_indices, section.end_run)
        sizes.append(max(stop - start, 1) if start == i else 1)
    return sizes


def _find_article_block_indices(blocks: list[_Block]) -> list[int]:
    """Return the block indices of the article with the headline or else the most text, falling back to ``main``.

    Other article elements are treated as teasers or comments. If there are several, and the headline lies outside them
    along with more text than any one of them has, all are treated that way.
    """
    text_lengths = Counter()
    articles_with_headline = set()
    for text, element, _ in blocks:
        text_lengths[element.article] += len(text)
        if "h1" in element.zones:
            articles_with_headline.add(element.article)
    article = max(
        filter(None, text_lengths),
        key=lambda candidate: (
            candidate in articles_with_headline,
            text_lengths[candidate],
        ),
        default=None,
    )
    if article and not (
        articles_with_headline == {None}
        and len(text_lengths) > 2
        and text_lengths[None] > text_lengths[article]
    ):
        return [i for i, block in enumerate(blocks) if block.element.article is article]
    non_article_indices = [
        i for i, block in enumerate(blocks) if not block.element.article
    ]
    return [
        i for i in non_article_indices if "main" in blocks[i].element.zones
    ] or non_article_indices


def _unescape_html(text: str) -> str:
    """Decode HTML character references. Numeric references too long for Python to parse become U+FFFD."""
    return html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))


def _is_comments_heading(block: _Block) -> bool:
    is_heading = block.element.block.tag in ("h2", "h3", "h4", "h5", "h6")
    return (
        is_heading
        and len(block.text) < 40
        and bool(_COMMENTS_HEADING_PATTERN.fullmatch(block.text))
    )


def _hash_layout_features(element: _Element) -> list[int]:
    css_classes = [element.style]
    container = element.container
    while container:
        css_classes.append(container.style)
        container = container.outer_container
    normalized_classes = " ".join(
        _GENERATED_NAME_PATTERN.sub("", " ".join(css_classes)).split()
    )
    return [
        zlib.crc32(element.language.lower().encode()),
        element.layout,
        zlib.crc32(normalized_classes.encode(), element.layout),
    ]


def page_blocks(page: str) -> PageBlocks:
    """Extract a page's candidate main-text blocks, with character references decoded and whitespace collapsed."""
    runs = _runs(page)
    wrappers, blocks = _find_page_wrappers(runs), []
    for run_index, run in enumerate(runs):
        fragments = [
            (_unescape_html(text), element)
            for text, element in run
            if element.suspect in wrappers
        ]
        visible_fragments = [fragment for fragment in fragments if fragment[0].strip()]
        if visible_fragments and not _is_menu(visible_fragments):
            blocks.append(
                _Block(
                    " ".join("".join(text for text, _ in fragments).split()),
                    visible_fragments[0][1],
                    run_index,
                )
            )

    article_indices = _find_article_block_indices(blocks)
    is_article = bool(article_indices and blocks[article_indices[0]].element.article)
    # The headline may immediately precede the element it introduces.
    headline_candidates = article_indices + [i - 1 for i in article_indices[:1] if i]
    headline_index = next(
        (i for i in headline_candidates if "h1" in blocks[i].element.zones), None
    )
    end_index = next(
        (
            i
            for i in article_indices[1:]
            if i > (headline_index or 0) and _is_comments_heading(blocks[i])
        ),
        len(blocks),
    )
    content_blocks = [
        blocks[i]
        for i in sorted({*article_indices, headline_index} - {None})
        if i < end_index
    ]
    if is_article or headline_index is None:
        distances, layout = [0] * len(content_blocks), 0
    else:
        headline = blocks[headline_index].element
        distances = _distances([block.element for block in content_blocks], headline)
        layout = headline.layout
    features = (
        _hash_layout_features(
            (
                content_blocks[0] if headline_index is None else blocks[headline_index]
            ).element
        )
        if content_blocks
        else []
    )
    return PageBlocks(
        [block.text for block in content_blocks],
        distances,
        _compute_section_sizes(content_blocks),
        is_article,
        layout,
        features,
    )
