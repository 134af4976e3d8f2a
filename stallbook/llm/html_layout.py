"""Parse an HTML page into text blocks and a tree of scored containers.

Parsing is single-pass and lenient, since unclosed and stray tags are common on the web.
"""

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

# Raw text elements: their content is neither parsed as markup nor extracted as text.
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noembed",
)

_MARKUP = re.compile(
    rf"""<(?:
        ({"|".join(_RAW_TEXT_TAGS)})(?=[\s/>])(?![^>]*+(?<=/)>).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMBER = re.compile(r"\d+")
_WORD = re.compile(r"[^\W\d_]+")
_OVERLONG_REFERENCE = re.compile(r"&#0*+\d{8,};?|(&#)0{8,}(?=\d)")

# Tags grouped by their role in the page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS.union("blockquote p pre".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_WIDGET_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BLOCK_TAGS = (_CONTAINER_TAGS | _PROSE_TAGS | _BOILERPLATE_TAGS).union(
    "address caption dd details dl dt fieldset figcaption figure hgroup hr li ol summary".split(),
    "table tbody tfoot th thead tr ul".split(),
)

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# ARIA roles and class/id tokens that indicate boilerplate around an article.
_NOISE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_NOISE_WORDS = frozenset("""
    ad ads adsbygoogle adv advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookies copyright discussion disqus foot
    footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination
    paywall popup promo rail recommended related replies reply respond responses share sharing side
    sidebar signup social sponsor sponsored subscribe teaser teasers toolbar topbar widget
    """.split())
# These also match inside concatenated names, such as "commentbox" or "sidenav".
_NOISE_STEMS = re.compile(
    r"advert|announcement|breadcrumb|comment(?!ar|ed)|cookie|disclaimer|footer|newsletter"
    r"|notification|sidebar|sponsor|^ads?(?:box|slot|unit)$|(?:menu|nav)$"
)
# A name containing one of these tokens describes the layout or topic, such as "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())

_MENU_WORDS = frozenset("menu nav navbar navigation".split())
_LAYOUT_WORDS = _MENU_WORDS.union("form rail side sidebar".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}

# Deeper elements are flattened into their parent to bound the work per tag.
_MAX_DEPTH = 256
_MAX_PATH_STEPS = 12

_KEEP, _TITLE_ONLY, _SKIP = range(3)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's text fragments ``_pieces[first:last]``."""

    tag: str
    parent: "Element | None"
    first: int
    last: int | None = None
    label: str = ""
    is_noise: bool = False
    is_article: bool = False
    holds_title: bool = False
    owns_title: bool = False
    n_blocks: int = 0
    in_article: bool = False
    in_main: bool = False
    in_menu: bool = False
    in_link: bool = False
    state: int = _KEEP
    score: float = 0.0
    own_score: float = 0.0
    steps: tuple[str, ...] | None = None

    @property
    def path(self) -> str:
        """The path of container tags and labels down to this element, with numbers masked."""
        return ">".join(("body", *self._steps()))

    def _steps(self) -> tuple[str, ...]:
        if self.steps is None:
            self.steps = self.parent._steps() if self.parent else ()
            if self.parent and self.tag in _CONTAINER_TAGS:
                names = sorted(set(_NUMBER.sub("#", self.label).split()))
                segment = ".".join([self.tag, *filter(_is_structural, names)])
                self.steps = (*self.steps, segment)[-_MAX_PATH_STEPS:]
        return self.steps

    @property
    def names(self) -> set[str]:
        """The tag name and the label's tokens."""
        return _name_parts(self.label) | {self.tag}

    @property
    def is_content(self) -> bool:
        """Whether the markup identifies this element as an article or the main content."""
        return self.is_article or bool(_CONTENT_WORDS & self.names)

    @property
    def merit(self) -> float:
        """The score used to rank article candidates, boosted for text under its own title."""
        is_titled = self.owns_title and self.n_blocks > 1
        if self.is_article:
            return self.score * (20 if is_titled else 2)
        return (self.score + 2 * self.own_score * self.is_content) * (
            3 if is_titled else 1
        )


class Page:
    """A page's visible text blocks and their containers, excluding boilerplate such as menus."""

    def __init__(self, markup: str):
        self._elements = [Element("body", None, 0)]
        self._open = [self._elements[0]]
        self._open_tags = Counter()
        # Text fragments as (element, text) pairs. None marks a block boundary.
        self._pieces: list[tuple[Element, str] | None] = []
        self._read(markup)
        self._spare_wrappers()
        self._lay_out()
        if not any(
            c.owns_title or c.state == _KEEP and c.is_content for c in self.containers
        ):
            self._uncover_content()

    def leave_out(self, containers: Iterable[Element]) -> None:
        """Mark the given containers as noise and rescore the rest."""
        for container in containers:
            container.is_noise = True
        self._lay_out()

    def by_path(self) -> dict[str, list[Element]]:
        """Group containers by path, in reverse document order."""
        groups: dict[str, list[Element]] = {}
        for container in self.containers:
            groups.setdefault(container.path, []).append(container)
        return groups

    def is_heading(self, index: int) -> bool:
        """Return whether ``blocks[index]`` is a heading."""
        return _enclosing_block(self._pieces[index][0]).tag in _HEADING_TAGS

    def text_of(self, container: Element) -> list[str]:
        """Return a container's text blocks in document order."""
        return list(filter(None, self.blocks[container.first : container.last]))

    def title_above(self, container: Element) -> list[str]:
        """Return the title preceding the container as a single-item list, or an empty list.

        The title is an h1 with no intervening text. Within the container's parent it may also be
        an h2, and may be followed by boilerplate such as share buttons, but not by a menu.
        """
        parent = container.parent
        start = parent.first if parent and parent.parent else container.first
        is_adjacent = True
        for index in range(container.first - 1, -1, -1):
            element, text = self._pieces[index] or (None, "")
            if not text.strip() and not self.blocks[index]:
                continue
            title_tags = ("h1", "h2") if index >= start else ("h1",) * is_adjacent
            if element.state == _KEEP and _enclosing_block(element).tag in title_tags:
                if self.blocks[index]:
                    return [self.blocks[index]]
            elif self.blocks[index] or index < start or element.in_menu:
                break
            else:
                is_adjacent = False
        return []

    def _lay_out(self) -> None:
        for element in self._elements:
            element.score = element.own_score = 0.0
            element.n_blocks, element.owns_title = 0, False
        self._mark_noise()
        self.blocks = self._gather_blocks()
        self.containers = self._scored_containers()

    def _read(self, markup: str) -> None:
        parts = _MARKUP.split(markup)
        self._pieces.append((self._open[-1], parts[0].lstrip("\N{BYTE ORDER MARK}")))
        after_break = False
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            tag = tag and tag.lower()
            if tag == "br":
                self._pieces.append(None if after_break else (self._open[-1], " "))
            elif tag in (None, "html", "head", "body"):
                pass
            elif slash:
                self._end(tag)
            else:
                self._start(tag, attributes)
            if text:
                self._pieces.append((self._open[-1], text))
            after_break = tag == "br" and not text.strip()
        self._pieces.append(None)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if self._open_tags["p"]:
                self._end("p")
            self._pieces.append(None)
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            for element in reversed(self._open):
                if element.tag in tags_to_close:
                    self._end(element.tag)
                if element.tag in tags_to_close or element.tag in scope_tags:
                    break
        is_empty = (
            tag in _VOID_TAGS
            or (tag in _WIDGET_TAGS or tag in _RAW_TEXT_TAGS)
            and attributes.endswith("/")
        )
        if is_empty or len(self._open) > _MAX_DEPTH:
            return
        element = Element(tag, self._open[-1], len(self._pieces))
        element.is_noise = tag in _BOILERPLATE_TAGS or tag in _WIDGET_TAGS
        element.is_article = tag == "article"
        if attributes:
            _read_attributes(element, attributes)
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._pieces.append(None)
        while self._open_tags[tag]:
            if (
                tag not in _BLOCK_TAGS
                and tag not in _WIDGET_TAGS
                and self._is_stray_inline(tag)
            ):
                return
            element = self._open.pop()
            element.last = len(self._pieces)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _is_stray_inline(self, tag: str) -> bool:
        """Return whether an inline end tag such as </b> would close its enclosing block early."""
        return self._open[-1].tag in _BLOCK_TAGS and tag != "a"

    def _spare_wrappers(self) -> None:
        """Clear the noise flag on elements wrapping the article, regardless of class or id."""
        offsets = self._lengths()
        for element in reversed(self._elements[1:]):
            element.holds_title |= element.tag == "h1"
            element.parent.holds_title |= element.holds_title
        main_elements = [element for element in self._elements if element.tag == "main"]
        candidates = [
            e for e in self._elements if e.holds_title and _may_be_article(e, offsets)
        ]
        # Teasers and comments may also have titles, but they do not wrap the article.
        outer = max(
            candidates, key=lambda element: _text_length(element, offsets), default=None
        )
        nested = [
            e
            for e in candidates
            if outer.first <= e.first < (outer.last or len(offsets))
        ]
        for element in main_elements + nested:
            _clear_noise_flags(element)

    def _uncover_content(self) -> None:
        """Restore untitled content holding most of the text if only layout names excluded it."""
        offsets = self._lengths()
        for element in reversed(self._elements):
            if (
                element.state == _KEEP
                or _text_length(element, offsets) <= offsets[-1] / 2
            ):
                continue
            is_content = (
                _is_named_content(element)
                or element.is_article
                and not element.is_noise
            )
            noise_wrappers = (
                wrapper
                for wrapper in _self_and_ancestors(element.parent)
                if wrapper.is_noise
            )
            if is_content and all(
                _LAYOUT_WORDS & wrapper.names for wrapper in noise_wrappers
            ):
                _clear_noise_flags(element)
                self._lay_out()
                return

    def _lengths(self) -> list[int]:
        return list(
            accumulate((len(p[1]) if p else 0 for p in self._pieces), initial=0)
        )

    def _mark_noise(self) -> None:
        """Mark the elements to exclude, keeping the title in an article's own header."""
        for element in self._elements[1:]:
            parent = element.parent
            element.in_link |= parent.in_link
            element.in_article = (
                parent.in_article or element.is_article and element.holds_title
            )
            element.in_main = parent.in_main or element.tag == "main"
            element.in_menu, element.state = parent.in_menu, parent.state
            # By convention, a nested article is a user comment.
            is_comment = (
                element.tag == "article"
                and parent.in_article
                and not element.holds_title
            )
            if element.is_noise or is_comment:
                element.in_menu |= bool(_MENU_WORDS & element.names)
                element.state = max(
                    parent.state, _TITLE_ONLY if _is_article_header(element) else _SKIP
                )
            if element.tag == "h1" and element.state != _SKIP:
                element.state, element.owns_title = _KEEP, True
            elif element.tag == "h2" and element.state != _SKIP:
                section = parent if parent.state == _KEEP else parent.parent
                if not section.holds_title:
                    element.state = _KEEP
                    section.in_article |= section.is_article

    def _gather_blocks(self) -> list[str | None]:
        """Return each block's text at the index of its first fragment, and score its element."""
        blocks: list[str | None] = [None] * len(self._pieces)
        start, fragments = 0, []
        for index, fragment in enumerate(self._pieces):
            if fragment:
                if fragment[0].state == _KEEP:
                    start = start if fragments else index
                    fragments.append(fragment)
            elif fragments:
                blocks[start] = _block_text(fragments)
                fragments = []
        return blocks

    def _scored_containers(self) -> list[Element]:
        """Score each container as its own text plus half the score of its child containers.

        An article's children, unlabelled sections and unlabelled single-block divs count as their
        parent's own text, as do such sections and divs that share a label next to a title.
        Containers are returned innermost first, omitting empty unlabelled ones.
        """
        title_parents = {
            e.parent for e in self._elements if e.owns_title and e.parent.parent
        }
        label_counts = Counter(
            (e.parent, e.label) for e in self._elements if e.parent in title_parents
        )
        containers = []
        for element in reversed(self._elements):
            is_container = element.tag in _CONTAINER_TAGS
            parent = element.parent
            if is_container and (element.score or element.label or element.is_article):
                containers.append(element)
            if not parent:
                break
            is_part = (
                element.tag == "section"
                or element.tag == "div"
                and element.n_blocks == 1
            )
            is_part = is_part and (
                not element.label or label_counts[parent, element.label] > 1
            )
            if not is_container or parent.is_article or is_part:
                parent.score += element.score
                parent.own_score += element.own_score
                parent.n_blocks += element.n_blocks
                parent.owns_title |= element.owns_title
            else:
                parent.score += element.score / 2
        return containers


def select_best_container(containers: Iterable[Element]) -> Element | None:
    """Return the container most likely to be the article, taking the first on ties."""
    return max(containers, key=lambda container: container.merit, default=None)


def _is_article_header(element: Element) -> bool:
    """Return whether an element is an article header rather than the site header."""
    names = element.names
    in_article = (
        element.in_article or element.parent.is_article or bool(_ARTICLE_WORDS & names)
    )
    return "header" in names and (in_article or element.in_main and "site" not in names)


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _clear_noise_flags(content: Element) -> None:
    for element in _self_and_ancestors(content):
        element.is_noise &= element.tag in ("aside", "nav", "template")


def _is_named_content(element: Element) -> bool:
    return any(
        set() < _name_parts(name) <= _CONTENT_WORDS for name in element.label.split()
    )


def _may_be_article(element: Element, offsets: list[int]) -> bool:
    """Return whether a titled element is marked as content or holds most of the page's text."""
    if element.is_article or not element.is_noise or element.tag == "header":
        return element.is_article
    return (
        _is_named_content(element) or _text_length(element, offsets) > offsets[-1] / 2
    )


def _text_length(element: Element, offsets: list[int]) -> int:
    """Return an element's character count, given the character offset of each fragment."""
    return offsets[element.last or -1] - offsets[element.first]


def _enclosing_block(element: Element) -> Element:
    while element.tag not in _BLOCK_TAGS:
        element = element.parent
    return element


def _read_attributes(element: Element, raw_attrs: str) -> None:
    attrs = {
        name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(raw_attrs)
    }
    element.in_link = element.tag == "a" and "href" in attrs
    if len(attrs) == element.in_link:
        return
    classes = attrs.get("class", "")
    element_id = attrs.get("id", "")
    element.label = classes or element_id or attrs.get("role", "")
    element.is_article |= (
        attrs.get("itemprop") == "articleBody" or attrs.get("role") == "article"
    )
    # A heading's id is derived from its text, so it does not indicate its role in the page.
    names = (
        classes
        if element.tag in _PROSE_TAGS and element.tag != "p"
        else f"{classes} {element_id}"
    )
    element.is_noise |= (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or attrs.get("role") in _NOISE_ROLES
        or bool(_INVISIBLE.search(attrs.get("style", "")))
        or (
            element.parent.tag not in ("code", "pre")
            and any(map(_is_noise_name, names.split()))
        )
    )


def _name_parts(name: str) -> set[str]:
    return {part.lower() for part in _NAME_PART.findall(name)}


def _is_structural(name: str) -> bool:
    return _QUALIFIERS.isdisjoint(_name_parts(name))


def _is_noise_name(name: str) -> bool:
    is_noise = any(
        part in _NOISE_WORDS or _NOISE_STEMS.search(part) for part in _name_parts(name)
    )
    return is_noise and _is_structural(name)


def _decode_entities(text: str) -> str:
    if "&#" in text:
        text = _OVERLONG_REFERENCE.sub(
            lambda match: match[1] or "\N{REPLACEMENT CHARACTER}", text
        )
    return html.unescape(text)


def _block_text(fragments: list[tuple[Element, str]]) -> str | None:
    """Score a block and return its whitespace-normalised text, or None if it is mostly links."""
    text = " ".join("".join([_decode_entities(raw) for _, raw in fragments]).split())
    block = _enclosing_block(fragments[0][0])
    link_lengths = [len(raw.strip()) for element, raw in fragments if element.in_link]
    if sum(link_lengths) > 0.6 * len(text):
        non_link_text = " ".join(
            _decode_entities(raw) for element, raw in fragments if not element.in_link
        )
        is_sentence = len(link_lengths) <= 2 or len(
            _WORD.findall(non_link_text)
        ) >= len(link_lengths)
        if block.tag not in _PROSE_TAGS or not is_sentence:
            return None
    score = max(len(text) - sum(link_lengths), bool(text))
    block.score += score
    block.own_score += score
    block.n_blocks += bool(text)
    return text
