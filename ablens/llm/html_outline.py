"""Parse possibly malformed HTML into scored containers for main content extraction."""

import re
from dataclasses import dataclass
from html import unescape

# HTML tags grouped by their role in a page.
CONTAINER_TAGS = frozenset("article center div form main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 "
    "header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
UNSTACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = "iframe|noscript|script|style|template|textarea|title"

# Words in a class, id or role that indicate boilerplate, and leading words that only describe a state or topic.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
STATE_WORDS = frozenset("category has no tag with without".split())

# Names with more words than this are treated as slugs, which do not indicate the element's role.
_MAX_MARKER_NAME_WORDS = 4

# Elements whose end tag may be omitted before a sibling.
_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_CLOSED_BY["tr"] = ("td", "th", "tr")

_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
          |({NON_RENDERED_TAGS})(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
          |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
          |[!?/][^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(
    r"\s(?:class|id|role|hidden|style|itemprop)\b", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Used to truncate numeric references: eight digits already exceed Unicode, and Python refuses to parse thousands.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Text weight decays with each level of container nesting, so the innermost container of the content scores highest,
# unless an outer one adds the title or is marked as the article.
_DECAY = 0.55
_TITLE_BONUS = 2.0
_ARTICLE_BONUS = 2.0


@dataclass(eq=False)
class Element:
    """An HTML element with statistics aggregated over its non-boilerplate content."""

    tag: str
    parent: "Element | None"
    block: "Element | None" = None
    step: str = ""
    depth: int = 0
    first_run: int = 0
    end_run: int | None = None
    is_article: bool = False
    is_clutter: bool = False
    is_hidden: bool = False
    has_title: bool = False
    has_main: bool = False
    plain_chars: int = 0
    links: int = 0
    nearby_chars: float = 0.0

    def score(self) -> float:
        """Score the element as a candidate for the page's main content."""
        return (
            self.nearby_chars
            * (_TITLE_BONUS if self.has_title else 1)
            * (_ARTICLE_BONUS if self.is_article else 1)
        )

    def path(self) -> str:
        """Return the path of container tags and classes from the root, without numbers, ids or positions."""
        segments, element = [], self
        while element:
            segments.append(element.step)
            element = element.parent
        return ">".join(filter(None, reversed(segments)))


class Outline:
    """A page's elements and text runs in document order. An empty run marks a block boundary."""

    def __init__(self, html: str):
        self.elements = [Element("body", None, step="body", depth=1)]
        self.runs: list[tuple[Element, str]] = []
        self._read(html)
        self._measure()
        self.containers = [
            element
            for element in self.elements
            if element.step and not element.is_hidden
        ]

    def ranked(self) -> list[Element]:
        """Return the containers that have text by descending score, breaking ties by document order."""
        return sorted(
            (element for element in self.containers if element.plain_chars),
            key=Element.score,
            reverse=True,
        )

    def find(self, path: str) -> list[Element]:
        """Return the containers that match a path."""
        segments, on_path = path.split(">"), {None}
        for element in self.elements:
            if element.parent in on_path and element.step in (
                "",
                *segments[element.depth - 1 : element.depth],
            ):
                on_path.add(element)
        return [
            element
            for element in self.containers
            if element.depth == len(segments) and element in on_path
        ]

    def text(self, container: Element) -> str:
        """Return a container's text without boilerplate, one block per line."""
        blocks = [[]]
        for element, run in self.runs[container.first_run : container.end_run]:
            if not run:
                blocks.append([])
            elif not element.is_hidden:
                blocks[-1].append(unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", run)))
        return "\n".join(
            filter(
                None, (" ".join("".join(block).split()) for block in blocks if block)
            )
        )

    def _read(self, html: str) -> None:
        current, open_tags = self.elements[0], {}

        def close_through(outermost: Element) -> Element:
            element = current
            while element is not outermost.parent:
                element.end_run = len(self.runs)
                open_tags[element.tag].pop()
                element = element.parent
            return element

        parts = [None, None, None, None, *_MARKUP.split(html)]
        for is_end_tag, tag, attributes, run in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5], strict=True
        ):
            if tag:
                tag = tag.lower()
                is_block = tag in BLOCK_TAGS
                if is_block:
                    self.runs.append((current, ""))
                if is_end_tag:
                    if (stack := open_tags.get(tag)) and (
                        is_block or tag == "a" or stack[-1].depth == current.depth
                    ):
                        current = close_through(stack[-1])
                elif tag not in UNSTACKED_TAGS and (
                    is_block or tag == "a" or not attributes.endswith("/")
                ):
                    while (
                        is_block
                        and current.block
                        and current.block.tag in ("p", *_CLOSED_BY.get(tag, ()))
                    ):
                        current = close_through(current.block)
                    current = self._open(
                        tag,
                        attributes,
                        current,
                        in_article=bool(open_tags.get("article")),
                    )
                    open_tags.setdefault(tag, []).append(current)
            if run:
                self.runs.append((current, run))
                if not open_tags.get("a"):
                    current.nearby_chars = current.plain_chars = (
                        current.plain_chars + len(run.strip())
                    )

    def _open(
        self, tag: str, attributes: str, parent: Element, in_article: bool
    ) -> Element:
        element = Element(tag, parent, parent.block, "", parent.depth, len(self.runs))
        boilerplate_markers, classes = {tag} & BOILERPLATE_TAGS, []
        element.is_article = tag == "article"
        if attributes and _RELEVANT_ATTRIBUTE.search(attributes):
            values = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes)
            }
            classes = [
                name for name in values.get("class", "").split() if _split_name(name)
            ]
            for words in map(
                _split_name, [*classes, values.get("id", ""), values.get("role", "")]
            ):
                if len(words) <= _MAX_MARKER_NAME_WORDS:
                    boilerplate_markers.update(BOILERPLATE_WORDS.intersection(words))
                in_article |= words[:1] in (["article"], ["entry"], ["post"], ["story"])
            if "hidden" in values or re.search(
                r"display\s*:\s*none", values.get("style", "")
            ):
                boilerplate_markers.add("hidden")
            element.is_article |= values.get("itemprop") == "articleBody"
        element.is_clutter = bool(boilerplate_markers) and not (
            in_article and boilerplate_markers == {"header"}
        )
        if tag in BLOCK_TAGS:
            element.block, element.has_title, element.has_main = (
                element,
                tag == "h1",
                tag == "main",
            )
        if tag in CONTAINER_TAGS:
            element.step = ".".join(
                [tag, *sorted({re.sub(r"[\d>]+", "#", name) for name in classes})]
            )
            element.depth += 1
        self.elements.append(element)
        return element

    def _measure(self) -> None:
        """Aggregate statistics bottom-up, flagging link lists as boilerplate and unflagging main content wrappers."""
        page_chars = sum(element.plain_chars for element in self.elements)
        for element in reversed(self.elements[1:]):
            if element.is_clutter:
                is_wrapper = (
                    element.has_main
                    or element.has_title
                    and 2 * element.plain_chars > page_chars
                )
                element.is_clutter = not (element.step and is_wrapper)
            elif element.links >= 3 and element.tag != "p" and not element.is_article:
                element.is_clutter = element.plain_chars <= element.links
            if not element.is_clutter:
                parent = element.parent
                parent.plain_chars += element.plain_chars
                parent.links += element.links + (element.tag == "a")
                parent.nearby_chars += element.nearby_chars * (
                    _DECAY if element.step else 1
                )
                parent.has_title |= element.has_title and element.plain_chars > 0
                parent.has_main |= element.has_main
        for element in self.elements[1:]:
            element.is_hidden = element.is_clutter or element.parent.is_hidden


def _split_name(name: str) -> list[str]:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    return [] if words and words[0] in STATE_WORDS else words
