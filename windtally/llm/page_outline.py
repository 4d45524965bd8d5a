"""Parse a web page into layout elements and text blocks, tolerating malformed HTML."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Element categories inferred from the markup. FURNITURE is boilerplate other than a header.
UNMARKED, HEADER, FURNITURE, HIDDEN = range(4)

# HTML tags grouped by their role in a page.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "p li dt dd blockquote pre caption figcaption".split()
)
_AUTO_CLOSED_TAGS = frozenset("p li dt dd td th tr option".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies discussion footer header masthead"
    " menu modal nav navbar navigation newsletter notice pagination popup promo related replies"
    " reply responses share sidebar social sponsor sponsored subscribe widget".split()
)
# Keywords that indicate main content.
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

# Matches comments, elements whose content is never rendered as text, declarations, and other tags.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])"
    r"(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    r"|[!?][^>]*>?"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)>?)""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Element:
    """A layout element. Siblings with the same ``label`` are merged into one element."""

    label: str
    parent: int
    in_article: bool = False
    mark: int = UNMARKED
    has_heading: bool = False
    has_headline: bool = False
    n_chars: int = 0
    n_link_chars: int = 0
    children: dict[str, int] = field(default_factory=dict)


class Outline:
    """A parsed page: ``elements``, parents first, and ordered ``blocks`` of (element index, text).

    Paragraphs, headings and list items belong to their enclosing element. Character references
    are decoded and whitespace is collapsed. Unclosed and unmatched tags are tolerated.
    """

    def __init__(self, html: str):
        self.elements = [Element("", -1)]
        self.blocks: list[tuple[int, str]] = []
        self.headings: set[str] = set()
        self._open = [("", 0)]
        self._open_counts = Counter()
        self._unnamed = Counter()
        self._pending: list[str] = []
        self._in_link = False

        parts = _MARKUP_PATTERN.split(html)
        self._text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            *(parts[n::5] for n in range(2, 6))
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._flush()

    def _text(self, text: str) -> None:
        text = unescape(text)
        self._pending.append(text)
        if self._in_link:
            self.elements[self._open[-1][1]].n_link_chars += len(text.strip())

    def _flush(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            tag, element_index = self._open[-1]
            self.blocks.append((element_index, text))
            if tag in _HEADING_TAGS:
                self.headings.add(text)
            self.elements[element_index].n_chars += len(text)
        self._pending.clear()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes
            return
        self._flush()
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return
        innermost_tag = self._open[-1][0]
        if innermost_tag == "p" or innermost_tag == tag and tag in _AUTO_CLOSED_TAGS:
            self._end(innermost_tag)
        element_index = self._element_for(tag, attributes)
        self.elements[element_index].has_heading |= tag in _HEADING_TAGS
        self.elements[element_index].has_headline |= tag in ("h1", "main")
        self._open.append((tag, element_index))
        self._open_counts[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link &= tag != "a"
            return
        self._flush()
        self._in_link = False
        closed_tag = None
        while closed_tag != tag and self._open_counts[tag]:
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1

    def _element_for(self, tag: str, attributes: str) -> int:
        parent_index = self._open[-1][1]
        parent = self.elements[parent_index]
        tokens, is_hidden = _parse_attributes(attributes) if attributes else ((), False)
        boilerplate_hints = {
            tag
        } & _BOILERPLATE_TAGS | _BOILERPLATE_KEYWORDS.intersection(tokens)
        # A header inside an article holds the headline, so it is not site boilerplate.
        if parent.in_article or _ARTICLE_KEYWORDS.intersection(tokens):
            boilerplate_hints -= {"header"}
        category = (
            FURNITURE
            if boilerplate_hints - {"header"}
            else HEADER if boilerplate_hints else UNMARKED
        )
        if not (is_hidden or boilerplate_hints or tokens) and (
            tag in _TEXT_BLOCK_TAGS or parent.in_article
        ):
            return parent_index
        if tokens or is_hidden:
            label = " ".join((tag, *tokens, *["hidden"] * is_hidden))
        else:
            self._unnamed[parent_index, tag] += 1
            label = f"{tag} {self._unnamed[parent_index, tag]}"
        if label not in parent.children:
            parent.children[label] = len(self.elements)
            in_article = parent.in_article or tag == "article"
            self.elements.append(
                Element(
                    label, parent_index, in_article, HIDDEN if is_hidden else category
                )
            )
        return parent.children[label]


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the tokens in an element's class, id and role, and whether the element is hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        sorted({token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)}),
        is_hidden,
    )
