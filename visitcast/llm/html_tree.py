"""A lenient, single-pass, non-recursive HTML parser that computes a subtree hash for every element."""

import re
from collections import Counter
from html import unescape

import xxhash

# Element names from the HTML standard, grouped by how they are parsed.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe noembed noframes script style textarea title".split())
INLINE_TAGS = frozenset(
    "abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rt ruby s samp small strike strong "
    "sub sup time tt u var wbr".split()
)
# These are also inline, but are kept as elements because they can be links or have an informative class.
PHRASING_TAGS = frozenset("a button label span".split())

_HEAD_CONTENT = RAW_TEXT_TAGS | {"base", "link", "meta", "noscript", "template"}
_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
# As in a browser, an unclosed comment, tag or quote consumes the rest of the input, which avoids backtracking.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?)""",
    re.DOTALL,
)
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_RAW_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Python rejects integer strings with thousands of digits. Eight significant digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element. Its text is the page's ``texts[start:end]``, and its descendants follow it up to index ``last``.

    ``hash`` covers the tags and text of the subtree. Attributes and whitespace are excluded because they vary
    between pages that share a template. ``size`` is the number of non-whitespace characters.
    """

    def __init__(
        self,
        number: int,
        tag: str,
        attributes: str,
        parent: "Element | None",
        start: int,
    ):
        self.number = number
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.start = start
        self.size = self.link_size = 0
        self.has_headline = tag == "h1"
        self.parts = [tag]


class Page:
    """A parsed HTML page, with ``elements`` in document order under a single root and decoded text in ``texts``."""

    def __init__(self, html: str):
        self.texts: list[str] = []
        self.elements = [Element(0, "", "", None, 0)]
        self._current = self.elements[0]
        self._open = Counter()
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position, (closing_slash, tag_name, attributes) = (
                markup.end(),
                markup.groups(),
            )
            if tag_name is None or (tag := tag_name.lower()) in INLINE_TAGS:
                continue
            if closing_slash:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS:
                # A trailing slash means self-closing only in XHTML, where no end tag follows.
                if (
                    not attributes.endswith("/")
                    or _RAW_TAG_PATTERNS[tag].search(html, position)[1]
                ):
                    position = _RAW_END_PATTERNS[tag].search(html, position).end()
            else:
                self._start(tag, attributes)
        self._add_text(html[position:])
        while self._current:
            self._close()

    def _add_text(self, raw_text: str) -> None:
        text = (
            unescape(_LONG_REFERENCE.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        if non_whitespace := "".join(text.split()):
            if self._current.tag == "head":
                self._close()
            self._current.parts.append(non_whitespace)
            self._current.size += len(non_whitespace)
        self.texts.append(text)

    def _start(self, tag: str, attributes: str) -> None:
        if self._current.tag == "head" and tag not in _HEAD_CONTENT:
            self._close()
        if tag not in PHRASING_TAGS:
            if tag not in VOID_TAGS:
                self._end("p")
                while self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                    self._close()
            self.texts.append(" ")
        if (
            tag not in VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            self._current = Element(
                len(self.elements), tag, attributes, self._current, len(self.texts)
            )
            self.elements.append(self._current)
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _HEADINGS and self._current.tag in _HEADINGS:
            self._close()
        elif self._open[tag]:
            while self._close() != tag:
                pass
        elif tag not in PHRASING_TAGS:
            self.texts.append(" ")

    def _close(self) -> str:
        element = self._current
        parent = self._current.parent
        element.end, element.last = len(self.texts), len(self.elements) - 1
        element.hash = xxhash.xxh3_64_intdigest("\0".join(element.parts)) >> 1
        if element.tag == "a":
            element.link_size = element.size
        if element.tag not in PHRASING_TAGS:
            self.texts.append(" ")
        if parent and element.size:
            parent.parts.append(str(element.hash))
            parent.size += element.size
            parent.link_size += element.link_size
            parent.has_headline |= element.has_headline
        self._open[element.tag] -= 1
        self._current, element.parts = parent, None
        return element.tag
