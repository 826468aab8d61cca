"""Parse possibly malformed HTML into a tree of branches that contain text blocks.

A *branch* is a layout element, such as a ``div`` or a table. A *block* is a paragraph, heading or
list item, and belongs to its enclosing branch. Inline tags are stripped, and scripts, styles and
comments are discarded.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

_BRANCH_TAGS = frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header main "
    "menu nav ol section table td ul".split()
)
_BLOCK_TAGS = frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary th tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PAGE_TAGS = frozenset(["html", "head", "body"])

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"th": ("td", "th"), "tr": ("td", "th", "tr")}

# Boilerplate is identified by tag, or by a keyword in the class, id or role attribute.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header menu nav navbar navigation newsletter notice "
    "pagination popup promo related share sidebar social sponsored".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PATTERN = re.compile("[a-z]+")

# Modifier classes such as ``has-sidebar`` describe what accompanies an element, not its own role.
_QUALIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S*")

# Eight digits already exceed the Unicode range, and Python refuses to parse thousands of digits.
_DECIMAL_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass
class Branch:
    """A layout element in the page tree.

    ``label`` is the tag plus the words in its class, id and role. ``chars`` excludes descendants.
    """

    parent: int
    label: str
    is_article: bool = False
    is_furniture: bool = False
    chars: int = 0


@dataclass
class Page:
    """A parsed page: branches in document order, root first, and (branch index, text) blocks."""

    branches: list[Branch] = field(default_factory=lambda: [Branch(-1, "body")])
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def subtree_chars(self) -> list[int]:
        """Return the character count of each branch, including its descendants."""
        char_counts = [branch.chars for branch in self.branches]
        for index in range(len(char_counts) - 1, 0, -1):
            char_counts[self.branches[index].parent] += char_counts[index]
        return char_counts


def parse_page(html: str) -> Page:
    """Parse HTML, decoding character references and collapsing whitespace within each block."""
    builder = _PageBuilder()
    text, *rest = _MARKUP_PATTERN.split(html)
    builder.pending.append(text)
    for _, closing, tag, attributes, text in zip(*[iter(rest)] * 5):
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.pending.append(text)
    builder.end_block()
    return builder.page


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self.pending: list[str] = []
        # Stack of open elements as (tag, branch index, innermost block-level tag).
        self._open = [("", 0, "")]
        self._open_tags = Counter()

    def start(self, tag: str, attributes: str) -> None:
        keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else ((), False)
        )
        is_boilerplate = (
            is_hidden
            or tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        )
        if is_block_level := tag in _BRANCH_TAGS or tag in _BLOCK_TAGS:
            self.end_block()
            while (
                enclosing_tag := self._open[-1][2]
            ) == "p" or enclosing_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(enclosing_tag)
        elif tag == "br":
            self.pending.append(" ")
        if (
            tag in _VOID_TAGS
            or tag in _PAGE_TAGS
            or (not is_block_level and attributes.endswith("/"))
        ):
            return
        _, branch_index, enclosing_tag = self._open[-1]
        if is_boilerplate or tag in _BRANCH_TAGS:
            self.end_block()
            is_article = tag in ("article", "main") and not is_hidden
            self.page.branches.append(
                Branch(
                    branch_index, " ".join([tag, *keywords]), is_article, is_boilerplate
                )
            )
            branch_index = len(self.page.branches) - 1
        self._open.append((tag, branch_index, tag if is_block_level else enclosing_tag))
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BRANCH_TAGS or tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1][1] != self._open[-2][1]:
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def end_block(self) -> None:
        if self.pending:
            if text := " ".join("".join(map(_decode, self.pending)).split()):
                self.page.blocks.append((self._open[-1][1], text))
                self.page.branches[self._open[-1][1]].chars += len(text)
            self.pending.clear()


def _decode(text: str) -> str:
    """Decode character references. Out-of-range code points of any length become U+FFFD."""
    return (
        unescape(_DECIMAL_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the words in class, id and role, and whether the element is hidden.

    Digits are dropped because they vary between pages.
    """
    values = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
    names = " ".join(values[name] for name in ("class", "id", "role") if name in values)
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return _NAME_PATTERN.findall(_QUALIFIER_PATTERN.sub("", names)), is_hidden
