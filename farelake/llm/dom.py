"""Parse the block structure of an HTML page in linear time, tolerating malformed markup as a browser does."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT_TAG = "#text"
ROOT_TAG = "#root"

# Elements that start a new text block. All others are inline, unless their attributes mark them as boilerplate.
BLOCK_TAGS = """
    address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header label legend li main menu nav ol option p pre section select summary svg table tbody
    td tfoot th thead tr ul
""".split()
# Elements whose content is never rendered as text.
NON_RENDERED_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "template",
    "iframe",
)
# The open elements that each start tag implicitly closes. Every block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
# Keywords in class, id and role attributes that indicate boilerplate or article content.
BOILERPLATE_KEYWORDS = """
    ad ads advert advertisement alert banner breadcrumb breadcrumbs byline comment comments complementary consent
    contentinfo cookie cookies discussion footer header login masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply search share side sidebar signup social sponsor sponsored
    subscribe toolbar widget
""".split()
ARTICLE_KEYWORDS = (
    "article",
    "body",
    "content",
    "entry",
    "main",
    "post",
    "story",
    "text",
)

NO_HINT, ARTICLE_HINT, FURNITURE_HINT = range(3)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)"""
    rf"""|(?P<unshown>{"|".join(NON_RENDERED_TAGS)})(?=[\s/>]).*?(?:</(?P=unshown)(?=[\s/>])[^>]*+>?|\Z)"""
    r"""|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"""|[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_ENTITY_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_BLOCKS = frozenset(BLOCK_TAGS)
_FURNITURE = frozenset(BOILERPLATE_KEYWORDS)
_HINTABLE_INLINE_TAGS = frozenset(("a", "ins", "small", "span"))


@dataclass
class DomTree:
    """DOM nodes stored in document order, so a parent always precedes its children. Node 0 is the root.

    Each text run between two block boundaries is a separate leaf with normalised whitespace.
    """

    parents: list[int] = field(default_factory=lambda: [0])
    depths: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: [ROOT_TAG])
    hints: list[int] = field(default_factory=lambda: [NO_HINT])
    texts: list[str] = field(default_factory=lambda: [""])
    link_chars: list[int] = field(default_factory=lambda: [0])

    def add(
        self,
        parent: int,
        tag: str,
        hint: int = NO_HINT,
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.tags.append(tag)
        self.hints.append(hint)
        self.texts.append(text)
        self.link_chars.append(min(link_chars, len(text)))
        return len(self.parents) - 1


def parse(page: str) -> DomTree:
    """Parse any string as HTML, inferring missing end tags and ignoring unmatched ones."""
    builder, position = _DomTreeBuilder(), 0
    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > position:
            builder.add_text(page[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(page[position:])
    builder.end_run()
    return builder.tree


class _DomTreeBuilder:
    def __init__(self):
        self.tree = DomTree()
        self._open, self._open_tags = [0], Counter()
        self._run, self._link_chars = [], 0
        self._link_depth = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
        self._run.append(text)
        self._link_chars += len(text) if self._link_depth else 0

    def end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            self.tree.add(
                self._open[-1], TEXT_TAG, text=text, link_chars=self._link_chars
            )
        self._run, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        hint = _get_content_hint(attributes) if attributes else NO_HINT
        if (
            tag in _BLOCKS
            or self._open_tags[tag]
            or (hint == FURNITURE_HINT and tag in _HINTABLE_INLINE_TAGS)
        ):
            self.end_run()
            while tag in _BLOCKS and self.tree.tags[self._open[-1]] in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close()
            if not (tag == "svg" and attributes.endswith("/")):
                self._open.append(self.tree.add(self._open[-1], tag, hint))
                self._open_tags[tag] += 1
        elif tag in ("br", "hr"):
            self._run.append(" ")
        if tag == "a":
            self._link_depth = len(self._open)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if tag in _BLOCKS or self._open_tags[tag]:
            self.end_run()
            remaining = max(self._open_tags[tag] - 1, 0)
            while self._open_tags[tag] > remaining:
                self._close()

    def _close(self) -> None:
        self._open_tags[self.tree.tags[self._open.pop()]] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0


def _get_content_hint(attributes: str) -> int:
    words = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            return FURNITURE_HINT
        if name in ("class", "id", "role"):
            words.update(word.lower() for word in _NAME_WORD_PATTERN.findall(value))
    return (
        FURNITURE_HINT
        if words & _FURNITURE
        else ARTICLE_HINT if words.intersection(ARTICLE_KEYWORDS) else NO_HINT
    )
