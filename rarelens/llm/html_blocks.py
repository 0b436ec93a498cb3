"""Parse HTML into a sequence of text blocks and a tree of their containing elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML tags and ARIA roles, grouped by how they affect the text they contain.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol"
    " p pre section summary table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_LANDMARK_TAGS = frozenset("aside dialog footer form header menu nav".split())
_LANDMARK_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form navigation search".split()
)

# Maps a start tag to the open elements that it implicitly closes.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in class and id attributes that indicate boilerplate, layout or article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies copyright footer header masthead menu modal nav navigation newsletter notice"
    " pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe"
    " widget".split()
)
_LAYOUT_WORDS = (
    "area articles? bar block body bottom box buttons? container content inner items? left links?"
    " list main page panel posts? reader right section site slot text top unit user wrap wrapper"
).split()
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

_LAYOUT_PATTERN = "|".join(_LAYOUT_WORDS)
_BOILERPLATE_PATTERN = "|".join(sorted(_BOILERPLATE_WORDS))
_BOILERPLATE_NAME_RE = re.compile(
    f"(?:{_LAYOUT_PATTERN}){{,3}}(?:{_BOILERPLATE_PATTERN})(?:{_LAYOUT_PATTERN}|{_BOILERPLATE_PATTERN}){{,3}}"
)
_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP_RE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None = None
    depth: int = 0
    # "article", "unseen" (hidden), "" (no signal), or a boilerplate signal: "landmark" (tag or ARIA
    # role), "named" (full match on a class or id) or "hinted" (keyword within a class).
    role: str = ""
    # The element's first CSS class.
    name: str = ""


@dataclass
class Block:
    text: str
    element: Element
    link_share: float


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return visible blocks in document order, and structural or semantic elements, parents first.

    Character references are decoded and whitespace is collapsed. Unclosed and unmatched tags are
    tolerated. Runs in time linear in the page size, regardless of nesting depth.
    """
    elements = [Element("")]
    stack, open_tags = list(elements), Counter()
    blocks, text_parts = [], []
    in_link, link_chars, hidden_depth, container = False, 0, 0, None

    def flush_block():
        nonlocal link_chars, container
        if hidden_depth:
            return
        if text := " ".join("".join(text_parts).split()):
            blocks.append(Block(text, container, min(1.0, link_chars / len(text))))
        text_parts.clear()
        link_chars, container = 0, None

    def close_element():
        nonlocal hidden_depth
        if stack[-1].tag in _BLOCK_TAGS:
            flush_block()
        element = stack.pop()
        open_tags[element.tag] -= 1
        hidden_depth -= element.role == "unseen"
        return element.tag

    # The split result alternates between a text segment and the pattern's four capture groups.
    tokens = [*_MARKUP_RE.split(html), None, None, None, None]
    for text, slash, tag, attributes in zip(
        tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if text and not hidden_depth:
            text_parts.append(unescape(text))
            if visible_chars := len(text_parts[-1].strip()):
                link_chars += in_link * visible_chars
                # An inline element is a block's container only if it encloses all of its text.
                container = (
                    container
                    if container and container.depth <= stack[-1].depth
                    else stack[-1]
                )
        tag = (tag or "").lower()
        if tag == "a":
            in_link = not slash and "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            flush_block()
        elif slash:
            if tag in _BLOCK_TAGS:
                flush_block()
            while open_tags[tag] and close_element() != tag:
                pass
        elif tag and tag not in _VOID_TAGS:
            role, first_class = _classify_element(tag, attributes)
            is_self_closing = attributes.endswith("/") and tag not in _BLOCK_TAGS
            if (role or tag in _BLOCK_TAGS or open_tags[tag]) and not is_self_closing:
                if tag in _BLOCK_TAGS:
                    flush_block()
                    if stack[-1].tag == "p":
                        close_element()
                while stack[-1].tag in _IMPLICIT_CLOSE_RULES.get(tag, ()):
                    close_element()
                stack.append(Element(tag, stack[-1], len(stack), role, first_class))
                elements.append(stack[-1])
                open_tags[tag] += 1
                hidden_depth += role == "unseen"
        if slash and tag in _BLOCK_TAGS:
            in_link = False
    flush_block()
    return blocks, elements


def _classify_element(tag: str, attributes: str) -> tuple[str, str]:
    attrs = {}
    if attributes and tag not in ("html", "body"):
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_RE.findall(attributes)
        }
    names = attrs.get("class", "").split()
    first_class = names[0] if names else ""
    aria_role = attrs.get("role", "").lower()
    style = attrs.get("style", "").lower()
    if tag in _HIDDEN_TAGS or "hidden" in attrs or _HIDDEN_STYLE_RE.search(style):
        return "unseen", first_class
    if tag in _LANDMARK_TAGS or aria_role in _LANDMARK_ROLES:
        return "landmark", first_class

    # Match a custom element's tag the same way as a class or id.
    names += [attrs.get("id", ""), tag if "-" in tag else ""]
    name_tokens = [
        [word.lower() for word in _WORD_RE.findall(name)] for name in names if name
    ]
    words = {word for tokens in name_tokens for word in tokens}
    if tag != "main" and any(
        _BOILERPLATE_NAME_RE.fullmatch("".join(tokens)) for tokens in name_tokens
    ):
        return "named", first_class
    if {tag, aria_role} & {"article", "main"} or (
        tag in _BLOCK_TAGS and words & _ARTICLE_WORDS
    ):
        return "article", first_class
    # Ignore keywords in the id, which is often generated from the heading text.
    hints = _BOILERPLATE_WORDS.intersection(
        map(str.lower, _WORD_RE.findall(attrs.get("class", "")))
    )
    return "hinted" if hints else "", first_class
