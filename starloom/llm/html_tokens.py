"""Tokenize HTML, including malformed markup, into a flat sequence of tags and text runs."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags grouped by their role in a page.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
TAG_CONTEXTS = {
    **dict.fromkeys(("p", "blockquote", "pre"), "paragraph"),
    **dict.fromkeys(("h1", "h2", "h3", "h4", "h5", "h6"), "heading"),
    **dict.fromkeys(("ul", "ol", "dl", "li", "dt", "dd"), "list"),
    **dict.fromkeys(("table", "thead", "tbody", "tr", "td", "th", "caption"), "table"),
    **dict.fromkeys(("div", "section", "article", "main", "body"), "division"),
    "a": "link",
}
CONTAINER_TAGS = frozenset(("body", "center", "div", "section", "td"))
IMPLICITLY_CLOSED_TAGS = frozenset(("p", "li", "dt", "dd", "td", "th", "a"))

# Keywords in a class, id or role that suggest boilerplate or mark the article.
BOILERPLATE_WORDS = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)(?:ads?|advert(?:s|isements?|ising)?|alert|banner"
    r"|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|copyright|dialog|disqus|foot(?:er)?|gdpr"
    r"|header|masthead|menu(?:bar)?|modal|nav(?:bar|igation)?|newsletter|notice|pagination|popup|promo|related"
    r"|repl(?:y|ies)|share|side(?:bar)?|signup|social|sponsor(?:ed)?|subscribe|toolbar|topbar|widget)(?![a-z])"
)
ARTICLE_WORDS = re.compile(
    r"(?<![\w-])(?:(?:article|entry|main|post|story)[-_]?(?:body|content|text)|main)(?![\w-])"
)
MIN_MARKED_SHARE = 0.25
HEADLINE_FACTOR = 3
HINTED_FACTOR = 0.1

# Every alternative can also terminate at end of input, so an unclosed construct is scanned once, not once per "<".
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""\s(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN = re.compile(
    r"""\saria-hidden=["']?true|display:\s*none|\shidden(?:=|\s*$|\s+[\w-]+=)""",
    re.IGNORECASE,
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class BoilerplateHint:
    """An element whose class or id suggests boilerplate. ``parent`` is its nearest hinted ancestor.

    ``kind`` is "whole" if the name consists only of boilerplate keywords (``cookie-notice``), "part" if it also has
    other words (``related-work``), and "anchor" for a heading's id, which is usually a slug of the heading text.
    """

    parent: BoilerplateHint | None
    kind: str


class Token(NamedTuple):
    """A tag, or the text between two tags.

    ``position`` depends only on layout: "column" in the container with the most text and in similar containers,
    "margin" elsewhere. ``zone`` also uses semantic markup: "furniture" for boilerplate such as menus and ads, and
    "article" or "outside" if the page marks its article. Otherwise, the zone falls back to the position.

    An article or column token flagged as boilerplate only by a class or id keeps its zone and has ``hint`` set.
    """

    is_tag: bool
    setting: str
    zone: str
    position: str
    block: int
    text: str
    size: int
    hint: BoilerplateHint | None = None


@dataclass(eq=False)
class _Container:
    """A layout element, with a weighted word count and a headline flag for the content directly inside it."""

    parent: _Container | None = None
    style: tuple = ()
    words: float = 0
    has_headline: bool = False


class _Element(NamedTuple):
    name: str
    box: _Container
    setting: str = "other"
    is_furniture: bool = False
    is_headline: bool = False
    marking: int = 0
    """Marker level: 2 inside an ``article`` element, 1 inside any other main content marker."""
    marker: _Container | None = None
    hint: BoilerplateHint | None = None


class _Entry(NamedTuple):
    tag: str
    element: _Element
    block: int
    text: str = ""
    words: int = 0


def tokenize_page(page: str) -> list[Token]:
    """Tokenize a page, skipping scripts, styles and comments and decoding character references."""
    for trust_markers in (False, True):
        # The second pass recovers an article nested in an unclosed menu or in a form that wraps the whole page.
        entries = _parse_entries(page, trust_markers)
        runs = [
            entry for entry in entries if entry.words and not entry.element.is_furniture
        ]
        if unhinted_runs := [run for run in runs if not run.element.hint]:
            break
    main_column = _find_main_column(runs, entries)
    markers = _find_article_markers(unhinted_runs) or _find_article_markers(
        [run for run in runs if not run.element.hint or run.element.box in main_column]
    )
    lacks_headline = not any(
        run.element.is_headline and run.element.marker in markers for run in runs
    )

    tokens = []
    for tag, element, block, text, n_words in entries:
        zone = position = (
            "column" if element.box in main_column or element.is_headline else "margin"
        )
        if markers:
            zone = (
                "article"
                if element.marker in markers or (lacks_headline and element.is_headline)
                else "outside"
            )
        hint = element.hint
        if element.is_furniture or (hint and zone in ("margin", "outside")):
            zone, hint = "furniture", None
        tokens.append(
            Token(
                bool(tag),
                tag or element.setting,
                zone,
                position,
                block,
                text,
                1 if tag else n_words,
                hint,
            )
        )
    return tokens


def _score_text_run(run: _Entry) -> float:
    """Return the word count used to locate the article, downweighted if the run has a boilerplate hint."""
    return run.words * (HINTED_FACTOR if run.element.hint else 1)


def _find_article_markers(runs: list[_Entry]) -> set[_Container]:
    """Return the markers that contain the headline, or else all markers unless they hold too little text (teasers)."""
    for marker_level in (2, 1):
        marked_runs = [run for run in runs if run.element.marking == marker_level]
        if headline_markers := {
            run.element.marker for run in marked_runs if run.element.is_headline
        }:
            return headline_markers
        if marked_runs and sum(
            map(_score_text_run, marked_runs)
        ) >= MIN_MARKED_SHARE * sum(map(_score_text_run, runs)):
            return {run.element.marker for run in marked_runs}
    return set()


def _find_main_column(runs: list[_Entry], entries: list[_Entry]) -> set[_Container]:
    for run in runs:
        element = run.element
        element.box.words += _score_text_run(run) * (element.setting != "link")
        element.box.has_headline |= element.is_headline and not element.hint
    containers = dict.fromkeys(entry.element.box for entry in entries)
    best_container = max(
        containers,
        key=lambda c: c.words * (HEADLINE_FACTOR if c.has_headline else 1),
        default=None,
    )
    main_column = set()
    for container in containers:
        if container.style == best_container.style or container.parent in main_column:
            main_column.add(container)
    return main_column


def _parse_entries(page: str, trust_markers: bool) -> list[_Entry]:
    """Parse a page into entries holding a tag category or text run, its enclosing element and its block index."""
    entries = []
    stack = [_Element("", _Container())]
    open_counts = Counter()
    block = 0
    parts = _MARKUP.split(page)
    for text, slash, name, attributes in zip(
        parts[::5], *(parts[start::5] + [None] for start in (2, 3, 4))
    ):
        if text:
            decoded = (
                html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            entries.append(_Entry("", stack[-1], block, decoded, len(decoded.split())))
        if not name:
            continue
        name, element = name.lower(), stack[-1]
        closes_element = (
            open_counts[name] > 0
            if slash
            else name in IMPLICITLY_CLOSED_TAGS and element.name == name
        )
        if closes_element:
            while (element := stack.pop()).name != name:
                open_counts[element.name] -= 1
            open_counts[name] -= 1
        if (
            not slash
            and name not in VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            element = _create_child_element(
                stack[-1], len(stack), name, attributes, trust_markers
            )
            stack.append(element)
            open_counts[name] += 1
        block += name not in INLINE_TAGS
        category = TAG_CONTEXTS.get(name) or (
            "inline" if name in INLINE_TAGS or name == "br" else "other"
        )
        entries.append(_Entry(category, element, block))
    return entries


def _create_child_element(
    parent: _Element, depth: int, tag: str, attributes: str, trust_markers: bool
) -> _Element:
    attr_pairs = [
        (key.lower(), _CAMEL_CASE_BOUNDARY.sub("-", value).lower())
        for key, value in _NAMING_ATTRIBUTE.findall(attributes)
    ]
    attr_text = " ".join([value for _, value in attr_pairs])
    marker_level = (
        2
        if tag == "article"
        else int(tag == "main" or bool(ARTICLE_WORDS.search(attr_text)))
    )
    is_boilerplate, hint = (
        (False, None)
        if trust_markers and marker_level
        else (parent.is_furniture, parent.hint)
    )
    if tag not in ("html", "body", "main"):
        # A header inside an article holds its headline, whereas a nested article is a comment or a teaser.
        in_article = parent.marking == 2
        is_boilerplate |= (
            tag == "article"
            if in_article and tag in ("article", "header")
            else tag in BOILERPLATE_TAGS
        )
        is_boilerplate |= bool(_HIDDEN.search(attributes))
        if kinds := BOILERPLATE_WORDS.search(attr_text) and _get_hint_kinds(
            tag, attr_pairs, in_article
        ):
            is_boilerplate |= "role" in kinds
            hint = BoilerplateHint(
                hint,
                (
                    "whole"
                    if "whole" in kinds
                    else "part" if "part" in kinds else "anchor"
                ),
            )
    container = (
        _Container(parent.box, (tag, attr_text, depth))
        if marker_level or tag in CONTAINER_TAGS
        else parent.box
    )
    return _Element(
        tag,
        container,
        TAG_CONTEXTS.get(tag, parent.setting),
        is_boilerplate,
        tag == "h1" or (parent.is_headline and tag in INLINE_TAGS),
        max(marker_level, parent.marking),
        container if marker_level > parent.marking else parent.marker,
        hint,
    )


def _get_hint_kinds(
    tag: str, attr_pairs: list[tuple[str, str]], in_article: bool
) -> set[str]:
    """Return the ``BoilerplateHint`` kinds in an element's attributes, plus "role" if it has a boilerplate role."""
    kinds = set()
    for key, value in attr_pairs:
        for name in value.strip("\"'").split():
            if all(
                in_article and word == "header"
                for word in BOILERPLATE_WORDS.findall(name)
            ):
                continue
            if key == "role":
                kinds.add("role")
            elif key == "id" and TAG_CONTEXTS.get(tag) == "heading":
                kinds.add("anchor")
            else:
                kinds.add(
                    "part"
                    if any(map(str.isalpha, BOILERPLATE_WORDS.sub("", name)))
                    else "whole"
                )
    return kinds
