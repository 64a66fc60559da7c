"""Markup heuristics that classify page elements as main content or boilerplate."""

from __future__ import annotations

import re

from tillhouse.llm.dom import INLINE_TAGS, Element

# Tags that render no prose, followed by the tags, ARIA roles and class or id tokens that indicate boilerplate.
HIDDEN_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea
    title video""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright crumbs disclaimer discussion foot footer gdpr header login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo rail recommended related replies reply respond
    share sharing side sidebar sidenav signup social sponsor sponsored submenu subnav subscribe toolbar topbar topnav
    widget""".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())

# Tokens indicating that a class name describes what an element has or is about, rather than what it is.
QUALIFIERS = frozenset("category has no tag with without".split())


def is_article(element: Element) -> bool:
    return element.tag == "article" or element.attributes.get("role") == "article"


def is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def owns_header(element: Element) -> bool:
    """Return whether a header in this element is an article header, containing its title, rather than a site header."""
    return (
        is_article(element)
        or is_main(element)
        or bool(_extract_name_tokens(element) & ARTICLE_WORDS)
    )


def is_hidden(element: Element) -> bool:
    attributes = element.attributes
    if (
        element.tag in HIDDEN_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    ):
        return True
    style = attributes.get("style")
    return bool(
        style
        and re.search(
            r"display\s*:\s*none|visibility\s*:\s*hidden", style, re.IGNORECASE
        )
    )


def is_boilerplate(element: Element, keep_header: bool) -> bool:
    """Return whether the element is boilerplate, ignoring syntax highlighting classes such as 'comment' in code."""
    if element.tag in INLINE_TAGS and element.parent.tag in ("pre", "code"):
        return False
    signals = {element.tag} & BOILERPLATE_TAGS | {
        element.attributes.get("role")
    } & BOILERPLATE_ROLES
    signals |= _extract_name_tokens(element) & BOILERPLATE_WORDS
    return bool(signals - {"header"} if keep_header else signals)


def _extract_name_tokens(element: Element) -> set[str]:
    tokens: set[str] = set()
    for (
        name
    ) in f"{element.attributes.get('class') or ''} {element.attributes.get('id') or ''}".split():
        words = {
            word.lower() for word in re.findall(r"[A-Z]?[a-z]+\d*|[A-Z]+|\d\w*", name)
        }
        if not words & QUALIFIERS:
            tokens |= words
    return tokens
