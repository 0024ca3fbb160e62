"""Detect boilerplate HTML elements from their tag, role, classes and id."""

import re
from enum import Flag, auto


class ElementHint(Flag):
    """`FURNITURE` marks boilerplate, and `DOUBTFUL` a keyword that is also ordinary language.
    Boilerplate can also be flagged as a `HEADER` or as a possible `WRAPPER` around the article.
    """

    NONE = 0
    DOUBTFUL = auto()
    FURNITURE = auto()
    HEADER = auto()
    WRAPPER = auto()


_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())

# Keywords in element names. Comment and boilerplate words mark boilerplate on their own; ambiguous
# words do so only if every other word is an ambiguous or layout word. Modifiers describe what an
# element comes with rather than what it is, as in `has-sidebar`.
_COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    """nav navbar menubar breadcrumb breadcrumbs pagination pager masthead topbar footer contentinfo
    sidebar ad ads adsbygoogle advert adverts advertisement sponsored promo gdpr popup newsletter
    signup""".split()
)
_AMBIGUOUS_WORDS = frozenset(
    """navigation menu header banner foot copyright side aside complementary widget related
    recommended trending share sharing social advertising sponsor cookie cookies consent notice
    alert dialog modal subscribe login search reply""".split()
)
_WRAPPER_WORDS = frozenset(
    "content main page wrap wrapper container layout body".split()
)
_LAYOUT_WORDS = _WRAPPER_WORDS | frozenset(
    """site global primary secondary top bottom left right inner outer area bar block box buttons
    col column form item items links list panel section slot entry article articles post posts
    stories""".split()
)
_MODIFIER_WORDS = frozenset("has with no tag category".split())

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def naming_of(tag: str, names: str, own_id: str) -> ElementHint:
    """Classify an element by its `tag`, its role and class `names`, and its id.

    A section's id mirrors its heading, which can be any text, so only comment-section ids count.
    """
    hint = ElementHint.FURNITURE if tag in _BOILERPLATE_TAGS else ElementHint.NONE
    hint |= {"header": ElementHint.HEADER, "form": ElementHint.WRAPPER}.get(
        tag, ElementHint.NONE
    )
    if tag != "section" or own_id.lower() in _COMMENT_WORDS:
        names = f"{names} {own_id}"
    for name in names.split():
        hint |= _classify_name(name)
    return hint


def _classify_name(name: str) -> ElementHint:
    tokens = [word.lower() for word in _NAME_WORD.findall(name)]
    words = set(tokens)
    if _MODIFIER_WORDS.intersection(tokens[:-1]):
        return ElementHint.NONE
    if not words & _BOILERPLATE_WORDS:
        if not words & _AMBIGUOUS_WORDS:
            return ElementHint.NONE
        if words - _AMBIGUOUS_WORDS - _LAYOUT_WORDS:
            return ElementHint.DOUBTFUL
    if "header" in words:
        return ElementHint.FURNITURE | ElementHint.HEADER
    may_be_wrapper = words & _WRAPPER_WORDS and not words & _COMMENT_WORDS
    return ElementHint.FURNITURE | (
        ElementHint.WRAPPER if may_be_wrapper else ElementHint.NONE
    )
