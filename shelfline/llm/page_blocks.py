"""Split an HTML page into text blocks, dropping boilerplate identified by its markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

# Inline elements. Any other tag ends a block.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements implicitly closed by the next start tag of the same name.
_OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())
# Elements that implicitly close an open paragraph.
_PARAGRAPH_CLOSING_TAGS = frozenset(
    """address article aside blockquote div dl figure footer form h1 h2 h3 h4 h5 h6 header hr main
    menu nav ol p pre section table ul""".split()
)
# Elements whose text is never part of an article.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form menu nav noscript object select svg template
    video""".split()
)
# Keywords in a class, id or role that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus
    footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)
# Characters that commonly separate menu links.
_SEPARATOR_CHARS = " \t\r\n\xa0|/>»·•"

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SELF_CLOSING_SLASH = re.compile(r"""(?<![^\s"'])/\Z""")
# Classes such as "has-sidebar" or "tag-social" describe the content and don't indicate boilerplate.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_LONG_NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_PAGE, _MAIN, _ARTICLE, _HIDDEN = range(4)


def content_blocks(html: str) -> tuple[list[str], bool]:
    """Return a page's text blocks in order, and whether they all come from an `article` element.

    Uses only `article` text if there is any, falling back to `main` and then the whole page. Outside
    an article, link-only blocks are dropped as navigation, except for the page heading. Unmatched
    end tags are ignored, and an end tag closes any elements still open inside its element.
    """
    blocks: dict[int, list[str]] = {_ARTICLE: [], _MAIN: [], _PAGE: [], _HIDDEN: []}
    stack, n_open = [("", _PAGE)], Counter()
    pending, block_region = [], _HIDDEN

    def close_element(tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, _ = stack.pop()
            n_open[closed_tag] -= 1

    parts = iter([*_MARKUP.split(html), None, "/", "html", ""])
    for text, _, is_end, tag, attributes in zip(*[parts] * 5):
        if text and (region := stack[-1][1]) != _HIDDEN:
            pending.append(_decode_entities(text))
            if (
                region == _ARTICLE
                or n_open["h1"]
                or not n_open["a"]
                and pending[-1].strip(_SEPARATOR_CHARS)
            ):
                block_region = region
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in _INLINE_TAGS:
            if pending:
                if block := " ".join("".join(pending).split()):
                    blocks[block_region].append(block)
                pending, block_region = [], _HIDDEN
            if n_open["p"] and not is_end and tag in _PARAGRAPH_CLOSING_TAGS:
                close_element("p")
        if n_open[tag] and (
            is_end or tag in _OPTIONAL_END_TAGS and stack[-1][0] == tag
        ):
            close_element(tag)
        if (
            not is_end
            and tag not in _VOID_TAGS
            and not _SELF_CLOSING_SLASH.search(attributes[-2:])
        ):
            stack.append((tag, _classify_region(stack[-1][1], tag, attributes)))
            n_open[tag] += 1
    return blocks[_ARTICLE] or blocks[_MAIN] or blocks[_PAGE], bool(blocks[_ARTICLE])


def _classify_region(parent_region: int, tag: str, attributes: str) -> int:
    if tag == "main":
        # `main` is content even when nested in a boilerplate element such as a form.
        return _ARTICLE if parent_region == _ARTICLE else _MAIN
    if (
        parent_region == _HIDDEN
        or tag in _BOILERPLATE_TAGS
        or tag == "header"
        and parent_region == _PAGE
    ):
        return _HIDDEN
    if (
        attributes
        and tag not in ("html", "body")
        and _is_boilerplate(attributes.lower())
    ):
        return _HIDDEN
    return _ARTICLE if tag == "article" else parent_region


def _is_boilerplate(attributes: str) -> bool:
    values = dict(_ATTRIBUTE.findall(attributes))
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    return (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "")
        or not _BOILERPLATE_KEYWORDS.isdisjoint(
            re.findall("[a-z0-9]+", _MODIFIER_CLASS.sub("", names))
        )
    )


def _decode_entities(text: str) -> str:
    # Truncate to eight digits: already outside Unicode, and int() rejects thousands of digits.
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text) if "&#" in text else text)
