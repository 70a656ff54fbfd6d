"""Select elements, attributes and text from HTML columns with regular expressions.

Each search is anchored and consumes comments, scripts, styles and tags as whole tokens, so markup
embedded in them never matches. Quantifiers are possessive, so matching takes linear time and does
not grow the stack, even on malformed pages. Names are case-insensitive and any quote style works.

A regex can't track nesting depth. When an element contains another with the same tag, the pattern
over-matches, and array functions truncate the match at the end tag with the correct depth.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from shelfline.functions.entities import any_spelling, decode_entities

# Elements whose content is neither markup nor visible text.
RAW_TEXT_TAGS = ("script", "style")

# Combined searches use forward references, which Java only allows for the first nine groups.
_MAX_COMBINED_SEARCHES = 4
_SEPARATOR = "\N{UNIT SEPARATOR}"

ATTRIBUTE_NAME = r"[^\s/>][^\s/>=]*+"
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+)"""
ATTRIBUTE = rf"{ATTRIBUTE_NAME}(?:\s*+=\s*+{_VALUE})?+"
# The optional `=value` after an attribute name. Captures the unquoted value, empty if absent.
ASSIGNMENT = r"""(?:\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+))?"""
TAG_REST = rf"(?:[^>=]++|=\s*+{_VALUE})*+>"
COMMENT_OR_DOCTYPE = r"<(?>!--.*?(?:-->|\z)|[!?][^>]*+>?)"


def build_tag_name_pattern(*names: str) -> str:
    """Build a case-insensitive regex that matches any of the given tag names in full."""
    return rf"(?i:{'|'.join(map(re.escape, names))})(?=[\s/>])"


def build_raw_text_pattern(tag: str) -> str:
    """Build a regex that matches up to the end tag of a script or style element."""
    return rf"(?:[^<]++|<(?!/{build_tag_name_pattern(tag)}))*+"


_RAW_ELEMENT = "|".join(
    rf"<{build_tag_name_pattern(tag)}{build_raw_text_pattern(tag)}[^>]*+>?"
    for tag in RAW_TEXT_TAGS
)
_HIDDEN = f"{COMMENT_OR_DOCTYPE}|{_RAW_ELEMENT}"
# An unterminated tag consumes the rest of the page.
_TAG = rf"<(?:/|(?!{build_tag_name_pattern(*RAW_TEXT_TAGS)}))[A-Za-z]++(?>>|{TAG_REST}|.*+)"
# Fast path: most tags have at most one attribute and no class. Trying this first halves search time.
_PLAIN_TAG = r"""<(?:/\p{Alpha}\w*>|(?![sS])\p{Alpha}\w*(?:>| (?![cC])\w+=(?:"[^"]*"|'[^']*')>))"""
_NOT_TEXT = f"{_PLAIN_TAG}|{_TAG}|{_HIDDEN}"
_SPACE = r"(?:\s|(?=&)(?:%s))" % "|".join(map(any_spelling, " \t\n"))


@dataclass(frozen=True)
class Selector:
    """Criteria for matching elements. All specified conditions must hold.

    `class_is` matches the full class attribute, `has_class` a single class name and `class_prefix`
    the start of the attribute. `text_prefix` matches the start of the element's text.
    """

    tag: str | None = None
    class_is: str | None = None
    has_class: str | None = None
    class_prefix: str | None = None
    text_prefix: str | None = None

    @property
    def name(self) -> str:
        """Regex for the tag name."""
        return build_tag_name_pattern(self.tag) if self.tag else r"[A-Za-z][^\s/>]*+"

    @property
    def start(self) -> str:
        """Regex for the start tag of a matching element."""
        class_lookaheads = "".join(
            rf"(?={_build_attribute_pattern('class')}\s*+=\s*+{value})"
            for value in self._classes()
        )
        start_tag = f"<{self.name}{class_lookaheads}{TAG_REST}"
        if self.text_prefix is None:
            return start_tag
        return f"{start_tag}(?=(?:(?!</?{self.name})(?>{_NOT_TEXT}))*+{any_spelling(self.text_prefix)})"

    @property
    def end(self) -> str:
        """Regex for the end tag."""
        return f"</{self.name}[^>]*+>"

    @property
    def needs_class(self) -> bool:
        return any(self._classes())

    def _classes(self) -> Iterator[str]:
        if self.class_is is not None:
            exact = any_spelling(self.class_is)
            unquoted = "" if " " in self.class_is else rf"|{exact}[\s>]"
            yield f"""(?:"{exact}"|'{exact}'{unquoted})"""
        if self.has_class is not None:
            leading_classes = f"""(?:"(?:[^"]*?{_SPACE})?|'(?:[^']*?{_SPACE})?)?"""
            yield f"""{leading_classes}{any_spelling(self.has_class)}(?:["'>]|{_SPACE})"""
        if self.class_prefix is not None:
            quote = """["']""" if " " in self.class_prefix else """["']?"""
            yield quote + any_spelling(self.class_prefix)


@dataclass(frozen=True)
class Search:
    """A rule for extracting an attribute or the inner HTML from the first matching element.

    An unclosed element extends to the next tag listed in `closed_by` or to the end of the page.
    """

    selector: Selector
    attribute: str | None = None
    closed_by: tuple[str, ...] = ()

    @property
    def pattern(self) -> str:
        """Regex that matches from the start tag and captures the target value in its only group."""
        selector = self.selector
        if self.attribute:
            return f"(?={selector.start})<{selector.name}{_build_attribute_pattern(self.attribute)}{ASSIGNMENT}"
        return f"{selector.start}({_build_content_pattern(selector, self.closed_by)})"

    @property
    def may_nest(self) -> bool:
        """Whether the text captured by `pattern` can extend past the element's end tag."""
        return not self.attribute and self.selector.tag not in self.closed_by

    def cut_back(self, captured: Column) -> Column:
        """Truncate the text captured by `pattern` at the element's matching end tag."""
        if not self.may_nest:
            return captured

        def truncate_at_end_tag(segments: Column) -> Column:
            end_pos = nullif(array_position(segments["depth"], -1), lit(0)).cast("int")
            inner_segments = F.slice(
                segments["markup"], 1, coalesce(end_pos - 1, size(segments))
            )
            return array_join(inner_segments, "")

        return _rewrite_by_depth(captured, self.selector, truncate_at_end_tag)


def first(html: Column, search: Search) -> Column:
    """Return the first match as raw text, or null if the element or its attribute is missing."""
    matches = _extract_matches(
        html, rf"\A{_build_seek_pattern(search.selector)}{search.pattern}"
    )
    return get(transform(matches, search.cut_back), 0)


def extract_first_matches(html: Column, searches: Sequence[Search]) -> Column:
    """Return an array of `first` results, running class-based searches in one pass if possible."""
    all_class_based = all(search.selector.needs_class for search in searches)
    if not all_class_based or not 1 < len(searches) <= _MAX_COMBINED_SEARCHES:
        return array(*(first(html, search) for search in searches))
    # Each search has two capture groups: its result, and its element's "<" to flag it as matched.
    flag_groups = [2 * i for i in range(1, len(searches) + 1)]
    all_matched = "".join(rf"(?=\{group})" for group in reversed(flag_groups))
    lookaheads = "".join(
        rf"(?:(?!\{group})(?={search.pattern})(?=(<)))?+"
        for group, search in zip(flag_groups, searches)
    )
    step = f"(?!{all_matched})(?:(?:{_PLAIN_TAG}[^<]*)++|{lookaheads}(?:{_NOT_TEXT}|<)[^<]*)"
    # Escape any separator in the page as an entity, then replace the page with the delimited results.
    results = regexp_replace(
        replace(html, lit(_SEPARATOR), lit(f"&#{ord(_SEPARATOR)};")),
        rf"(?s)\A(?>[^<]*)(?:{step})*+.*",
        _SEPARATOR.join(f"${group}${group - 1}" for group in flag_groups),
    )

    def parse_result(flagged_result: Column, index: Column) -> Column:
        captured = substr(flagged_result, lit(2))
        case_expr = when(flagged_result == "", None)
        for i, search in enumerate(searches):
            if search.may_nest:
                case_expr = case_expr.when(index == i, search.cut_back(captured))
        return case_expr.otherwise(captured)

    return transform(split(results, _SEPARATOR), parse_result)


def elements(html: Column, selector: Selector, closed_by: Sequence[str] = ()) -> Column:
    """Extract the inner HTML of every matching element, in document order.

    An unclosed element extends to the next match, the next tag listed in `closed_by`, or the end
    of the page.
    """
    content = _build_content_pattern(selector, closed_by, next_match=selector.start)
    matches = _extract_matches(
        html, rf"\G{_build_seek_pattern(selector)}{selector.start}({content})"
    )
    return transform(matches, Search(selector, closed_by=tuple(closed_by)).cut_back)


def extract_closed_elements(html: Column, selector: Selector) -> Column:
    """Extract the HTML from each matching start tag to the next end tag of that name, if any."""
    content = _build_scan_until_pattern(selector.end)
    return _extract_matches(
        html,
        rf"\G{_build_seek_pattern(selector)}{selector.start}({content}){selector.end}",
    )


def split_at_tags(html: Column, tag: str) -> Column:
    """Split the HTML into segments at start and end tags with the given name."""
    boundary = f"</?{build_tag_name_pattern(tag)}"
    return _extract_matches(
        html,
        rf"\G(?!\z)(?:\s*+{boundary}{TAG_REST})*+({_build_scan_until_pattern(boundary)})",
    )


def flatten_to_text(html: Column, tag: str) -> Column:
    """Flatten the content of `tag` elements to plain text, at any nesting depth."""

    def flatten_segment(segment: Column) -> Column:
        text = replace(without_markup(segment["markup"]), lit("<"), lit("&lt;"))
        return when(segment["depth"] > 0, text).otherwise(segment["markup"])

    return _rewrite_by_depth(
        html,
        Selector(tag),
        lambda segments: array_join(transform(segments, flatten_segment), ""),
    )


def first_link(html: Column) -> Column:
    """Return the `href` of the first anchor, decoded but not resolved."""
    return decode_entities(
        first(html, Search(Selector("a"), "href")), in_attribute=True
    )


def without_markup(html: Column) -> Column:
    """Strip tags, comments, scripts and styles. Entities are not decoded."""
    return regexp_replace(html, rf"(?s)\G(?>([^<]*))(?>{_NOT_TEXT}|(<))", "$1$2")


def text_of(html: Column) -> Column:
    """Extract the visible text by stripping markup and decoding entities."""
    return decode_entities(without_markup(html))


def strip_hidden_markup(html: Column) -> Column:
    """Strip comments, scripts and styles from the HTML."""
    return regexp_replace(
        html, rf"(?s)\G({_build_scan_until_pattern(_HIDDEN)})(?>{_HIDDEN})", "$1"
    )


def _extract_matches(html: Column, pattern: str) -> Column:
    return regexp_extract_all(html, lit(f"(?s){pattern}"), 1)


def _build_scan_until_pattern(stop_pattern: str, token_pattern: str = _NOT_TEXT) -> str:
    """Build a regex that consumes text and whole markup tokens until `stop_pattern` or end of input."""
    return f"(?>[^<]*)(?:(?!{stop_pattern})(?:{token_pattern}|<)[^<]*)*+"


def _build_seek_pattern(selector: Selector) -> str:
    """Build a regex that advances to the next match. Class-based selectors skip plain tags untested."""
    if not selector.needs_class:
        return _build_scan_until_pattern(selector.start)
    non_matching = f"(?!{selector.start})(?:{_TAG}|{_HIDDEN}|<)"
    return f"(?>[^<]*)(?:(?:{_PLAIN_TAG}[^<]*)++|{non_matching}[^<]*)*+"


def _build_content_pattern(
    selector: Selector, closed_by: Sequence[str], next_match: str | None = None
) -> str:
    closing_patterns = [f"</?{build_tag_name_pattern(*closed_by)}"] if closed_by else []
    if selector.tag in closed_by:
        return _build_scan_until_pattern(closing_patterns[0])
    stop_patterns = [*closing_patterns, next_match] if next_match else closing_patterns
    nested_content = (
        _build_scan_until_pattern("|".join(stop_patterns)) if stop_patterns else ".*+"
    )
    until_same_tag = _build_scan_until_pattern(
        "|".join([f"</?{selector.name}", *stop_patterns])
    )
    return f"{until_same_tag}(?:(?=<{selector.name}){nested_content})?"


def _rewrite_by_depth(
    html: Column, selector: Selector, rewrite: Callable[[Column], Column]
) -> Column:
    """Apply `rewrite` if the HTML has a start tag with the selector's name, else return it unchanged.

    The HTML is split before each start or end tag with that name. `rewrite` receives the segments
    in order, each with its `markup` and nesting `depth`. If the k-th start tag is the n-th tag, the
    depth after it is k - (n - k), and likewise for end tags, so no running state is needed.
    """
    boundary = f"</?{selector.name}"
    segments = _extract_matches(
        html,
        rf"\G(?!\z)((?:(?={boundary}){_TAG})?{_build_scan_until_pattern(boundary)})",
    )
    has_leading_content = (~html.rlike(rf"\A{boundary}")).cast("int")

    def add_depths(indexed_segments: Column) -> Column:
        def compute_depths(prefix: str, sign: int) -> Column:
            return transform(
                F.filter(
                    indexed_segments,
                    lambda segment: segment["markup"].rlike(rf"\A{prefix}"),
                ),
                lambda segment, k: segment.withField(
                    "depth", sign * (2 * (k + 1) - segment["n"])
                ),
            )

        sign_by_prefix = {
            f"(?!{boundary})": 0,
            f"<{selector.name}": 1,
            f"</{selector.name}": -1,
        }
        return sort_array(
            concat(*map(compute_depths, sign_by_prefix, sign_by_prefix.values()))
        )

    def index_segments(start: Column) -> Column:
        return transform(
            segments, lambda s, i: struct((start + i).alias("n"), s.alias("markup"))
        )

    rewritten = _let(
        _let(_let(1 - has_leading_content, index_segments), add_depths), rewrite
    )
    return when(html.rlike(f"<{selector.name}"), rewritten).otherwise(html)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often it is referenced."""
    return get(transform(array(value), func), 0)


def _build_attribute_pattern(attribute: str) -> str:
    """Build a regex that matches from after the tag name through the first `attribute` name."""
    name_pattern = rf"(?i:{re.escape(attribute)})(?=[\s/>=])"
    return rf"(?:[\s/]++|(?!{name_pattern}){ATTRIBUTE})*+{name_pattern}"
