"""Normalize HTML to a canonical form without adding, removing or reordering tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    get,
    length,
    lit,
    lower,
    overlay,
    regexp_extract,
    regexp_extract_all,
    rlike,
    transform,
    when,
)

from shelfline.functions.entities import (
    decode_entities,
    decode_entity,
    build_entity_pattern,
    escape,
)
from shelfline.functions.markup import (
    ASSIGNMENT,
    ATTRIBUTE,
    ATTRIBUTE_NAME,
    COMMENT_OR_DOCTYPE,
    RAW_TEXT_TAGS,
    TAG_REST,
    build_raw_text_pattern,
    build_tag_name_pattern,
)

_TAG_OPENING = r"</?[A-Za-z][^\s/>]*+"
_NORMAL_TAG = (
    rf"(?!<{build_tag_name_pattern(*RAW_TEXT_TAGS)})</?[a-z][a-z0-9]*+"
    r'(?: [a-z][a-z0-9-]*+="[^"<>&]*+")*+>'
)
_CUT_OFF_TAG = rf"{_TAG_OPENING}(?!{TAG_REST}).*+|</?\z"
_UNCHANGED = (
    f"(?:[^<>&]++|{_NORMAL_TAG}|&(?:amp|lt|gt);|{COMMENT_OR_DOCTYPE}|{_CUT_OFF_TAG})"
)

# Pages are split into fragments. Each has a head (a tag, entity or character that may need
# rewriting) followed by content that needs no change, so mostly normalized pages yield few fragments.
_HEAD = rf"{_TAG_OPENING}{TAG_REST}|{build_entity_pattern()}|[&>]|<(?![!?]|/?(?:[A-Za-z]|\z))"
_RAW_START = "|".join(
    f"<{build_tag_name_pattern(tag)}{TAG_REST}{build_raw_text_pattern(tag)}"
    for tag in RAW_TEXT_TAGS
)
_FRAGMENT = f"(?s)(?>{_RAW_START}|{_HEAD}|{_UNCHANGED}){_UNCHANGED}*+"


def normalized(html: Column) -> Column:
    """Normalize HTML to lowercase names, double-quoted attribute values and minimal escaping.

    The doctype, comments, scripts, styles, whitespace and a truncated tag at the end of the page
    are left unchanged. The operation is idempotent.
    """
    fragments = regexp_extract_all(html, lit(_FRAGMENT), 0)
    return array_join(
        transform(transform(fragments, _pair_with_head), _normalize_fragment), ""
    )


def _pair_with_head(piece: Column) -> Column:
    return array(regexp_extract(piece, rf"\A(?:{_HEAD})", 0), piece)


def _normalize_fragment(head_and_fragment: Column) -> Column:
    head = get(head_and_fragment, 0)
    fragment = get(head_and_fragment, 1)
    is_tag = rlike(head, lit(r"\A<."))
    normalized_head = when(is_tag, _normalize_tag(head)).otherwise(
        escape(decode_entity(head))
    )
    return overlay(fragment, normalized_head, 1, length(head))


def _normalize_tag(tag: Column) -> Column:
    opening = lower(regexp_extract(tag, _TAG_OPENING, 0))
    attribute_pattern = rf"\G(?:\A{_TAG_OPENING})?+[\s/]*+({ATTRIBUTE})"
    attributes = transform(
        regexp_extract_all(tag, lit(attribute_pattern), 1), _normalize_attribute
    )
    return concat(opening, array_join(attributes, ""), lit(">"))


def _normalize_attribute(attribute: Column) -> Column:
    name = lower(regexp_extract(attribute, ATTRIBUTE_NAME, 0))
    value = regexp_extract(attribute, ATTRIBUTE_NAME + ASSIGNMENT, 1)
    value = escape(decode_entities(value, in_attribute=True), in_attribute=True)
    return concat(lit(" "), name, lit('="'), value, lit('"'))
