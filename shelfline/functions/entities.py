"""Decoding and escaping of HTML entities such as `&pound;`, `&#163;` and `&#xA3;`."""

from __future__ import annotations

from collections.abc import Callable
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    concat,
    contains,
    conv,
    decode,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    startswith,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
)

# Legacy entities need no semicolon. Names prefixed by one are sorted so the longest matches first.
_NAMES_WITHOUT_SEMICOLON = tuple(name for name in html5 if not name.endswith(";"))
_AMBIGUOUS_NAMES = "|".join(
    sorted(
        (name for name in html5 if name.startswith(_NAMES_WITHOUT_SEMICOLON)),
        key=len,
        reverse=True,
    )
)

# All standard entities as " &name;=characters". A single string is much cheaper to serialize with
# each task than a map literal. Lookups scan from the end, so the most common entities come last.
_ENTITY_LOOKUP = "".join(
    f" &{name}={html5[name]}"
    for name in sorted(
        html5, key=lambda name: -name2codepoint.get(name.rstrip(";"), 0x110000)
    )
)

# Code points 128 to 159 map to Windows-1252 characters where that code page defines them.
_WINDOWS_1252 = {
    chr(code): character
    for code in range(0x80, 0xA0)
    if (character := bytes([code]).decode("cp1252", errors="ignore"))
}


def build_entity_pattern(in_attribute: bool = False) -> str:
    """Build a regex that matches a single entity.

    Inside an attribute, a name without a semicolon is not treated as an entity when followed by
    `=`, a letter or a digit. This keeps query strings like `?a=1&copy=2` intact.
    """
    boundary = "(?:(?<=;)|(?![=A-Za-z0-9]))" if in_attribute else ""
    return (
        "&(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?"
        f"|(?>{_AMBIGUOUS_NAMES}){boundary}|[A-Za-z][A-Za-z0-9]*+;)"
    )


def any_spelling(text: str) -> str:
    """Build a regex that matches `text` with each character either literal or entity-encoded."""

    def build_char_pattern(char: str) -> str:
        named_refs = sorted(
            (name for name, value in html5.items() if value == char), reverse=True
        )
        code = ord(char)
        numeric_refs = [
            f"#0*{code}(?![0-9]);?",
            f"#[xX]0*(?i:{code:x})(?![0-9a-fA-F]);?",
        ]
        return rf"(?>\x{{{code:x}}}|&(?:{'|'.join(named_refs + numeric_refs)}))"

    literal = "".join(
        char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in text
    )
    return f"(?>{literal}|{''.join(map(build_char_pattern, text))})"


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Decode entities in a single pass, leaving unknown names unchanged."""
    tokens = regexp_extract_all(
        text, lit(f"[^&]+|{build_entity_pattern(in_attribute)}|&"), 0
    )
    return array_join(transform(tokens, decode_entity), "")


def decode_text_array(texts: Column) -> Column:
    """Decode the entities in each string of an array."""
    return transform(
        texts, lambda text: rewrite_if_contains("&", text, decode_entities)
    )


def rewrite_if_contains(
    substring: str, text: Column, rewrite: Callable[[Column], Column]
) -> Column:
    """Apply `rewrite` only if `text` contains `substring`, so most short strings skip the regex."""
    return when(contains(text, lit(substring)), rewrite(text)).otherwise(text)


def decode_entity(piece: Column) -> Column:
    """Decode a token that is either exactly one entity or text with no entities."""
    return (
        when(startswith(piece, lit("&#")), _decode_numeric_entity(piece))
        .when(startswith(piece, lit("&")) & (piece != "&"), _decode_named_entity(piece))
        .otherwise(piece)
    )


def escape(text: Column, in_attribute: bool = False) -> Column:
    """Escape `&`, `<` and `>` as entities, plus double quotes inside an attribute."""
    for name in ("amp", "lt", "gt", "quot") if in_attribute else ("amp", "lt", "gt"):
        text = replace(text, lit(html5[name]), lit(f"&{name};"))
    return text


def _decode_named_entity(entity: Column) -> Column:
    after_name = call_function(
        "substring_index", lit(_ENTITY_LOOKUP), concat(entity, lit("=")), lit(-1)
    )
    return coalesce(nullif(substring_index(after_name, " ", 1), lit("")), entity)


def _decode_numeric_entity(entity: Column) -> Column:
    decimal = conv(regexp_extract(entity, r"#0*([0-9]{1,7});?\z", 1), 10, 16)
    hexadecimal = regexp_extract(upper(entity), r"#X0*([0-9A-F]{1,6});?\z", 1)
    code = lpad(coalesce(decimal, hexadecimal), 8, "0")
    # Map zero, surrogates and out-of-range code points to the Unicode replacement character.
    valid_code = regexp_replace(
        code, r"\A(?:0{8}|0000D[89A-F]..|(?!000|0010).{8})", "0000FFFD"
    )
    character = decode(unhex(concat(lit("0000FEFF"), valid_code)), "UTF-32")
    return translate(character, "".join(_WINDOWS_1252), "".join(_WINDOWS_1252.values()))
