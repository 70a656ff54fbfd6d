"""Repair malformed HTML pages.

Balancing tags requires a stack, which column expressions can't provide. This is therefore the only
markup transformation that runs in Python, using the standard library's HTML parser.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import escape
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

from shelfline.operators.chunks import apply_to_chunks, register_module_by_value

register_module_by_value(__name__)

# HTML void elements, which have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Implied end tag rules: (start tags, open elements they close, scope boundaries that prevent it).
_IMPLIED_ENDS = [
    [frozenset(names.split()) for names in rule]
    for rule in (
        ("li", "li", "menu ol table ul"),
        ("dd dt", "dd dt", "dl table"),
        ("optgroup option", "option", "select"),
        ("tbody td tfoot th thead tr", "td th", "table"),
        ("tbody tfoot thead tr", "tr", "table"),
        ("tbody tfoot thead", "tbody tfoot thead", "table"),
        (
            """address article aside blockquote dd div dl dt figure footer form h1 h2 h3 h4 h5 h6
            header hr li main menu nav ol p pre section table ul""",
            "p",
            "button table",
        ),
    )
]

_TAG_NAME_PATTERN = re.compile(r"[a-z_][a-z0-9_:.-]*")
_ATTRIBUTE_NAME_PATTERN = re.compile(r"""[^\x00-\x20"'<>/=]+""")


def repair_pages(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """Close unclosed elements and drop unmatched end tags in each page.

    `n_closed` counts the end tags added and `n_dropped` counts the tags and attributes removed.
    Text, comments and scripts are preserved. The repair is idempotent, and null HTML stays null.
    """
    columns = ["html", "n_closed", "n_dropped"]

    def repair_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        repaired = pd.DataFrame(
            [_repair(html) for html in chunk["html"]], columns=columns
        )
        return repaired.assign(**{id_column: chunk[id_column].to_numpy()})

    id_type = pages.schema[id_column].dataType.simpleString()
    schema = f"{id_column} {id_type}, html string, n_closed int, n_dropped int"
    return apply_to_chunks(pages.select(id_column, "html"), repair_chunk, schema)


def _repair(html: str | None) -> tuple[str | None, int, int]:
    if html is None:
        return None, 0, 0
    writer = _BalancedWriter()
    writer.feed(html)
    writer.close()
    return "".join(writer.parts), writer.n_closed, writer.n_dropped


class _BalancedWriter(HTMLParser):
    """HTML parser that re-serializes its input with balanced tags."""

    def __init__(self) -> None:
        super().__init__()
        self.parts: list[str] = []
        self.n_closed = self.n_dropped = 0
        self._path: list[str] = []
        self._places: defaultdict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not _TAG_NAME_PATTERN.fullmatch(tag):
            self.n_dropped += 1
            return
        for start_tags, end_tags, scope_tags in _IMPLIED_ENDS:
            while tag in start_tags and self._innermost(end_tags) > self._innermost(
                scope_tags
            ):
                self._close_innermost()
                self.n_closed += 1
        rendered: dict[str, str] = {}
        for name, value in attrs:
            if _ATTRIBUTE_NAME_PATTERN.fullmatch(name):
                escaped = escape(value or "", quote=False).replace('"', "&quot;")
                rendered.setdefault(name, f' {name}="{escaped}"')
        self.n_dropped += len(attrs) - len(rendered)
        self.parts.append(
            f"<{tag}{''.join(rendered.values())}{'/' if tag in VOID_TAGS else ''}>"
        )
        if tag not in VOID_TAGS:
            self._places[tag].append(len(self._path))
            self._path.append(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self._places[tag]:
            self._close_innermost()

    def handle_endtag(self, tag: str) -> None:
        if not self._places[tag]:
            self.n_dropped += 1
            return
        while self._close_innermost() != tag:
            self.n_closed += 1

    def handle_data(self, data: str) -> None:
        self.parts.append(data if self.cdata_elem else escape(data, quote=False))

    def handle_comment(self, data: str) -> None:
        self.parts.append(f"<!--{data}-->")

    def handle_decl(self, decl: str) -> None:
        self.parts.append(f"<!{decl}>")

    def handle_pi(self, data: str) -> None:
        self.parts.append(f"<?{data}>")

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers parse `<![...>` as a comment, whereas the base class may raise an error.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        # If the page is truncated inside a script, the script's text is still in the buffer.
        self.handle_data(self.rawdata)
        self.n_closed += len(self._path)
        while self._path:
            self._close_innermost()

    def _innermost(self, tags: frozenset[str]) -> int:
        return max(
            (self._places[tag][-1] for tag in tags if self._places[tag]), default=-1
        )

    def _close_innermost(self) -> str:
        tag = self._path.pop()
        self._places[tag].pop()
        self.parts.append(f"</{tag}>")
        return tag
