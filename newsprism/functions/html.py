"""HTML scanning expressions: hidden-content removal, anchor hrefs, base href, entities.

Captured pages are tag soup (unclosed ``p`` tags, ``"</p>"`` inside scripts), so
they are scanned with regular expressions rather than parsed into a tree. All of
this is Catalyst expressions; those over arrays are evaluated outside generated code.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, script and style elements, matched left to right so that whichever
# opens first wins; an unclosed one runs to the end of the page.
HIDDEN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<script\b[^>]*>.*?(?:</script\s*>|\z)"
    r"|<style\b[^>]*>.*?(?:</style\s*>|\z)"
)

# Start tags of links: 'a' and 'area' with an href attribute in double, single or no quotes.
ANCHOR_TAG = r"(?i)<(?:a|area)\s(?:[^>]*?[\s\"'/])?href\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>]+)"
_HREF_VALUE = r"(?is)[\s\"'/]href\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))"
BASE_TAG = r"(?i)<base\s(?:[^>]*?[\s\"'/])?href\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>]+)"

# Named character references with a closing semicolon, as the HTML standard lists them.
NAMED_ENTITIES = {name[:-1]: text for name, text in html5.items() if name.endswith(";")}

_ENTITY_TOKEN = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]{1,31});|[^&]+|&"


def strip_hidden(html: Column) -> Column:
    """Remove comments, scripts and styles, which hold no visible links or text."""
    return F.regexp_replace(html, HIDDEN, " ")


def _code_point(n: Column) -> Column:
    valid = (n > 0) & (n <= 0x10FFFF) & ~((n >= 0xD800) & (n <= 0xDFFF))
    safe = F.when(valid, n).otherwise(F.lit(0xFFFD))
    return F.decode(F.unhex(F.lpad(F.hex(safe), 8, "0")), "UTF-32")


def decode_entities(text: Column) -> Column:
    """Decode character references once: numeric ones and the names of the HTML standard.

    ``&amp;amp;`` becomes ``&amp;``; an unknown name such as ``&foo;`` stays.
    """
    tokens = F.regexp_extract_all(text, F.lit(_ENTITY_TOKEN), 0)

    # One literal that the optimizer turns into a map, rather than thousands of expressions.
    names = F.from_json(F.lit(json.dumps(NAMED_ENTITIES)), "map<string,string>")

    def one(t: Column) -> Column:
        named = F.try_element_at(names, F.substring(t, 2, F.length(t) - 2))
        return (
            F.when(~t.startswith("&") | (F.length(t) < 3), t)
            .when(t.rlike("^&#[0-9]"), _code_point(F.substring(t, 3, F.length(t) - 3).cast("int")))
            .when(t.rlike("^&#[xX]"), _code_point(F.conv(F.substring(t, 4, F.length(t) - 4), 16, 10).cast("int")))
            .otherwise(F.coalesce(named, t))
        )

    decoded = F.array_join(F.transform(tokens, one), "")
    return F.when(F.instr(text, "&") > 0, decoded).otherwise(text)


def trim_space(text: Column) -> Column:
    """Trim ASCII whitespace (space, tab, CR, LF, FF, VT) at both ends."""
    return F.regexp_replace(text, r"^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+\z", "")


def _attr_value(tag: Column) -> Column:
    return F.concat(
        F.regexp_extract(tag, _HREF_VALUE, 1),
        F.regexp_extract(tag, _HREF_VALUE, 2),
        F.regexp_extract(tag, _HREF_VALUE, 3),
    )


def anchor_hrefs(visible_html: Column) -> Column:
    """Raw href values of ``a`` and ``area`` start tags, in document order.

    Pass HTML that went through :func:`strip_hidden` so links inside comments,
    scripts and styles are not found.
    """
    tags = F.regexp_extract_all(visible_html, F.lit(ANCHOR_TAG), 0)
    return F.transform(tags, _attr_value)


def base_href(visible_html: Column) -> Column:
    """Href of the first ``base`` tag, entities decoded and trimmed; null when none."""
    from newsprism.functions.urls import let

    tag = F.regexp_extract(visible_html, "(" + BASE_TAG + ")", 1)
    return let(tag, lambda t: F.when(t != "", let(_attr_value(t), lambda v: trim_space(decode_entities(v)))))
