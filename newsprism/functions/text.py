"""Text helpers: line splitting, whitespace stripping and path globs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_lines(contents: Column) -> Column:
    """Split text into lines at CRLF, LF or a lone CR.

    A final line ending opens no new line and an empty text gives no line, so
    ``'l1\\r\\n\\nl3\\rl4\\n'`` gives ``['l1', '', 'l3', 'l4']`` and ``''`` gives ``[]``.
    Null text gives ``[]`` as well.
    """
    normalized = F.regexp_replace(contents, r"\r\n|\r", "\n")
    without_final = F.regexp_replace(normalized, r"\n\z", "")
    return (
        F.when(contents.isNull() | (contents == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(without_final, "\n", -1))
    )


def line_count(contents: Column) -> Column:
    """Number of lines :func:`split_lines` gives, without building the array."""
    normalized = F.regexp_replace(contents, r"\r\n|\r", "\n")
    breaks = F.length(normalized) - F.length(F.regexp_replace(normalized, "\n", ""))
    ends_with_break = F.when(normalized.endswith("\n"), 1).otherwise(0)
    return (
        F.when(contents.isNull() | (contents == F.lit("")), F.lit(0))
        .otherwise(breaks + 1 - ends_with_break)
        .cast("int")
    )


def strip_url_line(line: Column) -> Column:
    """Remove a leading byte-order mark, then surrounding ASCII whitespace."""
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.regexp_replace(no_bom, r"^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+\z", "")


def trim_blanks(text: Column) -> Column:
    """Trim spaces and tabs at both ends (corpus lines keep other characters)."""
    return F.regexp_replace(text, r"^[ \t]+|[ \t]+\z", "")


def glob_to_regex(glob: str) -> str:
    """Translate a path glob into an anchored Java regex.

    ``*`` matches any run of characters except ``/``, ``?`` one such character and
    ``**`` any run including ``/``. Everything else is literal.
    """
    out = []
    i = 0
    while i < len(glob):
        ch = glob[i]
        if glob.startswith("**", i):
            out.append(".*")
            i += 2
            continue
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "$"
