"""License scans: phrases that name a license, and runs of words that contain a license template.

A run matches a template when it holds at least ``threshold`` of the template's distinct tokens. It
is half as long again as the template and may cross line ends, as license texts are wrapped. The
search is an exact set-similarity join: tokens are ordered by their frequency over the whole
corpus, rarest first, and a run that reaches the threshold must hold one of a template's first
``n - need + 1`` tokens (prefix filter) and enough words (length filter). Only the words around
such tokens are compared. Where a template names a license, the run must name the same one, so that
notices which differ in little but the name are told apart.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from newsprism.llm.license_texts import NAMES, TEMPLATES
from newsprism.llm.text import joined, letter_words

#: Phrases that name a license, and the label each gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def _wordings(templates: dict[str, str | tuple[str, ...]]) -> list[tuple[str, str]]:
    """(label, text) of every template; a label may have several texts."""
    return [(label, t) for label, texts in templates.items() for t in ([texts] if isinstance(texts, str) else texts)]


def template_token_counts(docs: DataFrame, templates: dict[str, str | tuple[str, ...]]) -> dict[bytes, int]:
    """How often each template token occurs in all texts: the global order of the join."""
    tokens = sorted({w for _, t in _wordings(templates) for w in letter_words(t)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, wanted = Counter(), set(tokens)
        for batch in batches:
            for text in batch["text"]:
                found.update(filter(wanted.__contains__, letter_words(text)))
        yield pd.DataFrame({"token": list(found), "n": list(found.values())}, columns=["token", "n"])

    counted = docs.select("text").mapInPandas(count, "token binary, n long").groupBy("token").sum("n").collect()
    return {bytes(r[0]): r[1] for r in counted}


class LicenseNames:
    """Finds license names among words; of names that start at one word, the longest counts."""

    def __init__(self, names: dict[str, tuple[str, ...]]):
        self.starting: dict[bytes, list[tuple[list[bytes], str]]] = {}
        for label, texts in names.items():
            for name in map(letter_words, texts):
                self.starting.setdefault(name[0], []).append((name, label))
        for found in self.starting.values():
            found.sort(key=lambda f: -len(f[0]))

    def find(self, words: list[bytes]) -> list[tuple[int, int, str]]:
        """(first word, word after the last, label) of each name; names within a name do not count."""
        found, end = [], 0
        for at in [i for i, w in enumerate(words) if w in self.starting]:
            for name, label in self.starting[words[at]]:
                if at >= end and words[at : at + len(name)] == name:
                    end = at + len(name)
                    found.append((at, end, label))
                    break
        return found


class TemplateIndex:
    """The prefix index of the templates, tokens in global order."""

    def __init__(self, templates: dict[str, str | tuple[str, ...]], counts: dict[bytes, int], threshold: float):
        self.names = LicenseNames(NAMES)
        self.templates = []
        self.prefixes: dict[bytes, list[int]] = {}
        for label, text in _wordings(templates):
            words = letter_words(text)
            ordered = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
            if not ordered:
                continue
            need = max(1, math.ceil(threshold * len(ordered) - 1e-9))
            for token in ordered[: len(ordered) - need + 1]:
                self.prefixes.setdefault(token, []).append(len(self.templates))
            named = frozenset(name for _, _, name in self.names.find(words))
            self.templates.append((label, frozenset(ordered), need, len(words) + len(words) // 2 + 4, named))

    def matches(self, words: Iterable[bytes]) -> dict[str, float]:
        """Labels of the templates that a run of the words contains, with the largest share found.

        Every run of n words lies in a block of 2n words that starts at a multiple of n.
        """
        words = list(words)
        hits = [i for i, w in enumerate(words) if w in self.prefixes]
        if not hits:
            return {}
        names = self.names.find(words)
        present = {name for _, _, name in names}
        blocks = set()
        for at in hits:
            for template in self.prefixes[words[at]]:
                *_, size, named = self.templates[template]
                if named <= present:
                    blocks.update(((template, at // size), (template, max(0, at // size - 1))))
        found: dict[str, float] = {}
        for template, number in blocks:
            label, wanted, need, size, named = self.templates[template]
            start = number * size
            block = words[start : start + 2 * size]
            if len(block) < need or len(wanted.intersection(block)) < need:
                continue
            for i in range(min(size, len(block))):
                if block[i] in wanted:
                    common = len(wanted.intersection(block[i : i + size]))
                    if common >= need and common / len(wanted) > found.get(label, 0.0):
                        first, end = start + i, start + i + size
                        if not named or named <= {name for a, b, name in names if first <= a and b <= end}:
                            found[label] = common / len(wanted)
        return found


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str | tuple[str, ...]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Find license phrases and templates in every whole text.

    Returns (doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score). Both
    may run over line ends; ``score`` is 1 with a phrase, else the best template's share. A null
    or empty text has no words and no labels; repeated rows are scanned each.
    """
    index = TemplateIndex(templates, template_token_counts(docs, templates), threshold)
    named = [(b" ".join(letter_words(p)), label) for p, label in phrases.items()]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = letter_words(text)
                places, base, best = [], set(), index.matches(words)
                flat = b" " + b" ".join(words) + b" "
                for phrase, label in named:
                    at = flat.find(b" " + phrase + b" ")
                    while at >= 0:
                        places.append(flat.count(b" ", 0, at))
                        base.add(label)
                        at = flat.find(b" " + phrase + b" ", at + 1)
                rows.append(
                    (doc_id, len(words), len(places), min(places, default=None), max(places, default=None),
                     joined(base), joined(base | best.keys()), 1.0 if base else max(best.values(), default=0.0))
                )
            found = pd.DataFrame(rows, columns=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
            yield found.astype({"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long,"
        " base_labels string, labels string, score double",
    )
