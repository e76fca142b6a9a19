"""Boilerplate removal: keep the main article text of a page, one block per line.

The method follows the shallow-text-feature classifier of Kohlschütter,
Fankhauser and Nejdl (*Boilerplate Detection using Shallow Text Features*,
WSDM 2010): a page is cut into text blocks at block-level tags, and a block is
kept or dropped from its word count, its share of words inside links and those
of its neighbours. Markup overrides the word rule where it is explicit: blocks
inside ``nav``, ``footer`` or ``aside`` go, and blocks inside ``article`` that
pass the link test stay.

As Spark work: each page's tokens are exploded into rows, one shuffle by
``capture_id`` brings a page's tokens together, and every later step (blocks,
neighbours, reassembly) reuses that partitioning. A page is bounded by its own
size, so no group grows with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.html import decode_entities

# Elements whose content is never visible text.
INVISIBLE = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style|noscript|title|template|textarea|select)\b[^>]*>.*?(?:</\1\s*>|\z)"
)
_TOKEN = r"<[A-Za-z/!?][^>]*>|<|[^<]+"

# Tags that start or end a text block.
BLOCK_TAGS = [
    "address", "article", "aside", "blockquote", "body", "br", "caption", "dd", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
    "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section", "table", "tbody", "td", "tfoot",
    "th", "thead", "tr", "ul",
]
BOILERPLATE_CONTAINERS = ["nav", "footer", "aside"]

# Decision thresholds of the shallow-text classifier.
MAX_LINK_DENSITY = 0.333333
PREV_LINK_DENSITY = 0.555556
WORDS_SHORT = 16
NEXT_WORDS_SHORT = 15
PREV_WORDS_SHORT = 4
WORDS_LONG = 40
NEXT_WORDS_LONG = 17


def _word_count(text: Column) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, r"\s+")))


def _collapse(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[\s\u00a0]+", " "))


def page_tokens(pages: DataFrame, carry: tuple[str, ...] = (), key: str = "capture_id") -> DataFrame:
    """Tag and text tokens of each page with nesting state: one row per token.

    Columns ``capture_id, pos, block_no, tag, is_boundary, opening, text,
    in_link, in_article, in_boilerplate, no_html`` plus the ``carry`` columns,
    which are kept on the first row of each page only so that they cost
    nothing per token. A page without HTML or tokens still gives one row.
    """
    cleaned = F.regexp_replace(F.col("html"), INVISIBLE, " ")
    toks = pages.select(
        key,
        F.col("html").isNull().alias("no_html"),
        *carry,
        F.posexplode_outer(F.regexp_extract_all(cleaned, F.lit(_TOKEN), 0)).alias("pos", "tok"),
    )
    first_row = F.col("pos").isNull() | (F.col("pos") == 0)
    is_tag = F.coalesce(F.col("tok").rlike(r"^<[A-Za-z/!?]"), F.lit(False))
    name = F.lower(F.regexp_extract("tok", r"^</?([A-Za-z][A-Za-z0-9]*)", 1))
    closing = F.col("tok").startswith("</")
    delta = F.when(closing, -1).otherwise(1)
    toks = toks.select(
        key,
        "no_html",
        *[F.when(first_row, F.col(c)).alias(c) for c in carry],
        F.coalesce(F.col("pos"), F.lit(0)).alias("pos"),
        F.when(is_tag, name).alias("tag"),
        (is_tag & name.isin(BLOCK_TAGS)).alias("is_boundary"),
        F.when(is_tag & (name == "a"), delta).otherwise(0).alias("d_link"),
        F.when(is_tag & (name == "article"), delta).otherwise(0).alias("d_article"),
        F.when(is_tag & name.isin(BOILERPLATE_CONTAINERS), delta).otherwise(0).alias("d_boiler"),
        F.when(~is_tag, F.col("tok")).alias("raw"),
        (is_tag & ~closing).alias("opening"),
    )
    running = Window.partitionBy(key).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return toks.select(
        key,
        "no_html",
        *carry,
        "pos",
        "tag",
        "is_boundary",
        "opening",
        F.sum(F.col("is_boundary").cast("int")).over(running).alias("block_no"),
        F.when(F.col("raw").isNotNull(), decode_entities(F.col("raw"))).alias("text"),
        (F.sum("d_link").over(running) > 0).alias("in_link"),
        (F.sum("d_article").over(running) > 0).alias("in_article"),
        (F.sum("d_boiler").over(running) > 0).alias("in_boilerplate"),
    )


def page_blocks(pages: DataFrame, carry: tuple[str, ...] = (), key: str = "capture_id") -> DataFrame:
    """Text blocks of each page with their features, empty blocks included.

    Columns ``capture_id, block_no, tag, text, words, link_words, in_article,
    in_boilerplate, nonempty, no_html`` plus ``carry``; ``tag`` is the block tag
    that opened the block.
    """
    toks = page_tokens(pages, carry, key)
    has_text = F.col("text").isNotNull() & (F.trim("text") != "")
    text_part = F.when(F.col("text").isNotNull(), F.struct("pos", "text"))
    link_part = F.when(F.col("text").isNotNull() & F.col("in_link"), F.struct("pos", "text"))
    blocks = toks.groupBy(key, "block_no").agg(
        F.array_sort(F.collect_list(text_part)).alias("parts"),
        F.array_sort(F.collect_list(link_part)).alias("link_parts"),
        F.min_by("tag", F.when(F.col("is_boundary") & F.col("opening"), F.col("pos"))).alias("tag"),
        F.max(F.col("in_article") & has_text).alias("in_article"),
        F.max(F.col("in_boilerplate") & has_text).alias("in_boilerplate"),
        F.max("no_html").alias("no_html"),
        *[F.first(c, ignorenulls=True).alias(c) for c in carry],
    )
    text = _collapse(F.array_join(F.transform("parts", lambda s: s["text"]), ""))
    link_text = _collapse(F.array_join(F.transform("link_parts", lambda s: s["text"]), " "))
    return blocks.select(
        key,
        "block_no",
        F.coalesce(F.col("tag"), F.lit("div")).alias("tag"),
        text.alias("text"),
        _word_count(text).alias("words"),
        _word_count(link_text).alias("link_words"),
        F.coalesce(F.col("in_article"), F.lit(False)).alias("in_article"),
        F.coalesce(F.col("in_boilerplate"), F.lit(False)).alias("in_boilerplate"),
        (text != "").alias("nonempty"),
        "no_html",
        *carry,
    )


def classify_blocks(blocks: DataFrame, key: str = "capture_id") -> DataFrame:
    """Add ``keep`` to each block by the shallow-text rule and the markup overrides.

    Neighbours are the nearest non-empty blocks before and after; both are
    found with growing window frames, so a page costs linear time.
    """
    before = Window.partitionBy(key).orderBy("block_no").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(key).orderBy(F.desc("block_no")).rowsBetween(Window.unboundedPreceding, -1)
    nonempty = F.col("nonempty")
    density = F.when(F.col("words") > 0, F.col("link_words") / F.col("words")).otherwise(F.lit(0.0))
    with_ctx = blocks.select(
        "*",
        density.alias("link_density"),
        F.coalesce(F.last(F.when(nonempty, F.col("words")), ignorenulls=True).over(before), F.lit(0)).alias("prev_words"),
        F.coalesce(F.last(F.when(nonempty, F.col("words")), ignorenulls=True).over(after), F.lit(0)).alias("next_words"),
        F.coalesce(F.last(F.when(nonempty, density), ignorenulls=True).over(before), F.lit(0.0)).alias("prev_link_density"),
    )
    passes_links = F.col("link_density") <= MAX_LINK_DENSITY
    short_rule = (
        (F.col("words") > WORDS_SHORT) | (F.col("next_words") > NEXT_WORDS_SHORT) | (F.col("prev_words") > PREV_WORDS_SHORT)
    )
    long_rule = (F.col("words") > WORDS_LONG) | (F.col("next_words") > NEXT_WORDS_LONG)
    by_text = passes_links & F.when(F.col("prev_link_density") <= PREV_LINK_DENSITY, short_rule).otherwise(long_rule)
    keep = (
        F.when(~nonempty | F.col("in_boilerplate"), F.lit(False))
        .when(F.col("in_article") & passes_links, F.lit(True))
        .otherwise(by_text)
    )
    return with_ctx.withColumn("keep", keep)


def _escape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "&", "&amp;"), "<", "&lt;"), ">", "&gt;")


def extract_articles(pages: DataFrame, carry: tuple[str, ...] = (), key: str = "capture_id") -> DataFrame:
    """Article text and article HTML of each page: ``capture_id, *carry, text, article_html``.

    ``pages`` needs ``capture_id, html`` and the ``carry`` columns, which are
    passed through. The text is the kept blocks in page order, one per line;
    the HTML wraps each kept block in its block tag (``p`` for paragraphs,
    ``h1`` for the headline...). A page with no kept block gives ``''``; a page
    without HTML gives nulls. The input is read once.
    """
    blocks = classify_blocks(page_blocks(pages, carry, key), key)
    tag = F.when(F.col("tag").isin("br", "hr", "body", "html", "li", "td", "th", "tr"), F.lit("p")).otherwise(F.col("tag"))
    markup = F.concat(F.lit("<"), tag, F.lit(">"), _escape(F.col("text")), F.lit("</"), tag, F.lit(">"))
    kept = F.when(F.col("keep"), F.struct("block_no", F.col("text").alias("t"), markup.alias("m")))
    per_page = blocks.groupBy(key).agg(
        F.array_sort(F.collect_list(kept)).alias("b"),
        F.max("no_html").alias("no_html"),
        *[F.first(c, ignorenulls=True).alias(c) for c in carry],
    )
    return per_page.select(
        key,
        *carry,
        F.when(~F.col("no_html"), F.array_join(F.transform("b", lambda s: s["t"]), "\n")).alias("text"),
        F.when(~F.col("no_html"), F.array_join(F.transform("b", lambda s: s["m"]), "\n")).alias("article_html"),
    )


def paragraph_coverage(pages: DataFrame, carry: tuple[str, ...] = (), key: str = "capture_id") -> DataFrame:
    """Per page, words in paragraph blocks and how many of them the extraction keeps.

    Columns ``capture_id, *carry, n_blocks, n_kept, p_words, kept_p_words, kept_words``.
    """
    blocks = classify_blocks(page_blocks(pages, carry, key), key)
    is_p = (F.col("tag") == "p") & F.col("nonempty")
    return blocks.groupBy(key).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in carry],
        F.sum(F.col("nonempty").cast("int")).cast("bigint").alias("n_blocks"),
        F.sum(F.col("keep").cast("int")).cast("bigint").alias("n_kept"),
        F.sum(F.when(is_p, F.col("words")).otherwise(0)).cast("bigint").alias("p_words"),
        F.sum(F.when(is_p & F.col("keep"), F.col("words")).otherwise(0)).cast("bigint").alias("kept_p_words"),
        F.sum(F.when(F.col("keep"), F.col("words")).otherwise(0)).cast("bigint").alias("kept_words"),
    )
