"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

A token's *occurrence vector* holds its count on each page of a host. Tokens generated by the same part of a template
share a vector and form an *equivalence class*. Each vector is represented by the sum of its entries' hashes, so it is
a regular aggregate and no single task has to collect all pages of a host.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotrail.llm.markup import ROOT_TOKEN, Page
from thermotrail.llm.slots import Outline, Template, get_main_text
from thermotrail.llm.staging import finish_pass
from thermotrail.llm.texts import map_texts
from thermotrail.operators.lookup import salted_join
from thermotrail.sources.schemas import to_ddl_schema

_HOST = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_TOKEN_COLUMNS = {
    "token": "long",
    "is_tag": "boolean",
    "position": "long",
    "times": "long",
    "chars": "long",
}
_OCCURRENCE_COLUMNS = {"host": "string", "page": "long", **_TOKEN_COLUMNS}


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.5
) -> DataFrame:
    """Return ``host`` and its equivalence ``classes`` for each host that has at least one class.

    A class must contain at least two tags and appear on at least ``min_pages`` pages and ``min_share`` of the host's
    pages. This caps a template at ``1 / min_share`` times the host's average page size, regardless of page count.
    """
    page_df = (
        _with_hosts(pages)
        .filter("host <> ''")
        .select("host", F.xxhash64("page_id", "url").alias("page"), "text")
    )
    token_stats = (
        map_texts(page_df, _token_occurrences, to_ddl_schema(_OCCURRENCE_COLUMNS))
        .groupBy("host", "token", "is_tag")
        .agg(
            F.sum(F.hash("page", "times")).alias("vector"),
            F.count("*").alias("pages"),
            F.sum("position").alias("position"),
            (F.sum("chars") / F.sum("times")).alias("chars"),
        )
    )
    recurring = finish_pass(token_stats.filter(F.col("pages") >= min_pages), "tokens")
    hosts = recurring.filter(F.col("token") == ROOT_TOKEN).select(
        "host", (min_share * F.col("pages")).alias("enough")
    )
    frequent = salted_join(recurring, hosts, "host", spread_by="token").filter(
        "pages >= enough"
    )

    sorted_tags = F.array_sort(
        F.collect_list(F.when(F.col("is_tag"), F.struct("position", "token", "chars")))
    )
    classes = frequent.groupBy("host", "vector", "pages").agg(
        F.transform(sorted_tags, lambda tag: tag.dropFields("position")).alias("tags"),
        F.collect_list(F.when(~F.col("is_tag"), F.col("token"))).alias("texts"),
    )
    class_list = F.collect_list(F.struct("pages", "tags", "texts")).alias("classes")
    return finish_pass(
        classes.filter("size(tags) >= 2").groupBy("host").agg(class_list), "templates"
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from ``html`` for every row of ``pages``.

    The text has one line per block and excludes menus, headers, footers, sidebars, notices, ads, forms, scripts and
    comments. By default ``templates`` are inferred from ``pages``; templates from an earlier crawl can be reused.

    Null or empty HTML yields an empty text. If a page has a null URL or its host has no template, extraction uses only
    its own markup. There is no limit on page length or nesting depth. Null ids and duplicate rows pass through. Ties
    between slots go to the first one. Empty input returns an empty result.
    """
    templates = infer_templates(pages) if templates is None else templates
    # The templates are materialized, so Spark broadcasts them if they are small and otherwise splits skewed hosts.
    with_templates = _with_hosts(pages).join(templates, "host", "left")
    return map_texts(
        with_templates, _extract_text_batch, "page_id long, url string, text string"
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    df = pages.selectExpr(
        "bigint(page_id)", "string(url)", "coalesce(string(html), '') AS text"
    )
    return df.withColumn("host", F.lower(F.regexp_extract("url", _HOST, 1)))


def _token_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens = [
        (row, *token)
        for row, html in enumerate(batch["text"].to_pylist())
        for token in _page_tokens(Page(html))
    ]
    rows, *columns = map(pa.array, zip(*tokens, strict=True))
    return pa.record_batch(
        [batch["host"].take(rows), batch["page"].take(rows), *columns],
        list(_OCCURRENCE_COLUMNS),
    )


def _page_tokens(page: Page) -> Iterator[tuple[int, bool, int, int, int]]:
    """Yield a ``_TOKEN_COLUMNS`` tuple per distinct token. For a start tag, ``chars`` is its inner text length."""
    char_counts = Counter()
    for element, size in zip(page.elements, Outline(page).chars, strict=True):
        char_counts[element.token] += size
    for position, (token, count) in enumerate(Counter(page.tags).items()):
        yield token, True, position, count, char_counts.get(token, 0)
    for token, count in Counter(block.token for block in page.blocks).items():
        yield token, False, 0, count, 0


def _extract_text_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    templates, texts = {}, []
    for row, (host, html) in enumerate(
        zip(batch["host"].to_pylist(), batch["text"].to_pylist(), strict=True)
    ):
        if host not in templates:
            templates[host] = Template(batch["classes"][row].as_py() or [])
        texts.append(get_main_text(Page(html), templates[host]))
    return batch.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )
