"""Extract the main text of web pages by removing each site's template.

The subtree of every block element is hashed, and subtrees that recur on many of a host's pages are removed. This
detects menus, notices and share bars regardless of how they are named in the markup. No template can be detected for a
host with too few pages, and ads and comments vary between pages, so elements that a page itself marks as navigation,
ads, forms or comments are removed as well.

Pages are counted by distinct article, so an article served at many URLs is not mistaken for a template. Neither is
content that appears under only one title, such as paragraphs shared by revisions of an article. Pages whose URL is null
or has no host belong to no site. Null HTML produces empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
)

from outlay.llm.blocks import iter_text_blocks
from outlay.llm.html_tree import Page, render
from outlay.llm.rows import text_or_empty
from outlay.operators.joins import skew_safe_lookup
from outlay.sources.workspace import materialize

MIN_PAGES = 5
MIN_SHARE = 0.5

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]+)"
)
_OUTLINE_SCHEMA = "host string, article long, title long, subtrees array<long>"


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has no host."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def _parse_pages(block: pa.RecordBatch) -> Iterator[Page]:
    return (Page(html.decode(errors="replace")) for html in block["html"].to_pylist())


def _extract_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, "html"):
        article_hashes = []
        title_hashes = []
        subtree_hashes = []
        for page in _parse_pages(block):
            article_hashes.append(
                xxhash.xxh3_64_intdigest(
                    "".join(filter(None, page.main_parts())).encode()
                )
                - 2**63
            )
            title_hashes.append(page.title_hash() or article_hashes[-1])
            subtree_hashes.append(list(page.block_hashes()))
        hash_columns = (
            pa.array(article_hashes, pa.int64()),
            pa.array(title_hashes, pa.int64()),
            pa.array(subtree_hashes, pa.list_(pa.int64())),
        )
        yield pa.record_batch(
            [block["host"], *hash_columns], ["host", "article", "title", "subtrees"]
        )


def _extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, "html"):
        templates = (
            frozenset(template or ()) for template in block["template"].to_pylist()
        )
        texts = [
            render(page.main_parts(template))
            for page, template in zip(_parse_pages(block), templates, strict=True)
        ]
        yield block.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _with_hosts(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    html = text_or_empty("html").cast("binary").alias("html")
    return pages.select(
        col("page_id").cast("bigint"), url, extract_host(url).alias("host"), html
    )


def find_site_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return (host, template): hashes of subtrees in at least ``min_pages`` and ``min_share`` of a host's articles.

    Template size is bounded by the average number of blocks per article (across all of its pages) divided by
    ``min_share``. It does not grow with the host's page count.
    """
    pages_with_host = (
        _with_hosts(pages).filter("host IS NOT NULL").select("host", "html")
    )
    outlines = materialize(
        pages_with_host.mapInArrow(_extract_outlines, _OUTLINE_SCHEMA)
    ).rows
    article_counts = outlines.groupBy("host").agg(
        count_distinct("article").alias("host_articles")
    )
    occurrences = outlines.select(
        "host", "article", "title", explode("subtrees").alias("subtree")
    )
    subtree_counts = occurrences.groupBy("host", "subtree").agg(
        count_distinct("article").alias("articles"),
        (F.min("title") != F.max("title")).alias("spans_titles"),
    )
    candidates = materialize(
        subtree_counts.filter(col("spans_titles") & (col("articles") >= min_pages))
    ).rows
    template_subtrees = skew_safe_lookup(candidates, article_counts, ["host"]).filter(
        col("articles") >= min_share * col("host_articles")
    )
    return template_subtrees.groupBy("host").agg(
        collect_list("subtree").alias("template")
    )


def extract_main_text(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Extract the main text of each page, returning (page_id, url, text, n_chars).

    Character references are decoded, whitespace within a block collapses to one space, and blocks are joined by ``\\n``.
    """
    pages_with_template = skew_safe_lookup(
        _with_hosts(pages), find_site_templates(pages, min_pages, min_share), ["host"]
    ).drop("host")
    texts = pages_with_template.mapInArrow(
        _extract_texts, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))
