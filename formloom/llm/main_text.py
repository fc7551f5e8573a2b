"""Main text extraction from web pages, using the templates shared by pages of the same host.

Single-page extraction is unreliable: a long sidebar can outscore a short article. Pages of a host
share a template, so each page votes for the path of its best container, and a second pass extracts
text at the top-ranked paths. Only the votes are shuffled, after partial aggregation in each task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formloom.llm.corpus import prepare_pages
from formloom.llm.html_outline import Outline
from formloom.llm.workers import Batches, map_batches
from formloom.sources.scratch import as_lookup

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)


def _find_candidate_paths(batches: Batches) -> Batches:
    for batch in batches:
        paths = [Outline(html.as_py()).best_path() for html in batch["html"]]
        yield pa.record_batch(
            {"host": batch["host"], "path": pa.array(paths, pa.string())}
        )


def _top_paths_per_host(
    pages: DataFrame, max_paths: int, min_support: float
) -> DataFrame:
    """Return the top ``paths`` for each ``host``, ordered by descending vote count."""
    votes = map_batches(
        pages.select("host", "html").dropna(),
        _find_candidate_paths,
        "host string, path string",
    )
    rank_window = Window.partitionBy("host").orderBy(F.desc("count"), "path")
    return (
        votes.dropna()
        .groupBy("host", "path")
        .count()
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_paths)
        .withColumn(
            "needed",
            F.greatest(F.first("count").over(rank_window) * min_support, F.lit(2)),
        )
        .filter("count >= needed")
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "path")))["path"].alias(
                "paths"
            )
        )
    )


def extract_article_text(html: str, host_paths: list[str]) -> str:
    """Extract text at the first matching host path, falling back to the page's best container."""
    outline = Outline(html)
    for path in host_paths:
        if containers := outline.containers_at(path):
            return outline.text_of(containers)
    fallback_path = outline.best_path()
    return (
        outline.text_of(outline.containers_at(fallback_path)) if fallback_path else ""
    )


def _extract_partition(batches: Batches) -> Batches:
    for batch in batches:
        pages = zip(batch["html"], batch["paths"].to_pylist(), strict=True)
        texts = [
            extract_article_text(html.as_py(), paths or []) for html, paths in pages
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def extract_main_text(
    pages: DataFrame, max_paths: int = 4, min_support: float = 0.1
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` (one block per line) for each page.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts and comments are
    removed, character references are decoded and whitespace is collapsed. A path is a container's
    chain of tags and classes, with digits masked. A host may have up to ``max_paths`` templates,
    each with at least two votes and ``min_support`` times the top vote count; ties are broken by
    path. A page that matches no template, or has no url, falls back to single-page extraction.

    Null or empty html, or html without an article, yields empty text. Pages are never truncated,
    regardless of length or nesting depth. Rows with a null id are dropped, rows are deduplicated
    by id, other columns are not read, and empty input returns no rows.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    pages = prepare_pages(pages).withColumn("host", host)
    pages_with_paths = pages.join(
        as_lookup(_top_paths_per_host(pages, max_paths, min_support)), "host", "left"
    )
    return map_batches(
        pages_with_paths, _extract_partition, "page_id long, url string, text string"
    )
