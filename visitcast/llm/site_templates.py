"""Text extraction by site template removal (Bar-Yossef and Rajagopalan, 2002; Gibson et al., 2005).

The first pass hashes every element subtree and counts the hashes per host. The second removes recurring
subtrees. Counting shuffles only hashes, keyed by host and hash, so large hosts do not cause partition skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    size,
    when,
)

from visitcast.llm.batches import to_python_list, slice_by_text_size
from visitcast.llm.frames import column, is_broadcastable, text_or_empty
from visitcast.llm.html_tree import PHRASING_TAGS, Page
from visitcast.llm.main_text import SiteTemplate, main_text
from visitcast.operators.joins import skewed_join
from visitcast.workspace import materialize_table

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)
# Every page emits this sentinel hash so that the same aggregation also counts pages per host.
_PAGE_COUNT_SENTINEL = -1


@dataclass(frozen=True)
class RecurrenceThreshold:
    """The minimum count and fraction of a host's distinct pages that must contain a subtree.

    The fraction also bounds template size to at most ``1 / share`` times the subtree count of an average page.
    """

    pages: int = 3
    share: float = 0.01
    site_wide_pages: int = 5
    site_wide_share: float = 0.9


def site_templates(
    pages: DataFrame,
    thresholds: RecurrenceThreshold = RecurrenceThreshold(),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return the ``recurring`` and ``site_wide`` subtree hashes, one row per ``host`` that has a template.

    Pages with identical tags and text are deduplicated, so a duplicated article is not mistaken for a template.
    """

    def hash_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches, "html"):
            hashes = [
                _subtree_hashes(Page(html)) for html in to_python_list(batch["html"])
            ]
            yield pa.record_batch(
                {
                    "host": batch["host"],
                    "hashes": pa.array(hashes, pa.list_(pa.int64())),
                }
            )

    pages_with_host = pages.select(
        _extract_host(url_col), text_or_empty(html_col).alias("html")
    ).filter(col("host").isNotNull())
    distinct_pages = pages_with_host.mapInArrow(
        hash_subtrees, "host STRING, hashes ARRAY<BIGINT>"
    ).distinct()
    counts = (
        distinct_pages.select("host", explode("hashes").alias("hash"))
        .groupBy("host", "hash")
        .count()
    )
    counts = materialize_table(
        counts.filter(col("count") >= thresholds.pages), "subtree_counts"
    )

    page_counts = counts.filter(col("hash") == _PAGE_COUNT_SENTINEL).select(
        "host", col("count").alias("pages")
    )
    page_fraction = col("count") / col("pages")
    recurring = (
        counts.filter(col("hash") != _PAGE_COUNT_SENTINEL)
        .join(page_counts, "host")
        .filter(page_fraction >= thresholds.share)
    )
    is_site_wide = (col("count") >= thresholds.site_wide_pages) & (
        page_fraction >= thresholds.site_wide_share
    )
    templates = materialize_table(
        recurring.select("host", "hash", is_site_wide.alias("is_site_wide")),
        "recurring_subtrees",
    )
    templates = templates.groupBy("host").agg(
        collect_list("hash").alias("recurring"),
        collect_list(when(col("is_site_wide"), col("hash"))).alias("site_wide"),
    )
    return materialize_table(templates, "site_templates")


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return the id, URL and main ``text`` of each row. By default, ``templates`` are computed from ``pages``.

    Other columns are ignored. Null HTML, or HTML without an article, yields an empty string. Malformed markup is
    parsed leniently, as in a browser. A page without a host has no template and is cleaned using only its markup.
    """
    templates = (
        site_templates(pages, url_col=url_col, html_col=html_col)
        if templates is None
        else templates
    )
    input_df = pages.select(
        column(id_col).alias("id"),
        column(url_col).alias("url"),
        text_or_empty(html_col).alias("html"),
        _extract_host(url_col),
    )

    def extract_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches, "html"):
            hosts = to_python_list(batch["host"])
            templates_by_host = {
                host: SiteTemplate(
                    *(
                        frozenset(batch[name][row].as_py() or ())
                        for name in SiteTemplate._fields
                    )
                )
                for host, row in {host: row for row, host in enumerate(hosts)}.items()
            }
            texts = map(
                main_text,
                map(Page, to_python_list(batch["html"])),
                map(templates_by_host.get, hosts),
            )
            yield batch.select(["id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    if is_broadcastable(
        templates, size("recurring") + size("site_wide") + octet_length("host")
    ):
        joined_df = input_df.join(broadcast(templates), "host", "left")
    else:
        joined_df = skewed_join(input_df, templates, "host", "left")
    texts = joined_df.mapInArrow(
        extract_text, input_df.select("id", "url").schema.add("text", "string")
    )
    return texts.toDF(id_col, url_col, "text")


def _extract_host(url_col: str) -> Column:
    return nullif(
        regexp_extract(lower(column(url_col)), _HOST_PATTERN, 1), lit("")
    ).alias("host")


def _subtree_hashes(page: Page) -> list[int]:
    hashes = {
        element.hash
        for element in page.elements
        if element.size and element.tag not in PHRASING_TAGS - {"a"}
    }
    return [_PAGE_COUNT_SENTINEL, *sorted(hashes)]
