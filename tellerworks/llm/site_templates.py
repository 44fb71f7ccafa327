"""Extract the main text of web pages by removing site-wide boilerplate.

Each block is hashed together with its subtree, and Spark counts the hashes per host. Hashes that recur across
many pages form the site's template, regardless of markup. Boilerplate that differs on every page, such as user
comments, cannot be detected by frequency. It is identified by a template heading or by its markup instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tellerworks.llm.batches import decode_texts, iter_slices
from tellerworks.llm.documents import unpack_row, pack_row
from tellerworks.llm.html_page import Page
from tellerworks.plans.joins import lookup_join
from tellerworks.plans.reuse import materialize

# Templates with at most this many digests are joined to each page in full. This does not affect results.
SMALL_TEMPLATE = 2_000

_ZONES = ("anywhere", "around")
_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
_DIGESTS = pa.list_(pa.int64())
_OUTLINE = pa.struct({"story": pa.int64(), "anywhere": _DIGESTS, "around": _DIGESTS})
_EXTRACT = pa.struct({"text": pa.string(), "n_template_subtrees": pa.int32()})


@dataclass(frozen=True)
class TemplateThreshold:
    """The minimum number (`pages`) and fraction (`share`) of a host's pages that a template subtree must appear on."""

    pages: int
    share: float = 0.0

    def is_met(self, pages: Column, host_pages: Column) -> Column:
        """Return whether a subtree found on `pages` out of `host_pages` pages meets the threshold."""
        return (pages >= self.pages) & (pages >= self.share * host_pages)


# Menus, ads and footers rotate through many variants, so each appears on few pages even on a large host.
AROUND_STORY = TemplateThreshold(pages=3)
# Articles quote each other, so removing a subtree regardless of its position needs a much stricter threshold.
ANYWHERE = TemplateThreshold(pages=4, share=0.8)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.nullif(F.regexp_extract(F.lower(url), _HOST, 1), F.lit(""))


def learn_templates(
    pages: DataFrame,
    anywhere: TemplateThreshold = ANYWHERE,
    around: TemplateThreshold = AROUND_STORY,
) -> DataFrame:
    """Learn templates from `url` and `html`, returning one row per `host`, `zone` (anywhere or around) and `digest`.

    Each host's pages are deduplicated by article, so an article served under many URLs is not mistaken for
    boilerplate. Only digests are shuffled, with partial aggregation per task, and they are never partitioned by
    host alone, so templates can be of any size.
    """
    outline_udf = F.arrow_udf(_build_outlines, from_arrow_type(_OUTLINE))
    pages_with_host = pages.select(
        extract_host(F.col("url")).alias("host"), "html"
    ).dropna()
    articles = materialize(
        pages_with_host.select("host", outline_udf("html").alias("outline"))
        .groupBy("host", "outline.story")
        .agg(F.min("outline").alias("outline"))
        .select("host", "outline.anywhere", "outline.around")
    )
    frequent_digests = (
        articles.unpivot("host", ["anywhere", "around"], "zone", "digests")
        .select("host", "zone", F.explode("digests").alias("digest"))
        .groupBy("host", "zone", "digest")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= min(anywhere.pages, around.pages))
    )
    host_counts = articles.groupBy("host").agg(F.count("*").alias("host_pages"))
    digest_stats = lookup_join(
        frequent_digests,
        host_counts,
        "host",
        spread_by="digest",
        drawn_from=articles,
        measure=True,
    )
    conditions = {
        zone: (F.col("zone") == zone)
        & threshold.is_met(F.col("pages"), F.col("host_pages"))
        for zone, threshold in (("anywhere", anywhere), ("around", around))
    }
    return materialize(
        digest_stats.where(conditions["anywhere"] | conditions["around"]).select(
            "host", "zone", "digest"
        )
    )


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add `text`, the article in `html` without its host's template, and `n_template_subtrees`, the number removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. `templates` is the output of `learn_templates` for these pages or an earlier crawl.

    - Every row is returned, including duplicates. Null or empty `html`, or a page with no article, yields no text.
    - A page with a null `url` or an unknown host has no template and is cleaned based on its markup alone.
    - Long, malformed and truncated pages are parsed to the end.
    """
    keyed_pages = pages.select(
        pack_row(),
        extract_host(F.col("url")).alias("host"),
        F.xxhash64("url", "html").alias("lot"),
    )
    extract_udf = F.arrow_udf(_extract_text_batch, from_arrow_type(_EXTRACT))
    joined = _join_templates(keyed_pages, templates)
    results = joined.select(
        "row", extract_udf("row.html", "anywhere", "around").alias("result")
    )
    return unpack_row(
        results, **{name: F.col("result")[name] for name in _EXTRACT.names}
    )


def _join_templates(keyed_pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Join each page's `row` to its template digests per zone. For large templates, keep only digests on the page."""
    template_sizes = templates.groupBy("host").agg(
        (F.count("*") > SMALL_TEMPLATE).alias("is_large")
    )
    large_template_hosts = materialize(template_sizes.where("is_large"))
    small_templates = (
        lookup_join(
            templates, large_template_hosts, "host", "left_anti", spread_by="digest"
        )
        .groupBy("host")
        .agg(*_collect_digests_by_zone())
    )
    templates_by_host = materialize(
        small_templates.unionByName(large_template_hosts, allowMissingColumns=True)
    )
    joined = lookup_join(
        keyed_pages, templates_by_host, "host", "left", spread_by="lot"
    )
    small_template_pages = joined.where(F.isnull("is_large")).select("row", *_ZONES)
    if large_template_hosts.isEmpty():
        return small_template_pages

    large_template_pages = joined.where("is_large").select("row", "host", "lot")
    digests_udf = F.arrow_udf(_subtree_digests, from_arrow_type(_DIGESTS))
    page_digests = materialize(
        large_template_pages.select(
            "host", "lot", F.explode(digests_udf("row.html")).alias("digest")
        )
    )
    digest_zones = templates.groupBy("host", "digest").agg(
        F.collect_set("zone").alias("zones")
    )
    matched_digests = lookup_join(
        page_digests, digest_zones, ["host", "digest"], spread_by="lot"
    ).withColumn("zone", F.explode("zones"))
    templates_by_page = matched_digests.groupBy("host", "lot").agg(
        *_collect_digests_by_zone()
    )
    return small_template_pages.unionByName(
        large_template_pages.join(templates_by_page, ["host", "lot"], "left").select(
            "row", *_ZONES
        )
    )


def _collect_digests_by_zone() -> list[Column]:
    return [
        F.collect_set(F.when(F.col("zone") == zone, F.col("digest"))).alias(zone)
        for zone in _ZONES
    ]


def _subtree_digests(htmls: pa.Array) -> pa.Array:
    return pa.array(
        [sorted({block.digest for block in page.subtrees()}) for page in _read(htmls)],
        _DIGESTS,
    )


def _build_outlines(htmls: pa.Array) -> pa.Array:
    outlines = []
    for page in _read(htmls):
        digests = (
            sorted({block.digest for block in blocks})
            for blocks in (page.subtrees(), page.surroundings())
        )
        outlines.append((page.story_digest(), *digests))
    return pa.array(outlines, _OUTLINE)


def _extract_text_batch(
    htmls: pa.Array, anywhere: pa.Array, around: pa.Array
) -> pa.Array:
    results = []
    for page, *zones in zip(_read(htmls), anywhere, around, strict=True):
        anywhere_digests, around_digests = (
            set(zone.values.to_numpy().tolist()) if zone.is_valid else ()
            for zone in zones
        )
        static_blocks = [
            block for block in page.subtrees() if block.digest in anywhere_digests
        ]
        template_blocks = {
            *static_blocks,
            *page.slots(static_blocks),
            *(block for block in page.surroundings() if block.digest in around_digests),
        }
        results.append((page.main_text(template_blocks), len(template_blocks)))
    return pa.array(results, _EXTRACT)


def _read(htmls: pa.Array) -> Iterator[Page]:
    return (
        Page(html)
        for row_slice in iter_slices(htmls)
        for html in decode_texts(htmls[row_slice])
    )
