"""Main-text extraction for web pages by removing site templates.

Content repeated across many pages of a site is boilerplate. Subtrees are hashed per page, counted per host,
and removed where they recur. If a subtree recurs, so do all its blocks, so counting the innermost block
elements is sufficient. This also detects menus in which one entry changes from page to page.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from churnkeel.llm.frames import (
    attach,
    nest_columns,
    unnest_columns,
    checkpoint_to_storage,
)
from churnkeel.llm.html_blocks import parse_blocks
from churnkeel.llm.url_filters import URL_HOST
from churnkeel.llm.words import iter_text_slices
from churnkeel.plans.frames import aggregate, with_columns, project
from churnkeel.plans.joins import Lookup
from churnkeel.plans.lineage import spread

_BLOCKS_SCHEMA = "array<struct<text string, slot long, subtree long, in_article boolean, furniture boolean>>"


def extract_main_text(
    pages: DataFrame,
    *,
    min_pages: int = 3,
    sitewide_pages: int = 8,
    sitewide_share: float = 0.8,
) -> DataFrame:
    """Replace ``html`` with ``text`` (the article's blocks joined by blank lines) and ``n_template_blocks``.

    A subtree is *recurring* if it appears on at least ``min_pages`` pages of a ``url`` host, regardless of host size.
    It is removed as template if its layout slot mostly contains recurring subtrees (e.g. a rotating advert), or if it
    is sitewide: on at least ``sitewide_pages`` pages and ``sitewide_share`` of the host's pages. Only the sitewide
    rule applies inside article markup, which preserves passages quoted by many articles. Blocks marked up as
    navigation, adverts or comments are also removed, since comments never recur and a host may have only one page.

    Pages are deduplicated by content before counting, so duplicate rows and mirrors are not mistaken for templates.
    Null HTML yields empty text, long pages are not truncated, and pages without a host skip template detection.
    """
    parsed = checkpoint_to_storage(_parse_pages(pages))
    content_hash = "xxhash64(filter(blocks, block -> NOT block.furniture).subtree)"
    page_blocks = project(
        parsed.where("host != ''"), "host", content=content_hash, block="blocks"
    )
    occurrences = page_blocks.selectExpr("host", "content", "inline(block)").drop(
        "text", "furniture"
    )
    occurrences = checkpoint_to_storage(occurrences.distinct())

    host_counts = aggregate(
        occurrences.select("host", "content").distinct(),
        ["host"],
        host_pages="count(*)",
    )
    subtree_counts = aggregate(
        occurrences, ["host", "slot", "subtree", "in_article"], pages="count(*)"
    )
    recurring = checkpoint_to_storage(subtree_counts.where(f"pages >= {min_pages}"))
    slot_counts = aggregate(occurrences, ["host", "slot"], slot_blocks="count(*)")
    slot_counts = slot_counts.join(
        aggregate(recurring, ["host", "slot"], recurring="sum(pages)"), ["host", "slot"]
    )
    candidates = Lookup.stored(attach(slot_counts, host_counts, ["host"])).attach(
        recurring, ["host", "slot"]
    )
    is_sitewide = f"pages >= greatest({sitewide_pages}, {sitewide_share}D * host_pages)"
    templates = candidates.where(
        f"{is_sitewide} OR (NOT in_article AND 2 * recurring > slot_blocks)"
    )

    # The number of templates per host is unbounded, so join them to exploded blocks and aggregate matches per page.
    keyed = with_columns(parsed, page="xxhash64(blocks.subtree)")
    blocks = keyed.selectExpr(
        "host", "page", "posexplode(blocks.subtree) AS (place, subtree)"
    )
    matched = Lookup.stored(templates.select("host", "subtree").distinct()).attach(
        blocks, ["host", "subtree"]
    )
    page_templates = Lookup.stored(
        aggregate(matched, ["host", "page"], template="collect_set(place)")
    )
    content_indices = "array_except(transform(blocks, (block, place) -> place), coalesce(template, array()))"
    cleaned = with_columns(
        page_templates.attach(keyed, ["host", "page"], "left"),
        own=f"transform({content_indices}, place -> blocks[place])",
    )
    return unnest_columns(
        cleaned,
        text="concat_ws('\\n\\n', filter(own, block -> NOT block.furniture).text)",
        n_template_blocks="size(blocks) - size(own)",
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into ``host`` and ``blocks``, nesting its other columns in the ``row`` struct."""
    df = spread(nest_columns(pages, host=URL_HOST, text="coalesce(html, '')"))
    df = df.withColumn("row", df["row"].dropFields("html"))
    blocks_type = DataType.fromDDL(_BLOCKS_SCHEMA)
    arrow_type = to_arrow_type(blocks_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            blocks = pa.array(
                [parse_blocks(html) for html in batch["text"].to_pylist()], arrow_type
            )
            yield batch.drop_columns("text").append_column("blocks", blocks)

    return df.mapInArrow(
        parse_batches, df.drop("text").schema.add("blocks", blocks_type)
    )
