"""Order the pages of a crawl by following their pagination links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mailtally.operators.skew import salted_join
from mailtally.storage.scratch import ScratchSpace

# ``page_link`` is null for a crawl's first page, so no link can point to it.
_PAGE_KEY = ["crawl_id", "page_link"]


def traverse_page_chains(pages: DataFrame) -> DataFrame:
    """Number each crawl's pages in link order and flag whether the chain reaches a last page.

    Pages are deduplicated by link, keeping the latest response. Unreachable pages get a null page
    number. Traversal uses pointer doubling: each iteration doubles the length of the numbered
    chain, so n pages take log2(n) iterations and no task ever holds a whole crawl.
    """
    chain = (
        pages.groupBy(*_PAGE_KEY)
        .agg(F.max(F.struct("response_id", "next_link")).alias("kept"))
        .select(
            *_PAGE_KEY,
            "kept.response_id",
            F.col("kept.next_link").isNull().alias("is_last"),
            F.col("kept.next_link").alias("ahead"),
            F.when(F.col("page_link").isNull(), 1).cast("long").alias("page_no"),
        )
    )
    stride = 1
    scratch = ScratchSpace()
    stale_checkpoints = ()
    while True:
        # A chain with fewer than ``stride`` numbered pages is either complete or broken.
        observation = Observation()
        active_crawl_count = F.count_if(
            (F.col("page_no") == stride) & ~F.col("is_last")
        ).alias("going_on")
        chain = scratch.write(chain.observe(observation, active_crawl_count))
        scratch.release(*stale_checkpoints)
        if not observation.get["going_on"]:
            break
        chain, stale_checkpoints = _pointer_doubling_step(chain, stride), (chain,)
        stride *= 2

    last_pages = chain.filter(F.col("is_last") & F.col("page_no").isNotNull())
    complete_crawls = last_pages.select("crawl_id", F.lit(True).alias("crawl_complete"))
    numbered_pages = chain.select(
        "response_id", "crawl_id", F.col("page_no").cast("int")
    )
    return (
        salted_join(numbered_pages, complete_crawls, ["crawl_id"], "left")
        .fillna({"crawl_complete": False})
        .select(*numbered_pages.columns, "crawl_complete")
    )


def _pointer_doubling_step(chain: DataFrame, stride: int) -> DataFrame:
    """Number the pages ``stride`` links after the numbered ones and double each pointer's span."""
    next_pointers = chain.selectExpr("crawl_id", "page_link as ahead", "ahead as twice")
    reached_pages = (
        chain.filter(F.col("page_no").isNotNull())
        .groupBy("crawl_id", F.col("ahead").alias("page_link"))
        .agg((F.min("page_no") + stride).alias("reached_as"))
    )
    # Replace a null pointer with the page's own link to avoid skew from null join keys.
    return (
        chain.withColumn("ahead", F.coalesce("ahead", "page_link"))
        .join(next_pointers, ["crawl_id", "ahead"], "left")
        .join(reached_pages, _PAGE_KEY, "left")
        .withColumns(
            {"ahead": F.col("twice"), "page_no": F.coalesce("page_no", "reached_as")}
        )
        .select(*chain.columns)
    )
