"""Main text extraction with a site style tree (Yi, Liu and Li, 2003).

A host's pages are merged into one tree by container path. Template content has the same layout and
text on every page, and therefore low entropy. The tree is a table with one row per node, built by
partial aggregation, so no task ever holds an entire site in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.extraction.dom import PARSED_PAGE_SCHEMA, Container, parse_page
from waybill.llm.extraction.pruning import Node, allowed_by_markup, flag_pruned_nodes
from waybill.llm.tasks import Batches, map_batches, map_texts
from waybill.operators.joins import lookup_join, skew_join
from waybill.sources.scratch import materialize

MIN_IMPORTANCE = 0.5

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]+)"
_PAGES_PER_BATCH = 256


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and the article ``text`` extracted from ``html``.

    Removes subtrees that score below ``min_importance`` times the main text's importance, are
    marked up as menus, ads, forms or comments, or lie outside the subtree with the title and main
    text. Character references are decoded, whitespace in a block is collapsed, and the blocks are
    joined with newlines.

    Null HTML yields empty text. Pages with no host, or no other page on their host, are scored by
    markup and link density alone. Duplicate pages count once in the tree, but each gets a row.
    """
    parsed = materialize(parse_pages(pages))
    unique_pages = parsed.select("version", "site", "nodes").dropDuplicates(
        ["site", "version"]
    )
    page_nodes = unique_pages.select(
        "version", "site", F.posexplode("nodes").alias("number", "node")
    )
    page_nodes = page_nodes.select("version", "site", "number", "node.*")
    nodes_with_stats = skew_join(
        page_nodes, build_style_tree(page_nodes), ["site", "path"]
    )
    trees = nodes_with_stats.groupBy("site", "version").agg(
        F.sort_array(F.collect_list(F.struct("number", *Node._fields))).alias("nodes")
    )

    def prune_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for start in range(0, len(batch), _PAGES_PER_BATCH):
                chunk = batch.slice(start, _PAGES_PER_BATCH)
                yield [
                    chunk["site"],
                    chunk["version"],
                    [*map(compute_prune_mask, chunk["nodes"].to_pylist())],
                ]

    def compute_prune_mask(tree: list[dict]) -> list[bool]:
        return flag_pruned_nodes(
            [Node(*map(node.get, Node._fields)) for node in tree], min_importance
        )

    prune_masks = map_batches(
        trees, prune_batches, "site long, version long, pruned array<boolean>"
    )
    # Only pages with pruned nodes need a row, and a smaller lookup helps avoid shuffling the text.
    pages_to_prune = materialize(prune_masks.filter(F.array_contains("pruned", True)))
    blocks = F.filter(
        "blocks", lambda block: ~F.col("pruned")[block["node"]].eqNullSafe(True)
    )
    text = F.array_join(blocks["text"], "\n").alias("text")
    return lookup_join(parsed, pages_to_prune, ["site", "version"], "left").select(
        "page_id", "url", text
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into containers and blocks, and add ``site`` and ``version`` hashes.

    Duplicate pages share a ``version``. Blocks excluded by the page's own markup are dropped here,
    but their containers are kept.
    """

    def parse_and_filter(
        html: str | None,
    ) -> tuple[list[Container], list[tuple[int, str]]]:
        containers, blocks = parse_page(html)
        allowed = allowed_by_markup(containers)
        return containers, [
            (node_index, text) for node_index, text in blocks if allowed[node_index]
        ]

    parsed = map_texts(
        pages.select("page_id", "url", "html"),
        "html",
        parse_and_filter,
        PARSED_PAGE_SCHEMA,
    )
    host = F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1)
    site = F.when(host != "", F.xxhash64(host)).otherwise(F.xxhash64("nodes"))
    return parsed.withColumns({"site": site, "version": F.xxhash64("nodes")})


def build_style_tree(page_nodes: DataFrame) -> DataFrame:
    """Aggregate the pages' containers into one row per ``site`` and ``path``.

    Each row has the number of ``pages`` and ``styles``, the mean length of the node's own text, and
    its style and content entropies. Entropies use the page count as the log base: 0 if all pages
    match, 1 if all differ or there is only one.
    """
    aspects = F.explode(
        F.create_map(F.lit("style"), "style", F.lit("content"), "content")
    )
    unpivoted = page_nodes.select(
        "site", "path", "chars", aspects.alias("aspect", "value")
    ).dropna()
    value_counts = unpivoted.groupBy("site", "path", "aspect", "value").agg(
        F.count("*").alias("count"), F.sum("chars").alias("chars")
    )
    content_chars = F.sum(F.when(F.col("aspect") == "content", F.col("chars")))

    def frequency(aspect: str) -> Column:
        return F.when(F.col("aspect") == aspect, F.col("count"))

    def entropy(aspect: str) -> Column:
        total = F.sum(frequency(aspect))
        weighted_log_sum = F.sum(frequency(aspect) * F.log(frequency(aspect)))
        redundancy = F.coalesce(
            F.try_divide(weighted_log_sum, total * F.log(total)), F.lit(0.0)
        )
        return F.round(1 - redundancy, 9).alias(f"{aspect}_entropy")

    return value_counts.groupBy("site", "path").agg(
        F.sum(frequency("style")).alias("pages"),
        F.zeroifnull(content_chars / F.sum(frequency("content"))).alias("usual_chars"),
        F.count(frequency("style")).alias("styles"),
        entropy("style"),
        entropy("content"),
    )
