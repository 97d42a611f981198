"""Extract the main text of web pages using per-host voting on content paths.

Scoring a page in isolation is unreliable: a long reply can outscore a short article. Pages on a host share
templates, so each page votes for the path of its best container, Spark counts the votes per host, and a second pass
extracts text from the top-ranked paths. Votes are aggregated map-side, so a large host's shuffle cost depends only on
its number of distinct paths.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coppice.llm.batches import limit_arrow_batch_size
from coppice.llm.documents import text_or_empty
from coppice.llm.html_outline import Node, Outline
from coppice.operators.joins import null_safe_join
from coppice.runtime import checkpoint
from coppice.sources.scratch import ScratchFolder

# A host may have several templates. Pages that match none of its top paths fall back to their own scores.
PATHS_PER_HOST = 8
MIN_SHARE_OF_TOP_VOTES = 2
MIN_SHARE_OF_LEADER = 0.1


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without ``www.``, or null if it has none."""
    host = F.regexp_extract(
        F.lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)",
        1,
    )
    return F.nullif(host, F.lit(""))


def _to_valid_utf8(html_col: str) -> Column:
    return F.make_valid_utf8(text_or_empty(html_col))


def rank_content_paths(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return the top content ``paths`` for each ``host``, by descending vote count with ties broken alphabetically.

    Pages without a host or without content text don't vote.
    """
    limit_arrow_batch_size(pages.sparkSession)

    @F.arrow_udf("string")
    def find_best_path(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                (best := Outline(page).best()) and best.path
                for page in batch.to_pylist()
            ],
            pa.string(),
        )

    pages_with_host = pages.where(extract_host(url_col).isNotNull())
    votes = pages_with_host.select(
        extract_host(url_col).alias("host"),
        find_best_path(_to_valid_utf8(html_col)).alias("path"),
    )
    vote_counts = (
        votes.groupBy("host", "path")
        .agg(F.count("path").alias("votes"))
        .where(F.col("votes") >= MIN_SHARE_OF_TOP_VOTES)
    )
    rank_window = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    top_paths = vote_counts.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= PATHS_PER_HOST
    )
    entries = F.sort_array(F.collect_list(F.struct("rank", "votes", "path")))
    ranked = top_paths.groupBy("host").agg(entries.alias("ranked"))
    selected_entries = F.filter(
        "ranked",
        lambda entry: entry.votes >= MIN_SHARE_OF_LEADER * F.col("ranked")[0].votes,
    )
    return ranked.select("host", selected_entries.path.alias("paths"))


def _article_markup_score(node: Node) -> int:
    """Score how explicitly a container is marked up as the article, based on its headline and tag."""
    return 2 * node.has_headline + (node.tag == "article")


def _select_content_node(outline: Outline, paths: list[str] | None) -> Node | None:
    """Return the node at the first matching host path.

    Fall back to the page's best node if no path matches, or if that node has a headline and stronger article markup.
    """
    page_node = outline.best()
    host_node = next(filter(None, map(outline.find, paths or ())), None)
    if (
        host_node is None
        or page_node
        and page_node.has_headline
        and _article_markup_score(page_node) > _article_markup_score(host_node)
    ):
        return page_node
    return host_node


def extract_main_text(
    pages: DataFrame,
    host_paths: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each row's ID, URL, main ``text`` and the ``content_path`` that the text was extracted from.

    The text is the article's blocks in document order, one per line, with character references decoded and whitespace
    collapsed. Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed;
    no length filter is applied. ``host_paths`` may be a stored result of :func:`rank_content_paths`, so
    that a small new crawl can reuse the paths from a larger one.

    Null, empty or article-less HTML gives empty text. Pages without a usable URL fall back to their own scores. Null
    IDs are preserved, duplicate rows each vote and are retained, other columns are ignored, and empty input returns
    no rows.
    """
    limit_arrow_batch_size(pages.sparkSession)
    if host_paths is None:
        # Materialize the paths so Spark knows their size. If they are small enough to broadcast, no page is shuffled.
        with ScratchFolder(pages.sparkSession) as scratch:
            host_paths = checkpoint(
                scratch.table(rank_content_paths(pages, url_col, html_col))
            )

    @F.arrow_udf("text string, content_path string")
    def extract_content(html_batch: pa.Array, paths_batch: pa.Array) -> pa.Array:
        results = []
        for page, paths in zip(
            html_batch.to_pylist(), paths_batch.to_pylist(), strict=True
        ):
            outline = Outline(page)
            container = _select_content_node(outline, paths)
            results.append((outline.text(container), container and container.path))
        return pa.array(
            results, pa.struct({"text": pa.string(), "content_path": pa.string()})
        )

    page = F.struct(id_col, url_col).alias("page")
    rows = pages.select(
        page,
        extract_host(url_col).alias("host"),
        _to_valid_utf8(html_col).alias("html"),
    )
    pages_with_paths = null_safe_join(rows, host_paths, ["host"], "left")
    return pages_with_paths.select(
        "page", extract_content("html", "paths").alias("found")
    ).select("page.*", "found.*")
