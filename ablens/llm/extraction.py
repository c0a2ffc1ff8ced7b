"""Main content extraction from web pages, using majority voting across the pages of each host.

Scored in isolation, a page with a short article and a long comment thread selects the wrong container. Pages
on a host share templates, so each page nominates its top containers by tag-class path, Spark aggregates
the votes per host, and a second pass extracts every page using the selected paths.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    struct,
)

from ablens.llm.arrays import iter_task_chunks
from ablens.llm.frames import attach, extract_host, materialize, unique_column_name
from ablens.llm.html_outline import Outline

_CANDIDATES_PER_PAGE = 5
_VOTE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "path": pa.string(),
        "nominations": pa.int64(),
        "votes": pa.int64(),
    }
)


def select_content_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.02
) -> DataFrame:
    """Return ``host, paths`` for pages (``url, html``), keeping paths ranked first by most pages that nominate them.

    A path needs at least ``min_votes`` votes and ``min_share`` of its host's total, so a host has at most
    ``1 / min_share`` paths, one per template. Paths are sorted by descending ratio of votes to nominations.
    """

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_task_chunks(batches):
            nominations, votes = Counter(), Counter()
            for host, html in zip(
                chunk["host"].tolist(), chunk["text"].tolist(), strict=True
            ):
                ranked = [
                    (host, node.path())
                    for node in Outline(html or "").ranked()[:_CANDIDATES_PER_PAGE]
                ]
                nominations.update(set(ranked))
                votes.update(ranked[:1])
            vote_rows = [
                (*key, count, votes[key]) for key, count in nominations.items()
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(vote_rows, pa.struct(_VOTE_SCHEMA))
            )

    host_pages = pages.select(
        extract_host(col("url")).alias("host"), col("html").cast("string").alias("text")
    )
    counts = host_pages.filter("host != ''").mapInArrow(
        count_votes, "host string, path string, nominations long, votes long"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("nominations", "votes")]
    path_votes = materialize(
        counts.groupBy("host", "path").agg(*sum_exprs).filter("votes > 0"), "path-votes"
    )
    sort_key = struct(col("votes") / col("nominations"), "votes", "path")
    return (
        attach(
            path_votes,
            path_votes.groupBy("host").agg(F.sum("votes").alias("host_votes")),
            ["host"],
        )
        .filter(col("votes") >= greatest(lit(min_votes), min_share * col("host_votes")))
        .filter("2 * votes > nominations")
        .groupBy("host")
        .agg(sort_array(collect_list(sort_key), asc=False)["path"].alias("paths"))
    )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add the extracted article ``text`` and its ``content_path`` to pages (``url, html``).

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed.
    Character references are decoded, and each block becomes one line with whitespace collapsed. ``paths`` may
    be the ``select_content_paths`` output of an earlier crawl. A page with none of its host's paths, or no URL,
    falls back to its top-ranked container. Null HTML or a page with no article yields empty text and a null path.
    """

    @arrow_udf("text string, content_path string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_task_chunks(map(pa.RecordBatch.from_struct_array, batches)):
            extracted = list(
                map(_extract_page, chunk["text"].tolist(), chunk["paths"].tolist())
            )
            yield pa.array(
                extracted, pa.struct({"text": pa.string(), "content_path": pa.string()})
            )

    host_col, paths_col, result_col = (
        unique_column_name(pages, name) for name in ("host", "paths", "extracted")
    )
    paths = (
        (select_content_paths(pages) if paths is None else paths)
        .select("host", "paths")
        .toDF(host_col, paths_col)
    )
    page_struct = struct(
        col("html").cast("string").alias("text"), col(paths_col).alias("paths")
    )
    return (
        attach(pages.withColumn(host_col, extract_host(col("url"))), paths, [host_col])
        .withColumn(result_col, extract(page_struct))
        .withColumns({name: col(result_col)[name] for name in ("text", "content_path")})
        .drop(host_col, paths_col, result_col)
    )


def _extract_page(html: str | None, paths: list[str] | None) -> tuple[str, str | None]:
    outline = Outline(html or "")
    containers = (
        next(filter(None, map(outline.find, paths or [])), None) or outline.ranked()[:1]
    )
    if len(containers) > 1 and (
        containers[0].is_article or "." not in containers[0].step
    ):
        # Siblings that share a CSS class are parts of one article. Siblings without a class may be unrelated.
        containers = [
            max(
                containers,
                key=lambda node: (node.has_title and node.is_article, node.score()),
            )
        ]
    text = "\n".join(filter(None, map(outline.text, containers)))
    return text, containers[0].path() if text else None
