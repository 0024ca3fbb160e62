"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

A streaming parser splits a page into lines at block boundaries. The per-line ratios of non-link
characters to tags are smoothed with a Gaussian kernel and split into two clusters. Lines in the
higher-ratio cluster form the main text.

Markup is used only as a hint. Smoothing runs over containers rather than line numbers, so a short
paragraph is boosted by its siblings but a footer is not boosted by the article above it. Ratios are
also down-weighted in elements marked as boilerplate, and away from the article or headline, since
comments can be as text-dense as an article.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.llm.corpus import map_texts, sanitize_text
from reelbook.llm.workers.content_regions import extract_batches


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each page's `html`, returning `page_id`, `url` and `text`.

    Character references are decoded, whitespace within a block collapses to one space, and blocks
    are joined by newlines. Malformed HTML is tolerated. A null, empty or boilerplate-only page
    yields an empty text. If two elements tie as the article, the first is used. Pages of any length
    are processed independently and in full, in linear time and with no shuffle.
    """
    sources = pages.select(
        "page_id", F.col("url").cast("string"), sanitize_text("html").alias("text")
    )
    return map_texts(sources, extract_batches, sources.schema)
