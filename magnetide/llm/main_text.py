"""Extract the main text of web pages using line-based text density.

Once the markup is stripped, an article is a run of long lines, while the surrounding boilerplate is short or sparse.
Line lengths are summed over a sliding window, and the spans around the highest peaks of that sum are kept.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from magnetide.llm.markup import extract_text_lines
from magnetide.llm.words import iter_texts, text_bytes

# Multiplier applied to a line's length for each markup signal that it belongs to the article.
_ARTICLE_BOOST = 8


def extract_main_text(
    pages: DataFrame, *, html: str = "html", window: int = 3, surge: float = 1 / 3
) -> DataFrame:
    """Add or overwrite a ``text`` column containing each page's article, one text block per line.

    Scripts, styles, menus, headers, footers, sidebars, notices, adverts, forms and reader comments are excluded.
    Each page, including duplicates, is parsed fully and independently, in linear time and without a shuffle. Null,
    empty and boilerplate-only pages produce an empty string. Malformed HTML does not raise an error.

    Args:
        window: The sliding window size, in lines.
        surge: The fraction of the page's maximum window sum that a span must reach to be kept. The threshold is
            relative, so even very short articles are found. Tied spans are all kept.
    """

    @arrow_udf("string")
    def extract_texts(html_batch: pa.Array) -> pa.Array:
        decoded = (
            page.decode("utf-8-sig", "replace") for page in iter_texts(html_batch)
        )
        return pa.array(
            [extract_page_text(page, window=window, surge=surge) for page in decoded],
            pa.string(),
        )

    return pages.withColumn("text", extract_texts(text_bytes(html)))


def extract_page_text(page: str, *, window: int = 3, surge: float = 1 / 3) -> str:
    """Extract the main text of a single HTML page."""
    texts, lengths = [], []
    for line in extract_text_lines(page):
        # Insert blank lines at container boundaries, so there is a gap even if the HTML is all on one line.
        padding = window * line.after_gap
        texts += [""] * padding + [line.text]
        lengths += [0] * padding + [max(line.prose, 1) * _ARTICLE_BOOST**line.marks]
    return "\n".join(
        text
        for span in find_dense_spans(lengths, window, surge)
        for text in texts[span]
        if text
    )


def find_dense_spans(
    lengths: Sequence[int], window: int, surge: float
) -> Iterator[slice]:
    """Yield the line spans, delimited by blank windows, whose peak window sum reaches ``surge`` times the maximum."""
    prefix_sums = [0, *accumulate([*lengths, *[0] * window])]
    window_sums = [
        prefix_sums[i + window] - prefix_sums[i] for i in range(len(lengths))
    ]
    threshold = surge * max(window_sums, default=0)
    start = 0
    for has_text, run in groupby(window_sums, bool):
        run_sums = list(run)
        if has_text and max(run_sums) >= threshold:
            yield slice(start, start + len(run_sums))
        start += len(run_sums)
