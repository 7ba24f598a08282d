"""The main text of web pages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendstream.llm.block_labeller import label
from vendstream.llm.html_blocks import blocks

# Pages parsed and labelled together.
PAGES_AT_ONCE = 256


def extract_text(pages: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """Add ``text`` and ``n_chars`` to pages with a column ``html``.

    The text is that of the blocks which the labeller takes for the article,
    in page order with one blank between. It is empty for a null or empty
    page and for one without an article. Other columns stay, except for any
    ``text`` or ``n_chars`` before."""
    @F.pandas_udf("string")
    def main_text(html: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in html:
            texts = []
            for at in range(0, len(column), PAGES_AT_ONCE):
                parsed = [blocks(h) for h in column.iloc[at:at + PAGES_AT_ONCE]]
                texts += [" ".join(b.text for b, keep in zip(page, kept) if keep)
                          for page, kept in zip(parsed, label(parsed, weights))]
            yield pd.Series(texts, dtype=object)

    return pages.withColumn("text", main_text("html")).withColumn("n_chars", F.length("text").cast("long"))
