"""Extract the article text of web pages with the recurrent block labeller."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.block_labeller import Labeller, padded, page_inputs, train_labeller
from churnwise.llm.common import read_columns
from churnwise.llm.page_blocks import page_blocks

#: Pages whose texts fill the training layouts, and characters of text taken from each.
SAMPLE_PAGES, SAMPLE_CHARS = 200, 50_000
#: Blocks labelled at once.
BATCH_BLOCKS = 4096


def main_texts(model: Labeller, pages: list[str]) -> list[str]:
    """The blocks of each page that are article text, joined by a space."""
    blocks = [page_blocks(page) for page in pages]
    texts = [""] * len(pages)
    order = sorted((at for at in range(len(pages)) if blocks[at]), key=lambda at: len(blocks[at]))
    while order:
        longest = len(blocks[order[-1]])
        part = order[-max(1, BATCH_BLOCKS // longest) :]
        del order[-len(part) :]
        chances = model.chances(*padded([page_inputs(blocks[at]) for at in part]))
        for at, page_chances in zip(part, chances, strict=True):
            texts[at] = " ".join(block.text for block, chance in zip(blocks[at], page_chances, strict=False) if chance > 0.5)
    return texts


def extract_main_text(spark: SparkSession, model: Labeller, html: Column) -> Column:
    """The article text of an html column; null and empty pages, and pages without an article, give an empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(main_texts(shared.value, [page or "" for page in pages.to_pylist()]), pa.string())

    return extract(html)


def first_texts(html: Column) -> Column:
    """The texts of each page's blocks, up to ``SAMPLE_CHARS`` characters."""

    @F.arrow_udf("array<string>")
    def read(pages: pa.Array) -> pa.Array:
        found = []
        for page in pages.to_pylist():
            texts, left = [], SAMPLE_CHARS
            for block in page_blocks(page or ""):
                texts.append(block.text[:left])
                left -= len(texts[-1])
                if not left:
                    break
            found.append(texts)
        return pa.array(found, pa.list_(pa.string()))

    return read(html)


def fit_labeller(pages: DataFrame) -> Labeller:
    """A labeller trained with the texts of a bounded, repeatable sample of ``pages(page_id, html)``."""
    pages = pages.where("page_id IS NOT NULL AND trim(html) <> ''")
    keys = pages.select("page_id").distinct()
    chosen = keys.orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    texts = pages.join(F.broadcast(chosen), "page_id").select("page_id", first_texts(F.col("html")).alias("texts"))
    sample = texts.orderBy("page_id", "texts").limit(SAMPLE_PAGES).collect()
    return train_labeller([text for row in sample for text in row.texts])


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    pages = read_columns(spark, root, "pages", "page_id", "url", "html")
    text = extract_main_text(spark, fit_labeller(pages), F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
