"""Token totals of a corpus from an exact histogram of document lengths.

Documents are counted by encoded length. Sums over all lengths from one on upwards
then answer totals, quantiles and truncated totals for every context limit, without
another pass over the texts.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.llm.bpe import codec
from rivulet.llm.common import by_slices, documents_table
from rivulet.session import ensure_checkpoint_dir

#: Lengths are summed in blocks of this many, then over the blocks.
BLOCK_LENGTHS = 1 << 12


def token_lengths(text: Column, tokenizer: str) -> Column:
    """Number of tokens of each text; a null text has none."""

    def lengths(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(codec(tokenizer).encode(texts).offsets.to_numpy()), pa.int64())

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return by_slices(texts, lengths, pa.int64())

    return count_tokens(text)


def length_histogram(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Number of ``documents`` of each encoded length ``n_tokens``, empty and null texts as 0."""
    return docs.select(token_lengths(F.col(text), tokenizer).alias("n_tokens")).groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each occurring length gives as a context limit.

    ``documents_at_least`` and ``tokens_at_least`` count the documents of that length
    or longer. ``truncated_total`` is the number of tokens left if every document is
    cut to the limit, ``share_within`` the share of documents that fit: the length is
    the quantile of that share.
    """
    ensure_checkpoint_dir(histogram.sparkSession)
    histogram = histogram.checkpoint()  # small, and read twice: the texts must not be encoded again
    block = F.floor(F.col("n_tokens") / BLOCK_LENGTHS)
    lengths = histogram.select("n_tokens", "documents", (F.col("n_tokens") * F.col("documents")).alias("tokens"), block.alias("block"))
    # At most half a million blocks: a text has fewer than 2^31 tokens.
    blocks = lengths.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    above, everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1), Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in ("d", "t")],
        *[F.sum(c).over(everything).alias(f"{c}_all") for c in ("d", "t")],
    )
    upwards = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    sums = lengths.join(blocks, "block").select(
        "n_tokens", "documents", "d_all", "t_all",
        (F.sum("documents").over(upwards) + F.col("d_above")).alias("documents_at_least"),
        (F.sum("tokens").over(upwards) + F.col("t_above")).alias("tokens_at_least"),
    )
    within = F.col("d_all") - F.col("documents_at_least") + F.col("documents")
    return sums.select(
        "n_tokens", "documents", "documents_at_least", "tokens_at_least",
        (F.col("t_all") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("documents_at_least")).alias("truncated_total"),
        (within / F.col("d_all")).alias("share_within"),
    )


def length_at(totals: DataFrame, share: float) -> int | None:
    """The shortest occurring length that holds at least this share of the documents; null for an empty corpus."""
    return totals.where(F.col("share_within") >= share).agg(F.min("n_tokens")).first()[0]


def document_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the documents table for every context limit that is some document's length."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return context_totals(length_histogram(documents_table(spark, tables_dir), path))
