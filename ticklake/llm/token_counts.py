"""Exact token counts of texts and of every prefix of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.bpe import encoder

COUNTS = "struct<n_tokens:bigint,steps:binary>"
# Characters of text whose units are held in memory at a time; a longer text is taken alone.
SLICE = 4 << 20


def prefix_steps(text: Column, tokenizer: str) -> Column:
    """Struct of a text's ``n_tokens`` and its ``steps``: one signed byte per character.

    The sum of the steps up to a character is the exact number of tokens of the
    text cut there.  ``tokenizer`` is a byte-level BPE file that every executor
    can read at that path.  NULL counts as empty: no tokens and no steps.
    """
    @F.pandas_udf(COUNTS)
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = encoder(tokenizer)
        for batch in texts:
            borders = np.flatnonzero(np.diff(np.cumsum(batch.str.len().fillna(0)) // SLICE)) + 1
            steps = [s for part in np.split(np.arange(len(batch)), borders)
                     for s in bpe.steps([t or "" for t in batch.iloc[part]])]
            total = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
            yield pd.DataFrame({"n_tokens": np.array(total, np.int64), "steps": steps})
    return count(text)


def tokens_of_prefix(steps: Column, characters: Column) -> Column:
    """Tokens of the first ``characters`` characters, read from the stored steps."""
    @F.pandas_udf("bigint")
    def look_up(steps: pd.Series, characters: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(s, np.int8)[:max(0, n)].sum(dtype=np.int64))
                          for s, n in zip(steps, characters)], dtype="int64")
    return look_up(steps, characters)


def characters_within(steps: Column, budget: int) -> Column:
    """Length of the longest prefix of at most ``budget`` tokens, read from the stored steps."""
    @F.pandas_udf("bigint")
    def look_up(steps: pd.Series) -> pd.Series:
        fits = (np.flatnonzero(np.cumsum(np.frombuffer(s, np.int8), dtype=np.int64) <= budget) for s in steps)
        return pd.Series([int(f[-1]) + 1 if len(f) else 0 for f in fits], dtype="int64")
    return look_up(steps)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, steps) of every row; see :func:`prefix_steps`.

    Repeated rows and rows without id are counted like any others, and an empty
    table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("bigint").alias("n_bytes"),
                       prefix_steps(text, tokenizer).alias("counts"))
    return rows.select("doc_id", "n_bytes", "counts.n_tokens", "counts.steps")
