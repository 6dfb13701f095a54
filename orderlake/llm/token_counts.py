"""Token counts of the sections of a text.

Counting each section on its own would cut tokens at the sections' edges and count too
many. Here a text is encoded once, as a model sees it, with the characters that each token
covers, and these are matched with the sections. A token that reaches over an edge counts for
the section in which it begins, so the counts of the sections add up to the text's count.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import kept_by_worker, tokenizer_json


def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def section_tokens(text: str, tokenizer, starts: list[int] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First character and number of tokens of each section; sections are lines if not given.

    `starts` are the sections' first characters; what comes before the first start belongs
    to a section from 0.
    """
    if starts is None:
        starts = np.cumsum([0] + [len(line) + 1 for line in text.split("\n")[:-1]])
    else:
        starts = np.unique([0] + [s for s in starts if s is not None and 0 < s < len(text)])
    # Tokens lie in the order of the text, so the first one of a section is found by bisection,
    # without listing the places of all.
    tokens = tokenizer.encode(text, add_special_tokens=False)
    begin = lambda token: tokens.token_to_chars(token)[0]
    first = [0, *(bisect_left(range(len(tokens)), start, key=begin) for start in starts[1:].tolist()), len(tokens)]
    return starts, np.diff(first)


def every(characters: int, text: Column | str = "text") -> Column:
    """Starts of sections of equal length in characters; the last one may be shorter."""
    return F.sequence(F.lit(0), F.coalesce(F.length(text), F.lit(0)), F.lit(characters))


def count_tokens(docs: DataFrame, starts: Column | None = None, tokenizer_path: str | None = None) -> DataFrame:
    """One row per section of each `text`: the columns given, `section`, `start` and `n_tokens`.

    Sections are numbered from 0; `start` is their first character. `starts` is an array of
    first characters; without it, or where it is null, every line is a section, empty ones
    included. Null and empty texts have one section with 0 tokens. Repeated rows stay. The
    text itself is left out, and columns of the result's names are replaced. A task holds
    one whole text and its tokens at a time.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("n_tokens", pa.int64())]))

    @F.arrow_udf("array<struct<start:long,n_tokens:long>>")
    def sections(texts: pa.Array, given: pa.Array) -> pa.Array:
        tokenizer, rows = kept_by_worker("tokenizer", lambda: _tokenizer(definition.value)), []
        for text, own in zip(texts.to_pylist(), given.to_pylist(), strict=True):
            begins, counts = section_tokens((text or b"").decode("utf-8", "replace"), tokenizer, own)
            rows.append([{"start": s, "n_tokens": n} for s, n in zip(begins.tolist(), counts.tolist(), strict=True)])
        return pa.array(rows, kind)

    starts = F.lit(None) if starts is None else starts
    found = sections(F.col("text").cast("binary"), starts.cast("array<long>"))
    names = [c for c in docs.columns if c not in ("text", "section", "start", "n_tokens")]
    rows = docs.select(*names, F.posexplode(found).alias("section", "_found"))
    return rows.select(*names, F.col("section").cast("long").alias("section"), "_found.start", "_found.n_tokens")
