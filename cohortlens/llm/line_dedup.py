"""Removal of lines that many documents share: boilerplate, menus, licence footers."""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.frames import materialize, text_key

BLANKS = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_chars: int) -> int | None:
    """A 64-bit key of a normalised line; None if the line is too short to judge."""
    line = line.strip(BLANKS).lower()
    if len(line) < min_chars or len(line.decode("utf-8", "surrogatepass")) < min_chars:
        return None
    return xxhash.xxh3_64_intdigest(line) - 2**63


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


def _distinct_keys(min_chars: int):
    @F.pandas_udf(T.ArrayType(T.LongType()))
    def keys(texts: pd.Series) -> pd.Series:
        return pd.Series([list({line_key(x, min_chars) for x in _lines(text)} - {None}) for text in texts], dtype=object)

    return keys


def _without(min_chars: int):
    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def strip_lines(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for text, keys in zip(texts, dropped):
            lines = _lines(text)
            if keys is None:
                rows.append((text or "", len(lines), 0))
                continue
            gone = set(keys)
            kept = [x for x in lines if line_key(x, min_chars) not in gone]
            rows.append((b"\n".join(kept).decode("utf-8", "surrogatepass"), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return strip_lines


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with repeated lines removed, and ``n_lines`` and ``n_dropped`` added.

    Lines end at ``\\n``.  Two lines are the same if they agree without ASCII white space at
    both ends and with A-Z lower-cased.  A line of at least ``min_chars`` characters that
    at least ``min_docs`` different documents hold is removed from all of them; the other
    lines stay in their order.

    A NULL or empty text is one empty line and comes back as an empty text.  Rows that
    repeat an id count as one document, and so do rows without an id.  Columns named
    ``n_lines`` or ``n_dropped`` are replaced; all others are kept.
    """
    others = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    rows = docs.select(F.struct(*others).alias("others"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("text_key", text_key(F.col("text")))
    lines = materialize(rows.select("id", "text_key", _distinct_keys(min_chars)("text").alias("lines")))
    lines = lines.select("id", "text_key", F.explode("lines").alias("line"))
    # A table of its own, not an aggregate, on one side of the join lets Spark split the partition of a very common line.
    common = materialize(
        lines.select("line", "id").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_docs)
    )
    dropped = lines.join(common.select("line"), "line").groupBy("id", "text_key").agg(F.collect_set("line").alias("dropped"))
    dropped = dropped.select(F.col("id").alias("at_id"), F.col("text_key").alias("at_key"), "dropped")
    matched = rows.join(dropped, rows["id"].eqNullSafe(F.col("at_id")) & (F.col("text_key") == F.col("at_key")), "left")
    done = matched.select("others", _without(min_chars)("text", "dropped").alias("done"))
    place = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    columns = [F.col("done.text").alias(c) if c == text_col else F.col("others").getField(c).alias(c) for c in place]
    return done.select(*columns, "done.n_lines", "done.n_dropped")
