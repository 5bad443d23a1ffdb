"""Token counts per section of a document, from one encoding of the whole text.

Encoding each section by itself gives other tokens at its ends.  So the whole text is
encoded once, every token keeps its byte span, and the spans are joined with the sections.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"


#: White space in runs that the splitting pattern can't take in one go.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def token_ends(encoding, sizes: np.ndarray, text: str) -> np.ndarray:
    """The byte offset at which each token of the text ends.

    The pattern takes a run of white space as one piece, but leaves its last character to a word that follows.  Long runs
    are cut out in the same way and encoded by themselves, which gives the same tokens.
    """
    tokens, done = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += [encoding.encode_to_numpy(text[done : run.start()], disallowed_special=()), encoding._encode_single_piece(text[run.start() : end])]
        done = end
    tokens.append(encoding.encode_to_numpy(text[done:], disallowed_special=()))
    return np.cumsum(sizes[np.concatenate(tokens).astype(np.int64)])


def section_starts(text: bytes) -> np.ndarray:
    """Byte offsets of the sections: one per line, its line end included."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate([[0], breaks[breaks < len(text)]]).astype(np.int64)


def attribute(ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, int]:
    """Tokens per section, and how many tokens cross a section boundary.

    A token belongs to the section that holds its last byte, so a line break that is merged
    with what follows counts for the following line.
    """
    first = np.searchsorted(starts, np.concatenate([[0], ends[:-1]]), side="right") - 1
    last = np.searchsorted(starts, ends - 1, side="right") - 1
    return np.bincount(last, minlength=len(starts)), int((first != last).sum())


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``section_tokens`` and ``n_crossing`` added.

    Sections are the text's lines.  ``section_tokens`` lists the tokens of each and sums to
    ``n_tokens``; ``n_crossing`` counts the tokens that lie in more than one section and were
    allocated by their last byte.  ``vocabulary_path`` is a file of token ranks, read once and sent
    to the tasks; by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.

    NULL and empty texts have no tokens and one section, and texts of any length are encoded whole.  Columns that carry one of the added names
    are replaced; all others are kept, repeated rows too.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("n_tokens long, section_tokens array<long>, n_crossing long")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import tiktoken

        known = shared.value
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
        sizes = np.zeros(max(known.values()) + 1, np.int64)
        for token, rank in known.items():
            sizes[rank] = len(token)
        for texts in parts:
            rows = []
            for text in texts:
                if not text:
                    rows.append((0, [0], 0))
                    continue
                ends = token_ends(encoding, sizes, text)
                tokens, crossing = attribute(ends, section_starts(text.encode()))
                rows.append((len(ends), tokens, crossing))
            yield pd.DataFrame(rows, columns=["n_tokens", "section_tokens", "n_crossing"])

    added = ["n_tokens", "section_tokens", "n_crossing"]
    kept = docs.drop(*added)
    return kept.withColumn("__counts", count(F.col(text_col))).select(*kept.columns, "__counts.*")
