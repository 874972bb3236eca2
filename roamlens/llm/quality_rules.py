"""Rule-based quality filter whose thresholds follow each language and source.

Each document is measured once.  Mergeable quantile sketches of the measures
per language and source give the usual range there; a document far above it is
rejected.  Fixed rules remain for texts that are too short or mostly repeat
themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlens.llm.text_arrays import SPACE, SpanHasher, mix, scans, word_spans, word_windows
from roamlens.sources.workspace import stored

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WINDOW = 8
# How far above the usual range a share may lie: in widths of that range, and in any case by this much.
WIDTHS = 3.0
MARGINS = {"symbol_share": 0.04, "dup_line_share": 0.2, "repeat_share": 0.1}


def measure(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The MEASURES of each text of a byte buffer."""
    texts = len(bounds) - 1

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[bounds[1:]] - total[bounds[:-1]]

    starts, ends = word_spans(data, bounds)
    hasher = SpanHasher(data)
    firsts = np.searchsorted(starts, bounds)
    owner = np.repeat(np.arange(texts), np.diff(firsts))

    # Lines end at a line feed or at the end of their text; those without a word don't count.
    cuts = np.union1d(np.flatnonzero(data == 0x0A) + 1, bounds)
    line_starts, line_ends = cuts[:-1], cuts[1:].copy()
    line_ends[data[line_ends - 1] == 0x0A] -= 1
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owner = np.searchsorted(bounds, line_starts, side="right") - 1
    lines = np.bincount(line_owner, minlength=texts)
    keys = hasher(line_starts, line_ends) ^ mix(line_owner.astype(np.uint64) + np.uint64(1))
    _, once = np.unique(keys, return_index=True)
    distinct = np.bincount(line_owner[once], minlength=texts)

    at, windows = word_windows(hasher(starts, ends), firsts, WINDOW)
    _, which, copies = np.unique(windows ^ mix(owner[at].astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    again = at[copies[which] > 1]
    change = np.zeros(len(starts) + WINDOW + 1, np.int64)
    change[again] += 1
    change[again + WINDOW] -= 1
    repeated = np.bincount(owner[np.cumsum(change)[: len(starts)] > 0], minlength=texts)

    characters = per_text(~SPACE[data] & ((data & 0xC0) != 0x80))
    return [np.diff(firsts), characters, per_text(SYMBOLS[data]), lines - distinct, repeated, lines]


def measured(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the MEASURES of every document's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in scans(batch.column(3)):
                part = batch.slice(row, len(bounds) - 1)
                columns = [pa.array(np.asarray(x, np.int64)) for x in measure(data, bounds)]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *columns], ["doc_id", "lang", "source", *MEASURES])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "source", "text")
    return rows.mapInArrow(run, "doc_id long, lang string, source string, " + ", ".join(f"{x} long" for x in MEASURES))


def usual_limits(rows: DataFrame) -> DataFrame:
    """Upper limit of each share per language and source, from sketched quartiles."""
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in MARGINS]
    return rows.groupBy("lang_key", "source_key").agg(*quartiles).select(
        "lang_key",
        "source_key",
        *[
            (F.col(c)[1] + F.greatest((F.col(c)[2] - F.col(c)[0]) * WIDTHS, F.lit(margin))).alias(f"{c}_limit")
            for c, margin in MARGINS.items()
        ],
    )


def judge_quality(documents: DataFrame) -> DataFrame:
    """The measures of every document and whether it is kept.

    base_failed: under 20 words, or over 30 % of the words lie in 8-word runs
    that the text repeats.  Others are kept unless their share of symbols,
    repeated lines or repeated words is far above what is usual for their
    language and source.  Null texts count as empty; null languages and
    sources each form a group; repeated rows are judged alike.
    """
    rows = stored(measured(documents), "measures")
    words = F.greatest("n_words", F.lit(1))
    shares = rows.select(
        "*",
        F.coalesce("lang", F.lit("")).alias("lang_key"),
        F.coalesce("source", F.lit("")).alias("source_key"),
        ((F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)).alias("base_failed"),
        (F.col("n_symbols") / F.greatest("word_chars", F.lit(1))).alias("symbol_share"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_share"),
        (F.col("n_repeat_words") / words).alias("repeat_share"),
    )
    within = F.lit(True)
    for share in MARGINS:
        within = within & (F.col(share) <= F.col(f"{share}_limit"))
    # Stored, so that the join has the documents of a large source to itself and can split them.
    limits = stored(usual_limits(shares.where(~F.col("base_failed"))), "limits")
    return shares.join(limits, ["lang_key", "source_key"], "left").select(
        "doc_id",
        *MEASURES[:5],
        "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"),
        *MARGINS,
        *[f"{share}_limit" for share in MARGINS],
    )
