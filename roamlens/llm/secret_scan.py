"""Secrets in document texts, found once per distinct text and rule version.

Every text is a blob named by its SHA-256.  A ledger table records which blobs
were scanned under which rule version and what was found.  A scan reads only
the blobs that the ledger lacks for the current rules, appends its findings,
and joins the ledger back to all documents that hold the blob.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlens.sources.workspace import stored


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count when `group` has at least `length` characters."""

    kind: str
    pattern: str
    group: int
    length: int


# Raise the version whenever a rule changes: texts are then scanned anew.
RULES_VERSION = 1
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    # These match whole runs of characters, so a length in the pattern finds the same runs as a filter after it.
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Matches whose positions are worked out together.
BLOCK = 256
SPANS = "array<struct<start:int,rule:int,end:int,kind:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def _in_blocks(items: Column) -> Column:
    """An array cut into arrays of at most BLOCK items; an empty one is one empty block."""
    firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
    return F.transform(firsts, lambda first: F.slice(items, first, BLOCK))


def spans_of(text: Column, rule: Rule, order: int) -> Column:
    """Start and end, in code points, of a rule's matches from left to right.

    Splitting at the matches gives the text between them; running lengths of
    the gaps and matches are the positions.  They run within blocks first, so
    that a text with very many matches doesn't copy a long list for each.
    """
    none = F.array().cast(SPANS)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("part"),
    )

    def span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(order).alias("rule"), end.alias("end"), F.lit(rule.kind).alias("kind"))

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        end = start + F.coalesce(F.length(match["whole"]), F.lit(0))
        counts = F.coalesce(F.length(match["part"]) >= rule.length, F.lit(False))
        spans = F.when(counts, F.concat(state["spans"], F.array(span(start, end)))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.cast(SPANS).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: span(s["start"] + state["at"], s["end"] + state["at"])).cast(SPANS)
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["spans"], F.array(moved)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    blocks = F.transform(_let(found, _in_blocks), lambda block: F.aggregate(block, start, add))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("spans"))
    walked = F.aggregate(blocks, start, add_block, lambda state: F.flatten(state["spans"]))
    return F.when(text.rlike(rule.pattern), walked).otherwise(none)


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def named_blobs(documents: DataFrame) -> DataFrame:
    """doc_id, text (null: empty) and the text's SHA-256 as `blob`."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select("doc_id", text.alias("text")).withColumn("blob", F.sha2(F.col("text").cast("binary"), 256))


def scan_unseen(blobs: DataFrame, paths: DataFrame, ledger: DataFrame, rules=RULES, version=RULES_VERSION) -> DataFrame:
    """Ledger rows (blob, version, spans) for the blobs not yet scanned under these rules.

    Of documents with equal texts the one with the smallest doc_id is read.
    The others, and texts that the ledger has, are left out by one anti join
    on their ids, so texts are only moved when there are very many of them.
    """
    seen = ledger.where(F.col("version") == version).select("blob").distinct()
    known = paths.join(seen, "blob", "left_semi").select("doc_id", "blob")
    first = paths.groupBy("blob").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = paths.join(first, "blob").where("doc_id > first").select("doc_id", "blob")
    spans = F.concat(*[spans_of(F.col("text"), rule, at) for at, rule in enumerate(rules)])
    left_out = known.union(copies).toDF("left_id", "left_blob")
    same = (F.col("blob") == F.col("left_blob")) & F.col("doc_id").eqNullSafe(F.col("left_id"))
    found = (
        blobs.join(left_out, same, "left_anti")
        .select("blob", F.lit(version).alias("version"), F.array_sort(spans).alias("spans"))
    )
    return found.dropDuplicates(["blob", "version"])  # rows that repeat a doc_id


def scan_documents(
    spark: SparkSession, documents: DataFrame, ledger_path: str, rules=RULES, version: int = RULES_VERSION
) -> DataFrame:
    """Bring the ledger at `ledger_path` up to date and report each document's secrets.

    Returns a row per input row: doc_id, found (the spans as an array), n_assign, n_access, n_hex (one count
    per rule), `spans` (kind:start:end, by start and then in the order of the
    rules, joined by commas; none: empty) and `base_sha256` of that string.
    A null text is scanned as an empty one, null doc_ids and repeated rows
    stay, and columns other than doc_id and text are not read.  The ledger
    folder is created when it is missing.
    """
    blobs = named_blobs(documents)
    paths = stored(blobs.select("doc_id", "blob"), "paths")
    spark.range(0).select(
        F.lit("").alias("blob"), F.lit(version).alias("version"), F.array().cast(SPANS).alias("spans")
    ).write.mode("append").parquet(ledger_path)
    scan_unseen(blobs, paths, spark.read.parquet(ledger_path), rules, version).write.mode("append").parquet(ledger_path)
    ledger = spark.read.parquet(ledger_path).where((F.col("version") == version) & (F.size("spans") > 0))
    spans = F.coalesce(F.col("spans"), F.array().cast(SPANS))
    joined = F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return (
        paths.join(ledger.select("blob", "spans"), "blob", "left")
        .select(
            "doc_id",
            spans.alias("found"),
            *[count_of(spans, rule.kind).alias(f"n_{rule.kind}") for rule in rules],
            joined.alias("spans"),
        )
        .withColumn("base_sha256", F.sha2(F.col("spans"), 256))
    )


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span, and every group of overlapping spans, replaced by a mark; spans are sorted by start."""


    def cover(state: Column, block: Column) -> Column:
        """The text up to the last end in a block, with its marks."""
        last = F.greatest(state["at"], F.array_max(F.transform(block, lambda s: s["end"])))

        def add(inner: Column, span: Column, part: Column) -> Column:
            gap = F.substring(part, inner["at"] - state["at"] + 1, span["start"] - inner["at"])
            out = F.when(span["start"] >= inner["at"], F.concat(inner["out"], gap, F.lit(mark))).otherwise(inner["out"])
            return F.struct(F.greatest(inner["at"], span["end"]).alias("at"), out.alias("out"))

        start = F.struct(state["at"].alias("at"), F.lit("").alias("out"))
        part = F.substring(text, state["at"] + 1, last - state["at"])
        covered = _let(part, lambda part: F.aggregate(block, start, lambda inner, span: add(inner, span, part)))
        return _let(covered, lambda x: F.struct(x["at"].alias("at"), F.concat(state["out"], F.array(x["out"])).alias("out")))

    def end(state: Column) -> Column:
        return F.array_join(F.concat(state["out"], F.array(F.substring(text, state["at"] + 1, F.length(text)))), "")

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.when(text.isNotNull(), F.aggregate(_in_blocks(spans), start, cover, end))
