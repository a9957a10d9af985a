"""Quality rules of documents and of the hosts they come from, in Spark's own functions.

Each document is measured and held against fixed rules. How often the
documents of a host break a rule is aggregated per host; the rates of hosts
with few documents are drawn towards the rate over all hosts by a beta prior
whose strength is estimated from the spread between hosts. A host with a high
shrunken rate is rejected, and its verdict joins back to its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyspark.session import ensure_checkpoint_dir

WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r]+"
IN_WORD = "[^ \\t\\n\\x0B\\f\\r]"
SYMBOL = "[#*$%&|<>]"
WINDOW = 5  # words whose repetition counts
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOL_PERCENT = 10
MAX_HOST_RATE = 0.5  # a host is rejected if it breaks a rule more often than this

RULES = ("too_short", "repetitive", "symbols")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``doc_id, host`` and the measures of each row's whole text; a null text has no words.

    Repeated windows are found by sorting the window hashes of one text with
    their positions, so the work stays near-linear in the text's length.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    base = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).cast("string").alias("host"), text.alias("t"))
    split = base.select(
        "doc_id",
        "host",
        F.length(F.regexp_replace("t", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.filter(F.split("t", "\n"), lambda x: x.rlike(IN_WORD)).alias("lines"),
        F.filter(F.split("t", WHITE_SPACE), lambda w: w != "").alias("words"),
    )
    last = F.size("words") - WINDOW
    window = lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW)))
    hashed = split.select(
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), window)).otherwise(F.array().cast("array<bigint>")).alias("windows"),
    )
    return hashed.select(
        "doc_id",
        "host",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.when(F.size("windows") == F.size(F.array_distinct("windows")), F.lit(0)).otherwise(_repeated_words(F.col("windows"))).cast("long").alias("n_repeat_words"),
    )


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur at least twice in the list."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Wrapped in one-element arrays so that each sorted list is computed once.
    starts = F.transform(
        F.array(placed),
        lambda s: F.sort_array(
            F.transform(
                F.filter(s, lambda x, k: F.get(s, k - 1)["h"].eqNullSafe(x["h"]) | F.get(s, k + 1)["h"].eqNullSafe(x["h"])),
                lambda x: x["i"],
            )
        ),
    )
    covered = F.transform(
        starts,
        lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))),
            F.lit(0),
            lambda total, x: total + x,
        ),
    )
    return F.get(covered, 0)


def apply_rules(measured: DataFrame) -> DataFrame:
    """Adds one boolean per rule and ``base_failed`` (too short or repetitive)."""
    short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    symbols = 100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("word_chars")
    return measured.select("*", short.alias("too_short"), repetitive.alias("repetitive"), symbols.alias("symbols"), (short | repetitive).alias("base_failed"))


def host_verdicts(ruled: DataFrame) -> DataFrame:
    """``host, n_docs``, the shrunken failure rate of each rule and ``host_kept``.

    The prior of a rule is a beta distribution with the mean of the host rates
    (weighted by documents) and a strength from the method of moments: the
    variance between hosts beyond what chance gives. Documents without a host
    have no verdict.
    """
    hosts = ruled.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n_docs"), *(F.count_if(r).alias(r) for r in RULES)
    )
    totals = hosts.agg(
        F.sum("n_docs").alias("all_docs"),
        F.count("*").alias("n_hosts"),
        *(F.sum(r).alias(f"{r}_all") for r in RULES),
        *(F.sum(F.col(r) * F.col(r) / F.col("n_docs")).alias(f"{r}_sq") for r in RULES),
    )
    rates = []
    for r in RULES:
        mean = F.col(f"{r}_all") / F.col("all_docs")
        noise = mean * (1 - mean)
        between = (F.col(f"{r}_sq") / F.col("all_docs") - mean * mean) - noise * (F.col("n_hosts") - 1) / F.col("all_docs")
        strength = F.when(between > 0, F.greatest(noise / F.nullif(between, F.lit(0.0)) - 1, F.lit(1.0))).otherwise(F.lit(1000.0))
        rates.append(((F.col(r) + strength * mean) / (F.col("n_docs") + strength)).alias(f"{r}_rate"))
    shrunk = hosts.crossJoin(F.broadcast(totals)).select("host", "n_docs", *rates)  # totals is one row
    return shrunk.withColumn("host_kept", F.greatest(*(F.col(f"{r}_rate") for r in RULES)) <= MAX_HOST_RATE)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Measures, ``base_failed``, ``host_kept`` and ``kept`` of every row.

    A document is kept if it breaks no base rule and its host is not rejected.
    Repeated rows are judged one by one; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ruled = apply_rules(measure(docs, id_col, text_col, host_col)).checkpoint()  # texts are read once
    joined = ruled.join(host_verdicts(ruled).select("host", "host_kept"), "host", "left")
    host_kept = F.coalesce("host_kept", F.lit(True))
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & host_kept).alias("kept"), "host", host_kept.alias("host_kept"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over all documents of a data folder."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
