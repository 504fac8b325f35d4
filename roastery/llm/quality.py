"""Quality rules for documents, judged per document and per host.

Each document is measured and held against simple rules. Failures are then
added up by host. A host's failure rate is shrunk towards that of all hosts by
a beta prior fitted to them, so that a few bad pages don't condemn a small
host, and a document also goes when its host fails too often. Only Spark
expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.llm.staging import free_name, staged

_BLANK = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]"


def measure_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text but with five measures of it; a null text has no words.

    ``n_words``; ``word_chars``, their characters; ``n_symbols``, how many of
    ``#*$%&|<>`` the text has; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words that stand in a run of three words
    found at least twice in the text. Input columns of these names are replaced.
    """
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    kept = [c for c in docs.columns if c != text and c not in measures]
    body = F.coalesce(F.col(text), F.lit(""))
    # The other columns travel in a struct, where their names can't clash.
    split = docs.select(F.struct(*kept).alias("row"), body.alias("_text"), F.array_remove(F.split(body, f"{_BLANK}+"), "").alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(_WORD))
    # The hash and the position of each run of three words.
    runs = F.expr("""
        CASE WHEN size(_words) < 3 THEN array()
        ELSE transform(sequence(1, size(_words) - 2),
                       i -> named_struct('h', xxhash64(_words[i - 1], _words[i], _words[i + 1]), 'at', CAST(i AS BIGINT))) END""")
    measured = split.select(
        "row", F.size("_words").cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.sort_array(runs).alias("_runs"))
    # Equal runs are neighbours now; each covers three words, which may overlap those of the next.
    repeated = F.expr("""
        filter(transform(_runs, (r, k) ->
            CASE WHEN r.h = get(_runs, k - 1).h OR r.h = get(_runs, k + 1).h THEN r.at END), r -> r IS NOT NULL)""")
    covered = F.expr("""
        aggregate(_repeated, named_struct('n', 0L, 'upto', 0L),
                  (s, p) -> named_struct('n', s.n + p + 3 - greatest(p, s.upto), 'upto', p + 3), s -> s.n)""")
    return measured.withColumn("_repeated", F.sort_array(repeated)) \
        .select("row.*", *measures[:-1], covered.alias("n_repeat_words"))


def rule_failures() -> dict[str, Column]:
    """The rules: each is true for a document that fails it. All need only the measures."""
    words = F.col("n_words")
    return {
        "too_short": words < 50,
        "repetitive": 100 * F.col("n_repeat_words") > 50 * words,
        "symbols": F.col("n_symbols") > words,
        "odd_words": (F.col("word_chars") > 20 * words) | (F.col("word_chars") < 2 * words),
    }


def judge_hosts(measured: DataFrame, host: str, most_failures: float = 0.5) -> DataFrame:
    """Per host: ``n_docs``, each rule's shrunk failure rate and ``host_failed``, true if one exceeds ``most_failures``.

    The prior of a rule is the beta distribution with the mean and variance of
    its rates over all hosts. Documents without a host are left out.
    """
    rules = rule_failures()
    hosts = measured.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("n_docs"), *[F.count_if(c).alias(f"_{r}") for r, c in rules.items()])
    rates = {r: F.col(f"_{r}") / F.col("n_docs") for r in rules}
    # One row, whatever the number of hosts.
    spread = hosts.agg(*[f(c).alias(f"{r}_{n}") for r, c in rates.items() for n, f in (("mean", F.avg), ("variance", F.var_pop))]).first()
    shrunk = []
    for r in rules:
        mean, variance = spread[f"{r}_mean"] or 0.0, spread[f"{r}_variance"] or 0.0
        mean = min(max(mean, 1e-6), 1 - 1e-6)
        # Equal rates everywhere leave nothing to tell hosts apart by: a strong prior.
        strength = min(max(mean * (1 - mean) / variance - 1, 1.0), 1e6) if variance else 1e6
        shrunk.append(((F.col(f"_{r}") + mean * strength) / (F.col("n_docs") + strength)).alias(f"{r}_rate"))
    judged = hosts.select(host, "n_docs", *shrunk)
    return judged.withColumn("host_failed", F.greatest(*[F.col(f"{r}_rate") for r in rules]) > most_failures)


def apply_quality_rules(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """``docs`` without the text, with its measures, ``base_failed``, ``host_failed`` and ``kept``.

    ``base_failed``: the document itself is too short or repetitive. ``kept``:
    neither that nor its host failed. A document without a host is judged alone.
    """
    rules = rule_failures()
    measured = staged(measure_quality(docs.drop("base_failed", "host_failed", "kept"), text), "quality")
    judged = free_name(measured, "judged_host")
    hosts = judge_hosts(measured, host).select(F.col(host).alias(judged), "host_failed")
    return measured.join(hosts, F.col(host) == F.col(judged), "left").drop(judged) \
        .withColumn("base_failed", rules["too_short"] | rules["repetitive"]) \
        .withColumn("host_failed", F.coalesce("host_failed", F.lit(False))) \
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))


def document_quality(spark, folder: str) -> DataFrame:
    """Measures and verdict for every document, its source taken as the host."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return apply_quality_rules(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
