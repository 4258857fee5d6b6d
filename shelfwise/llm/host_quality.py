"""Quality rules for documents, and verdicts on the hosts they come from.

Every text is measured whole by built-in expressions. A document fails by
itself when it is too short or repeats itself too much. Each host's failure
rate is then shrunk towards the rate of all hosts by a beta prior whose
strength is estimated from the spread between hosts, so a host with few
documents is judged mostly by the prior. Documents of a host whose shrunk
rate is above ``max_host_rate`` are rejected as well.

Words are runs of characters other than space and the controls 0x09 to 0x0D.
Null texts have no words. A missing host is a host of its own. Repeated rows
count each. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.checkpoints import write_intermediate

WINDOW = 8
_BLANK = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also where lambdas in the body use it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that occur at least twice."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
                         lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(found: Column) -> Column:
        # Sorted by hash, a repeated window stands beside its like.
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(p: Column) -> Column:
            def repeated(x: Column, j: Column) -> Column:
                return F.coalesce(F.get(p, j - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
                    F.get(p, j + 1)["h"] == x["h"], F.lit(False))

            return F.sort_array(F.transform(F.filter(p, repeated), lambda x: x["i"]))

        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
        return F.aggregate(let(placed, places), start, lambda acc, i: F.struct(
            (acc["n"] + i + WINDOW - F.greatest(acc["end"], i)).cast("long").alias("n"), (i + WINDOW).alias("end")),
            lambda acc: acc["n"])

    none = F.lit(0).cast("long")
    return F.when(F.size(words) <= WINDOW, none).otherwise(
        let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(covered(h))))


def measures(text: Column) -> Column:
    """A struct of the text's counts: words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(F.array_remove(F.split(text, _BLANK), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words")))


def host_rates(judged: DataFrame) -> DataFrame:
    """``host``, ``documents``, ``failures`` and ``rate``, the shrunk failure rate, of ``host`` and ``failed`` rows."""
    hosts = write_intermediate(judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures")), "hosts")
    k, n, failures, squares, spread = hosts.agg(
        F.count(F.lit(1)), F.sum("documents"), F.sum("failures"),
        F.sum(F.col("documents").cast("double") * F.col("documents")),
        F.sum(F.col("failures").cast("double") * F.col("failures") / F.col("documents"))).first()
    if not n:
        return hosts.withColumn("rate", F.lit(None).cast("double"))
    mean = failures / n
    noise = mean * (1 - mean)
    room = n - squares / n
    # Variance between hosts beyond what sampling alone gives; none means one rate for all.
    # The prior weighs as much as one document at least.
    between = (spread - n * mean * mean - noise * (k - 1)) / room if room > 0 else 0.0
    strength = max(noise / between - 1, 1.0) if between > 0 else float(n) * 1e6
    return hosts.withColumn("rate", (F.col("failures") + mean * strength) / (F.col("documents") + strength))


def judge_documents(docs: DataFrame, keep: list[str] | None = None, host_col: str = "source", text_col: str = "text",
                    min_words: int = 20, max_repeat_percent: int = 30, max_host_rate: float = 0.5) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default all) and ``quality``, a struct.

    It holds the measures, ``base_failed``, the ``host_rate`` and ``kept``. A
    column named ``quality`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "quality"]
    rows = docs.select(F.struct(*keep).alias("row"), F.col(host_col).cast("string").alias("host"),
                       measures(F.col(text_col)).alias("m"))
    failed = (F.col("m.n_words") < min_words) | (
        100 * F.col("m.n_repeat_words") > max_repeat_percent * F.col("m.n_words"))
    rows = write_intermediate(rows.withColumn("failed", failed), "measured")
    rates = write_intermediate(host_rates(rows.select("host", "failed")), "rates").select(F.col("host").alias("of"), "rate")
    judged = rows.join(rates, F.col("host").eqNullSafe(F.col("of")), "left")
    return judged.select("row.*", F.struct(
        "m.*", F.col("failed").alias("base_failed"), F.col("rate").alias("host_rate"),
        (~F.col("failed") & (F.col("rate") <= max_host_rate)).alias("kept")).alias("quality"))
