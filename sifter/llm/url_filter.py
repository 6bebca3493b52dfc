"""URL filter: list rules first, then a ratio of two character language models.

One variable-order Markov model is trained on accepted URLs and one on rejected
URLs.  The chance of a character given the ones before it is a mix of all
orders: each longer context corrects the shorter one, the more so the more
often it was seen.  A URL is blocked if its log-likelihood ratio per character,
rejected over accepted, is above a limit calibrated on examples that the models
have not seen.

Counts are exact and kept in a table with a row for each run of characters, which
grows with the variety of the URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sifter.llm import tables

#: Characters in the longest run: one and the four before it.
ORDERS = 5
#: Classes of examples, by their value of ``rejected``.
CLASSES = ("accepted", "rejected")
#: At most two to this power URLs are scored together.
BLOCK_BITS = 10
#: Weight of the shorter context, in characters seen.
BACKING = 4.0
#: Width of the score bins in which the limit is looked for.
BIN = 0.01

#: Rules as (verdict, host and path beginning).
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Words in hosts of link farms and scams; such URLs are examples to reject.
SPAM_WORDS = ("adult", "bets", "casino", "cheap", "free-", "jackpot", "loan", "lottery", "pills", "poker", "replica", "xxx")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct (rule, ruled); null if none does.

    A rule fits its host and all subdomains of it, if the path starts with the
    rule's.  Of equally long rules the first counts.
    """
    fits = F.lit(None).cast("struct<rule:string,ruled:string>")
    for verdict, rule in sorted(reversed(rules), key=lambda r: len(r[1])):
        own_host, slash, own_path = rule.partition("/")
        at_host = (host == own_host) | F.endswith(host, F.lit("." + own_host))
        here = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("ruled"))
        fits = F.when(at_host & F.startswith(path, F.lit(slash + own_path)), here).otherwise(fits)
    return fits


def character_runs(urls: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``ORDERS - 1`` bytes before it, as one number; and the length of each URL.

    The number's last ``n`` bytes are the last ``n`` bytes read.  Zero bytes stand
    before each URL, so no context reaches into the URL before it.
    """
    coded = [url.encode("utf-8", "replace") for url in urls]
    lengths = np.array([len(c) for c in coded], np.int64)
    before = ORDERS - 1
    data = np.frombuffer(b"".join(b"\0" * before + c for c in coded), np.uint8).astype(np.int64)
    runs = np.zeros_like(data)
    for back in range(ORDERS):
        runs[back:] |= data[: len(data) - back] << (8 * back)
    starts = np.cumsum(lengths + before) - lengths - before
    return runs[np.arange(len(data)) - np.repeat(starts, lengths + before) >= before], lengths


def count_runs(rows: DataFrame) -> DataFrame:
    """How often each block of ``rows`` (block, url, rejected, calibrates) has each run, by class.

    A run that only calibrating URLs have is listed with counts of 0.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, urls in batch.groupby("block"):
                runs, lengths = character_runs(urls["url"].to_list())
                found, places = np.unique(runs, return_inverse=True)
                label = np.repeat(urls["rejected"].where(~urls["calibrates"], len(CLASSES)).to_numpy(), lengths)
                counts = {
                    name: np.bincount(places[label == rejected], minlength=len(found))
                    for rejected, name in enumerate(CLASSES)
                }
                yield pd.DataFrame({"block": block, "run": found} | counts)

    return rows.select("block", "url", "rejected", "calibrates").mapInPandas(
        count, "block long, run long, accepted long, rejected long"
    )


def log_ratios(runs: DataFrame) -> DataFrame:
    """The log-likelihood ratio of each run's last character, rejected over accepted, as ``step``.

    A context has at most 256 next characters, and a run at most 256 that are
    longer by one, so no key of these windows and joins has more rows than that.
    """
    shorter = None
    for order in range(ORDERS):
        last = F.col("run").bitwiseAND(F.lit(256 ** (order + 1) - 1))
        seen = runs.groupBy(last.alias("run")).agg(*(F.sum(name).alias(name) for name in CLASSES))
        context = Window.partitionBy(F.shiftright("run", 8))
        seen = seen.select("run", *CLASSES, *(F.sum(name).over(context).alias(f"{name}_context") for name in CLASSES))
        if shorter is None:
            # Uniform over bytes, then corrected by ever longer contexts.
            seen = seen.select("*", *(F.lit(1 / 256).alias(f"{name}_shorter") for name in CLASSES))
        else:
            ending = F.col("run").bitwiseAND(F.lit(256**order - 1))
            seen = seen.withColumn("ending", ending).join(shorter, "ending")
        chances = {
            name: (F.col(name) + BACKING * F.col(f"{name}_shorter")) / (F.col(f"{name}_context") + BACKING)
            for name in CLASSES
        }
        shorter = seen.select(F.col("run").alias("ending"), *(c.alias(f"{name}_shorter") for name, c in chances.items()))
    step = F.log("rejected_shorter") - F.log("accepted_shorter")
    return shorter.select(F.col("ending").alias("run"), step.alias("step"))


def with_ratio(rows: DataFrame) -> DataFrame:
    """Add ``ratio``, the mean log-likelihood ratio of a URL's characters; 0 for empty URLs.

    ``rows`` has block, url, rejected and calibrates; the models learn from rows that
    don't calibrate.  A run is looked up once for each block that has it, however
    many of the block's URLs do.
    """
    runs = tables.stored(count_runs(rows), "url_filter")
    steps = runs.select("block", "run").join(log_ratios(runs), "run")

    def score(urls: pa.Table, known: pa.Table) -> pa.Table:
        found, lengths = character_runs(urls["url"].to_pylist())
        run, step = known["run"].to_numpy(), known["step"].to_numpy()
        order = np.argsort(run)
        places = np.searchsorted(run, found, sorter=order)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        sums = np.bincount(owner, step[order[places]], len(lengths))
        return urls.append_column("ratio", pa.array(sums / np.maximum(lengths, 1), pa.float64()))

    schema = StructType([*rows.schema, StructField("ratio", DoubleType())])
    return rows.groupBy("block").cogroup(steps.groupBy("block")).applyInArrow(score, schema)


def best_limit(scored: DataFrame) -> float:
    """The ratio above which to block, from calibrating URLs (``ratio``, ``rejected``).

    It has the highest mean share of right verdicts over both classes, and is 0 if
    the URLs lack a class.
    """
    bins = (
        # The ratio is bounded by the smoothing, and so is the number of bins.
        scored.groupBy(F.floor(F.col("ratio") / BIN).alias("bin"))
        .agg(F.count_if(F.col("rejected") == 0).alias("accepted"), F.count_if(F.col("rejected") == 1).alias("rejected"))
        .toPandas()
        .sort_values("bin")
    )
    accepted, rejected = bins["accepted"].to_numpy(), bins["rejected"].to_numpy()
    if not accepted.sum() or not rejected.sum():
        return 0.0
    right = np.cumsum(accepted) / accepted.sum() + 1 - np.cumsum(rejected) / rejected.sum()
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return float((bins["bin"].to_numpy()[best[len(best) // 2]] + 1) * BIN)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Allow or block every URL of ``pages`` (page_id, url).

    The longest fitting rule decides; without one the language models do.
    Rejected examples are URLs that a rule blocks or whose host has a spam word;
    all others are accepted ones.  A URL without host and path is allowed
    unless a rule says otherwise.  Returns page_id, host, path, rule, verdict
    and the models' ``ratio``.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("fits", longest_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", F.concat("host", "path").alias("url"), "fits.rule", "fits.ruled"
    )
    spam = F.col("host").rlike("|".join(SPAM_WORDS))
    blocked = F.coalesce(F.col("ruled") == "block", F.lit(False))
    rows = rows.select(
        "*",
        (spam | blocked).cast("int").alias("rejected"),
        # A fifth of the URLs, chosen by hash, calibrates.
        (F.pmod(F.xxhash64("url"), F.lit(5)) == 0).alias("calibrates"),
        # Ids count up within a partition, so a block is a stretch of one.
        F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("block"),
    )
    scored = tables.stored(with_ratio(tables.stored(rows, "url_filter")), "url_filter")
    limit = best_limit(scored.where("calibrates"))
    judged = F.when((F.col("ratio") > limit) & (F.col("url") != ""), "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "ratio")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every web page by its address."""
    return judge_urls(tables.read(spark, sf_dir, "pages"))
