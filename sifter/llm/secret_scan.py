"""Find secrets in texts: trigrams pick the candidates of each rule, its regex confirms them.

A rule's regex is turned into a Boolean query over trigrams: any match must
hold all trigrams of one of the rule's literal alternatives.  The trigrams of
all rules form a small vocabulary, and an inverted index lists the texts that
hold each of them.  A rule's postings are intersected, and only texts that
remain are searched with the regex.  A rule whose matches need not hold any
trigram is searched for in every text.

Texts are known by a hash in the index.  Two texts with the same hash only cost
a search for nothing.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm import tables

#: Stands for text that a regex leaves open, between literals.
OPEN = "\0"
MOST_ALTERNATIVES = 64
#: Candidates of some 100 bytes each, in memory, that are sent to all executors.  More are joined by a shuffle.
MOST_SENT = 500_000


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``group`` of each match must have ``least`` characters."""

    kind: str
    regex: str
    group: int = 0
    least: int = 1


ASSIGNED = Rule(
    "assign",
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    least=8,
)
# In these two a failing match can hide no passing one, so the length is part of the regex.
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]{12,}")
HEX_STRING = Rule("hex", r"[0-9a-f]{32,}")
BASE_RULES = (ASSIGNED, ACCESS_KEY, HEX_STRING)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def literal_alternatives(parsed) -> list[str]:
    """Texts of which one is in every match, with OPEN where anything may stand."""
    found = [""]
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            more = [chr(value)]
        elif name == "SUBPATTERN":
            more = literal_alternatives(value[-1])
        elif name == "BRANCH":
            more = [text for branch in value[1] for text in literal_alternatives(branch)]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            more = ["", *literal_alternatives(value[2])]
        else:
            more = [OPEN]
        if len(found) * len(more) > MOST_ALTERNATIVES:
            more = [OPEN]
        found = [a + b for a, b in itertools.product(found, more)]
    return found


def trigram_query(regex: str) -> list[frozenset[str]] | None:
    """Lower-case trigrams by alternative: a match holds all of at least one set.

    None if some match need not hold any trigram.
    """
    query = {
        frozenset(
            run[i : i + 3].lower() for run in text.split(OPEN) for i in range(len(run) - 2)
        )
        for text in literal_alternatives(regex_syntax.parse(regex))
    }
    if frozenset() in query:
        return None
    return sorted((q for q in query if not any(other < q for other in query)), key=sorted)


def matches(text: Column, rule: Rule) -> Column:
    """Spans (start, end) of a rule's matches, leftmost first and not overlapping.

    The gaps between matches and the matches themselves alternate, so their
    lengths in characters add up to the positions.
    """
    pattern = F.lit(rule.regex)
    parts = F.arrays_zip(
        F.split(text, rule.regex, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    parts = F.filter(parts, lambda p: p["hit"].isNotNull())
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        kept = F.when(F.length(part["value"]) >= rule.least, F.concat(done["spans"], span))
        return F.struct(end.alias("at"), kept.otherwise(done["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.aggregate(parts, begin, place, lambda done: done["spans"])


def named(spans: Column, place: int) -> Column:
    """Spans with the place of their rule, in the order that sorts them."""
    return F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("rule"), s["end"].alias("end")),
    )


def of_rule(spans: Column, place: int) -> Column:
    """The spans of one rule."""
    return F.filter(spans, lambda s: s["rule"] == place)


def postings(texts: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """An inverted index: ``trigram`` and ``text_key`` (a hash) of each text that holds it, in any case."""
    lowered = texts.select(F.xxhash64("text").alias("text_key"), F.lower("text").alias("lower_text"))
    held = [F.when(F.contains("lower_text", F.lit(trigram)), F.lit(trigram)) for trigram in vocabulary]
    return lowered.select("text_key", F.explode(F.array_compact(F.array(*held))).alias("trigram"))


def candidates(index: DataFrame, queries: Sequence[list[frozenset[str]] | None]) -> DataFrame:
    """The places of the ``rules`` that each text in the index may match; texts without one are left out."""
    held = index.groupBy("text_key").agg(F.collect_set("trigram").alias("trigrams"))  # of the vocabulary
    found = []
    for place, query in enumerate(queries):
        fits = F.lit(False)
        for alternative in query or ():
            needed = F.array(*[F.lit(trigram) for trigram in sorted(alternative)])
            fits = fits | (F.size(F.array_except(needed, "trigrams")) == 0)
        found.append(F.when(fits, F.lit(place)))
    return held.select("text_key", F.array_compact(F.array(*found)).alias("rules")).where(F.size("rules") > 0)


def find_secrets(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``secrets``: all spans (start, place of the rule, end), sorted.

    ``texts`` has a ``text`` without nulls; other columns pass through, and an
    old ``secrets`` is replaced.  Positions count characters, ends are exclusive.
    """
    queries = [trigram_query(rule.regex) for rule in rules]
    vocabulary = sorted({t for query in queries for held in query or () for t in held})
    chosen = tables.stored(candidates(postings(texts, vocabulary), queries), "secret_scan")
    if chosen.count() <= MOST_SENT:
        chosen = F.broadcast(chosen)
    rows = texts.select(F.struct("*").alias("row"), "text", F.xxhash64("text").alias("text_key")).join(chosen, "text_key", "left")
    none = F.array().cast("array<struct<start:int,end:int>>")
    found = []
    for place, rule in enumerate(rules):
        search = F.array_contains("rules", place) if queries[place] is not None else F.col("text").rlike(rule.regex)
        found.append(named(F.when(search, matches(F.col("text"), rule)).otherwise(none), place))
    kept = [F.col("row")[name].alias(name) for name in texts.columns if name != "secrets"]
    return rows.select(*kept, F.sort_array(F.concat(*found)).alias("secrets"))


def written(spans: Column, rules: Sequence[Rule]) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts and spans by kind, null text as empty."""
    rules = (*BASE_RULES, *MORE_RULES)
    texts = tables.read(spark, sf_dir, "documents").select("doc_id", tables.whole_text().alias("text"))
    found = find_secrets(texts, rules).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["rule"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[
            F.size(of_rule(F.col("secrets"), i)).cast("long").alias(f"n_{rule.kind}")
            for i, rule in enumerate(BASE_RULES)
        ],
        F.sha2(written(base, rules), 256).alias("base_sha256"),
        written(F.col("secrets"), rules).alias("spans"),
    )
