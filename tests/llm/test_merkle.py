"""The Merkle manifest against a plain recursive tree."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sifter.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string"


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(values: tuple) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_proofs(nodes: list[str]) -> tuple[str, list[list[tuple[int, str]]]]:
    """The top over ``nodes``, and for each node its place and the others of its run, level by level."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    proofs[leaf].append((i - run[0], "".join(nodes[j] for j in run if j != i)))
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [h("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> dict:
    """(leaf, subroot, root, proof) by doc_id and leaf."""
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append((row[0] is not None, row[0] or 0, plain_leaf(row[:5])))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_proofs([leaf for *_, leaf in sorted(by_source[s])]) for s in sources]
    root, above = plain_proofs([top for top, _ in trees])
    found = {}
    for source, (top, proofs), upper in zip(sources, trees, above, strict=True):
        for (has_id, doc_id, leaf), proof in zip(sorted(by_source[source]), proofs, strict=True):
            found[doc_id if has_id else None, leaf] = (top, root, proof + upper)
    return found


def rows_of(sizes: dict) -> list[tuple]:
    """Rows made up for the test; the ids of a source don't ascend in the order of the rows."""
    rows, n = [], 0
    for source, size in sizes.items():
        for i in range(size):
            n += 1
            rows.append((n * 7919 % 100_003, source, "en" if i % 3 else None, i, f"Text {n} é"[: i % 12], "clash"))
    return rows


@pytest.mark.parametrize("levels_per_block", [1, 2, 3])
def test_proofs_equal_those_of_a_plain_tree(spark, levels_per_block):
    # With small blocks, few rows need several rounds of exchange.
    sizes = {"a": 1, "b": 16, "c": 17, "d": 300, None: 40, "": 2, "é": 257, "hot": 4200}
    sizes |= {f"s{i}": 1 for i in range(12)}
    rows = rows_of(sizes) + [(None, "a", None, None, None, None), (None, None, None, None, None, None)]
    want = plain_manifest(rows)
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA), levels_per_block=levels_per_block).withColumn(
        "folded", merkle.folded(F.col("leaf"), F.col("proof"))
    ).collect()
    assert len(found) == len(rows)
    for row in found:
        top, root, proof = want[row["doc_id"], row["leaf"]]
        assert (row["subroot"], row["root"], row["folded"], row["current"]) == (top, root, root, row["leaf"])
        assert [(p["place"], p["others"]) for p in row["proof"]] == proof


def test_a_changed_text_is_found_out(spark):
    rows = rows_of({"a": 40, "b": 3})
    documents = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = merkle.manifest(documents, changed).withColumn("folded", merkle.folded(F.col("current"), F.col("proof")))
    assert {(r["doc_id"] % 2 == 0, r["folded"] == r["root"]) for r in found.collect()} == {(True, False), (False, True)}


def test_repeated_rows_have_a_leaf_each_and_an_empty_table_none(spark):
    rows = rows_of({"a": 5})
    found = merkle.manifest(spark.createDataFrame(rows + rows, SCHEMA))
    assert found.count() == 10 and found.select("root").distinct().count() == 1
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
