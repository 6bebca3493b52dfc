"""A Merkle manifest of a corpus: one root for all documents, and a proof for each.

Every document is a leaf.  The leaves of a source, by ascending doc_id, make a
tree: runs of 16 nodes are hashed together until one node is left, the source's
*subroot*.  The subroots, by source, make another such tree, whose top is the
*root*.  Who has the root can check any document with its proof alone.

1. Leaves are dealt to aligned blocks of 16 ** 3, and each block is hashed to
   its own top.
2. Blocks exchange their tops as in a butterfly: in every round, 16 neighbouring
   subtrees swap nodes, place by place, and each block hashes the common parent
   for itself.  So after a few rounds every block knows its whole upper proof,
   and nothing has to be sent down again.  A round moves one small row per block.
3. Each block adds its upper proof to the proofs of its leaves.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm import tables
from sifter.llm.numbering import numbered

FANOUT = 16
LEVELS_PER_BLOCK = 3
#: Characters of a digest.
DIGEST = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: By level, from the leaf up: the node's place in its run, and the digests of the run's others in a row.
PROOF = "array<struct<place:int,others:string>>"


def digest(parts: Column) -> Column:
    """Lower-case hex SHA-256 of a text."""
    return F.sha2(parts, 256)


def leaf_of(fields: list[Column]) -> Column:
    """Digest of a row: each value's length in bytes and the value, or ``-`` for null."""
    written = [
        F.coalesce(F.concat(F.octet_length(value.cast("string")).cast("string"), F.lit(":"), value.cast("string")), F.lit("-"))
        for value in fields
    ]
    return digest(F.concat(*written))


def levels_of(nodes: list[str], rows: int, block_leaves: int) -> list[list[str]]:
    """The nodes of a block, level by level, as far as its tree of ``rows`` leaves needs them or the block reaches."""
    levels, span = [nodes], 1
    while span < min(rows, block_leaves):
        below = levels[-1]
        levels.append(
            [sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)]
        )
        span *= FANOUT
    return levels


def block_tops(leaves: DataFrame, block_leaves: int) -> DataFrame:
    """The top node of every block: tree, block, blocks (of the tree), node."""

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        first = rows.iloc[0]
        node = levels_of(rows["leaf"].to_list(), int(first["group_rows"]), block_leaves)[-1][0]
        blocks = -(-int(first["group_rows"]) // block_leaves)
        return pd.DataFrame({"tree": [first["tree"]], "block": [first["block"]], "blocks": [blocks], "node": [node]})

    held = leaves.select("tree", "block", "position", "group_rows", "leaf")
    return held.groupBy("tree", "block").applyInPandas(top, "tree string, block long, blocks long, node string")


def exchanged(tops: DataFrame) -> DataFrame:
    """Add ``upper``, the proof of each block's top, and turn ``node`` into the top of the whole tree.

    ``tops`` has tree, block, blocks and node.  In a round, the blocks that
    stand at the same place of up to 16 neighbouring subtrees swap the nodes
    above them.  A last subtree with fewer blocks has none at some places;
    there its other blocks take part as well.
    """
    blocks = tables.stored(tops.withColumn("upper", F.array().cast(PROOF)), "merkle")
    most, span = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while span < most:
        subtree = F.floor(F.col("block") / span)
        keyed = blocks.withColumns({
            "subtree": subtree,
            "family": F.when(F.col("blocks") > span, F.floor(F.col("block") / (span * FANOUT))),
            "at": F.col("block") % span,
        })
        own_blocks = F.least(F.lit(span), F.col("blocks") - F.col("subtree") * span)
        sent = keyed.where("family is not null").select(
            "tree", "family", "subtree", "node", F.explode(F.sequence(F.col("at"), F.lit(span - 1).cast("long"), own_blocks)).alias("at")
        )
        swapped = sent.groupBy("tree", "family", "at").agg(
            F.sort_array(F.collect_list(F.struct("subtree", "node"))).alias("run")  # at most FANOUT nodes
        )
        others = F.filter("run", lambda n: n["subtree"] != F.col("subtree"))
        level = F.struct(
            (F.col("subtree") % FANOUT).cast("int").alias("place"), F.array_join(others["node"], "").alias("others")
        )
        blocks = tables.stored(
            keyed.join(swapped, ["tree", "family", "at"], "left").select(
                "tree", "block", "blocks",
                F.when(F.col("run").isNull(), F.col("node")).otherwise(digest(F.array_join("run.node", ""))).alias("node"),
                F.when(F.col("run").isNull(), F.col("upper")).otherwise(F.concat("upper", F.array(level))).alias("upper"),
            ),
            "merkle",
        )
        span *= FANOUT
    return blocks


def with_proofs(leaves: DataFrame, blocks: DataFrame, block_leaves: int) -> DataFrame:
    """Add ``proof`` to leaves, and ``subroot`` and ``root`` from their blocks."""

    def prove(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame({name: [] for name in ("doc_id", "leaf", "current", "subroot", "root", "proof")})
        rows = rows.sort_values("position", ignore_index=True)
        levels = levels_of(rows["leaf"].to_list(), int(rows["group_rows"].iloc[0]), block_leaves)
        block = own.iloc[0]
        upper = [{"place": level["place"], "others": level["others"]} for level in block["upper"]]
        proofs = []
        for i in range(len(rows)):
            proof = []
            for nodes in levels[:-1]:
                begin = i - i % FANOUT
                others = nodes[begin:i] + nodes[i + 1 : begin + FANOUT]
                proof.append({"place": i % FANOUT, "others": "".join(others)})
                i //= FANOUT
            proofs.append(proof + upper)
        return rows[["doc_id", "leaf", "current"]].assign(subroot=block["subroot"], root=block["root"], proof=proofs)

    schema = f"doc_id {leaves.schema['doc_id'].dataType.simpleString()}, leaf string, current string, subroot string, root string, proof {PROOF}"
    by_block = leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
    return by_block.applyInPandas(prove, schema)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it differs from the manifest's if either was changed."""

    def parent(node: Column, level: Column) -> Column:
        before = level["place"] * DIGEST
        others = level["others"]
        return digest(
            F.concat(F.substr(others, F.lit(1), before), node, F.substr(others, before + 1, F.length(others)))
        )

    return F.aggregate(proof, leaf, parent)


def manifest(
    documents: DataFrame, current_text: Column | None = None, levels_per_block: int = LEVELS_PER_BLOCK
) -> DataFrame:
    """Leaf, proof, subroot and root of every document (doc_id, source, lang, n_chars, text).

    ``current`` is the leaf that the document has with ``current_text``, the text
    as it is now, and equals ``leaf`` without that.  Nulls have a leaf value of
    their own and come first, as ids and as sources.  Documents that share an id
    are ordered by their leaf.  Other columns are ignored; an empty table has no
    rows and no root.
    """
    text = F.col("text") if current_text is None else current_text
    fields = [F.col(name) for name in FIELDS]
    leaves = documents.select(
        # A key for each source, null first, that sorts as its bytes do.
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree"),
        "doc_id", leaf_of(fields).alias("leaf"), leaf_of([*fields[:-1], text]).alias("current"),
    )
    block_leaves = FANOUT**levels_per_block
    leaves = numbered(tables.stored(leaves, "merkle"), "tree", ["doc_id", "leaf"], "merkle")
    leaves = leaves.withColumn("block", F.floor(F.col("position") / block_leaves))
    blocks = exchanged(block_tops(leaves, block_leaves))

    # The subroots are the leaves of the upper tree, each a block of its own.
    subroots = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "node")
    placed = numbered(subroots, "tree", ["source_tree"], "merkle").withColumnRenamed("position", "block")
    placed = tables.stored(placed, "merkle")
    tops = exchanged(placed.select("tree", "block", F.col("group_rows").alias("blocks"), "node"))
    above = placed.select("block", "source_tree", F.col("node").alias("subroot")).join(
        tops.select("block", F.col("node").alias("root"), F.col("upper").alias("to_root")), "block"
    )
    above = above.select(F.col("source_tree").alias("tree"), "subroot", "root", "to_root")
    return with_proofs(
        leaves,
        blocks.join(above, "tree").select("tree", "block", "subroot", "root", F.concat("upper", "to_root").alias("upper")),
        block_leaves,
    )


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check every document against the corpus root, a fifth of them after their capitals were lost."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate("text", capitals, capitals.lower())
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    found = manifest(
        tables.read(spark, sf_dir, "documents"), F.when(tampered, lowered).otherwise(F.col("text"))
    ).withColumn("folded_root", folded(F.col("current"), F.col("proof")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", digest(F.array_join("proof.others", "")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
