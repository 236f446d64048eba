"""Spreading documents over storage shards by a weighted hash tree.

The tree has regions, racks in regions and shards in racks. At each level every child draws a number
from a hash of the document's id and the child's name, divided by the child's weight, and the smallest
draw wins. A child's draw depends on nothing but its own name and weight, so changing a weight only moves
documents into or out of the subtree that has changed. Growing by a shard adds a region that holds it
alone, so documents move into the new shard and nowhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Tree = dict[str, dict[str, dict[int, float]]]  # region -> rack -> shard -> weight


def even_tree(shards: int = 40, racks: int = 2, per_rack: int = 4) -> Tree:
    """Shards 0 to ``shards - 1`` of weight 1, in regions of so many racks and racks of so many shards."""
    tree: Tree = {}
    for shard in range(shards):
        rack, region = shard // per_rack, shard // (per_rack * racks)
        tree.setdefault(f"region-{region}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def grown_tree(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, in a region of its own."""
    return tree | {f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _children(weights: dict[str, float]) -> Column:
    return F.array(*(F.struct(F.lit(str(name)).alias("name"), F.lit(float(w)).alias("weight")) for name, w in weights.items()))


def _winner(key: Column, children: Column) -> Column:
    """The name of the child with the smallest weighted draw (exponential, so that a child wins in
    proportion to its weight)."""

    def draw(child: Column) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / F.lit(float(1 << 53))
        return F.struct((-F.log(share) / child["weight"]).alias("draw"), child["name"].alias("name"))

    return F.array_min(F.transform(F.filter(children, lambda c: c["weight"] > 0), draw))["name"]


def _by_name(groups: dict[str, dict[str, float]]) -> Column:
    return F.create_map(*(x for name, weights in groups.items() for x in (F.lit(name), _children(weights))))


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a key: the winner among regions, then among that region's racks, then its shards."""
    racks = {region: {rack: sum(shards.values()) for rack, shards in own.items()} for region, own in tree.items()}
    regions = {region: sum(own.values()) for region, own in racks.items()}
    shards = {rack: own for region in tree.values() for rack, own in region.items()}
    region = _winner(key, _children(regions))
    rack = _winner(key, F.element_at(_by_name(racks), region))
    return _winner(key, F.element_at(_by_name(shards), rack)).cast("int")


def sharded_documents(documents: DataFrame, tree: Tree, new_shard: int) -> DataFrame:
    """The shard and the place in it of every document.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``size`` (UTF-8
    bytes of the text plus 16), ``text_crc32``, ``law`` (``key``: the id and the tree decide), ``shard``,
    ``slot`` (0, 1, ... within the shard) and ``grown_shard`` (its shard once ``new_shard`` is added). A null
    text counts as empty, a null id as a key of its own. Texts are not shuffled. Slots are numbered in blocks
    of a shard, so no task sorts a whole shard.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))
    blocks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, tree).alias("shard"),
        shard_of(key, grown_tree(tree, new_shard)).alias("grown_shard"),
        F.pmod(F.xxhash64(key, F.crc32(text)), F.lit(blocks)).alias("block"),
    )
    block = Window.partitionBy("shard", "block")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    bases = sizes.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    numbered = placed.withColumn("number", F.row_number().over(block.orderBy("doc_id", "text_crc32", "size")) - 1)
    slot = (F.col("number") + F.col("base")).alias("slot")
    return numbered.join(bases, ["shard", "block"]).select("doc_id", "size", "text_crc32", "law", "shard", slot, "grown_shard")
