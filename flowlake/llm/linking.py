"""Groups of near-equal items without comparing all pairs of a group.

``near_groups`` takes items filed under keys such that two near items share a key at least. First every
item is compared with the smallest item of each of its keys only, which joins most of a large group
through few links. What is left are pairs in different groups so far: under each key, the items outside
the group of its smallest item are compared with all others. A pair of near items is thus either in one
group already or compared, so no link is lost, while the work follows the number of items and not the
square of a group. Everything is a grouped aggregate or an equi-join, so a hot key is combined or split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.session import materialize

Pairs = Callable[[DataFrame], DataFrame]


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node with an edge to another; a component is named by its smallest node.

    Alternates two steps until nothing changes: larger neighbours move to the smallest neighbour, then
    smaller ones do. Chains of any length shrink to stars in a logarithmic number of rounds.
    """
    found = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    links = materialize(found, "links")
    before = _state(links)
    while before[0]:
        both = links.select(F.col("hi").alias("node"), F.col("lo").alias("next")).union(links.select("lo", "hi"))
        least = both.groupBy("node").agg(F.least("node", F.min("next")).alias("least"))
        large = both.where("next > node").join(least, "node").select(F.col("next").alias("hi"), F.col("least").alias("lo"))
        large = materialize(large.distinct(), "links")
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(least, "hi").where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        links = materialize(small.union(least).distinct(), "links")
        now = _state(links)
        if now == before:
            break
        before = now
    names = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(names)


def near_groups(keyed: DataFrame, close: Callable[[Column, Column], Column], confirm: Pairs | None = None) -> DataFrame:
    """``node, component`` of all items that a chain of near items joins to another.

    ``keyed``: columns key, node and sign, one row for each key of an item. ``close`` compares two signs.
    ``confirm`` gets candidate pairs (a, b) that are close and returns those that are truly near.
    """
    confirm = confirm or (lambda pairs: pairs)
    keyed = materialize(keyed, "keyed_items")
    first = keyed.groupBy("key").agg(F.min(F.struct("node", "sign")).alias("first"), F.count(F.lit(1)).alias("n"))
    is_near = (F.col("node") != F.col("first.node")) & close(F.col("sign"), F.col("first.sign"))
    # Two items that share a key by chance are done with once they are compared.
    shared = materialize(keyed.join(first.where("n > 1"), "key").where((F.col("n") > 2) | is_near).drop("n"), "shared_keys")
    near_first = shared.where(is_near)
    stars = materialize(confirm(near_first.select(F.col("node").alias("a"), F.col("first.node").alias("b")).distinct()), "stars")
    group = connected_components(stars)

    label = lambda of, name: group.select(F.col("node").alias(of), F.col("component").alias(name))
    x = shared.select("key", "node", "sign", F.col("first.node").alias("top"))
    x = x.join(label("node", "group"), "node", "left").join(label("top", "top_group"), "top", "left")
    x = x.select("key", "node", "sign", F.coalesce("group", "node").alias("group"), F.coalesce("top_group", "top").alias("top_group"))
    x = materialize(x, "grouped_keys")
    odd = x.where("group != top_group").select("key", *(F.col(c).alias(f"odd_{c}") for c in ("node", "sign", "group")))
    pairs = x.join(odd, "key").where((F.col("group") != F.col("odd_group")) & close(F.col("sign"), F.col("odd_sign")))
    rest = confirm(pairs.select(F.least("node", "odd_node").alias("a"), F.greatest("node", "odd_node").alias("b")).distinct())
    return connected_components(stars.union(rest))
