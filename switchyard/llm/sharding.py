"""Deal documents into shards of equal counts that keep linked documents together.

Groups that fill a good part of a shard are given their places first: whole
where a shard can hold them, and else in as few shards as have room.  The other
documents start in random shards, as many in each as it has room left.  In each round, every linked document wants
to move to the shard that holds most of its neighbours.  Quotas let in only as
many as the target can make room for by sending documents without links the
other way, so the shards stay even while fewer links are cut.  At the end the
last small differences are levelled exactly, again with unlinked documents
where there are any, and then with those of groups that are split anyway.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StructField, StructType

from switchyard.functions.ranking import row_number_and_rank
from switchyard.llm.tables import read, saved, text_or_empty, unused

SHARDS = 8
ROUNDS = 5
LARGE = 16  # a group of more than this part of a shard is placed first


def quotas(flows: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which share of the documents that want to go from a to b may do so, and
    which share of the unlinked documents of b goes to a in return.

    ``flows[a, b]`` counts those that want to move, ``free`` the unlinked ones."""
    accept = np.ones(len(free))
    for _ in range(50):
        moved = flows * accept
        gain = moved.sum(0) - moved.sum(1)
        over = gain > free
        if not over.any():
            break
        accept[over] *= ((free + moved.sum(1)) / np.maximum(moved.sum(0), 1))[over]
    moved = flows * accept
    gain = moved.sum(0) - moved.sum(1)
    lost = np.maximum(-gain, 0)
    back = np.outer(np.clip(gain, 0, free) / np.maximum(free, 1), lost / max(lost.sum(), 1))
    return np.broadcast_to(accept, flows.shape), back


def place_groups(sizes: Sequence[int], room: np.ndarray) -> np.ndarray:
    """How many documents of each group go to each shard; takes them off ``room``.

    Groups that a shard can hold come first, the largest first, each where it
    leaves the least room.  The others then fill the emptiest shards."""
    placed = np.zeros((len(sizes), len(room)), np.int64)
    split = []
    for group in sorted(range(len(sizes)), key=lambda g: -sizes[g]):
        fits = np.flatnonzero(room >= sizes[group])
        if len(fits):
            shard = fits[room[fits].argmin()]
            placed[group, shard] = sizes[group]
            room[shard] -= sizes[group]
        else:
            split.append(group)
    for group in split:
        while (left := sizes[group] - placed[group].sum()) > 0:
            fits = np.flatnonzero(room >= left)
            shard = fits[room[fits].argmin()] if len(fits) else room.argmax()
            part = min(left, room[shard])
            placed[group, shard] += part
            room[shard] -= part
    return placed


def _cell(table: np.ndarray, row: Column, column: Column) -> Column:
    """The value of a small table at a place given by columns."""
    return F.array(*[F.lit(float(x)) for x in table.ravel()])[row * table.shape[1] + column]


def propagate(docs: DataFrame, link: Sequence[str], shards: int, rounds: int) -> DataFrame:
    """``docs`` with linked (has neighbours), split (its group is too large for
    any shard) and a shard; documents are linked if equal in ``link``."""
    groups = saved(docs.groupBy(*link).agg(F.count(F.lit(1)).alias("members")), "groups")
    total = groups.agg(F.sum("members")).first()[0] or 0
    groups = groups.dropna(subset=list(link))  # rows with a null have no neighbours
    room = total // shards + (np.arange(shards) < total % shards)
    large = groups.where((F.col("members") > 1) & (F.col("members") * LARGE * shards > total)).orderBy("members", *link).collect()  # LARGE * shards at most
    parts = place_groups([g["members"] for g in large], room)
    upto = [(np.cumsum(p) / p.sum()).tolist() for p in parts]
    rows = [(*[g[c] for c in link], u, bool((p > 0).sum() > 1)) for g, u, p in zip(large, upto, parts)]
    schema = StructType([*[groups.schema[c] for c in link], StructField("upto", ArrayType(DoubleType())), StructField("split", BooleanType())])
    planned = docs.sparkSession.createDataFrame(rows, schema)
    groups = groups.join(F.broadcast(planned), list(link), "left").select(
        *link, (F.col("members") > 1).alias("linked"), F.col("upto").isNotNull().alias("settled"), F.coalesce("split", F.lit(False)).alias("split"), "upto"
    )
    others = F.array(*[F.lit(x) for x in (np.cumsum(room) / max(room.sum(), 1)).tolist()])
    start = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    shard = F.least(F.size(F.filter(F.coalesce("upto", others), lambda x: x <= start)), F.lit(shards - 1))
    docs = docs.join(groups, list(link), "left").withColumn("shard", shard.cast("int")).drop("upto")
    docs = saved(docs.na.fill(False, ["linked", "settled", "split"]), "shards")
    for turn in range(rounds):
        votes = docs.where("linked and not settled").groupBy(*link, "shard").agg(F.count(F.lit(1)).alias("votes"))
        # of shards with equal votes another may win next time, as one can be full
        leader = F.max(F.struct("votes", F.xxhash64(*link, "shard", F.lit(turn)), F.col("shard").alias("to")))
        wanted = docs.join(votes.groupBy(*link).agg(leader["to"].alias("to")), list(link), "left")
        wanted = wanted.withColumn("to", F.when(F.col("settled"), F.col("shard")).otherwise(F.col("to")))
        counts = wanted.groupBy("shard", F.coalesce("to", F.lit(-1)).alias("to")).count().collect()  # shards squared at most
        flows, free = np.zeros((shards, shards)), np.zeros(shards)
        for shard, to, n in counts:
            if to < 0:
                free[shard] = n
            elif to != shard:
                flows[shard, to] = n
        if not flows.sum():
            break
        accept, back = quotas(flows, free)
        chance = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(1 << 30)) / float(1 << 30)
        upto = np.cumsum(back, 1)
        target = F.lit(None).cast("int")
        for to in reversed(range(shards)):
            target = F.when(chance < _cell(upto, F.col("shard"), F.lit(to)), to).otherwise(target)
        follow = F.when(chance < _cell(accept, F.col("shard"), F.col("to")), F.col("to"))
        shard = F.coalesce(F.when(F.col("linked"), follow).otherwise(target), F.col("shard"))
        docs = saved(wanted.withColumn("shard", shard).drop("to"), "shards")
        if flows.sum() * 1000 < flows.sum() + free.sum():
            break
    return docs


def even_shards(docs: DataFrame, link: Sequence[str], shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with shard (from 0) and slot (gapless from 0 in each shard).

    The numbers of documents in any two shards differ by one at most.  ``docs``
    has doc_id and the columns named in ``link``; rows equal in these are
    linked, and a row with a null in any of them with no other.  Rows with equal
    doc_id get places of their own.  Where ``docs`` has a column of an added name,
    the added one gets underscores."""
    keys = [f"link_{i}" for i in range(len(link))]
    rows = docs.select("doc_id", *(F.col(c).alias(k) for c, k in zip(link, keys)), F.struct("*").alias("row"))
    placed = propagate(rows, keys, shards, rounds).withColumn("loose", F.when(~F.col("linked"), 2).when(F.col("split"), 1).otherwise(0))
    ranked = saved(row_number_and_rank(placed, ["shard"], "loose", ["doc_id"], "place"), "shards")
    have = np.zeros(shards, np.int64)
    for shard, n in ranked.groupBy("shard").count().collect():
        have[shard] = n
    due = have.sum() // shards + (np.arange(shards) < have.sum() % shards)
    surplus, gaps = np.maximum(have - due, 0), np.maximum(due - have, 0)
    at = lambda values: F.array(*[F.lit(int(x)) for x in values])[F.col("shard")]
    number = F.col("place") - 1 - at(due) + at(np.cumsum(surplus) - surplus)  # among all that are too many
    shard, slot = F.col("shard"), F.col("place") - 1
    too_many = F.col("place") > at(due)
    for to, (end, gap) in enumerate(zip(np.cumsum(gaps).tolist(), gaps.tolist())):
        here = too_many & (number >= end - gap) & (number < end)
        shard = F.when(here, to).otherwise(shard)
        slot = F.when(here, number - (end - gap) + int(have[to])).otherwise(slot)
    return ranked.select("row.*", shard.cast("int").alias(unused(docs, "shard")), slot.cast("long").alias(unused(docs, "slot")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight even shards, equal texts together where they fit."""
    text = text_or_empty()
    docs = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    placed = even_shards(docs, ["text_hash", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
