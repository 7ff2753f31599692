"""Documents whose sets of word shingles overlap by at least a given share, as connected groups.

Equal sets are one class, so copies cost nothing. The classes are searched in groups of similar
ones. A group stores which of its members has which token (a shingle's hash), in the order of
the tokens. Looking a set up there tells how many of its tokens the whole group has. That bounds
its overlap with any member, and only a group that has enough of them is opened.

Which groups to ask follows from counting: two sets that overlap enough differ in few tokens. Cut
all tokens into one part more than that, by their value, and one part at least holds the same
tokens in both sets. A set therefore meets only groups with which it has a part in common.

1. A class's home is the smallest class that it shares a part with, so similar classes mostly have
   the same one. Where very many do, each first asks that one alone. That joins most near copies.
2. The classes of a home form groups of bounded size, as do those joined in the first step. Each
   class asks the groups that it shares a part with, but never one that it is joined with already.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.hashing import mix, word_hashes
from ledgerline.llm.sizes import if_small
from ledgerline.operators.components import connected_components
from ledgerline.operators.skew import key_join
from ledgerline.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Tokens for each group, and of the sets that ask it in one task.
GROUP_TOKENS = 1 << 20
#: Classes of one home from which each asks the home first.
CROWD = 256
#: Places of the filter that screens parts, 64 in each of its rows, so it has 2**20 rows at most.
FILTER_PLACES = 1 << 26
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FOUND = "struct<size:bigint,set_id:bigint,parts:array<bigint>>"


def tokens(text: str | None, shingle_words: int = 3) -> np.ndarray:
    """The distinct hashes of a text's word shingles, sorted. A-Z count as a-z; fewer words are one shingle."""
    words = word_hashes((text or "").encode().lower())[0]
    size = min(shingle_words, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * _STEP + words[i : i + len(total)]
    return np.unique(mix(total))


class Parts:
    """The parts of a set that another one may share, for sets that overlap by ``percent`` or more.

    The number of parts depends on the sizes, so sizes lie in ranges. A pair is looked for in the
    range of the larger set, where the smaller one lists its parts as well.
    """

    def __init__(self, percent: int):
        self.percent, self.starts = percent, [1]
        while self.starts[-1] < 1 << 40:
            self.starts.append(self.starts[-1] * 13 // 10 + 1)

    def of(self, found: np.ndarray) -> np.ndarray:
        """One hash for each part of the sorted tokens ``found``."""
        if not len(found):
            return np.zeros(0, np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found + _STEP), dtype=np.uint64)])
        first, last = np.searchsorted(self.starts, [len(found), len(found) * 100 // self.percent], "right") - 1
        out = []
        for i in range(first, last + 1):
            # Sets of a and b tokens that overlap enough differ in (a + b) * (100 - percent) / (100 + percent) at most.
            differ = 2 * (self.starts[i + 1] - 1) * (100 - self.percent) // (100 + self.percent)
            if differ:  # otherwise only equal sets overlap enough
                border = np.arange(1, differ + 1, dtype=np.uint64) * np.uint64((1 << 64) // (differ + 1))
                at = np.concatenate([[0], np.searchsorted(found, border), [len(found)]])
                out.append(mix((sums[at[1:]] - sums[at[:-1]]) * _STEP + np.arange(differ + 1, dtype=np.uint64) + (np.uint64(i) << np.uint64(40))))
        return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _read_column(text: Column, shingle_words: int, parts: Parts) -> Column:
    """The size of each text's set, an id of the set and its parts."""

    def read(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            found = tokens(text.as_py(), shingle_words)
            set_id = mix(np.array([mix(found).sum(dtype=np.uint64)])).view(np.int64)[0]
            out.append({"size": len(found), "set_id": int(set_id), "parts": parts.of(found).view(np.int64)})
        return pa.array(out, pa.struct([("size", pa.int64()), ("set_id", pa.int64()), ("parts", pa.list_(pa.int64()))]))

    read.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(read, _FOUND)(text)


def _tokens_column(text: Column, shingle_words: int) -> Column:
    def read(texts: pa.Array) -> pa.Array:
        return pa.array([tokens(t.as_py(), shingle_words).tobytes() for t in texts], pa.binary())

    read.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(read, "binary")(text)


class Group:
    """The sets of a group by token: each token's members lie next to each other."""

    def __init__(self, members: list[np.ndarray]):
        every, owner = np.concatenate(members), np.repeat(np.arange(len(members)), [len(m) for m in members])
        order = np.argsort(every, kind="stable")
        self.tokens, self.owner = every[order], owner[order]
        self.sizes, self.joined = np.array([len(m) for m in members]), np.arange(len(members))

    def find(self, asking: np.ndarray, percent: int) -> np.ndarray:
        """Members that overlap ``asking`` by at least ``percent``: one of those joined so far, all of which it joins.

        Members are counted only if the group as a whole has enough of the tokens.
        """
        low, high = np.searchsorted(self.tokens, asking, "left"), np.searchsorted(self.tokens, asking, "right")
        if 100 * np.count_nonzero(high > low) < percent * len(asking):
            return np.zeros(0, np.int64)
        count = high - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        common = np.bincount(self.owner[at], minlength=len(self.sizes))
        close = np.flatnonzero(100 * common >= percent * (len(asking) + self.sizes - common))
        wholes, first = np.unique(self.joined[close], return_index=True)
        if len(wholes) > 1:
            self.joined[np.isin(self.joined, wholes)] = wholes[0]
        return close[first]


def ask_groups(asked: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join sets with all close members of the groups they ask.

    ``asked``: ``group, set_id``; ``groups``: ``group, set_id`` of the members; ``sets``: ``set_id, size,
    tokens``. A group that very many sets ask is copied, so that no task holds all of them.
    """
    sizes = sets.select("set_id", "size")
    copies = asked.join(sizes, "set_id").groupBy("group").agg(F.ceil(F.sum("size") / GROUP_TOKENS).alias("copies"))
    copies = if_small(copies.checkpoint())
    asking = asked.join(copies, "group").withColumn("copy", F.pmod(F.xxhash64("set_id"), "copies")).join(sets, "set_id")
    held = groups.join(copies, "group").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))).join(sets, "set_id")

    def find(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        links = []
        if len(asking) and len(held):
            members = held["set_id"].tolist()
            group = Group([np.frombuffer(t, np.uint64) for t in held["tokens"]])
            for a, found in zip(asking["set_id"].tolist(), asking["tokens"]):
                links += [(a, members[i]) for i in group.find(np.frombuffer(found, np.uint64), percent) if members[i] != a]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    # Both sides may stem from one table, so their columns are named anew.
    asking, held = (t.select(*(F.col(c).alias(c) for c in ("group", "copy", "set_id", "tokens"))).groupBy("group", "copy") for t in (asking, held))
    return asking.cogroup(held).applyInPandas(find, "a long, b long")


def _links(common: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join all sets that overlap enough.

    ``common``: ``part, set_id, least`` of the parts that several sets have, ``least`` the smallest of them.
    """
    homes = common.groupBy("set_id").agg(F.min("least").alias("home")).join(sets.select("set_id", "size"), "set_id").checkpoint()
    crowds = homes.groupBy("home").count().where(F.col("count") > CROWD).select("home")
    near = homes.join(crowds, "home").select(F.col("home").cast("string").alias("group"), "set_id", "home")
    leaders = near.select("group", F.col("home").alias("set_id")).distinct()
    first = ask_groups(near.where("set_id <> home").select("group", "set_id"), leaders, sets, percent).checkpoint()

    # Sets joined by now form wholes, which are told apart by their root; all others have none.
    roots = connected_components(first).select(F.col("node").alias("set_id"), "root")
    known = homes.join(roots, "set_id", "left").withColumn("base", F.coalesce(F.concat(F.lit("joined "), "root"), F.col("home").cast("string")))
    blocks = known.groupBy("base", "root").agg(F.count(F.lit(1)).alias("n"), F.ceil(F.sum("size") / GROUP_TOKENS).alias("blocks"))
    whole = F.struct(F.when(F.col("root").isNotNull(), F.col("n")).otherwise(0).alias("n"), F.coalesce("root", F.lit(0)).alias("root"))
    groups = known.select("set_id", "base").join(blocks, "base").select("set_id", whole.alias("whole"), F.concat_ws(":", "base", F.pmod(F.xxhash64("set_id"), "blocks")).alias("group")).checkpoint()

    # The largest whole of a part never asks there, so a part whose sets are all joined costs nothing.
    rows = common.select("part", "set_id").join(groups, "set_id").checkpoint()
    largest = rows.groupBy("part").agg(F.max("whole").alias("largest"))
    asking = rows.join(largest, "part").where("whole.n = 0 or whole <> largest").select("part", "set_id", F.col("whole").alias("own"), F.col("group").alias("own_group"))
    held = rows.select("part", "group", "whole").distinct()
    larger = (F.col("own") < F.col("whole")) | ((F.col("whole.n") == 0) & (F.col("own.n") == 0) & (F.col("own_group") <= F.col("group")))
    asked = asking.join(held, "part").where(larger).select("group", "set_id").distinct().checkpoint()
    return first.unionByName(ask_groups(asked, groups.select("group", "set_id"), sets, percent))


def _screened(parts: DataFrame, several: DataFrame) -> DataFrame:
    """``parts`` without most of those that are not in ``several``, so that few rows are shuffled to find the rest."""
    place = F.col("part").bitwiseAND(F.lit(FILTER_PLACES - 1))
    row, bit = F.shiftright(place, 6).alias("row"), place.bitwiseAND(F.lit(63)).cast("int")
    rows = several.groupBy(row).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    return parts.withColumn("row", row).join(F.broadcast(rows), "row").where(F.getbit("bits", bit) == 1).select(parts.columns)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """For every document ``id, n_shingles`` and ``component_id``, the smallest id that links lead to, its own included.

    Two documents link if the shingles they share are at least ``percent`` of those that either has.
    Null and wordless texts have no shingles, link with nothing and keep their own id. Rows that
    repeat an id are documents of their own; a null id is a component's id only if all its ids are null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(text_col)
    read = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), _read_column(text, shingle_words, Parts(percent)).alias("found"))
    read = read.select("id", "text_key", "found.*").checkpoint()
    parts = read.select("set_id", F.explode("parts").alias("part"))
    several = parts.groupBy("part").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most")).where("least <> most").select("part", "least").checkpoint()
    common = _screened(parts, several).join(several, "part").distinct().checkpoint()

    # Only sets with a common part are compared, so only their tokens are kept: one text for each set.
    wanted = read.join(if_small(common.select("set_id").distinct().checkpoint()), "set_id", "left_semi").groupBy("set_id").agg(F.min("text_key").alias("key"), F.first("size").alias("size")).checkpoint()
    texts = docs.select(F.xxhash64(text).alias("key"), text.alias("text")).join(if_small(wanted), "key").dropDuplicates(["set_id"])
    sets = texts.select("set_id", "size", _tokens_column(F.col("text"), shingle_words).alias("tokens")).checkpoint()

    roots = connected_components(_links(common, sets, percent)).withColumnRenamed("node", "set_id")
    classes = read.where("size > 0").groupBy("set_id").agg(F.min("id").alias("first_id")).join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    known = classes.join(classes.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select(F.col("set_id").alias("known_set"), "component_id")
    out = key_join(read.select("id", "size", "set_id"), known.checkpoint(), "set_id", "known_set", "left")
    return out.select("id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
