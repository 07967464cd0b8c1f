"""Exact joins of similar sets through a token-group matrix.

Similar sets are put into groups, and the matrix holds the union of each
group's tokens. What a set shares with that union bounds what it can share with
any member, so only groups that reach the threshold are opened and compared
member by member.

Most sets have no partner. Only those that share a whole part with another set
are looked at (see ``_part_keys``).

Their tokens are ordered from rare to common. Two similar sets share one of their
first few tokens in that order, which is how a set finds the groups to look at.
A set first meets the most typical member of its own group; those that are
similar to it are one component, and only sets of different components are
compared after that. A family of thousands of edited copies so costs one
comparison per copy, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.graph import connected_components, stored
from shoplake.llm.text import mix, set_id, shingle_set, utf8
from shoplake.session import ensure_checkpoint_dir

# Members of a group, about; their tokens are held together in one row.
_GROUP = 64
# Bits that mark the wanted documents; with more documents than bits, more texts than needed travel.
_MARKS = 1 << 25


def _part_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of parts of a sorted set; two similar sets have one of them in common.

    Similar sets differ in a known number of tokens at most. Both are cut by value
    into more parts than that, so some parts are equal. Sizes fall into bands, and
    similar sets lie in one band or in two next to each other; a set is cut for its
    own band and for the next. Parts of one token or none say little and are left
    out, as long as there are fewer of them than equal parts.
    """
    # A trifle more than the ratio of sizes, so that rounding never puts a band in between.
    step = np.log(100 / percent) + 1e-9
    own, keys = int(np.log(len(tokens)) / step), []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens), dtype=np.uint64)])
    for band in (own, own + 1):
        differ = int(2 * np.exp((band + 1) * step) * (100 - percent) / (100 + percent) + 1e-6)
        spare = differ // 50 + 1
        parts = differ + 1 + spare
        edges = np.arange(parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
        bounds = np.append(np.searchsorted(tokens, edges), len(tokens))
        names = mix(np.diff(sums[bounds]) + mix(np.arange(parts, dtype=np.uint64) + (np.uint64(band) << np.uint64(40))))
        telling = np.diff(bounds) > 1
        keys.append(names[telling] if parts - telling.sum() <= spare else names)
    return np.concatenate(keys)


def _profile(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Name, size and part keys of each text's set."""
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            part = whole.slice(at, 500)
            ids, sizes, keys = [], [], []
            for text in utf8(part.column(1)):
                tokens = shingle_set(text, shingle)
                sizes.append(len(tokens))
                ids.append(set_id(tokens) if len(tokens) else None)
                keys.append(_part_keys(tokens, percent).view(np.int64) if len(tokens) else None)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "set_id", "n_shingles", "keys"])


def _whole_sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Full sets of the texts that still have the named set; a repeated doc_id may stand for other texts too."""
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            nodes, sets = [], []
            part = whole.slice(at, 500)
            for node, name, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), utf8(part.column(2))):
                tokens = shingle_set(text, shingle)
                if set_id(tokens) == name:
                    nodes.append(node)
                    sets.append(tokens.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                                             ["node", "shingles"])


def likely_rows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``wanted``, and a few others.

    A bitmap of hashed ids, whose size is fixed, goes to the texts, so that a join
    afterwards need not move the texts of all documents.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(_MARKS))
    marks = (wanted.groupBy(F.bitmap_bucket_number(mark).alias("_part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("_bits")))
    at = F.bitmap_bit_position(mark)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (docs.join(F.broadcast(marks), F.bitmap_bucket_number(mark) == F.col("_part"))
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(docs.columns))


def full_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """Rows (node, shingles) for ``wanted`` (node, set_id, doc_id), stored."""
    wanted = stored(wanted, "wanted-sets")
    sets = (likely_rows(docs, wanted).join(wanted, "doc_id").select("node", "set_id", "text")
            .mapInArrow(partial(_whole_sets, shingle=shingle), "node long, shingles array<long>"))
    sets = stored(sets, "full-sets")
    repeated = sets.groupBy("node").count().where("count > 1").limit(1).count()
    return stored(sets.dropDuplicates(["node"]), "full-sets") if repeated else sets


def _similar(left: Column, right: Column, percent: int) -> Column:
    """Whether 100 * shared >= percent * united for two arrays without repeats."""
    shared = F.size(F.array_intersect(left, right))
    return ((F.least(F.size(left), F.size(right)) * 100 >= F.greatest(F.size(left), F.size(right)) * percent)
            & (shared * 100 >= (F.size(left) + F.size(right) - shared) * percent))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of ``sets`` (node, shingles) that are similar."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return (pairs.join(first, "a").join(second, "b")
            .where(_similar(F.col("left"), F.col("right"), percent)).select("a", "b"))


def _ordered(sets: DataFrame, percent: int) -> DataFrame:
    """Sets that can have a partner, with the first of their tokens from rare to common.

    Tokens that one set alone has come first and match nothing, so they are only counted.
    """
    tokens = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("texts")).where("texts > 1")
    spare = F.floor(F.col("size") * (100 - percent) / 100 + 1e-9) + 1 - (F.col("size") - F.size("common"))
    return (tokens.join(common, "token").groupBy("node", "size")
            .agg(F.sort_array(F.collect_list(F.struct("texts", "token"))).alias("common"),
                 (F.sum("texts") / F.col("size")).alias("typical"))
            .withColumn("spare", spare.cast("int")).where("spare > 0")
            .select("node", "size", "typical", F.size("common").alias("n_common"),
                    F.slice("common", 1, F.col("spare")).alias("firsts")))


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Component (node, root) of every one of ``sets`` (node, shingles) that is similar to another.

    Sets are distinct; two link when 100 * shared >= ``percent`` * united. Every
    link counts, though only those that join two components are looked for.
    """
    ensure_checkpoint_dir(sets.sparkSession)
    ordered = stored(_ordered(sets, percent), "ordered-sets")
    sets = sets.join(ordered.select("node"), "node", "left_semi")
    own = ordered.select("node", "typical", F.element_at("firsts", -1)["token"].alias("family"))
    heads = own.groupBy("family").agg(F.max(F.struct("typical", "node"))["node"].alias("b"))
    near_head = similar_pairs(own.select(F.col("node").alias("a"), "family").join(heads, "family")
                              .where("a != b").select("a", "b"), sets, percent).checkpoint()
    placed = (ordered.join(near_head.withColumnRenamed("a", "node"), "node", "left")
              .withColumn("root", F.coalesce("b", "node")).drop("b", "typical"))
    crowds = placed.groupBy("root").agg(F.count("*").alias("crowd"))
    placed = placed.join(crowds, "root").withColumn(
        "part", F.expr(f"pmod(xxhash64(node), ceil(crowd / {_GROUP}))")).checkpoint()
    # "rest" counts the tokens from this one on: all that two sets can share if it is the first they share.
    keys = placed.select("node", "size", "root", "crowd", "part", "n_common", F.posexplode("firsts").alias("at", "first")) \
        .select("node", "size", "root", "crowd", "part", F.col("first.token").alias("token"),
                (F.col("n_common") - F.col("at")).alias("rest"))
    matrix = keys.groupBy("token", "root", "crowd", "part").agg(
        F.min("size").alias("low"), F.max("size").alias("high"), F.max("rest").alias("rest"))
    visits = (keys.alias("s").join(matrix.alias("g"), F.expr(f"""s.token = g.token
                 and struct(s.crowd, s.root) < struct(g.crowd, g.root)
                 and g.high * 100 >= s.size * {percent} and s.size * 100 >= g.low * {percent}
                 and least(s.rest, g.rest) * {100 + percent} >= (s.size + g.low) * {percent}"""))
              .select("s.node", "g.root", "g.part").distinct().checkpoint())
    # All members of a group are one component, so one link to any of them is enough.
    groups = (placed.select("node", "root", "part").join(visits.select("root", "part").distinct(), ["root", "part"])
              .join(sets, "node").groupBy("root", "part").agg(F.collect_list("shingles").alias("members"))
              .withColumn("union", F.array_distinct(F.flatten("members"))))
    across = (visits.join(sets, "node").join(groups, ["root", "part"])
              .where(F.size(F.array_intersect("shingles", "union")) * 100 >= F.size("shingles") * percent)
              .where(F.exists("members", lambda member: _similar(F.col("shingles"), member, percent)))
              .select(F.col("node").alias("a"), F.col("root").alias("b")))
    return connected_components(near_head.union(across))


def with_company(profiles: DataFrame, classes: DataFrame) -> DataFrame:
    """The ``classes`` (node, set_id, doc_id) that have a key of ``profiles`` (set_id, keys) in common with another one."""
    name = F.xxhash64("set_id").alias("name")
    keys = profiles.where("set_id is not null").select(name, F.explode("keys").alias("key"))
    # Copies hold the same name, so they are no company.
    every = Window.partitionBy("key")
    names = (keys.select("name", (F.min("name").over(every) < F.max("name").over(every)).alias("shared"))
             .where("shared").select("name").distinct())
    return classes.select("node", "set_id", "doc_id", name).join(names, "name", "left_semi").drop("name")


def component_rows(profiles: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """One row per row of ``profiles``: doc_id, n_shingles and the smallest doc_id of its component."""
    rooted = classes.join(links, "node", "left").select("set_id", "doc_id", F.coalesce("root", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("set_id", "component_id")
    return (profiles.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))


def similar_documents(docs: DataFrame, threshold: float = 0.9, shingle: int = 3) -> DataFrame:
    """Component of similar documents for every row of ``docs`` (doc_id, text).

    Returns doc_id, n_shingles (distinct runs of ``shingle`` words) and
    component_id, the smallest doc_id that links lead to. Two texts link when
    their sets have a Jaccard similarity of ``threshold``, in whole hundredths,
    or more. A text with fewer words than a shingle is one shingle; a null or
    blank text has none and stands alone. Rows that repeat a doc_id share links,
    and a text whose rows all lack an id links with equal texts only.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    percent = round(threshold * 100)
    docs = docs.select("doc_id", "text")
    find = partial(_profile, shingle=shingle, percent=percent)
    profiles = docs.mapInArrow(find, "doc_id long, set_id binary, n_shingles long, keys array<long>")
    profiles = stored(profiles.withColumn("node", F.monotonically_increasing_id()), "set-profiles")
    # Equal sets are one node, named after one of their rows.
    classes = stored(profiles.where("set_id is not null").groupBy("set_id")
                     .agg(F.min("doc_id").alias("doc_id"), F.min("node").alias("node")), "set-classes")
    sets = full_sets(docs, with_company(profiles, classes), shingle)
    return component_rows(profiles, classes, linked_sets(sets, percent))
