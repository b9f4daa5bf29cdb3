"""Build a prefix trie of conversations to find shared prefixes and their deduplication savings.

A node is a distinct prefix of turns, and its members are the conversations with that prefix.
It is keyed by its ``depth`` and the smallest ``conv_id`` among its members. The root has depth 0.

Text is never shuffled: a turn is identified by its SHA-256, and a prefix by a 128-bit key derived
from those digests. No task materializes a long conversation or a node's members or children.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    length,
    lit,
    max_by,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from gridload.functions.numbers import int_div
from gridload.llm.groups import map_sorted_groups
from gridload.llm.rows import number_rows_in_small_groups
from gridload.operators.joins import attach
from gridload.scratch import checkpoint
from gridload.settings import SMALL_GROUP_ROWS

BAND_HEIGHT = 32

_NODE_KEY = ["conv_id", "depth"]
_PREFIX_KEY = ["high", "low"]
# Bucket members into ranges of 2 ** 14 IDs to bound the size of each collected list.
_ID_RANGE_BITS = 14


class PrefixTrie(NamedTuple):
    """A trie with one row per node in ``nodes`` and each ``member``'s terminal node in ``ends``.

    Each node has a parent reference (``parent_conv_id``), ``n_convs`` members and ``n_children``.
    Two columns aggregate its subtree, including the node itself: ``n_leaves`` counts leaf nodes,
    and ``saved_tokens`` is the size saved by storing each shared turn once instead of per member.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    band_height: int = BAND_HEIGHT,
) -> PrefixTrie:
    """Build a prefix trie from turns with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    ``conversations`` may supply extra ``conv_id`` values; those without turns end at the root.
    ``size`` is a per-turn column such as a token count, and defaults to the text's UTF-8 length.

    A null role or text is treated as empty, and a null size as 0. Null ``turn`` values sort first,
    ties are broken by digest, and duplicate rows count as separate turns. Rows with a null
    ``conv_id`` are dropped. If there are no conversations, the trie is empty and has no root.
    """
    if band_height < 2:
        raise ValueError("a band must be at least two levels high")
    prefixes = checkpoint(_build_prefix_rows(turns, conversations, size))
    height = prefixes.agg(F.max("depth")).first()[0] or 0
    paths = checkpoint(_with_owners(_with_full_prefix_keys(prefixes, height)))
    nodes = checkpoint(_build_nodes(paths))
    metrics = nodes.select(
        *_NODE_KEY,
        (col("n_children") == 0).cast("long").alias("n_leaves"),
        ((col("n_convs") - 1) * col("size")).alias("saved_tokens"),
    )
    totals = subtree_totals(paths, metrics, height, band_height)
    ends = paths.groupBy("conv_id").agg(max_by("owner", "depth"), F.max("depth"))
    return PrefixTrie(
        nodes.drop("size").join(totals, _NODE_KEY), ends.toDF("member", *_NODE_KEY)
    )


def subtree_totals(
    paths: DataFrame, metrics: DataFrame, height: int, band_height: int = BAND_HEIGHT
) -> DataFrame:
    """Sum the non-key columns of ``metrics`` over each node's subtree.

    ``paths`` maps each ``conv_id`` and ``depth``, up to ``height``, to its node's ``owner``. Depths
    are split into bands, and a node propagates its metrics only to ancestors in the same band. The
    band roots form a much shallower tree that is aggregated recursively, and each root propagates
    its final total to the band above. No row is replicated more than ``band_height`` times, and
    the number of passes is logarithmic in the height: four are enough for a million turns.
    """
    metric_cols = [name for name in metrics.columns if name not in _NODE_KEY]
    depth = col("depth")
    band = int_div(depth, band_height)
    ancestor = struct("depth", col("owner").alias("conv_id"))
    ancestor_chains = paths.groupBy("conv_id", band.alias("band")).agg(
        sort_array(collect_list(ancestor)).alias("chain")
    )

    def explode_ancestors(df: DataFrame) -> DataFrame:
        joined = df.withColumn("band", band).join(ancestor_chains, ["conv_id", "band"])
        n_ancestors = (depth % band_height + 1).cast("int")
        return joined.select(inline(F.slice("chain", 1, n_ancestors)), *metric_cols)

    def sum_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy(_NODE_KEY).agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )

    def select_band_roots(df: DataFrame) -> DataFrame:
        return df.filter(depth % band_height == 0).withColumn("depth", band)

    band_totals = sum_by_node(explode_ancestors(metrics))
    if height < band_height:
        return band_totals
    band_totals = checkpoint(band_totals)
    root_totals = subtree_totals(
        select_band_roots(paths),
        select_band_roots(band_totals),
        height // band_height,
        band_height,
    )
    parent_carries = root_totals.filter(depth > 0).withColumn(
        "depth", depth * band_height - 1
    )
    return sum_by_node(band_totals.unionByName(explode_ancestors(parent_carries)))


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined IDs ending there.

    A digest cannot be parallelized, so ID ranges are serialized in parallel and then streamed
    through the hash by a single task for each node.
    """
    id_range = shiftright("member", _ID_RANGE_BITS).alias("id_range")
    id_list = array_join(sort_array(collect_list("member")).cast("array<string>"), ",")
    id_lists = trie.ends.groupBy(*_NODE_KEY, id_range).agg(id_list.alias("listing"))
    sorted_df = id_lists.repartition(*_NODE_KEY).sortWithinPartitions(
        *_NODE_KEY, "id_range"
    )
    digests = map_sorted_groups(
        sorted_df, _NODE_KEY, _hash_id_ranges, "conv_id long, depth long, digest string"
    )
    digest = coalesce("digest", sha2(lit(""), 256)).alias("ends_sha256")
    return trie.nodes.join(digests, _NODE_KEY, "left").select(
        *trie.nodes.columns, digest
    )


def _hash_id_ranges(listings: Iterator[dict]) -> Iterator[dict]:
    first = next(listings)
    hasher = hashlib.sha256(first["listing"].encode())
    for row in listings:
        hasher.update(f",{row['listing']}".encode())
    yield {**first, "digest": hasher.hexdigest()}


def _build_prefix_rows(
    turns: DataFrame, conversations: DataFrame | None, size: Column | None
) -> DataFrame:
    """Build one row per conversation and depth from 0, with a prefix key local to its ``section``.

    The key is a running XOR of the hashes of each turn and its depth, so section keys can be merged.
    """
    conv_id = col("conv_id").cast("long").alias("conv_id")
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    hashed_turns = turns.select(
        conv_id,
        col("turn").cast("long").alias("turn"),
        unhex(sha2(concat_ws(":", length(role), role, text), 256)).alias("digest"),
        zeroifnull(octet_length(text) if size is None else size)
        .cast("long")
        .alias("size"),
    ).dropna(subset="conv_id")
    non_root_rows = number_rows_in_small_groups(hashed_turns, "conv_id").select(
        "conv_id",
        (col("place") + 1).alias("depth"),
        "size",
        *(xxhash64(lit(key), "place", "digest").alias(key) for key in _PREFIX_KEY),
    )
    conv_ids = turns.select(conv_id)
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select(conv_id))
    root_values = {name: lit(0) for name in ("depth", "size", *_PREFIX_KEY)}
    prefixes = non_root_rows.unionByName(
        conv_ids.dropna().distinct().withColumns(root_values)
    )
    section = int_div(col("depth"), SMALL_GROUP_ROWS.get(turns.sparkSession))
    window = Window.partitionBy("conv_id", "section").orderBy("depth")
    return prefixes.withColumn("section", section).withColumns(
        {key: bit_xor(key).over(window) for key in _PREFIX_KEY}
    )


def _with_full_prefix_keys(prefixes: DataFrame, height: int) -> DataFrame:
    """Merge each section-local prefix key with the keys of the conversation's earlier sections."""
    section_rows = SMALL_GROUP_ROWS.get(prefixes.sparkSession)
    if height < section_rows:
        return prefixes
    window = Window.partitionBy("conv_id").orderBy("depth")
    carries = prefixes.filter((col("depth") + 1) % section_rows == 0).select(
        "conv_id",
        (col("section") + 1).alias("section"),
        *(bit_xor(key).over(window).alias(f"earlier_{key}") for key in _PREFIX_KEY),
    )
    return attach(prefixes, carries, ["conv_id", "section"], "left").withColumns(
        {key: col(key).bitwiseXOR(zeroifnull(f"earlier_{key}")) for key in _PREFIX_KEY}
    )


def _with_owners(prefixes: DataFrame) -> DataFrame:
    """Add each prefix's ``owner`` (smallest member ID) and member count ``n_convs``."""
    shared_prefixes = (
        prefixes.groupBy(_PREFIX_KEY)
        .agg(F.min("conv_id").alias("owner"), count("*").alias("n_convs"))
        .filter(col("n_convs") > 1)
    )
    return attach(prefixes, shared_prefixes, _PREFIX_KEY, "left").select(
        *_NODE_KEY,
        coalesce("owner", "conv_id").alias("owner"),
        coalesce("n_convs", lit(1)).alias("n_convs"),
        "size",
    )


def _build_nodes(paths: DataFrame) -> DataFrame:
    """Return one row per node, with its parent and child count."""
    parents = paths.select("conv_id", col("depth") + 1, "owner").toDF(
        *_NODE_KEY, "parent_conv_id"
    )
    nodes = paths.filter(col("owner") == col("conv_id")).join(
        parents, _NODE_KEY, "left"
    )
    children = (
        nodes.groupBy("parent_conv_id", col("depth") - 1)
        .count()
        .toDF(*_NODE_KEY, "count")
    )
    return nodes.join(children, _NODE_KEY, "left").select(
        *_NODE_KEY,
        "parent_conv_id",
        "n_convs",
        zeroifnull("count").alias("n_children"),
        "size",
    )
