"""Jaccard similarity self-join for finding, clustering and dropping near-duplicate documents.

Rows with the same ``doc_id`` are treated as one document. If their texts differ, the one that sorts
last is used for comparison. Rows with a null id are excluded from clustering and never dropped.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
)

from gridload.llm.components import connected_components
from gridload.llm.jaccard.bundles import Bundle, Links
from gridload.llm.jaccard.families import bundle_sets
from gridload.llm.jaccard.index import find_candidate_group_pairs, index_bundles
from gridload.llm.jaccard.sets import Similarity, find_singletons, build_full_sets
from gridload.llm.jaccard.templates import regroup_by_template
from gridload.llm.rows import (
    select_id_and_text,
    unwrap_rows,
    exclude_documents,
    deduplicate_rows,
    wrap_rows,
)
from gridload.llm.tasks import Columns, map_batches
from gridload.operators.joins import attach
from gridload.scratch import checkpoint

_PAIRS_PER_BATCH = 32
_HOST = ["host", "host_number"]
_GUEST = ["guest", "guest_number"]
_COMPARISON_SCHEMA = """
    host long, guest long, guest_number long, is_settled boolean,
    left_id array<long>, right_id array<long>, jaccard array<double>
"""


class SimilarPairs(NamedTuple):
    """All matching pairs of distinct sets, and the mapping from documents to sets.

    ``links`` has ``left_id < right_id`` and their ``jaccard`` index. ``members`` has ``doc_id``,
    ``n_shingles`` and ``set_id``, the smallest id among the documents with the same non-empty set.
    """

    links: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> SimilarPairs:
    """Return all matching pairs: up to m * m / 2 for m near-duplicates, which clustering avoids."""
    members, sets = _deduplicate_sets(docs, similarity)
    id_cols = "left_id", "right_id"
    links = _find_links(sets, similarity, all_links=True).select(
        least(*id_cols).alias("left_id"),
        greatest(*id_cols).alias("right_id"),
        "jaccard",
    )
    return SimilarPairs(links, members)


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the document's connected component. The similarity
    threshold is inclusive. A null or wordless text has no shingles and forms a singleton cluster.
    """
    members, sets = _deduplicate_sets(docs, similarity)
    roots = connected_components(
        _find_links(sets, similarity, all_links=False).drop("jaccard")
    )
    return attach(members, roots.toDF("set_id", "root"), ["set_id"], "left").select(
        "doc_id", "n_shingles", coalesce("root", "set_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the document with the smallest id in each cluster, unchanged.

    Its rows are deduplicated on id and text.
    """
    clusters = cluster_near_duplicates(docs, similarity)
    deduplicated = unwrap_rows(
        deduplicate_rows(
            wrap_rows(docs, doc_id=col("doc_id"), text=col("text")), "text"
        )
    )
    return exclude_documents(
        deduplicated, clusters.filter(col("doc_id") != col("component_id"))
    )


def _deduplicate_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the ``members`` of all sets, and the distinct non-empty sets left by the prefilter."""
    texts = deduplicate_rows(select_id_and_text(docs).filter(col("doc_id").isNotNull()))
    singletons = checkpoint(find_singletons(texts, similarity))
    candidate_ids = texts.select("doc_id").join(singletons, "doc_id", "left_anti")
    sets = checkpoint(
        build_full_sets(
            attach(texts, candidate_ids, ["doc_id"], "left_semi"), similarity
        )
    )
    is_nonempty = col("size") > 0
    duplicates = (
        sets.filter(is_nonempty)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    set_id = coalesce("first_id", "doc_id")
    with_set_id = attach(sets, duplicates.drop("n"), ["digest"], "left").withColumn(
        "set_id", set_id
    )
    singleton_members = singletons.withColumn("set_id", col("doc_id"))
    members = with_set_id.select("doc_id", "size", "set_id").unionByName(
        singleton_members
    )
    distinct_sets = with_set_id.filter(is_nonempty & (col("doc_id") == col("set_id")))
    return members.withColumnRenamed("size", "n_shingles"), distinct_sets


def _find_links(sets: DataFrame, similarity: Similarity, all_links: bool) -> DataFrame:
    """Return all matching pairs within and across bundles, or just enough to preserve connectivity.

    In each candidate pair, the larger group is the ``host`` side and the other is the ``guest``.
    Each guest bundle is compared with the first host bundle, and with the rest only if it has a
    member not yet connected to the host. Within a template group, only bundles paired by their
    signatures are compared.
    """
    bundles = bundle_sets(sets, similarity, all_links)
    regrouped, template_pairs = regroup_by_template(bundles, similarity)
    indexed = index_bundles(regrouped, similarity)
    hosts = _alias_join_side(indexed, "host")
    guests = _alias_join_side(indexed, "guest")
    group_stats = checkpoint(
        indexed.groupBy("group").agg(
            count("*").alias("n"), F.min("number").alias("first")
        )
    )
    group_pairs = _assign_join_sides(
        find_candidate_group_pairs(indexed, similarity), group_stats
    )
    compare = partial(_compare_bundles, similarity, all_links)
    initial_pairs = group_pairs.join(hosts, _HOST).join(guests, "guest")
    initial_results = checkpoint(
        map_batches(initial_pairs, compare, _COMPARISON_SCHEMA)
    )
    first_bundles = group_stats.select(
        col("group").alias("host"), col("first").alias("host_number")
    )
    remaining_pairs = (
        initial_results.filter(~col("is_settled"))
        .select("host", "guest", "guest_number")
        .join(hosts.join(first_bundles, _HOST, "left_anti"), "host")
        .join(guests, _GUEST)
    )
    exploded_links = inline(arrays_zip(*Links._fields))
    if template_pairs is not None:
        pair_keys = template_pairs.select("group", "low", "group", "high").toDF(
            *_HOST, *_GUEST
        )
        with_host = pair_keys.join(_alias_join_side(regrouped, "host"), _HOST)
        intra_group_pairs = with_host.join(_alias_join_side(regrouped, "guest"), _GUEST)
        remaining_pairs = remaining_pairs.unionByName(intra_group_pairs)
    results = (
        bundles,
        initial_results,
        map_batches(remaining_pairs, compare, _COMPARISON_SCHEMA),
    )
    return reduce(DataFrame.unionByName, (df.select(exploded_links) for df in results))


def _alias_join_side(bundles: DataFrame, side: str) -> DataFrame:
    columns = "number", "is_connected", "bundle"
    return bundles.select("group", *columns).toDF(
        side, *(f"{side}_{name}" for name in columns)
    )


def _assign_join_sides(pairs: DataFrame, group_stats: DataFrame) -> DataFrame:
    for side in ("low", "high"):
        stats = struct("n", "group", "first").alias(f"{side}_group")
        pairs = pairs.join(group_stats.select(col("group").alias(side), stats), side)
    host = greatest("low_group", "high_group")
    guest = least("low_group", "high_group")
    return pairs.select(
        host["group"].alias("host"),
        host["first"].alias("host_number"),
        guest["group"].alias("guest"),
    )


def _compare_bundles(
    similarity: Similarity, all_links: bool, batch: pa.RecordBatch
) -> Iterator[Columns]:
    for start in range(0, len(batch), _PAIRS_PER_BATCH):
        pairs = batch.slice(start, _PAIRS_PER_BATCH).to_pylist()
        for pair in pairs:
            guest = Bundle.from_bytes(pair["guest_bundle"])
            links = Links.between(
                Bundle.from_bytes(pair["host_bundle"]), guest, similarity
            )
            matched = np.isin(guest.ids, links.right_id)
            all_reachable = (
                matched.any() if pair["guest_is_connected"] else matched.all()
            )
            is_settled = all_reachable and pair["host_is_connected"]
            links = links if all_links else links.spanning()
            pair.update(links._asdict(), is_settled=bool(is_settled))
        yield {name: [pair[name] for pair in pairs] for name in pairs[0]}
