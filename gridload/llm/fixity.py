"""Audit the fixity of replicated web archives using Merkle trees.

One tree is built per replica and file. Leaves are record digests, and each internal node hashes its
ordered children within an offset range. The ranges are fixed, so corruption in one never shifts the
boundaries of another, and trees built at different sites or times are comparable. The audit starts
at the roots and descends only into nodes that differ or contain an invalid record. Leaves are then
matched by digest, since inserted or deleted bytes shift all subsequent offsets.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_min,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    every,
    explode,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from gridload.llm.diagnosis import FAULT_COLUMNS, diagnose
from gridload.llm.groups import map_sorted_groups
from gridload.operators.joins import attach
from gridload.scratch import checkpoint

# Bytes covered by a node at each level above the records. The last span covers any whole file.
NODE_SPANS = (2**16, 2**21, 2**26, 2**62)

_NODE_KEY = ("file_name", "offset")
# Shifted but otherwise intact records are merged within ranges of this many bytes.
_RUN_SPAN = 2**26


class MerkleTrees(NamedTuple):
    """The levels of all trees, ordered from records to roots, and their node spans.

    Each level has ``replica``, ``file_name``, the node's start ``offset``, its ``digest``, and
    ``is_sound``, which is true if every record under the node is valid.
    """

    levels: Sequence[DataFrame]
    spans: Sequence[int]

    @property
    def roots(self) -> DataFrame:
        """One digest per replica and file. Sites only need these for the initial comparison."""
        return self.levels[-1]


def build_trees(records: DataFrame, spans: Sequence[int] = NODE_SPANS) -> MerkleTrees:
    """Build Merkle trees from the output of ``warc.list_records``. Duplicate rows count once.

    Fan-out is bounded, so one huge file is distributed as evenly as many small ones.
    """
    levels = [checkpoint(records)]
    for span in spans:
        children = sort_array(collect_set(struct("offset", "digest")))
        entries = transform(
            children, lambda child: concat_ws(":", child.offset, child.digest)
        )
        digest = sha2(concat_ws(",", lit(span), entries), 256)
        nodes = (
            levels[-1]
            .groupBy("replica", "file_name", _range_start(span).alias("start"))
            .agg(digest.alias("digest"), every("is_sound").alias("is_sound"))
        )
        levels.append(checkpoint(nodes.withColumnRenamed("start", "offset")))
    return MerkleTrees(levels, spans)


def audit_replicas(trees: MerkleTrees, replicas: Sequence[str]) -> DataFrame:
    """Compare ``replicas`` and return one row per faulty file or record in each replica.

    A record's expected version is its most common valid version. ``fault`` describes how the
    ``replica`` differs at ``offset``, the record's position in an intact copy of ``file_name``:

    - ``altered``: the record's bytes differ. ``missing``: the record is absent.
    - ``unexpected``: the replica has bytes where more replicas have none than share a valid version.
    - ``shifted``: a run of intact records moved because an earlier fault changed the length.
    - ``disputed``: valid versions are tied. ``unsound_everywhere``: no version is valid.
    - ``missing_file``: the file is absent, and ``offset`` is 0.

    ``length``, ``target_uri`` and ``expected_digest`` describe the expected version, and the
    ``found_*`` columns describe the replica's actual bytes. ``repair_from`` lists the replicas with
    the expected version, and ``repair_offset`` is its offset in the first of them. Intact replicas
    produce no rows.
    """
    *lower_levels, roots = (
        level.filter(col("replica").isin(*replicas)) for level in trees.levels
    )
    files = checkpoint(
        roots.groupBy(*_NODE_KEY).agg(
            sort_array(collect_set("replica")).alias("holders"),
            ((F.min("digest") != F.max("digest")) | ~every("is_sound")).alias(
                "is_suspect"
            ),
        )
    )
    mismatches = files.filter("is_suspect")
    for level, parent_span in zip(reversed(lower_levels), reversed(trees.spans)):
        parents = mismatches.select(
            "file_name", col("offset").alias("parent"), "holders"
        )
        children = attach(
            level.withColumn("parent", _range_start(parent_span)),
            parents,
            ["file_name", "parent"],
        )
        mismatches = _find_mismatched_nodes(children)
    leaves = _merge_matching_runs(
        checkpoint(mismatches.select(*_NODE_KEY, "holders", inline("copies")))
    )
    sorted_leaves = leaves.repartition("file_name").sortWithinPartitions(
        *_NODE_KEY, "replica"
    )
    faults = map_sorted_groups(sorted_leaves, ["file_name"], diagnose, FAULT_COLUMNS)
    return faults.unionByName(_find_missing_files(files, replicas), True)


def _range_start(span: int) -> Column:
    return col("offset") - col("offset") % span


def _find_mismatched_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes that are missing, invalid or different in any replica, with all their copies."""
    value_cols = [
        name for name in nodes.columns if name not in (*_NODE_KEY, "parent", "holders")
    ]
    n_versions = size(array_distinct("copies.digest"))
    all_valid = array_min("copies.is_sound")
    return (
        nodes.groupBy(*_NODE_KEY, "holders")
        .agg(collect_set(struct(*value_cols)).alias("copies"))
        .filter((n_versions > 1) | (size("copies") < size("holders")) | ~all_valid)
    )


def _merge_matching_runs(leaves: DataFrame) -> DataFrame:
    """Merge each contiguous run of valid records found exactly once per replica into one leaf.

    This keeps a file's alignment cost proportional to the corrupted data, not the shifted data.
    """
    version_key = ["file_name", "holders", "digest"]
    first_offset = col("offsets")[0]
    common = (
        leaves.filter("is_sound")
        .groupBy(*version_key, "length", "replica")
        .agg(F.min("offset").alias("offset"), count("*").alias("n"))
        .filter(col("n") == 1)
        .groupBy(*version_key, "length")
        .agg(
            sort_array(collect_list(struct("replica", "offset")))["offset"].alias(
                "offsets"
            )
        )
        .filter(size("offsets") == size("holders"))
    )
    partition_cols = ["file_name", "holders", "shifts", "range"]
    cumulative_length = F.sum("length").over(
        Window.partitionBy(partition_cols).orderBy("offset")
    )
    shifts = transform("offsets", lambda offset: offset - first_offset)
    runs = (
        common.withColumns({"offset": first_offset, "shifts": shifts})
        .withColumn("range", _range_start(_RUN_SPAN))
        .withColumn("bytes_between", col("offset") + col("length") - cumulative_length)
        .groupBy(*partition_cols, "bytes_between")
        .agg(
            F.sum("length").alias("length"),
            *(F.min(c).alias(c) for c in ("offsets", "digest")),
        )
    )
    copies = inline(arrays_zip("holders", "offsets")).alias("replica", "offset")
    merged = runs.select(*version_key, "length", lit(True).alias("is_sound"), copies)
    return leaves.join(common, version_key, "left_anti").unionByName(
        merged, allowMissingColumns=True
    )


def _find_missing_files(files: DataFrame, replicas: Sequence[str]) -> DataFrame:
    return files.select(
        explode(array_except(lit(list(replicas)), "holders")).alias("replica"),
        *_NODE_KEY,
        lit("missing_file").alias("fault"),
        col("holders").alias("repair_from"),
    )
