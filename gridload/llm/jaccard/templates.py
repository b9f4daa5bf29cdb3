"""Candidate generation for templated documents, which are too similar for prefix filtering.

Sets from the same template match only if at most r of their slots differ. For any r slots, a
covering family of masks (Pagh, 2016) contains a mask that excludes them all. Matching sets are
therefore identical under some mask, while random pairs rarely are. Only bundles whose members
collide this way are compared. The template is a heuristic: it affects performance, never results.
"""

import pickle
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, max_by, struct

from gridload.llm.jaccard.bundles import Bundle, contains
from gridload.llm.jaccard.index import build_tiles
from gridload.llm.jaccard.sets import Similarity
from gridload.llm.spans import mix64
from gridload.llm.tasks import Columns, map_batches
from gridload.operators.joins import Lookup
from gridload.scratch import checkpoint

# Smaller bundles are too small a sample, and rarer slot values are handled by the inverted index.
_FEWEST_MEMBERS, _RAREST_FILLING = 32, 0.04
# A covering family of radius r has 2 ** (r + 1) - 1 masks, so larger radii partition the slots.
_MAX_RADIUS = 8
# Signatures are only worthwhile if they are few and at most this fraction of pairs collide.
_MOST_FILLINGS = 1024
_MOST_MASKS = 1024
_MOST_PAIRS_LEFT = 0.01
_MAX_CANDIDATE_FAMILIES = 64
_TEMPLATE_SCHEMA = "family long, crowd long, template binary"
_BUNDLE_SCHEMA = (
    "group long, number long, is_connected boolean, bundle binary, family long"
)
_SIGNATURE_SCHEMA = (
    "group long, number long, radius int, fillings binary, signatures array<long>"
)


class Template(NamedTuple):
    """A template's slot values (fillings): runs of co-occurring ``shingles``, numbered per slot.

    A set fits if it has at most ``largest`` shingles, no partial values, and one value per slot,
    or none if the slot ``is_optional``. Matching sets that fit differ in at most ``radius`` slots,
    so they are identical under at least one of the ``masks``.
    """

    shingles: np.ndarray
    filling_sizes: np.ndarray
    fillings_by_slot: np.ndarray
    is_optional: np.ndarray
    largest: int
    radius: int
    masks: np.ndarray

    def read(self, bundle: Bundle) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each member fits the template, and the id of its value in each slot."""
        starts = np.cumsum(self.filling_sizes) - self.filling_sizes
        counts = np.add.reduceat(
            _membership_matrix(bundle, self.shingles), starts, axis=1, dtype=np.int64
        )
        has_value = (counts > 0).astype(np.int64)
        n_values = has_value @ (self.fillings_by_slot > 0)
        has_valid_slots = ((n_values == 1) | (n_values == 0) & self.is_optional).all(
            axis=1
        )
        is_complete = (counts == has_value * self.filling_sizes).all(axis=1)
        return (
            has_valid_slots & is_complete & (bundle.sizes() <= self.largest),
            has_value @ self.fillings_by_slot,
        )


def learn_template(sample: Bundle, similarity: Similarity) -> Template | None:
    """Infer a template from a bundle's members, or return None if none yields useful signatures."""
    shingles, counts = np.unique(sample.changes, return_counts=True)
    shingles = shingles[np.abs(counts / len(sample.ids) - 0.5) <= 0.5 - _RAREST_FILLING]
    if not len(shingles):
        return None
    membership, value_ids, sizes = np.unique(
        _membership_matrix(sample, shingles).T,
        axis=0,
        return_inverse=True,
        return_counts=True,
    )
    if len(sizes) > _MOST_FILLINGS:
        return None
    slots = _exclusive_groups(membership)
    frequencies = membership.mean(axis=1)
    values_by_slot = np.zeros((len(sizes), len(slots)), np.int64)
    weights = []
    collision_probs = []
    is_optional = np.array([not membership[slot].any(axis=0).all() for slot in slots])
    for slot_index, slot in enumerate(slots):
        values_by_slot[slot, slot_index] = 1 + np.arange(len(slot))
        weights.append(sum(sorted(sizes[slot])[: 1 if is_optional[slot_index] else 2]))
        collision_probs.append(
            (frequencies[slot] ** 2).sum() + (1 - frequencies[slot].sum()) ** 2
        )
    # Compute the largest set size that cannot match when 1, 2, ... slots differ.
    scaled_distances = np.cumsum(sorted(weights)) * (100 + similarity.percent) - 1
    size_limits = scaled_distances // max(2 * (100 - similarity.percent), 1)
    radius = int(np.searchsorted(size_limits, sample.sizes().max()))
    if radius == len(slots):
        return None
    mask_families = (
        covering_masks(len(slots), radius, seed)
        for seed in range(_MAX_CANDIDATE_FAMILIES)
    )
    scored = (
        (np.exp(masks @ np.log(collision_probs)).sum(), masks)
        for masks in mask_families
    )
    collision_rate, masks = min(scored, key=lambda candidate: candidate[0])
    grouped_shingles = shingles[np.argsort(value_ids.ravel(), kind="stable")]
    template = Template(
        grouped_shingles,
        sizes,
        values_by_slot,
        is_optional,
        size_limits[radius],
        radius,
        masks,
    )
    return (
        template
        if collision_rate <= _MOST_PAIRS_LEFT and len(masks) <= _MOST_MASKS
        else None
    )


def covering_masks(n_slots: int, radius: int, seed: int) -> np.ndarray:
    """Generate slot masks such that any ``radius`` slots are all excluded by at least one mask.

    Some partition contains at most r of those slots. Each slot is assigned an (r + 1)-bit vector,
    and a mask selects the partition's slots that are not orthogonal to the mask's own vector. For
    any r vectors, there is a nonzero vector orthogonal to all of them.
    """
    n_partitions = radius // (_MAX_RADIUS + 1) + 1
    vectors = np.arange(1, 2 ** (radius // n_partitions + 1))
    rng = np.random.default_rng(seed)
    masks = np.bitwise_count(vectors[:, None] & rng.choice(vectors, n_slots)) % 2 == 1
    partitions = rng.permutation(n_slots) % n_partitions
    return np.concatenate(
        [masks & (partitions == partition) for partition in range(n_partitions)]
    )


def regroup_by_template(
    bundles: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame | None]:
    """Group each family's unconnected sets that fit a template, so the index does not pair them.

    Returns all bundles, and the ``low`` and ``high`` bundle numbers to compare within those groups.
    """
    is_unconnected = ~col("is_connected")
    sample = max_by(struct("group", "bundle"), struct("n_members", "group")).alias(
        "sample"
    )
    samples = (
        bundles.filter(is_unconnected & (col("n_members") >= _FEWEST_MEMBERS))
        .groupBy("family")
        .agg(sample, count("*").alias("n"))
        .filter(col("n") > 1)
    )
    templates = Lookup(
        map_batches(samples, partial(_learn_templates, similarity), _TEMPLATE_SCHEMA),
        ["family"],
    )
    if templates.table.isEmpty():
        return bundles, None
    with_template = templates.join(bundles, "left")
    is_candidate = is_unconnected & col("template").isNotNull()
    split_bundles = checkpoint(
        map_batches(
            with_template.filter(is_candidate), _split_by_template_fit, _BUNDLE_SCHEMA
        )
    )
    signatures = map_batches(
        templates.join(split_bundles), _compute_signatures, _SIGNATURE_SCHEMA
    )
    entries = checkpoint(signatures).withColumn("signature", explode("signatures"))
    tiles = build_tiles(
        entries, ["group", "signature"], "number", "fillings", "radius", "group"
    )
    pairs = map_batches(
        tiles, _find_close_bundle_pairs, "group long, low long, high long"
    ).distinct()
    return (
        with_template.filter(~is_candidate)
        .select(split_bundles.columns)
        .union(split_bundles),
        pairs,
    )


def _membership_matrix(bundle: Bundle, shingles: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking which members (rows) contain which shingles (columns)."""
    return np.array(
        [contains(bundle.member(n), shingles) for n in range(len(bundle.ids))]
    )


def _exclusive_groups(membership: np.ndarray) -> list[list[int]]:
    """Greedily assign each slot value to the first group with no co-occurring value."""
    groups, occupied = {}, np.zeros_like(membership)
    for value_id, member_mask in enumerate(membership):
        group_index = int(
            (occupied[: len(groups) + 1] & member_mask).any(axis=1).argmin()
        )
        groups.setdefault(group_index, []).append(value_id)
        occupied[group_index] |= member_mask
    return list(groups.values())


def _learn_templates(
    similarity: Similarity, batch: pa.RecordBatch
) -> Iterator[Columns]:
    for row in batch.to_pylist():
        group, payload = row["sample"].values()
        if template := learn_template(Bundle.from_bytes(payload), similarity):
            serialized = pickle.dumps(tuple(template))
            yield {
                "family": [row["family"]],
                "crowd": [group],
                "template": [serialized],
            }


def _deserialize_rows(batch: pa.RecordBatch) -> Iterator[tuple[dict, Template, Bundle]]:
    for row in batch.to_pylist():
        yield row, Template(*pickle.loads(row["template"])), Bundle.from_bytes(
            row["bundle"]
        )


def _split_by_template_fit(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Split each bundle: members that fit join the template group; the rest get a null family."""
    for row, template, bundle in _deserialize_rows(batch):
        fit_mask, _ = template.read(bundle)
        for fits in np.unique(fit_mask):
            members = np.flatnonzero(fit_mask == fits)
            sub_bundle = Bundle.of(
                bundle.ids[members], [bundle.member(n) for n in members]
            )
            group = row["crowd"] if fits else sub_bundle.ids[0]
            yield {
                "group": [group],
                "number": [sub_bundle.ids[0] ^ group],
                "is_connected": [False],
                "bundle": [sub_bundle.to_bytes()],
                "family": [row["family"] if fits else None],
            }


def _compute_signatures(batch: pa.RecordBatch) -> Iterator[Columns]:
    for row, template, bundle in _deserialize_rows(batch):
        _, slot_values = template.read(bundle)
        slot_codes = slot_values * slot_values.shape[1] + np.arange(
            slot_values.shape[1]
        )
        hashes = mix64(
            mix64(slot_codes.view(np.uint64)) ^ np.int64(row["group"]).view(np.uint64)
        )
        signatures = hashes @ template.masks.T.astype(np.uint64)
        yield {
            **{name: [row[name]] * len(slot_values) for name in ("group", "number")},
            "radius": [template.radius] * len(slot_values),
            "fillings": [values.tobytes() for values in slot_values.astype(np.uint8)],
            "signatures": list(signatures.view(np.int64)),
        }


def _find_close_bundle_pairs(tiles: pa.RecordBatch) -> Iterator[Columns]:
    """Yield bundle pairs with members in the same tile that differ in at most ``radius`` slots."""
    for tile in tiles["entries"].to_pylist():
        numbers = np.array([entry["number"] for entry in tile])
        slot_values = np.array(
            [np.frombuffer(entry["fillings"], np.uint8) for entry in tile]
        )
        hamming_distances = sum(slot[:, None] != slot for slot in slot_values.T)
        low, high = np.nonzero(
            (hamming_distances <= tile[0]["radius"]) & (numbers[:, None] < numbers)
        )
        if len(low):
            low, high = np.unique([numbers[low], numbers[high]], axis=1).copy()
            yield {"group": [tile[0]["group"]] * len(low), "low": low, "high": high}
