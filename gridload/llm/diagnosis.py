"""Align corrupted archive segments across replicas and classify the faults.

A leaf is a row of ``warc.list_records`` plus ``holders``, the replicas that store its file. A slot
is one position in the aligned record sequence, and maps each replica to its leaf at that position.
"""

import itertools
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

FAULT_COLUMNS = """replica string, file_name string, offset long, fault string,
    length long, target_uri string, expected_digest string,
    found_offset long, found_length long, found_digest string,
    repair_from array<string>, repair_offset long"""

Slot = dict[str, dict]


def diagnose(leaves: Iterator[dict]) -> Iterator[dict]:
    """Yield the faults in one file's suspect leaves, which must be sorted by offset.

    Segments separated by byte ranges on which all replicas agree are diagnosed independently.
    """
    segment, end_offset = [], 0
    for leaf in leaves:
        if segment and leaf["offset"] > end_offset:
            yield from _diagnose_faults(segment)
            segment = []
        segment.append(leaf)
        end_offset = max(end_offset, leaf["offset"] + leaf["length"])
    yield from _diagnose_faults(segment)


def _diagnose_faults(segment: list[dict]) -> list[dict]:
    file_name, replicas, offset = (
        segment[0][name] for name in ("file_name", "holders", "offset")
    )
    faults, open_runs = [], {}
    for slot in _align_replicas(segment, replicas):
        consensus, slot_fault = _majority_vote(slot, len(replicas))
        for replica in replicas:
            leaf = slot.get(replica)
            location = {"replica": replica, "file_name": file_name, "offset": offset}
            if slot_fault is None and leaf and leaf["digest"] == consensus["digest"]:
                if leaf["offset"] == offset:
                    continue
                run = open_runs.pop((replica, offset, leaf["offset"]), None)
                if run is None:
                    run = {
                        **location,
                        "fault": "shifted",
                        "found_offset": leaf["offset"],
                        "length": 0,
                    }
                    faults.append(run)
                run["length"] = run["found_length"] = run["length"] + leaf["length"]
                open_runs[
                    replica, offset + leaf["length"], leaf["offset"] + leaf["length"]
                ] = run
            elif leaf or slot_fault != "unexpected":
                faults.append(
                    location
                    | _build_fault_record(leaf or {}, slot, consensus, slot_fault)
                )
        offset += 0 if slot_fault == "unexpected" else consensus["length"]
    return faults


def _build_fault_record(
    actual: dict, slot: Slot, consensus: dict, slot_fault: str | None
) -> dict:
    found = {
        f"found_{name}": actual.get(name) for name in ("offset", "length", "digest")
    }
    if slot_fault:
        return {
            **found,
            "fault": slot_fault,
            "target_uri": actual.get("target_uri"),
            "repair_from": [],
        }
    sources = sorted(
        replica
        for replica, leaf in slot.items()
        if leaf["digest"] == consensus["digest"]
    )
    return {
        **found,
        **{name: consensus[name] for name in ("length", "target_uri")},
        "fault": "altered" if actual else "missing",
        "expected_digest": consensus["digest"],
        "repair_from": sources,
        "repair_offset": slot[sources[0]]["offset"],
    }


def _most_common_version(slot: Slot) -> dict:
    """Return the most common valid version, or the most common overall if none is valid."""
    votes = Counter(leaf["digest"] for leaf in slot.values())
    return max(
        slot.values(), key=lambda leaf: (leaf["is_sound"], votes[leaf["digest"]])
    )


def _majority_vote(slot: Slot, n_replicas: int) -> tuple[dict, str | None]:
    """Return the most common version and a slot-wide fault, which is None if that version wins."""
    votes = Counter(leaf["digest"] for leaf in slot.values() if leaf["is_sound"])
    *_, runner_up_votes, top_votes = sorted([0, 0, *votes.values()])
    if n_replicas - len(slot) > top_votes:
        return _most_common_version(slot), "unexpected"
    if top_votes == runner_up_votes:
        return _most_common_version(slot), (
            "disputed" if top_votes else "unsound_everywhere"
        )
    return _most_common_version(slot), None


def _align_replicas(segment: list[dict], replicas: Sequence[str]) -> list[Slot]:
    """Progressively align the replicas' leaves, in descending order of valid leaf count."""
    sequences = (
        [leaf for leaf in segment if leaf["replica"] == replica] for replica in replicas
    )
    slots = []
    for leaves in sorted(
        sequences, key=lambda seq: -sum(leaf["is_sound"] for leaf in seq)
    ):
        aligned, new = slots, [{leaf["replica"]: leaf} for leaf in leaves]
        digests = (
            [_most_common_version(slot)["digest"] for slot in side]
            for side in (aligned, new)
        )
        opcodes = SequenceMatcher(None, *digests).get_opcodes()
        slots = [
            slot
            for _, a, b, c, d in opcodes
            for slot in _merge_slots(aligned[a:b], new[c:d])
        ]
    return slots


def _merge_slots(aligned: list[Slot], new: list[Slot]) -> list[Slot]:
    """Merge slots by index if the lists have equal length, otherwise by relative byte offset."""
    if len(aligned) == len(new):
        return [left | right for left, right in zip(aligned, new)]
    by_start = {}
    for side in (aligned, new):
        starts = itertools.accumulate(
            (_most_common_version(slot)["length"] for slot in side), initial=0
        )
        for start, slot in zip(starts, side):
            by_start[start] = by_start.get(start, {}) | slot
    return [by_start[start] for start in sorted(by_start)]
