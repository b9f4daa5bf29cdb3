"""Token-level formatting of conversations into token ids and a loss mask.

A turn is ``<turn>`` role ``<text>`` content ``</turn>``. The three markers use reserved ids outside
the tokenizer's vocabulary and are inserted between separately encoded segments, so no token crosses
a mask boundary and content cannot inject a marker. Content is also escaped, so the marker strings
remain unambiguous when the ids are decoded to text.
"""

import hashlib
import itertools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gridload.functions.numbers import int_div
from gridload.llm.groups import map_sorted_groups
from gridload.llm.ragged import (
    lengths_to_bounds,
    from_list_array,
    concat_ranges,
    sums,
    to_list_array,
)
from gridload.llm.rows import number_rows_in_order
from gridload.llm.tasks import Columns, PerWorker, bounded_slices, map_batches
from gridload.llm.tokenizer import CachedEncoder, Vocabulary
from gridload.operators.joins import Lookup, attach
from gridload.scratch import checkpoint

PART_BYTES = 2**20

_PLACE = ("conv_id", "part", "is_whole")
_FORMATTED_SCHEMA = (
    "conv_id long, part long, input_ids array<int>, loss_mask array<boolean>"
)
_DECODED_SCHEMA = """conv_id long, part long, is_whole boolean,
    turns array<struct<role: string, text: string>>, loss_text string, formatted string"""
_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""
_MAX_BATCH_SIZE = 2**18
# Per-turn overhead on top of role and text, so empty turns also count towards the part size.
_TURN_BYTES = 16


@dataclass(frozen=True)
class ChatTemplate:
    """The marker strings, in reserved id order, and the roles included in the loss.

    If ``learn_turn_end`` is set, the loss also includes the end-of-turn marker for those roles.
    """

    markers: tuple[str, str, str] = ("<turn>", "<text>", "</turn>")
    learnt_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False


class Escaper:
    """Escapes control strings with a backslash after the first character; doubles backslashes."""

    def __init__(self, control_strings: Sequence[str]):
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise ValueError("a control string needs two characters, and no backslash")
        self._unsafe = re.compile(
            rf"\\|(?={'|'.join(map(re.escape, control_strings))}).", re.DOTALL
        )

    def escape(self, text: str) -> str:
        """Escape the text so that it contains no control strings."""
        return self._unsafe.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape`` to restore the original text."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_chats(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
    cut_before: str | None = None,
) -> DataFrame:
    """Encode turns (``conv_id``, ``turn``, ``role``, ``text``) as ``input_ids`` and ``loss_mask``.

    Long conversations are split into rows of about ``part_bytes`` of text, so no task has to hold
    one in full. Each ``part`` contains the conversation's ids starting at ``token_offset``;
    ``merge_chat_parts`` reassembles them. If ``cut_before`` names a role, new parts start only at
    that role's turns, so each part can be used as a standalone example. A conversation within the
    size limit produces a single row with ``is_whole`` set.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows become duplicate turns. All rows with a null ``conv_id`` form one
    conversation.
    """
    codec = PerWorker(turns.sparkSession, _ChatCodec, vocabulary, template)

    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice in bounded_slices(batch["n_bytes"].to_numpy(), _MAX_BATCH_SIZE):
            rows = batch[row_slice]
            key_columns = {"conv_id": rows["conv_id"], "part": rows["part"]}
            yield {**key_columns, **codec.get().assemble(rows["turns"])}

    sized_turns = _with_turn_sizes(turns)
    zero = lit(0).cast("long")
    size_flags = sized_turns.groupBy("conv_id").agg(
        (F.sum("n_bytes") > part_bytes).alias("is_long")
    )
    long_chats = Lookup(size_flags.filter("is_long").select("conv_id"), ["conv_id"])
    short_chats = _collect_turns_by(
        long_chats.join(sized_turns, "left_anti"), "conv_id"
    ).withColumn("part", zero)
    unsplit = map_batches(short_chats, encode_batch, _FORMATTED_SCHEMA).withColumns(
        {"token_offset": zero, "is_whole": lit(True)}
    )
    if long_chats.table.count() == 0:
        return unsplit
    part_turns = _assign_parts(
        long_chats.join(sized_turns, "left_semi"), part_bytes, cut_before
    )
    parts = checkpoint(
        map_batches(
            _collect_turns_by(part_turns, "conv_id", "part"),
            encode_batch,
            _FORMATTED_SCHEMA,
        )
    )
    return unsplit.unionByName(_with_offsets(parts).withColumn("is_whole", lit(False)))


def merge_chat_parts(formatted: DataFrame) -> DataFrame:
    """Merge ``format_chats`` output into one example per conversation, independent of part size."""
    array_cols = "input_ids", "loss_mask"
    sorted_parts = sort_array(collect_list(struct("token_offset", *array_cols)))
    long_chats = formatted.filter("NOT is_whole").groupBy("conv_id")
    merged = long_chats.agg(
        *(flatten(sorted_parts[name]).alias(name) for name in array_cols)
    )
    return formatted.filter("is_whole").select(merged.columns).union(merged)


def decode_chats(
    formatted: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode ``format_chats`` output using only its token ids and loss masks.

    Returns the unescaped ``turns`` and ``loss_text`` (the text included in the loss), plus the
    ``formatted`` text. With a lossless tokenizer, such as a byte-level one, the turns round-trip.
    """
    codec = PerWorker(formatted.sparkSession, _ChatCodec, vocabulary, template)

    def decode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice in bounded_slices(
            batch["input_ids"].value_lengths().to_numpy(), _MAX_BATCH_SIZE
        ):
            rows = batch[row_slice]
            yield {
                **_places(rows),
                **codec.get().read(rows["input_ids"], rows["loss_mask"]),
            }

    return map_batches(
        formatted.select(*_PLACE, "input_ids", "loss_mask"),
        decode_batch,
        _DECODED_SCHEMA,
    )


def compute_chat_digests(decoded: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation, for validation against the source.

    Takes the output of ``decode_chats``. ``turns_sha256`` covers every role and text, each followed
    by a newline; ``loss_sha256`` covers the loss text. Unsplit conversations are hashed before the
    shuffle. Only the text of split conversations is shuffled, then hashed one part at a time.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    hash_inputs = {"turns": array_join(lines, ""), "loss": col("loss_text")}
    parts = decoded.select(
        *_PLACE,
        size("turns").alias("n_turns"),
        length("loss_text").alias("loss_chars"),
        length("formatted").alias("formatted_chars"),
        *(
            when(col("is_whole"), sha2(content, 256)).otherwise(content).alias(name)
            for name, content in hash_inputs.items()
        ),
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(*_PLACE)
    return map_sorted_groups(sorted_parts, ["conv_id"], _compute_digest, _DIGEST_SCHEMA)


def _compute_digest(parts: Iterator[dict]) -> Iterator[dict]:
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
    for part in parts:
        totals = {name: total + part[name] for name, total in totals.items()}
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
    digests = {
        f"{name}_sha256": part[name] if part["is_whole"] else hasher.hexdigest()
        for name, hasher in hashers.items()
    }
    yield {"conv_id": part["conv_id"], **totals, **digests}


def _places(batch: pa.RecordBatch) -> Columns:
    return {name: batch[name] for name in _PLACE}


def _with_turn_sizes(turns: DataFrame) -> DataFrame:
    turn = col("turn").cast("long")
    normalized = turns.select(
        col("conv_id").cast("long").alias("conv_id"),
        struct(turn.isNull().alias("comes_last"), turn.alias("turn")).alias("order"),
        *(col(name).cast("string").alias(name) for name in ("role", "text")),
    ).fillna("")
    n_bytes = octet_length("role").cast("long") + octet_length("text") + _TURN_BYTES
    return normalized.withColumn("n_bytes", n_bytes)


def _assign_parts(
    turns: DataFrame, part_bytes: int, cut_before: str | None
) -> DataFrame:
    """Assign each turn a ``part`` by its byte offset, or that of the latest ``cut_before`` turn."""
    numbered = number_rows_in_order(turns, "conv_id", col("n_bytes"))
    part_turns = numbered.withColumn("part", int_div(col("place"), part_bytes))
    if cut_before is None:
        return part_turns
    split_offset = F.min(when(col("role") == cut_before, col("place"))).alias("opening")
    window = Window.partitionBy("conv_id").orderBy("part")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    prev_part = F.max(when(col("opening").isNotNull(), col("part"))).over(preceding)
    splits = (
        part_turns.groupBy("conv_id", "part")
        .agg(split_offset)
        .withColumn("earlier", prev_part)
    )
    current_part = when(col("place") >= col("opening"), col("part"))
    return attach(part_turns, splits, ["conv_id", "part"]).withColumn(
        "part", coalesce(current_part, "earlier", lit(0))
    )


def _with_offsets(parts: DataFrame) -> DataFrame:
    lengths = parts.select("conv_id", "part", size("input_ids").alias("length"))
    end_offset = F.sum("length").over(Window.partitionBy("conv_id").orderBy("part"))
    offsets = lengths.select(
        "conv_id", "part", (end_offset - col("length")).alias("token_offset")
    )
    return attach(parts, offsets, ["conv_id", "part"])


def _collect_turns_by(df: DataFrame, *keys: str) -> DataFrame:
    turns = sort_array(collect_list(struct("order", "role", "text"))).alias("turns")
    n_bytes = F.sum("n_bytes").alias("n_bytes")
    # Repartition first, since map-side aggregation of turns would not reduce the shuffle size.
    return df.repartition(*keys).groupBy(*keys).agg(turns, n_bytes)


class _ChatCodec:
    """Per-worker codec that encodes turns as token ids and decodes them back."""

    def __init__(self, vocabulary: Vocabulary, template: ChatTemplate):
        self._encoder = CachedEncoder(vocabulary)
        self._template = template
        self._tokenizer = self._encoder.tokenizer
        self._escaper = Escaper([*template.markers, *self._tokenizer.special_strings])

    def assemble(self, conversations: pa.ListArray) -> Columns:
        """Encode each list of turns as token ids and a loss mask."""
        _, roles, texts = conversations.flatten().flatten()
        (role_ids, role_lengths), (text_ids, text_lengths) = self._encode(
            roles
        ), self._encode(texts)
        turn_bounds = lengths_to_bounds(
            role_lengths + text_lengths + len(self._template.markers)
        )
        starts = turn_bounds[:-1]
        ends = turn_bounds[1:] - 1
        text_starts = ends - text_lengths
        ids = np.empty(turn_bounds[-1], np.int32)
        for reserved_id, indices in enumerate(
            (starts, text_starts - 1, ends), self._tokenizer.size
        ):
            ids[indices] = reserved_id
        ids[concat_ranges(starts + 1, role_lengths)] = role_ids
        ids[concat_ranges(text_starts, text_lengths)] = text_ids

        is_loss_turn = pc.is_in(
            roles, pa.array(self._template.learnt_roles, roles.type)
        )
        loss_turns = np.flatnonzero(is_loss_turn.to_numpy(zero_copy_only=False))
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[text_starts[loss_turns]] += 1
        mask_deltas[ends[loss_turns] + self._template.learn_turn_end] -= 1
        mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0

        bounds = turn_bounds[
            lengths_to_bounds(conversations.value_lengths().to_numpy())
        ]
        return {
            "input_ids": to_list_array(ids, bounds),
            "loss_mask": to_list_array(mask, bounds),
        }

    def read(self, input_ids: pa.ListArray, loss_mask: pa.ListArray) -> Columns:
        """Decode each list of token ids into its turns, loss text and formatted text."""
        (ids, bounds), (mask, _) = from_list_array(input_ids), from_list_array(
            loss_mask
        )
        is_marker = ids >= self._tokenizer.size
        starts, seps, ends = np.flatnonzero(is_marker).reshape(-1, 3).T
        roles = self._decode(ids, starts + 1, seps)
        texts = self._decode(ids, seps + 1, ends)
        turns = list(zip(roles, texts))
        chats = [
            turns[a:b] for a, b in itertools.pairwise(np.searchsorted(starts, bounds))
        ]
        is_loss_token = mask & ~is_marker
        loss_bounds = lengths_to_bounds(sums(is_loss_token, bounds))
        loss_texts = self._decode(ids[is_loss_token], loss_bounds[:-1], loss_bounds[1:])
        unescape, (start_marker, sep_marker, end_marker) = (
            self._escaper.unescape,
            self._template.markers,
        )
        return {
            "turns": [
                [(unescape(role), unescape(text)) for role, text in chat]
                for chat in chats
            ],
            "loss_text": [unescape(text) for text in loss_texts],
            "formatted": [
                "".join(
                    f"{start_marker}{role}{sep_marker}{text}{end_marker}"
                    for role, text in chat
                )
                for chat in chats
            ],
        }

    def _encode(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        escaped = pa.array(
            map(self._escaper.escape, segments.to_pylist()), pa.large_string()
        )
        ids, bounds = self._encoder.encode(escaped)
        return ids, np.diff(bounds)

    def _decode(
        self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[str]:
        return self._tokenizer.decode(
            [ids[start:end].tolist() for start, end in zip(starts, ends)]
        )
