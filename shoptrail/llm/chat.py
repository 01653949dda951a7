"""Format conversations as token id sequences with loss masks.

Each text is encoded separately, and the template's markers are inserted as reserved ids that no
text can produce. Marker strings inside a text are also escaped, so the decoded sequence is as
unambiguous as its ids.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    format_string,
    length,
    lit,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.batches import Batches, lengths_to_offsets, slice_batches
from shoptrail.llm.vocabulary import SPLIT_PATTERN

SEQUENCE_ORDER = ["conv_id", "section", "part"]

_SEQUENCE_SCHEMA = "conv_id bigint, section bigint, part bigint, input_ids array<int>, loss_mask array<boolean>"
_TRANSCRIPT_SCHEMA = (
    "conv_id bigint, section bigint, part bigint, turns array<struct<role:string,text:string>>, "
    "loss_text string, formatted string"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
_LAST_SECTION = 2**63 - 1
_ROWS_PER_BATCH = 256

# tiktoken's regex engine overflows its stack on a run of a million whitespace characters. Texts
# over this limit are pre-tokenized in Python with the same pattern.
_MAX_MATCHED_CHARS = 1 << 18


@dataclass(frozen=True)
class ChatTemplate:
    """The opening and closing turn markers for each role.

    Any other role name is encoded between the first two ``named_markers``. The loss mask includes
    the texts of ``learned_roles``, plus their closing markers if ``learn_closing`` is set.
    """

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    named_markers: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_closing: bool = False

    @property
    def controls(self) -> list[str]:
        """The distinct markers, in reserved id order."""
        role_markers = [marker for pair in self.markers.values() for marker in pair]
        return list(dict.fromkeys([*role_markers, *self.named_markers]))


class ChatCodec:
    """Encoder and decoder for chat turns. Reserved ids start after the highest vocabulary rank."""

    def __init__(self, ranks: Mapping[bytes, int], template: ChatTemplate):
        self._template = template
        self._ranks = dict(ranks)
        self._first_reserved = max(ranks.values()) + 1
        self.reserved = {
            marker: self._first_reserved + i
            for i, marker in enumerate(template.controls)
        }
        self._roles = {
            self.reserved[pair[0]]: role for role, pair in template.markers.items()
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self.reserved,
        )
        # Match the position after a marker's first character, even if it is already escaped.
        escape_pattern = "|".join(
            rf"(?<={re.escape(marker[0])})(?=\\*{re.escape(marker[1:])})"
            for marker in template.controls
        )
        first_chars = re.escape("".join({marker[0] for marker in template.controls}))
        self._unescaped = re.compile(rf"([{first_chars}])(?:{escape_pattern})")
        self._escaped = re.compile(rf"([{first_chars}])(?:{escape_pattern})\\")

    def escape(self, text: str) -> str:
        r"""Escape markers only: ``[INST]`` becomes ``[\INST]``, which becomes ``[\\INST]``."""
        return self._unescaped.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[list[int], bool]]:
        """Encode one turn as ``(token_ids, in_loss)`` segments."""
        template = self._template
        if role in template.markers:
            opening, closing = template.markers[role]
            header = [self.reserved[opening]]
        else:
            opening, separator, closing = template.named_markers
            header = [
                self.reserved[opening],
                *self._encode(role),
                self.reserved[separator],
            ]
        in_loss = role in template.learned_roles
        footer = ([self.reserved[closing]], in_loss and template.learn_closing)
        return [(header, False), (self._encode(text), in_loss), footer]

    def parse(self, ids: np.ndarray) -> list[dict[str, str]]:
        """Return the ``role`` and ``text`` of each turn in a sequence."""
        marker_positions = iter(np.flatnonzero(ids >= self._first_reserved))
        turns = []
        for start in marker_positions:
            role = self._roles.get(ids[start])
            if role is None:
                separator_pos = next(marker_positions)
                role = self._decode(ids[start + 1 : separator_pos])
                start = separator_pos
            turns.append(
                {
                    "role": role,
                    "text": self._decode(ids[start + 1 : next(marker_positions)]),
                }
            )
        return turns

    def loss_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Concatenate the unescaped texts selected by the loss mask, without separators."""
        is_text = mask & (ids < self._first_reserved)
        boundaries = np.flatnonzero(np.diff(is_text, prepend=False, append=False))
        return "".join(
            self._decode(ids[start:stop]) for start, stop in boundaries.reshape(-1, 2)
        )

    def render(self, ids: np.ndarray) -> str:
        """Decode a sequence to the model's input text, keeping markers and escapes."""
        return self._encoding.decode(ids.tolist())

    def _encode(self, text: str) -> list[int]:
        escaped = self.escape(text)
        if len(escaped) <= _MAX_MATCHED_CHARS:
            return self._encoding.encode_ordinary(escaped)
        words = (match[0] for match in regex.finditer(SPLIT_PATTERN, escaped))
        return list(
            chain.from_iterable(map(self._word_encoding.encode_ordinary, words))
        )

    @cached_property
    def _word_encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "word", pat_str=r"(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )

    def _decode(self, ids: np.ndarray) -> str:
        return self.unescape(self.render(ids))


def format_chats(
    turns_df: DataFrame,
    ranks: Mapping[bytes, int],
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = 1024,
    part_tokens: int = 1 << 16,
) -> DataFrame:
    """Assemble rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training sequences.

    Returns ``conv_id``, ``section``, ``part``, ``input_ids`` and ``loss_mask``. A typical
    conversation produces one row. Very long ones are partitioned into sections of ``section_turns``
    turn numbers, and a section starts a new part after the turn that reaches ``part_tokens``.
    Concatenating the rows in ``section``, ``part`` order gives the full sequence.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Empty
    input returns an empty DataFrame.
    """
    ranks_bc = turns_df.sparkSession.sparkContext.broadcast(dict(ranks))
    turn = col("turn").cast("bigint")
    section = call_function("div", turn, lit(section_turns))
    normalized_df = turns_df.select(
        col("conv_id").cast("bigint").alias("conv_id"),
        coalesce(section, lit(_LAST_SECTION)).alias("section"),
        turn.alias("turn"),
        *[coalesce(name, lit("")).alias(name) for name in ("role", "text")],
    )

    def build_sequences(batches: Batches) -> Iterator[dict]:
        codec = None
        for (conv_id, section), group in groupby(
            _iter_records(batches, "text"), lambda row: (row["conv_id"], row["section"])
        ):
            codec = codec or ChatCodec(ranks_bc.value, template)
            encoded_turns = (codec.segments(row["role"], row["text"]) for row in group)
            for part, segments in enumerate(
                _split_into_parts(encoded_turns, part_tokens)
            ):
                yield {
                    "conv_id": conv_id,
                    "section": section,
                    "part": part,
                    **concat_segments(segments),
                }

    sorted_df = normalized_df.repartition("conv_id", "section").sortWithinPartitions(
        *normalized_df.columns
    )
    return _map_records(sorted_df, build_sequences, _SEQUENCE_SCHEMA)


def decode_chats(
    sequences_df: DataFrame,
    ranks: Mapping[bytes, int],
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode each row from :func:`format_chats` into ``turns``, ``loss_text`` and ``formatted``."""
    ranks_bc = sequences_df.sparkSession.sparkContext.broadcast(dict(ranks))

    def decode_sequences(batches: Batches) -> Iterator[dict]:
        codec = None
        for batch in batches:
            codec = codec or ChatCodec(ranks_bc.value, template)
            keys = batch.select(SEQUENCE_ORDER).to_pylist()
            for key, ids, mask in zip(keys, batch["input_ids"], batch["loss_mask"]):
                ids = ids.values.to_numpy()
                mask = mask.values.to_numpy(zero_copy_only=False)
                yield key | {
                    "turns": codec.parse(ids),
                    "loss_text": codec.loss_text(ids, mask),
                    "formatted": codec.render(ids),
                }

    return _map_records(sequences_df, decode_sequences, _TRANSCRIPT_SCHEMA)


def compute_chat_digests(transcripts_df: DataFrame) -> DataFrame:
    """Compute audit counts and SHA-256 digests per conversation from :func:`decode_chats` output.

    Hashing is sequential, so all parts of a conversation are streamed through a single task.
    """

    def hash_conversations(batches: Batches) -> Iterator[dict]:
        for conv_id, parts in groupby(
            _iter_records(batches, "spoken"), lambda row: row["conv_id"]
        ):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            totals = Counter()
            for part in parts:
                turns_hash.update(part["spoken"].encode())
                loss_hash.update(part["loss_text"].encode())
                totals.update({name: part[name] for name in count_cols})
            digests = {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield {"conv_id": conv_id, **digests, **totals}

    count_cols = ["n_turns", "loss_chars", "formatted_chars"]
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    parts_df = transcripts_df.select(
        *SEQUENCE_ORDER,
        "loss_text",
        array_join(lines, "").alias("spoken"),
        size("turns").alias("n_turns"),
        length("loss_text").alias("loss_chars"),
        length("formatted").alias("formatted_chars"),
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(*SEQUENCE_ORDER)
    return _map_records(sorted_df, hash_conversations, _DIGEST_SCHEMA)


def concat_segments(segments: list[tuple[list[int], bool]]) -> dict[str, np.ndarray]:
    """Concatenate segments. The mask is a prefix sum of +1/-1 at each loss segment's start/end."""
    offsets = lengths_to_offsets([len(ids) for ids, _ in segments])
    is_loss_segment = np.array([in_loss for _, in_loss in segments], bool)
    deltas = np.zeros(offsets[-1] + 1, np.int32)
    np.add.at(deltas, offsets[:-1][is_loss_segment], 1)
    np.add.at(deltas, offsets[1:][is_loss_segment], -1)
    input_ids = np.fromiter(
        chain.from_iterable(ids for ids, _ in segments), np.int32, offsets[-1]
    )
    return {"input_ids": input_ids, "loss_mask": np.cumsum(deltas[:-1]) > 0}


def _split_into_parts(turns: Iterable[list], part_tokens: int) -> Iterator[list]:
    segments, token_count = [], 0
    for turn in turns:
        segments += turn
        token_count += sum(len(ids) for ids, _ in turn)
        if token_count >= part_tokens:
            yield segments
            segments, token_count = [], 0
    if segments:
        yield segments


def _iter_records(batches: Batches, text_col: str) -> Iterator[dict]:
    return (
        row for batch in slice_batches(batches, text_col) for row in batch.to_pylist()
    )


def _map_records(
    df: DataFrame, func: Callable[[Batches], Iterator[dict]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Batches:
        records = func(batches)
        while batch_records := list(islice(records, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_records, arrow_schema)

    return df.mapInArrow(map_partition, schema)
