"""Format conversations for training, with loss masks aligned by token offsets.

Each conversation is rendered in full and tokenized once, as the model will see it. The byte spans of the turns that
contribute to the loss are then mapped to tokens by binary search over the token offsets.
"""

import re
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, chain, groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    lit,
    lower,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from facetide.llm.arrays import flatten_bytes
from facetide.llm.frames import store
from facetide.llm.tokens import Encoder, load_tokenizer, broadcast_tokenizer

Turn = tuple[str, str]
Span = tuple[int, int]

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "part": pa.int32(),
        "whole": pa.bool_(),
        "text": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens")

# ``turns`` and ``loss`` hold SHA-256 digests when ``whole`` is true, and otherwise the raw bytes still to be hashed.
_READ_BACK_SCHEMA = pa.schema(
    [
        *map(_FORMATTED_SCHEMA.field, ("conv_id", "first_turn", "part", "whole")),
        *((name, pa.binary()) for name in ("turns", "loss")),
        *((name, pa.int64()) for name in _COUNT_COLUMNS),
    ]
)
_LAST_SECTION = 2**63 - 1
_ROWS_PER_BATCH = 32
_CHARS_PER_ENCODING = 2 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    These delimiters and the ``reserved`` ones from other templates are control strings. Within a role or text,
    backslashes are doubled and each control string is escaped with a backslash after its first character. This
    prevents text from injecting a turn and keeps the escaping reversible.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        controls = self.control_strings
        if len(set(controls)) < len(controls) or any(
            len(control) < 2 or "\\" in control for control in controls
        ):
            raise ValueError(
                "control strings must differ, be two characters or longer, and hold no backslash"
            )
        for first, second in product(controls, controls):
            if (first != second and first in second) or any(
                second.startswith(first[i:]) for i in range(1, len(first))
            ):
                raise ValueError(f"the control strings {first} and {second} overlap")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end

    @property
    def control_strings(self) -> tuple[str, ...]:
        return *self.marks, *self.reserved

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for control in self.control_strings:
            text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[Span]]:
        """Return the formatted conversation and the UTF-8 byte span of each turn's text."""
        rendered_turns, spans, offset = [], [], 0
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.role_end
            body = self.escape(text)
            start = offset + len(header.encode())
            end = start + len(body.encode())
            offset = end + len(self.turn_end.encode())
            rendered_turns.append(header + body + self.turn_end)
            spans.append((start, end))
        return "".join(rendered_turns), spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a formatted conversation into turns. This is the inverse of ``render``."""
        *rendered_turns, _ = formatted.split(self.turn_end)
        turns = (
            turn.removeprefix(self.turn_start).split(self.role_end)
            for turn in rendered_turns
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def mask_tokens(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap a span. Both inputs are sorted (start, end) rows."""
    spans = spans[spans[:, 0] < spans[:, 1]]
    start_idx = np.searchsorted(offsets[:, 1], spans[:, 0], side="right")
    end_idx = np.searchsorted(offsets[:, 0], spans[:, 1], side="left")
    start_counts, end_counts = (
        np.bincount(idx, minlength=len(offsets) + 1) for idx in (start_idx, end_idx)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    learn_turn_end: bool = False,
    part_turns: int = 1_024,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``text``, ``input_ids`` and ``loss_mask``.

    The mask covers the text of ``loss_roles`` turns, plus their end delimiters if ``learn_turn_end`` is set. The
    delimiters are special tokens, added to the vocabulary if missing, so no token crosses a text boundary.

    Each conversation produces one row with ``whole`` set, unless its turn numbers cross a multiple of ``part_turns``
    or it exceeds ``part_chars``. It then continues on further rows, ordered by ``first_turn`` and ``part``. Every row
    ends with a delimiter, so the concatenated token ids match those of the full conversation. Turns are never split.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Empty input produces empty output.
    """
    tokenizer_broadcast = broadcast_tokenizer(turns.sparkSession, tokenizer_path)
    turn_end_bytes = len(template.turn_end.encode()) if learn_turn_end else 0

    def render_parts(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, _), section in groupby(rows, itemgetter("conv_id", "section")):
            for index, (part, next_part) in enumerate(
                pairwise(chain(_batch_by_chars(section, part_chars), [None]))
            ):
                text, spans = template.render(map(itemgetter("role", "text"), part))
                loss_spans = np.array(spans)[
                    [turn["role"] in loss_roles for turn in part]
                ] + (0, turn_end_bytes)
                key = dict(conv_id=conv_id, first_turn=part[0]["turn"], part=index)
                yield dict(
                    key,
                    whole=not (part[0]["divided"] or index or next_part),
                    text=text,
                    learned=loss_spans,
                )

    def format_parts(rows: Iterator[dict]) -> Iterator[dict]:
        encoder = None
        for parts in _batch_by_chars(render_parts(rows), _CHARS_PER_ENCODING):
            encoder = encoder or Encoder(
                _load_chat_tokenizer(tokenizer_broadcast.value, template)
            )
            texts = pa.array(part["text"] for part in parts)
            ids, bounds, offsets = encoder.encode_with_offsets(texts)
            loss_spans = [
                part["learned"] + text_start
                for part, text_start in zip(parts, flatten_bytes(texts)[1])
            ]
            mask = mask_tokens(offsets, np.concatenate(loss_spans))
            for part, (start, end) in zip(parts, pairwise(bounds)):
                yield dict(
                    part,
                    input_ids=ids[start:end].astype(np.int32),
                    loss_mask=mask[start:end],
                )

    string_cols = [
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    ]
    typed_turns = turns.select(
        col("conv_id").cast("long"), col("turn").cast("long"), *string_cols
    )
    sections = _assign_sections(typed_turns, part_turns).repartition(
        "conv_id", "section"
    )
    sorted_turns = sections.sortWithinPartitions(
        "conv_id", "section", asc_nulls_last("turn"), "role", "text"
    )
    return _map_rows(sorted_turns, format_parts, _FORMATTED_SCHEMA)


def digest_conversations(
    formatted: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute one row of checksums and counts per formatted conversation, for validation against the source.

    ``turns_sha256`` covers the role and text of each turn parsed from ``text``, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover the decoded, unescaped text of the tokens selected by the loss mask.

    Rows are parsed and decoded without a shuffle, and single-row conversations are hashed in the same pass. Digests
    cannot be merged, so the decoded parts of a split conversation stream through one task, one part at a time.
    """
    tokenizer_broadcast = broadcast_tokenizer(formatted.sparkSession, tokenizer_path)

    def decode_rows(rows: Iterator[dict]) -> Iterator[dict]:
        tokenizer = None
        for row in rows:
            tokenizer = tokenizer or _load_chat_tokenizer(
                tokenizer_broadcast.value, template
            )
            parsed, loss_ids = (
                template.parse(row["text"]),
                row["input_ids"][row["loss_mask"]],
            )
            loss_text = template.unescape(
                tokenizer.decode(loss_ids.tolist(), skip_special_tokens=False)
            )
            counts = dict(
                zip(
                    _COUNT_COLUMNS,
                    map(
                        len,
                        (parsed, loss_text, row["text"], row["input_ids"], loss_ids),
                    ),
                )
            )
            turns = "".join(f"{role}\n{text}\n" for role, text in parsed).encode()
            loss = loss_text.encode()
            if row["whole"]:
                turns = sha256(turns).digest()
                loss = sha256(loss).digest()
            yield dict(row, **counts, turns=turns, loss=loss)

    decoded = store(
        _map_rows(
            formatted.select(*_FORMATTED_SCHEMA.names), decode_rows, _READ_BACK_SCHEMA
        )
    ).rows
    parts = decoded.where(~col("whole")).repartition("conv_id")
    sorted_parts = parts.sortWithinPartitions(
        "conv_id", asc_nulls_last("first_turn"), "part"
    )
    digests = decoded.where("whole").union(
        _map_rows(sorted_parts, _digest_parts, _READ_BACK_SCHEMA)
    )
    turns_sha256, loss_sha256 = (
        lower(F.hex(name)).alias(f"{name}_sha256") for name in ("turns", "loss")
    )
    return digests.select(
        "conv_id",
        "n_turns",
        turns_sha256,
        "loss_chars",
        loss_sha256,
        "formatted_chars",
        "n_tokens",
        "loss_tokens",
    )


def _assign_sections(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add each turn's ``section`` and a ``divided`` flag for conversations that span multiple sections."""
    section = coalesce(floor(col("turn") / part_turns), lit(_LAST_SECTION))

    # Wrap the id in a struct to make the join key null-safe.
    keyed = turns.withColumns({"key": struct("conv_id"), "section": section})
    divided = store(
        keyed.groupBy("key")
        .agg((F.min("section") < F.max("section")).alias("divided"))
        .where("divided")
    )
    return divided.joined_to(keyed, "key", "left").drop("key")


def _digest_parts(rows: Iterator[dict]) -> Iterator[dict]:
    """Hash each conversation's decoded parts in order and sum their counts, yielding one row per conversation."""
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash, loss_hash, counts = (
            sha256(),
            sha256(),
            dict.fromkeys(_COUNT_COLUMNS, 0),
        )
        for part in parts:
            turns_hash.update(part["turns"])
            loss_hash.update(part["loss"])
            counts = {name: total + part[name] for name, total in counts.items()}
        yield dict(
            counts,
            conv_id=conv_id,
            whole=True,
            turns=turns_hash.digest(),
            loss=loss_hash.digest(),
        )


def _load_chat_tokenizer(definition: str, template: ChatTemplate) -> Tokenizer:
    tokenizer = load_tokenizer(definition)
    special_tokens = {
        token.content
        for token in tokenizer.get_added_tokens_decoder().values()
        if token.special
    }
    if unreserved_tokens := special_tokens - set(template.control_strings):
        raise ValueError(
            f"the template must reserve the tokenizer's special tokens {sorted(unreserved_tokens)}"
        )
    tokenizer.add_special_tokens(list(template.marks))
    return tokenizer


def _batch_by_chars(rows: Iterable[dict], char_limit: int) -> Iterator[list[dict]]:
    """Group rows into batches, ending each batch once its total text length exceeds ``char_limit``."""
    batch, char_count = [], 0
    for row in rows:
        batch.append(row)
        char_count += len(row["text"]) + 1
        if char_count > char_limit:
            yield batch
            batch, char_count = [], 0
    if batch:
        yield batch


def _map_rows(
    rows: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Stream each partition through ``func`` as row dictionaries, with list values as NumPy arrays."""

    def to_values(column: pa.Array) -> Iterable:
        return (
            column.to_numpy(zero_copy_only=False)
            if pa.types.is_list(column.type)
            else column.to_pylist()
        )

    def iter_records(batch: pa.RecordBatch) -> Iterator[dict]:
        return (
            dict(zip(batch.column_names, row))
            for row in zip(*map(to_values, batch.columns))
        )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(
            func(chain.from_iterable(map(iter_records, batches))), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(results), schema)

    return rows.mapInArrow(map_partition, from_arrow_schema(schema))
