"""Chat formatting: validate role order with a state machine and emit loss-masked segments.

Conversations are kept as one row per turn, so task memory is independent of their length.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Turns whose numbers differ only in this many low bits form a block, which one task sorts.
BLOCK_BITS = 10

_ENTITY = re.compile(r"&#(\d+);")
_ENTITY_CHARACTERS = "&#;0123456789"

_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, n_faults bigint"
)
_DIGEST_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Role:
    """The state of the conversation state machine after a turn with this role.

    `next` lists the roles that may follow, `final` says whether the conversation may end here, and
    `loss` names the segments of the turn that are trained on: `header`, `text` or `footer`.
    """

    next: tuple[str, ...]
    final: bool = False
    loss: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: header (`opening`, role, `separator`), text and footer (`closing`).

    Any of the `controls` found in a text or role is escaped by encoding its first character as a
    numeric entity, as in `&#60;|im_end|>`. A literal `&#` is escaped the same way, which makes the
    escaping reversible. All other text is unchanged.
    """

    first: tuple[str, ...]
    roles: Mapping[str, Role]
    opening: str
    separator: str
    closing: str
    controls: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.opening.startswith(self.controls):
            raise ValueError("a turn must open with a control string")
        reserved_chars = _ENTITY_CHARACTERS + "".join(
            control[1:] for control in self.controls
        )
        if any(
            control[0] in reserved_chars or "&" in control for control in self.controls
        ):
            raise ValueError("control strings must not overlap each other or an entity")
        if self.separator[:1] in _ENTITY_CHARACTERS:
            raise ValueError(
                "the separator must not be empty or start like part of an entity"
            )
        referenced_roles = {
            *self.first,
            *(name for role in self.roles.values() for name in role.next),
        }
        if not referenced_roles <= set(self.roles):
            raise ValueError(
                f"undeclared roles: {sorted(referenced_roles - set(self.roles))}"
            )

    def escape(self, text: Column, *extra_controls: str) -> Column:
        for control in ("&#", *self.controls, *extra_controls):
            text = F.replace(
                text, F.lit(control), F.lit(f"&#{ord(control[0])};{control[1:]}")
            )
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return _ENTITY.sub(lambda entity: chr(int(entity[1])), text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in formatted output."""
        prefix, *turns = formatted.split(self.opening)
        if prefix or not all(turn.endswith(self.closing) for turn in turns):
            raise ValueError("the text does not follow the template")
        for turn in turns:
            role, text = turn.removesuffix(self.closing).split(self.separator, 1)
            yield self.unescape(role), self.unescape(text)


CHATML = ChatTemplate(
    first=("system", "user"),
    roles={
        "system": Role(next=("user",)),
        "user": Role(next=("assistant",)),
        "assistant": Role(next=("user", "tool"), final=True, loss=("text",)),
        "tool": Role(next=("assistant", "tool")),
    },
    opening="<|im_start|>",
    separator="\n",
    closing="<|im_end|>\n",
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Apply the chat template to each row of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, the turn's zero-based `position`, its `segments` of `text` and `loss`, and a
    `fault` if validation fails: `unknown_role`, `out_of_turn`, or `unfinished` when the last turn
    has a non-final role. Invalid turns are still formatted, and the state machine continues from
    their role. The result is partitioned by `block`, which covers the whole conversation unless it
    is long enough to be `split`.

    Null roles and texts become empty strings, and null ids form one conversation. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows count as separate turns. Text is
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    role = F.col("role")
    header = (F.lit(template.opening), template.escape(role, template.separator[0]))
    parts = {
        "header": F.concat(*header, F.lit(template.separator)),
        "text": template.escape(F.col("text")),
        "footer": F.lit(template.closing),
    }

    def build_segment(part: str) -> Column:
        loss_roles = [
            name for name, state in template.roles.items() if part in state.loss
        ]
        return F.struct(parts[part].alias("text"), role.isin(loss_roles).alias("loss"))

    return _with_turn_state(turns_df).select(
        "conv_id",
        "position",
        F.array(*map(build_segment, parts)).alias("segments"),
        _transition_fault(template).alias("fault"),
        "block",
        (F.col("size") < F.col("total")).alias("split"),
    )


def _transition_fault(template: ChatTemplate) -> Column:
    """Return the fault code, if any, for the transition from `state` (initially null) to `role`."""
    role, state = F.col("role"), F.col("state")
    is_allowed = F.when(state.isNull(), role.isin(*template.first))
    for name, role_spec in template.roles.items():
        is_allowed = is_allowed.when(state == name, role.isin(*role_spec.next))
    final_roles = [
        name for name, role_spec in template.roles.items() if role_spec.final
    ]
    return (
        F.when(~role.isin(*template.roles), "unknown_role")
        .when(~is_allowed, "out_of_turn")
        .when(
            (F.col("position") == F.col("total") - 1) & ~role.isin(final_roles),
            "unfinished",
        )
    )


def _with_turn_state(turns_df: DataFrame) -> DataFrame:
    """Add each turn's `position`, the previous role as `state` and the `total` turn count.

    Long conversations are partitioned into blocks. Each block needs only a summary of the earlier
    ones: their size and last role.
    """
    turn = F.col("turn").cast("long")
    block_order = F.struct(
        turn.isNull().alias("unnumbered"), F.shiftright(turn, BLOCK_BITS).alias("at")
    )
    keyed_df = turns_df.select(
        F.struct("conv_id", block_order.alias("place")).alias("block"),
        turn.alias("turn"),
        *(F.col(name).cast("string") for name in ("role", "text")),
    ).fillna("")
    blocks_df = keyed_df.groupBy("block").agg(
        F.count("*").alias("size"),
        F.max(F.struct("turn", "role"))["role"].alias("exit"),
    )
    conversation_window = Window.partitionBy("block.conv_id")
    running_window = conversation_window.orderBy("block.place")
    block_state_df = blocks_df.select(
        "block",
        "size",
        (F.sum("size").over(running_window) - F.col("size")).alias("before"),
        F.lag("exit").over(running_window).alias("entry"),
        F.sum("size").over(conversation_window).alias("total"),
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    return keyed_df.join(block_state_df, "block").withColumns(
        {
            "conv_id": F.col("block.conv_id"),
            "position": F.col("before") + F.row_number().over(block_window) - 1,
            "state": F.coalesce(F.lag("role").over(block_window), "entry"),
        }
    )


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Re-parse formatted turns and hash each conversation, to audit them against the source.

    Returns `conv_id`, `n_turns`, `turns_sha256` over each newline-terminated role and text,
    `loss_chars` and `loss_sha256` of the unescaped text under the loss mask, `formatted_chars` and
    `n_faults`. SHA-256 is sequential, so each conversation streams through one task, turn by turn.
    When called directly after formatting, only the `split` conversations need a shuffle.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_conversation(rows: Iterable[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_faults = 0
        for row in rows:
            formatted_turn = "".join(segment["text"] for segment in row["segments"])
            for role, text in template.parse(formatted_turn):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for segment in filter(itemgetter("loss"), row["segments"]):
                text = template.unescape(segment["text"])
                loss_hash.update(text.encode())
                loss_chars += len(text)
            formatted_chars += len(formatted_turn)
            n_faults += row["fault"] is not None
        return (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
            n_faults,
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            (key, *digest_conversation(group))
            for key, group in groupby(rows, itemgetter("conv_id"))
        )
        for result_batch in batched(results, _DIGEST_BATCH_SIZE):
            yield pa.record_batch(list(zip(*result_batch)), schema=arrow_schema)

    def repartition_and_digest(df: DataFrame, partition_key: str) -> DataFrame:
        sorted_df = df.repartition(partition_key).sortWithinPartitions(
            "conv_id", "position"
        )
        return sorted_df.select("conv_id", "segments", "fault").mapInArrow(
            digest_partition, schema
        )

    unsplit_df = formatted_df.where("NOT split")
    split_df = formatted_df.where("split")
    return repartition_and_digest(unsplit_df, "block").union(
        repartition_and_digest(split_df, "conv_id")
    )
