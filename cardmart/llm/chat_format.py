"""Repair conversation roles at minimum cost and render the result with a chat template.

A state machine defines the allowed role transitions. Dynamic programming over its states finds the
minimum-cost edits that make a conversation valid: merging a message into the previous turn,
relabelling it, or inserting empty turns. No text is ever dropped.

Long conversations are split into parts, so no task has to hold one in full. Each part's cost table,
covering every pair of entry and exit states, is computed in parallel. Chaining these small tables
determines the boundary states, and each part is then repaired independently between its entry and
exit states. The total cost is still the global minimum.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    expr,
    isnull,
    lit,
    lower,
    sort_array,
    struct,
    trim,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardmart.llm.arrays import map_chunks
from cardmart.operators.joins import lookup_join
from cardmart.operators.ranking import add_rank_columns
from cardmart.sources.scratch import materialize

START, END = "start", "end"

# Maps each state (the role of the latest turn) to its allowed next states.
ALLOWED_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "tool": ("assistant",),
}
# Maps common aliases to canonical role names.
ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "ai": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}

_KEY_SCHEMA = "conv_id bigint, part bigint"
_COSTS_SCHEMA = (
    f"{_KEY_SCHEMA}, costs array<struct<entry: string, leave: string, cost: bigint>>"
)
_PART_SCHEMA = (
    f"{_KEY_SCHEMA}, text string,"
    " turns array<struct<role: string, start: int, end: int, n_messages: int>>,"
    " n_merged int, n_relabelled int, n_inserted int, cost bigint"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn. Defaults to ChatML.

    ``escapes`` lists replacements for control tokens, so message text cannot inject a turn.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    merge_separator: str = "\n\n"
    escapes: tuple[tuple[str, str], ...] = (("<|im_", "<\\|im_"),)


class RepairAction(NamedTuple):
    """The repair for one message: its assigned role and how it attaches to the previous turn."""

    cost: int
    role: str
    merged: bool
    relabelled: bool
    inserted: tuple[str, ...]


@dataclass
class RoleRepair:
    """Role state machine and edit costs. Inferring an unknown role costs ``guess_cost``."""

    legal_turns: Mapping[str, Sequence[str]] = field(
        default_factory=ALLOWED_TRANSITIONS.copy
    )
    merge_cost: int = 2
    insert_cost: int = 3
    relabel_cost: int = 5
    guess_cost: int = 1

    def __post_init__(self):
        self.roles = [state for state in self.legal_turns if state != START]
        self._bridges = {state: self._bridges_from(state) for state in self.legal_turns}
        if not all(END in paths for paths in self._bridges.values()):
            raise ValueError("every state must be able to reach the end")

    def cheapest(
        self, roles: Sequence[str | None], entry_state: str
    ) -> dict[str, tuple[int, tuple]]:
        """Return the minimum cost and path for each exit state reachable from ``entry_state``.

        Pass :data:`END` as the last role to close the conversation.
        """

        def get_transitions(
            state: str, role: str | None
        ) -> Iterator[tuple[int, str, RepairAction]]:
            return (
                (action.cost, action.role, action)
                for action in self._moves(state, role)
            )

        return _find_min_cost_paths(entry_state, roles, get_transitions)

    def repair(
        self, roles: Sequence[str | None], entry_state: str, exit_state: str
    ) -> list[RepairAction]:
        """Return the minimum-cost actions between two states, one for each item in ``roles``."""
        return _backtrack(self.cheapest(roles, entry_state)[exit_state][1])

    def _moves(self, state: str, input_role: str | None) -> Iterator[RepairAction]:
        for role in [END] if input_role == END else self.roles:
            relabelled = role != input_role
            cost = relabelled * (self.relabel_cost if input_role else self.guess_cost)
            if (inserted := self._bridges[state].get(role)) is not None:
                yield RepairAction(
                    cost + self.insert_cost * len(inserted),
                    role,
                    False,
                    relabelled,
                    inserted,
                )
            if role == state:
                yield RepairAction(cost + self.merge_cost, role, True, relabelled, ())

    def _bridges_from(self, state: str) -> dict[str, tuple[str, ...]]:
        """Find the fewest empty turns needed to reach each role from ``state``, using BFS."""
        paths, queue = {}, [(state, ())]
        for current_state, inserted in queue:
            for next_state in self.legal_turns.get(current_state, ()):
                if next_state not in paths:
                    paths[next_state] = inserted
                    queue.append((next_state, (*inserted, next_state)))
        return paths


def format_conversations(
    messages: DataFrame,
    *,
    repair: RoleRepair | None = None,
    template: ChatTemplate | None = None,
    part_size: int = 1000,
) -> DataFrame:
    """Repair and render messages with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per conversation and ``part`` of up to ``part_size`` messages. Concatenating
    ``text`` in part order gives the full conversation. ``turns`` holds each turn's role, the code
    point offsets of its content in ``text`` (for loss masks) and its message count (0 for inserted
    turns). The remaining columns hold the edit counts and their total ``cost``.

    Messages are sorted by turn (nulls last), role and text, and identical rows are deduplicated.
    Roles are case-insensitive; null and unknown roles are inferred. Null text is treated as empty,
    and rows with a null ``conv_id`` form one conversation. Ties between equal-cost repairs are
    broken deterministically by the order of states in the state machine.
    """
    repair, template = repair or RoleRepair(), template or ChatTemplate()
    canonical_roles = {
        alias: role for alias, role in ROLE_ALIASES.items() if role in repair.roles
    }
    canonical_roles |= {role: role for role in repair.roles}
    role_map = create_map(
        *(lit(name) for item in canonical_roles.items() for name in item)
    )
    message = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        try_element_at(role_map, lower(trim("role"))).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    normalized_df = messages.select(
        col("conv_id").cast("bigint"), message.alias("message")
    )

    long_ids_df = materialize(
        normalized_df.groupBy("conv_id")
        .count()
        .where(col("count") > part_size)
        .select("conv_id")
    )
    short_convs_df = lookup_join(
        normalized_df, long_ids_df, "conv_id", "left_anti", nulls_match=True
    )
    parts_df = _with_default_boundary_states(
        short_convs_df.groupBy("conv_id")
        .agg(sort_array(collect_set("message")).alias("messages"))
        .withColumn("part", lit(0).cast("bigint"))
    )
    if not long_ids_df.isEmpty():
        long_convs_df = lookup_join(
            normalized_df, long_ids_df, "conv_id", "left_semi", nulls_match=True
        )
        parts_df = parts_df.unionByName(
            _split_conversations(long_convs_df, repair, part_size)
        )
    return _flat_map_rows(
        parts_df,
        lambda part: [_repair_and_render(part, repair, template)],
        _PART_SCHEMA,
    )


def _find_min_cost_paths(
    entry_state: str, steps: Sequence, get_transitions: Callable
) -> dict[str, tuple]:
    """Return the minimum cost and path to each state reachable after all steps (Viterbi).

    ``get_transitions(state, step)`` yields (cost, next state, choice). A path is a linked list of
    the form ``(last choice, previous path)``.
    """
    best = {entry_state: (0, ())}
    for step in steps:
        next_best = {}
        for state, (path_cost, path) in best.items():
            for cost, next_state, choice in get_transitions(state, step):
                if (
                    next_state not in next_best
                    or path_cost + cost < next_best[next_state][0]
                ):
                    next_best[next_state] = (path_cost + cost, (choice, path))
        best = next_best
    return best


def _backtrack(path: tuple) -> list:
    steps = []
    while path:
        step, path = path
        steps.append(step)
    return steps[::-1]


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], list[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row as a dictionary and flatten the returned lists into rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_chunk(chunk: pa.Table) -> pa.Table:
        results = [result for row in chunk.to_pylist() for result in func(row)]
        return pa.Table.from_pylist(results, arrow_schema)

    return map_chunks(df, process_chunk, schema)


def _split_conversations(
    df: DataFrame, repair: RoleRepair, part_size: int
) -> DataFrame:
    """Split long conversations into parts, each with its entry and exit states."""
    ranked_df = add_rank_columns(df.distinct(), col("message"), within=["conv_id"])
    part_id = expr(f"(row_number - 1) div {part_size}").alias("part")
    sorted_messages = sort_array(collect_list("message")).alias("messages")
    parts_df = materialize(ranked_df.groupBy("conv_id", part_id).agg(sorted_messages))

    def compute_part_costs(part: dict) -> list[dict]:
        costs = [
            (entry_state, exit_state, cost)
            for entry_state, suffix in product(repair.legal_turns, ([], [END]))
            for exit_state, (cost, _) in repair.cheapest(
                part["roles"] + suffix, entry_state
            ).items()
        ]
        return [part | {"costs": costs}]

    roles_df = parts_df.select("conv_id", "part", col("messages.role").alias("roles"))
    costs_df = _flat_map_rows(roles_df, compute_part_costs, _COSTS_SCHEMA)
    return _join_boundary_states(
        parts_df,
        _resolve_boundary_states(costs_df, list(repair.legal_turns), max(part_size, 2)),
    )


def _resolve_boundary_states(
    costs_df: DataFrame, states: list[str], batch_size: int
) -> DataFrame:
    """Find each part's entry and exit states in the minimum-cost repair.

    The per-part cost tables are chained in batches. If a conversation spans several batches, the
    function recurses, treating each batch as a part.
    """
    sorted_parts = sort_array(collect_list(struct("part", "costs"))).alias("members")
    batch_id = expr(f"part div {batch_size}").alias("part")
    batches_df = materialize(costs_df.groupBy("conv_id", batch_id).agg(sorted_parts))

    def get_transitions(state: str, part: dict) -> Iterator[tuple[int, str, dict]]:
        for transition in part["costs"]:
            if transition["entry"] == state:
                yield transition["cost"], transition["leave"], transition | {
                    "part": part["part"]
                }

    def compute_batch_costs(batch: dict) -> list[dict]:
        costs = [
            (entry_state, exit_state, cost)
            for entry_state in states
            for exit_state, (cost, _) in _find_min_cost_paths(
                entry_state, batch["members"], get_transitions
            ).items()
        ]
        return [batch | {"costs": costs}]

    def backtrack_batch(batch: dict) -> list[dict]:
        _, path = _find_min_cost_paths(
            batch["entry"], batch["members"], get_transitions
        )[batch["leave"]]
        return [
            transition | {"conv_id": batch["conv_id"]}
            for transition in _backtrack(path)
        ]

    if batches_df.where(col("part") > 0).isEmpty():
        batch_states_df = _with_default_boundary_states(batches_df)
    else:
        batch_costs_df = _flat_map_rows(batches_df, compute_batch_costs, _COSTS_SCHEMA)
        batch_states_df = _join_boundary_states(
            batches_df, _resolve_boundary_states(batch_costs_df, states, batch_size)
        )
    return _flat_map_rows(
        batch_states_df, backtrack_batch, f"{_KEY_SCHEMA}, entry string, leave string"
    )


def _join_boundary_states(parts_df: DataFrame, states_df: DataFrame) -> DataFrame:
    return lookup_join(
        parts_df, states_df, ["conv_id", "part"], "inner", nulls_match=True
    )


def _with_default_boundary_states(parts_df: DataFrame) -> DataFrame:
    return parts_df.withColumns({"entry": lit(START), "leave": lit(END)})


def _repair_and_render(part: dict, repair: RoleRepair, template: ChatTemplate) -> dict:
    """Repair one part between its entry and exit states and render it with the template."""
    messages = part["messages"] + [{"role": END, "text": ""}] * (part["leave"] == END)
    actions = repair.repair(
        [message["role"] for message in messages], part["entry"], part["leave"]
    )
    fragments, turns, offset, is_turn_open = [], [], 0, part["entry"] != START

    def write(text: str) -> None:
        nonlocal offset
        fragments.append(text)
        offset += len(text)

    def record_turn(role: str) -> None:
        turns.append({"role": role, "start": offset, "end": offset, "n_messages": 0})

    for message, action in zip(messages, actions, strict=True):
        for role in () if action.merged else (*action.inserted, action.role):
            write(template.closing * is_turn_open)
            if is_turn_open := role != END:
                write(template.opening.format(role=role))
                record_turn(role)
        if action.merged:
            if not turns:
                record_turn(action.role)
            write(template.merge_separator)
        if action.role != END:
            content = message["text"]
            for token, escaped in template.escapes:
                content = content.replace(token, escaped)
            write(content)
            turns[-1]["end"] = offset
            turns[-1]["n_messages"] += 1
    return {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "text": "".join(fragments),
        "turns": turns,
        "n_merged": sum(action.merged for action in actions),
        "n_relabelled": sum(action.relabelled for action in actions),
        "n_inserted": sum(len(action.inserted) for action in actions),
        "cost": sum(action.cost for action in actions),
    }
