"""Render conversations as ChatML after repairing invalid role sequences at minimum cost."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    expr,
    inline,
    isnull,
    lit,
    lower,
    octet_length,
    replace,
    sort_array,
    struct,
    trim,
    try_element_at,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from segmill.errors import SettingsError
from segmill.llm.documents import with_join_hint, text_string
from segmill.operators.relational.joins import lookup_join
from segmill.operators.relational.running import with_running_totals
from segmill.runtime import checkpoint, materialize

# Automaton of valid role sequences. The state is the previous turn's role; ASSISTANT is the accepting state.
ROLES = ("system", "user", "assistant", "tool")
SYSTEM, USER, ASSISTANT, TOOL, START = range(5)
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}
UNKNOWN_ROLE = len(ROLES)

# Alternative role names used by chat datasets.
_ROLE_ALIASES = {
    "developer": SYSTEM,
    "human": USER,
    "gpt": ASSISTANT,
    "bot": ASSISTANT,
    "function": TOOL,
}

_OPEN = "<|im_start|>"
_CLOSE = "<|im_end|>\n"
_BETWEEN_MERGED = "\n\n"

# Bytes added to each turn's text size when sizing parts.
_TURN_OVERHEAD_BYTES = 64

_RENDERED_SCHEMA = (
    "text string, spans array<struct<role: string, start: long, stop: long>>, "
    "n_turns long, n_merged long, n_relabelled long, n_inserted long, cost double"
)


@dataclass(frozen=True)
class RepairCosts:
    """Costs of merging a turn into the previous one, inserting an empty turn, and relabelling a role."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0

    def __post_init__(self):
        if not all(
            0 < cost < math.inf for cost in (self.merge, self.insert, self.relabel)
        ):
            raise SettingsError("Repair costs must be positive and finite.")


class RoleRepairAutomaton:
    """Weighted role automaton. ``moves[input_role, state, role]`` is the cost of assigning ``role`` to a turn."""

    def __init__(self, costs: RepairCosts):
        self.moves = np.full((UNKNOWN_ROLE + 1, START + 1, START + 1), math.inf)
        # Roles of the empty turns to insert for each (state, role), or None where merging is cheaper.
        self.fillers = {}
        for state in ALLOWED_TRANSITIONS:
            repairs = {
                role: (costs.insert * len(path), path)
                for role, path in _shortest_role_paths(state).items()
            }
            if state != START and (
                state not in repairs or costs.merge <= repairs[state][0]
            ):
                repairs[state] = costs.merge, None
            for role, (cost, filler_roles) in repairs.items():
                self.fillers[state, role] = filler_roles
                self.moves[:, state, role] = cost + costs.relabel * (
                    np.arange(UNKNOWN_ROLE + 1) != role
                )
        self.endings = [
            () if state == ASSISTANT else (*self.fillers[state, ASSISTANT], ASSISTANT)
            for state in range(START + 1)
        ]
        self.ending_costs = costs.insert * np.array(
            [len(ending) for ending in self.endings]
        )

    def transfer(self, input_roles: Sequence[int]) -> list[float]:
        """Return the flattened matrix of minimum state-to-state costs over the turns (a min-plus product)."""
        product = reduce(
            lambda left, right: (left[:, :, None] + right).min(axis=1),
            self.moves[list(input_roles)],
        )
        return product.ravel().tolist()

    def handovers(self, parts: list[dict]) -> list[dict]:
        """Return each part's entry and exit state in the minimum-cost repair. The last part's exit is None."""
        transfers = np.reshape(
            [part["transfer"] for part in parts], (len(parts), START + 1, START + 1)
        )
        states = _min_cost_path(transfers, START, self.ending_costs)[0][:-1]
        boundaries = zip(parts, [START, *states], [*states, None], strict=True)
        return [
            {"part": part["part"], "entry": start, "exit": end}
            for part, start, end in boundaries
        ]

    def render(
        self,
        input_roles: list[int],
        texts: list[str],
        entry_state: int,
        exit_state: int | None,
    ) -> dict:
        """Repair and render turns from ``entry_state`` to ``exit_state``, or to a valid ending if that is None."""
        final_costs = (
            self.ending_costs
            if exit_state is None
            else np.where(np.arange(START + 1) == exit_state, 0, math.inf)
        )
        roles, cost = _min_cost_path(self.moves[input_roles], entry_state, final_costs)
        # Each chunk is (role, text, whether it is merged into the previous message).
        chunks = []
        for state, role, text in zip(
            [entry_state, *roles[:-1]], roles, texts, strict=True
        ):
            filler_roles = self.fillers[state, role]
            chunks += [
                *((filler, "", False) for filler in filler_roles or ()),
                (role, text, filler_roles is None),
            ]
        if exit_state is None:
            chunks += [(filler, "", False) for filler in self.endings[roles[-1]]]

        fragments, spans, length = [], [], 0
        for role, text, is_merged in chunks:
            close_tag = _CLOSE if fragments or entry_state != START else ""
            prefix = (
                _BETWEEN_MERGED if is_merged else f"{close_tag}{_OPEN}{ROLES[role]}\n"
            )
            start = (
                spans.pop()["start"]
                if is_merged and spans
                else length + (0 if is_merged else len(prefix))
            )
            fragments += [prefix, text]
            length += len(prefix) + len(text)
            spans.append({"role": ROLES[role], "start": start, "stop": length})
        return {
            "text": "".join(fragments) + (_CLOSE if exit_state is None else ""),
            "spans": spans,
            "n_turns": len(input_roles),
            "n_merged": sum(is_merged for _, _, is_merged in chunks),
            "n_relabelled": sum(
                old != new for old, new in zip(input_roles, roles, strict=True)
            ),
            "n_inserted": len(chunks) - len(input_roles),
            "cost": cost,
        }


def format_conversations(
    turns: DataFrame, costs: RepairCosts = RepairCosts(), part_bytes: int = 4 << 20
) -> DataFrame:
    """Repair the roles of each conversation at minimum total cost and render it as ChatML. No text is lost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``part``, the rendered
    ``text``, the ``spans`` of its messages in code points (for loss masks), and the counts and ``cost`` of
    the repairs. A conversation of up to ``part_bytes`` is returned as part 0. A longer one is split into parts
    whose texts concatenate to the full conversation; they are repaired in separate tasks, and the repair is
    still globally optimal.

    Turns are ordered by turn number (nulls last), then role, then text hash. Duplicate rows count once.
    Roles are trimmed and matched case-insensitively; null and unknown roles are relabelled. Null text is
    treated as empty, and ChatML markers in the text are escaped by inserting a space. Rows with a null
    ``conv_id`` form one conversation. Ties between repairs are broken by the order of ``ROLES``. Other
    columns are ignored, and empty input returns no rows.
    """
    automaton = RoleRepairAutomaton(costs)
    normalized_df = _normalize_turns(turns)
    sizes_df = normalized_df.groupBy("conversation").agg(F.sum("size").alias("size"))
    long_keys = materialize(
        sizes_df.where(col("size") > part_bytes).select("conversation")
    )
    short_df = (
        normalized_df.join(with_join_hint(long_keys, 2), "conversation", "left_anti")
        if long_keys.rows
        else normalized_df
    )
    parts_df = _collect_turns(short_df.selectExpr("*", "0L AS part")).selectExpr(
        "*", f"{START} AS entry", "int(NULL) AS exit"
    )
    if long_keys.rows:
        parts_df = parts_df.unionByName(
            _split_long_conversations(
                lookup_join(normalized_df, long_keys, ["conversation"]),
                automaton,
                part_bytes,
            )
        )
    rendered = _apply_row_udf(
        automaton.render, _RENDERED_SCHEMA, "turns.role", "turns.text", "entry", "exit"
    )
    return parts_df.select(
        "conversation.conv_id", "part", rendered.alias("chat")
    ).select("conv_id", "part", "chat.*")


def _normalize_turns(turns: DataFrame) -> DataFrame:
    roles_by_name = {name: role for role, name in enumerate(ROLES)} | _ROLE_ALIASES
    role_map = create_map(
        *(lit(value) for pair in roles_by_name.items() for value in pair)
    )
    role = try_element_at(role_map, lower(trim(col("role").cast("string"))))
    return turns.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        isnull("turn").alias("unnumbered"),
        coalesce(col("turn").cast("long"), lit(0)).alias("turn"),
        coalesce(role, lit(UNKNOWN_ROLE)).alias("role"),
        xxhash64(text_string()).alias("tie"),
        replace(text_string(), lit("<|im_"), lit("<| im_")).alias("text"),
        (octet_length(text_string()).cast("long") + _TURN_OVERHEAD_BYTES).alias("size"),
    )


def _collect_turns(df: DataFrame) -> DataFrame:
    """Return one row per conversation part, with its ``turns`` deduplicated and sorted."""
    turn = struct("unnumbered", "turn", "role", "tie", "text")
    return df.groupBy("conversation", "part").agg(
        sort_array(collect_set(turn)).alias("turns")
    )


def _split_long_conversations(
    df: DataFrame, automaton: RoleRepairAutomaton, part_bytes: int
) -> DataFrame:
    """Split long conversations into parts. Only each part's small cost matrix is collected per conversation."""
    sort_keys = ["unnumbered", "turn", "role", "tie"]
    cumulative_df = with_running_totals(
        materialize(df.distinct()), ["conversation"], sort_keys, ["size"]
    )
    parts_df = checkpoint(
        _collect_turns(
            cumulative_df.withColumn("part", expr(f"size_before DIV {part_bytes}"))
        )
    )
    transfers_df = parts_df.withColumn(
        "transfer", _apply_row_udf(automaton.transfer, "array<double>", "turns.role")
    )
    grouped_df = transfers_df.groupBy("conversation").agg(
        sort_array(collect_list(struct("part", "transfer"))).alias("parts")
    )
    boundary_states = _apply_row_udf(
        automaton.handovers, "array<struct<part: long, entry: int, exit: int>>", "parts"
    )
    return parts_df.join(
        grouped_df.select("conversation", inline(boundary_states)).hint("merge"),
        ["conversation", "part"],
    )


def _apply_row_udf(function, result_type: str, *columns: str) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        results = (
            function(*(value.as_py() for value in row))
            for row in zip(*arrays, strict=True)
        )
        return pa.array(results, arrow_type)

    return arrow_udf(apply, result_type).asNondeterministic()(*columns)


def _min_cost_path(
    cost_matrices: np.ndarray, entry_state: int, final_costs: np.ndarray
) -> tuple[list[int], float]:
    """Return the state after each step of the minimum-cost path, and its total cost including ``final_costs``."""
    cost_to_go, best_transitions = final_costs, []
    for matrix in cost_matrices[::-1]:
        candidate_costs = matrix + cost_to_go
        best_transitions.append(candidate_costs.argmin(axis=1))
        cost_to_go = candidate_costs.min(axis=1)
    states = [entry_state]
    for next_states in reversed(best_transitions):
        states.append(int(next_states[states[-1]]))
    return states[1:], float(cost_to_go[entry_state])


def _shortest_role_paths(state: int) -> dict[int, tuple[int, ...]]:
    """Map each role reachable from ``state`` to the shortest sequence of intermediate roles."""
    paths = {}
    frontier = [(role, ()) for role in ALLOWED_TRANSITIONS[state]]
    for role, path in frontier:
        if role not in paths:
            paths[role] = path
            frontier += [
                (next_role, (*path, role)) for next_role in ALLOWED_TRANSITIONS[role]
            ]
    return paths
