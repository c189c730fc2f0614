"""Chat formatting: repair the role sequence at minimum cost, then apply a chat template."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    col,
    create_map,
    isnull,
    lit,
    lower,
    replace,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenhand.cluster import materialize
from evenhand.llm.batches import named
from evenhand.llm.turn_repair import START, TurnEdit, TurnRules, find_min_cost_paths
from evenhand.llm.words import WHITESPACE
from evenhand.operators.joins import broadcast_if_small
from evenhand.operators.ordering import with_running_totals

# Maps alternative role names found in datasets to the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "bot": "assistant",
    "model": "assistant",
    "developer": "system",
    "function": "tool",
}
_RENDERED_SCHEMA = (
    "part long, n_parts long, text string, trained_spans array<struct<start: long, end: long>>, "
    "roles array<string>, n_turns long, n_merged long, n_relabelled long, n_inserted long, "
    "repair_cost long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for a turn: ``opening``, the role and a newline, the text, then ``closing``."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    trained_role: str = "assistant"

    def defuse(self, text: Column) -> Column:
        """Escape template markers in ``text`` by inserting a space, to prevent role injection."""
        for marker in (self.opening.strip(), self.closing.strip()):
            text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return text

    def render(
        self, current_role: str, edits: Sequence[TurnEdit], texts: Sequence[str]
    ) -> tuple:
        """Render ``edits`` and return the text, trained spans and roles of the new turns.

        ``current_role`` is the role whose turn is still open, if any. The spans cover the trained
        role's text and closing marker, and exclude inserted turns.
        """
        segments, roles = [], []
        for edit, text in zip(edits, texts):
            if edit.merged:
                segments.append((self.joiner + text, current_role))
                continue
            segments.append((self.closing if current_role else "", current_role))
            segments += [
                (f"{self.opening}{role}\n{self.closing}", None)
                for role in edit.inserted
            ]
            roles += edit.inserted
            if current_role := edit.role:
                segments += [
                    (f"{self.opening}{current_role}\n", None),
                    (text, current_role),
                ]
                roles.append(current_role)
        spans, length = [], 0
        for role, run in groupby(segments, itemgetter(1)):
            start = length
            length = length + sum(len(segment) for segment, _ in run)
            if role == self.trained_role and length > start:
                spans.append((start, length))
        return "".join(segment for segment, _ in segments), spans, roles


def _map_groups(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column | str],
    func: Callable,
    schema: str,
) -> DataFrame:
    """Stream each sorted group through ``func``, which yields ``(conv, *schema fields)`` tuples."""
    output_schema = StructType([df.schema["conv"], *StructType.fromDDL(schema)])
    row_type = pa.struct(to_arrow_schema(output_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            result
            for _, group in groupby(rows, itemgetter(*keys))
            for result in func(group)
        )
        for chunk in batched(results, 256):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, output_schema)
    )


def _split_long_conversations(
    turns: DataFrame, rules: TurnRules, part_turns: int
) -> DataFrame:
    """Split long conversations into parts and add each part's optimal entry and exit states.

    The minimum cost between every pair of states is computed per part. Only these small cost tables
    are shuffled to one task per conversation, which runs the same path search used for turns.
    """
    steps_by_role = {role or None: rules.step(role or None) for role in rules.follows}

    def compute_part_costs(part_rows: Iterator[dict]) -> Iterator[tuple]:
        rows = list(part_rows)
        steps = [steps_by_role[row["role"]] for row in rows]
        paths = [
            (entry_state, exit_state, cost)
            for entry_state in rules.follows
            for exit_state, cost, _ in find_min_cost_paths(entry_state, steps)
        ]
        yield rows[0]["conv"], rows[0]["part"], paths

    def resolve_boundary_states(parts: Iterator[dict]) -> Iterator[tuple]:
        def build_step(row: dict) -> dict:
            transitions = {state: [] for state in rules.follows}
            for entry_state, exit_state, cost in (
                path.values() for path in row["paths"]
            ):
                transitions[entry_state].append(
                    (
                        exit_state,
                        cost,
                        (row["conv"], row["part"], entry_state, exit_state),
                    )
                )
            return transitions

        candidate_paths = find_min_cost_paths(START, map(build_step, parts))
        [(_, _, (best_path, _))] = find_min_cost_paths(
            START, [{START: candidate_paths}, rules.closing_step()]
        )
        return iter(best_path)

    deduped_df = turns.withColumn("n", lit(1)).distinct()
    ranked_df = with_running_totals(deduped_df, ["conv"], ["place"], ["n"]).selectExpr(
        *turns.columns,
        f"n_before DIV {part_turns} AS part",
        f"(n_total - 1) DIV {part_turns} + 1 AS n_parts",
    )
    ranked_df = materialize(ranked_df)
    schema = "part long, paths array<struct<entry: string, leave: string, cost: long>>"
    costs_df = _map_groups(
        ranked_df.drop("text"), ["conv", "part"], ["place"], compute_part_costs, schema
    )
    schema = "part long, entry string, leave string"
    states_df = _map_groups(
        costs_df, ["conv"], ["part"], resolve_boundary_states, schema
    )
    return ranked_df.join(states_df, ["conv", "part"])


def format_chats(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    aliases: Mapping[str, str] = ROLE_ALIASES,
    part_turns: int = 2048,
) -> DataFrame:
    """Repair each conversation with minimum-cost merges, relabels and insertions, then render it.

    A conversation with more than ``part_turns`` turns is returned as multiple rows, whose texts
    concatenate in ``part`` order. Splitting does not change the repair.

    Role matching ignores case and surrounding whitespace; null or unknown roles are inferred. Null
    text is treated as empty. Null turn numbers sort last, and ties are broken by the role order in
    ``rules`` and then by a hash of the text. Duplicate rows and rows with a null conversation ID
    are dropped. Among equal-cost repairs, the one that leaves earlier turns unchanged is preferred.
    Other columns are ignored, and empty input produces no rows.

    Returns:
        A DataFrame with ``conversation_col``, ``part``, ``n_parts``, ``text``, ``trained_spans``
        (zero-based, end-exclusive code point offsets), ``roles`` (of the turns that start in the
        part), and the per-part ``n_turns``, ``n_merged``, ``n_relabelled``, ``n_inserted`` and
        ``repair_cost``.
    """
    known_roles = [name for name in rules.follows if name]
    role_mapping = {a: name for a, name in aliases.items() if name in known_roles} | {
        n: n for n in known_roles
    }
    role_lookup = create_map(
        *[lit(name) for pair in role_mapping.items() for name in pair]
    )
    sort_key = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        array_position(lit(known_roles), col("role")).alias("rank"),
        xxhash64("text").alias("hash"),
    )
    normalized_df = (
        turns.select(
            named(conversation_col).alias("conv"),
            named(turn_col).alias("turn"),
            role_lookup[lower(btrim(named(role_col), lit(WHITESPACE)))].alias("role"),
            template.defuse(coalesce(named(text_col), lit(""))).alias("text"),
        )
        .where("conv IS NOT NULL")
        .select("conv", sort_key.alias("place"), "role", "text")
    )
    steps_by_role = {name or None: rules.step(name or None) for name in rules.follows}
    closing_step = rules.closing_step()

    def render_part(part_rows: Iterator[dict]) -> Iterator[tuple]:
        rows = [row for row, _ in groupby(part_rows)]
        conv_id, part_index, n_parts, entry_state, exit_state = itemgetter(
            "conv", *part_defaults
        )(rows[0])
        steps = [steps_by_role[row["role"]] for row in rows]
        if part_index == n_parts - 1:
            steps, exit_state = [*steps, closing_step], START
        cost, edits = next(
            path[1:]
            for path in find_min_cost_paths(entry_state, steps)
            if path[0] == exit_state
        )
        repair_counts = (
            sum(edit.merged for edit in edits),
            sum(edit.role != row["role"] for edit, row in zip(edits, rows)),
            sum(len(edit.inserted) for edit in edits),
        )
        rendered = template.render(
            entry_state, edits, [*(row["text"] for row in rows), ""]
        )
        yield conv_id, part_index, n_parts, *rendered, len(rows), *repair_counts, cost

    part_defaults = {"part": 0, "n_parts": 1, "entry": START, "leave": START}
    parts_df = normalized_df.withColumns(
        {name: lit(value) for name, value in part_defaults.items()}
    )
    long_convs_df = broadcast_if_small(
        normalized_df.groupBy("conv").count().where(col("count") > part_turns)
    )
    if not long_convs_df.isEmpty():
        split_df = _split_long_conversations(
            normalized_df.join(long_convs_df, "conv", "semi"), rules, part_turns
        )
        parts_df = parts_df.join(long_convs_df, "conv", "anti").unionByName(split_df)
    chats_df = _map_groups(
        parts_df, ["conv", "part"], ["place"], render_part, _RENDERED_SCHEMA
    )
    return chats_df.withColumnRenamed("conv", conversation_col)
