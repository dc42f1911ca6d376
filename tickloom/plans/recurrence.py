"""Stateful greedy computations over a series, where each result depends on the previous ones.

Window functions cannot express these, so the sorted rows are streamed through a small state
machine (the rule). Hot keys are still split: each block first computes its exit state for every
possible entry state, these transitions are chained in block order, and each block is then
evaluated from its actual entry state.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from tickloom.plans.cuts import BLOCK, IS_CUT, SplitPoints
from tickloom.plans.series import Series

State = tuple[int, ...]

_STEP_CACHE_SIZE = 65_536


class RecurrenceRule(Protocol):
    """A finite state machine over rows that each have an integer position and an amount."""

    def states(self) -> Iterator[State]:
        """Yield every possible input state for a row, starting with the initial state."""

    def consume(self, state: State, amount: int) -> tuple[State, int]:
        """Process one row and return the new state and the row's result."""

    def advance(self, state: State, distance: int) -> State:
        """Return the input state for the next row, `distance` positions later."""


def apply_rule(
    df: DataFrame,
    keys: Sequence[str],
    rule: RecurrenceRule,
    split_points: SplitPoints | None = None,
) -> DataFrame:
    """Add the rule's `result` column. Rows must have an `amount` and a `position` unique per key."""
    states = list(rule.states())
    entry_state = F.lit(list(states[0])).cast("array<bigint>")
    series = Series(df, keys, ["position"], split_points)
    input_df, group_keys = df, list(keys)
    if series.is_split:
        input_df = series.cuts.attach(series.rows, _entry_states(series, rule, states))
        entry_state = F.coalesce("_entry", entry_state)
        group_keys = series.groups
    schema = StructType([*df.schema, StructField("result", LongType())])
    sorted_df = _sort_within_groups(input_df, group_keys, entry_state).select(
        *df.columns, "_header"
    )
    return sorted_df.mapInArrow(partial(_apply_rule_to_batches, rule), schema)


def _sort_within_groups(
    df: DataFrame, group_keys: Sequence[str], header: Column
) -> DataFrame:
    """Co-locate each group's rows, sort them by position and set `_header` on the first row only."""
    is_first = (
        F.row_number().over(Window.partitionBy(*group_keys).orderBy("position")) == 1
    )
    marked_df = df.withColumn("_header", F.when(is_first, header))
    return marked_df.sortWithinPartitions(*group_keys, "position")


def _apply_rule_to_batches(
    rule: RecurrenceRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply the rule to sorted groups, reading each group's entry state from `_header`."""
    consume, advance = map(lru_cache(_STEP_CACHE_SIZE), (rule.consume, rule.advance))
    state, previous_position = (), 0
    for batch in batches:
        results = []
        for entry_state, position, amount in _iter_rows(
            batch, "_header", "position", "amount"
        ):
            state = (
                advance(state, position - previous_position)
                if entry_state is None
                else tuple(entry_state)
            )
            state, result = consume(state, amount)
            previous_position = position
            results.append(result)
        yield batch.drop_columns("_header").append_column(
            "result", pa.array(results, pa.int64())
        )


def _entry_states(
    series: Series, rule: RecurrenceRule, states: list[State]
) -> DataFrame:
    """Compute the entry state `_entry` for each block of the split keys."""
    group_keys = series.groups
    group_ddl = series.rows.select(*group_keys).schema.toNullable().toDDL()
    summary_schema = StructType.fromDDL(
        f"{group_ddl}, first bigint, last bigint, exits array<array<bigint>>"
    )

    def propagate_states(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by(BLOCK)
        entry_states = []
        state = states[0]
        previous_position = None
        for first, last, exit_states in _iter_rows(summaries, "first", "last", "exits"):
            entry_states.append(
                state
                if previous_position is None
                else rule.advance(state, first - previous_position)
            )
            state = tuple(exit_states[states.index(entry_states[-1])])
            previous_position = last
        entry_type = pa.list_(pa.int64())
        return summaries.select(group_keys).append_column(
            "_entry", pa.array(entry_states, entry_type)
        )

    summarise = partial(
        _summarise_blocks, rule, states, to_arrow_schema(summary_schema)
    )
    return (
        _sort_within_groups(
            series.rows.where(IS_CUT), group_keys, F.struct(*group_keys)
        )
        .select("_header", "position", "amount")
        .mapInArrow(summarise, summary_schema)
        .groupBy(*series.keys)
        .applyInArrow(propagate_states, f"{group_ddl}, _entry array<bigint>")
    )


def _summarise_blocks(
    rule: RecurrenceRule,
    states: list[State],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's keys (from `_header`), position range and exit state for every entry state."""

    @lru_cache(_STEP_CACHE_SIZE // len(states))
    def transition(
        current_states: tuple[State, ...], distance: int, amount: int
    ) -> tuple[State, ...]:
        advanced_states = {
            state: rule.advance(state, distance) for state in set(current_states)
        }
        next_states = {
            state: rule.consume(advanced_states[state], amount)[0]
            for state in advanced_states
        }
        return tuple(next_states[state] for state in current_states)

    blocks = []
    for batch in batches:
        for header, position, amount in _iter_rows(
            batch, "_header", "position", "amount"
        ):
            if header is not None:
                blocks.append(
                    header | {"first": position, "last": position, "exits": (*states,)}
                )
            block = blocks[-1]
            block["exits"] = transition(
                block["exits"], position - block["last"], amount
            )
            block["last"] = position
    yield pa.RecordBatch.from_pylist(blocks, schema=schema)


def _iter_rows(data: pa.RecordBatch | pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(data[name].to_pylist() for name in columns))
