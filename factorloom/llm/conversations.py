"""Repair the structure of conversations for chat training.

A conversations table has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. A valid
conversation is either empty or an optional system turn followed by user/assistant pairs. Roles are
identified by their initials ``s``, ``u`` and ``a``. Each conversation gets the minimum-cost edit
script that makes it valid, using Keep, Rerole, Delete, and Insert (of an empty turn).

A turn has at most one defect. It is ``blank`` if it is only whitespace, else a ``duplicate`` if its
role and text appeared earlier in the conversation, else ``truncated`` if it does not end in ``.``,
``!`` or ``?``. Blank and duplicate turns are always deleted.

Short conversations are shuffled once, and only one symbol per turn is sent to Python. Long ones are
split into segments that are solved in parallel and merged by tree reduction, with the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from factorloom.llm import edit_paths
from factorloom.llm.corpus import (
    map_batches,
    select_exact_columns,
    stored,
    to_valid_utf8,
)
from factorloom.llm.edit_paths import END, OTHER_ROLE, START, UNUSABLE, EditCosts
from factorloom.llm.words import WORD_PATTERN
from factorloom.operators.keys import broadcast_if_small, join_skewed
from factorloom.operators.ordering import number_rows

DEFECT_TYPES = ("blank", "duplicate", "truncated")
SEGMENT_ROWS = 256

_SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
_SORT_COLUMNS = ("turn", "role", "text")
_SUMMARY_TYPE = "array<array<long>>"


def build_edit_script(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Return one row per edit. Every input row is kept, reroled or deleted exactly once.

    The columns are ``conv_id``; a ``position`` that increases within the conversation; the initial
    of the ``edit`` and its ``cost``; the input row's ``turn``, ``old_role`` and ``fault``, which
    are null for an insert; and the resulting ``role`` (null for a deletion) and ``text``. Ties on
    cost are broken by the lexicographic order of the edit initials.

    Rows are ordered by ``turn`` (nulls first), then by role and text. Null roles and texts are
    treated as empty, rows with a null ``conv_id`` form one conversation, and a repeated row is a
    duplicate. Other columns are ignored. No task holds more than ``segment_rows`` turns or
    summaries of a conversation.
    """
    if segment_rows < 2:
        raise ValueError("a segment needs at least two rows")
    turns = select_exact_columns(
        conversations, ["conv_id", *_SORT_COLUMNS], "conversations"
    ).select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("key"),
        F.col("turn").cast("long"),
        *(to_valid_utf8(F.col(name)).alias(name) for name in ("role", "text")),
    )
    long_convs = stored(
        turns.groupBy("key").count().where(F.col("count") > segment_rows)
    )
    long_row_count = long_convs.agg(F.sum("count")).first()[0]
    if not long_row_count:
        return _compute_edits(_as_single_segments(turns), costs)
    long_keys = broadcast_if_small(long_convs.select("key"))
    short_df = _as_single_segments(join_skewed(turns, long_keys, ["key"], "left_anti"))
    long_df = _split_into_segments(
        join_skewed(turns, long_keys, ["key"], "left_semi"),
        long_row_count,
        costs,
        segment_rows,
    )
    return _compute_edits(short_df, costs).union(_compute_edits(long_df, costs))


def apply_edit_script(script: DataFrame) -> DataFrame:
    """Apply the output of :func:`build_edit_script`. Turn numbers increase but may have gaps."""
    retained = script.where(F.col("edit") != "D")
    return retained.select("conv_id", F.col("position").alias("turn"), "role", "text")


def build_repair_report(script: DataFrame) -> DataFrame:
    """Summarise each conversation's defects and edits from the output of :func:`build_edit_script`.

    ``gaps`` counts the turn numbers missing between the first and the last, and is null on long
    overflow. Each defect type has a count column. ``illegal`` counts adjacent turns that are not
    system/user, user/assistant or assistant/user. ``audit`` lists the edit initials in order.
    """
    input_role = F.when(F.col("edit") != "I", _role_initial(F.col("old_role")))
    endpoints = F.array_distinct(F.array_compact(F.array(F.min("turn"), F.max("turn"))))
    partial_aggs = script.groupBy(
        "conv_id", F.expr(f"position div {4 * SEGMENT_ROWS}")
    ).agg(
        F.min("position").alias("position"),
        endpoints.alias("ends"),
        (F.size(F.collect_set("turn")) - F.size(endpoints)).alias("inner_turns"),
        *(
            F.count_if(F.col("fault") == defect).alias(defect)
            for defect in DEFECT_TYPES
        ),
        F.sum("cost").alias("cost"),
        _concat_ordered(input_role).alias("roles"),
        _concat_ordered(F.col("edit")).alias("audit"),
    )
    endpoints = F.array_distinct(F.flatten(F.collect_list("ends")))
    roles = _concat_ordered(F.col("roles"))
    span = F.try_subtract(F.array_max(endpoints), F.array_min(endpoints))
    gaps = F.when(
        F.size(endpoints) > 0, span - (F.size(endpoints) + F.sum("inner_turns") - 1)
    ).otherwise(0)
    valid_transitions = F.regexp_count(roles, F.lit("[sa](?=u)|u(?=a)"))
    return partial_aggs.groupBy("conv_id").agg(
        gaps.alias("gaps"),
        *(F.sum(defect).alias(defect) for defect in DEFECT_TYPES),
        (F.length(roles) - 1 - valid_transitions).cast("long").alias("illegal"),
        F.sum("cost").alias("cost"),
        _concat_ordered(F.col("audit")).alias("audit"),
    )


def hash_transcripts(turns: DataFrame) -> DataFrame:
    """Return the ``sha256`` of each conversation from :func:`apply_edit_script`.

    A conversation is hashed as ``role:text`` lines. SHA-256 cannot be computed in parallel, so a
    single task streams through each conversation.
    """
    line = F.concat_ws(":", "role", "text").cast("binary").alias("line")
    lines = turns.select("conv_id", "turn", line).repartition("conv_id")
    id_type = turns.schema["conv_id"].dataType

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for conv_id, transcript in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(transcript)[2])
            for *_, line in transcript:
                digest.update(b"\n" + line)
            yield conv_id, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in batched(iter_digests(batches), 10_000):
            ids, hashes = zip(*chunk)
            yield {
                "conv_id": pa.array(ids, to_arrow_type(id_type)),
                "sha256": pa.array(hashes),
            }

    schema = f"conv_id {id_type.simpleString()}, sha256 string"
    return map_batches(
        lines.sortWithinPartitions("conv_id", "turn"), hash_partition, schema
    )


def _role_initial(role: Column) -> Column:
    initial = F.substring(role, 1, 1)
    return F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE)


def _concat_ordered(letters: Column, order_by: str = "position") -> Column:
    """Return an aggregate that concatenates a group's letters, sorted by ``order_by``."""
    sortable = F.struct(F.col(order_by).alias("place"), letters.alias("letters"))
    return F.array_join(F.sort_array(F.collect_list(sortable))["letters"], "")


def _flag_defects(turns: DataFrame, is_duplicate: Column) -> DataFrame:
    """Add each turn's ``fault`` and the ``symbol`` that encodes the turn for the path search."""
    text = F.col("text")
    fault = F.col("fault")
    initial = _role_initial(F.col("role"))
    defect_type = (
        F.when(~text.rlike(WORD_PATTERN), "blank")
        .when(is_duplicate, "duplicate")
        .when(~text.rlike(_SENTENCE_END_PATTERN), "truncated")
    )
    symbol = F.when(fault.isNull(), initial).when(
        fault == "truncated", F.upper(initial)
    )
    return turns.withColumn("fault", defect_type).withColumn(
        "symbol", symbol.otherwise(UNUSABLE)
    )


def _as_single_segments(turns: DataFrame) -> DataFrame:
    """Flag defects and treat each conversation as a single segment."""
    occurrence = F.row_number().over(
        Window.partitionBy("key", "role", "text").orderBy("turn")
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(*_SORT_COLUMNS, "nth")
    )
    flagged = _flag_defects(
        turns.repartition("key").withColumn("nth", occurrence), F.col("nth") > 1
    )
    segment_columns = {"segment": F.lit(0), "first": F.lit(START), "last": F.lit(END)}
    return flagged.withColumns({"place": row_number.cast("long"), **segment_columns})


def _split_into_segments(
    turns: DataFrame, row_count: int, costs: EditCosts, segment_rows: int
) -> DataFrame:
    """Flag defects, and add each turn's ``segment`` with its ``first`` and ``last`` path state."""
    # Identical rows are interchangeable, so salt with the input partition id to spread them across
    # range partitions.
    salted = turns.withColumn("origin", F.spark_partition_id())
    numbered = number_rows(salted, ["key", *_SORT_COLUMNS, "origin"]).withColumnRenamed(
        "row_no", "place"
    )
    dedup_keys = ["key", "role", "digest"]
    numbered = numbered.withColumn("digest", F.unhex(F.sha2("text", 256)))
    first_seen = numbered.groupBy(*dedup_keys).agg(F.min("place").alias("debut"))
    flagged = stored(
        _flag_defects(
            join_skewed(numbered, first_seen, dedup_keys, "inner"),
            F.expr("place > debut"),
        )
        .select("key", *_SORT_COLUMNS, "place", "fault", "symbol")
        .withColumn("segment", F.expr(f"place div {segment_rows}"))
    )

    @F.udf(_SUMMARY_TYPE, useArrow=True)
    def summarise_segment(symbols):
        get_edges = cache(partial(edit_paths.turn_edges, costs=costs))
        return edit_paths.summarise_layers([get_edges(symbol) for symbol in symbols])

    segments = flagged.groupBy("key", "segment").agg(
        _concat_ordered(F.col("symbol"), "place").alias("all")
    )
    summaries = segments.select(
        "key", "segment", summarise_segment("all").alias("summary")
    )
    return flagged.join(
        _resolve_boundary_states(
            summaries, row_count // segment_rows + 1, costs, segment_rows
        ),
        ["key", "segment"],
    )


def _resolve_boundary_states(
    summaries: DataFrame, num_segments: int, costs: EditCosts, fan_in: int
) -> DataFrame:
    """Return each segment's ``first`` and ``last`` state. Segment ids are below ``num_segments``.

    Segments are grouped ``fan_in`` at a time. If that leaves several groups, they are summarised
    and solved recursively as segments, which gives the boundary states for solving each group.
    """

    @F.udf(_SUMMARY_TYPE, useArrow=True)
    def merge_summaries(members):
        return edit_paths.summarise_layers(
            [edit_paths.summary_to_edges(member) for member in members]
        )

    @F.udf("array<int>", useArrow=True)
    def find_states(members, first_state, last_state):
        layers = [edit_paths.summary_to_edges(member) for member in members]
        path = edit_paths.find_min_cost_path(layers, first_state, last_state, costs)
        return [*(edge.source for edge in path[: len(layers)]), last_state]

    members = F.sort_array(F.collect_list(F.struct("segment", "summary"))).alias(
        "members"
    )
    grouped = summaries.groupBy(
        "key", F.expr(f"segment div {fan_in}").alias("group")
    ).agg(members)
    groups = stored(grouped.withColumnRenamed("group", "segment"))
    if num_segments <= fan_in:
        with_boundaries = groups.withColumns(
            {"first": F.lit(START), "last": F.lit(END)}
        )
    else:
        group_summaries = groups.select(
            "key", "segment", merge_summaries("members.summary").alias("summary")
        )
        group_states = _resolve_boundary_states(
            group_summaries, (num_segments - 1) // fan_in + 1, costs, fan_in
        )
        with_boundaries = groups.join(group_states, ["key", "segment"])
    states, index = F.col("states"), F.col("no")
    return (
        with_boundaries.withColumn(
            "states", find_states("members.summary", "first", "last")
        )
        .select("key", "states", F.posexplode("members.segment").alias("no", "segment"))
        .select(
            "key",
            "segment",
            states[index].alias("first"),
            states[index + 1].alias("last"),
        )
    )


def _compute_edits(turns: DataFrame, costs: EditCosts) -> DataFrame:
    """Solve each segment between its boundary states, and explode each turn into its edits."""

    @F.arrow_udf("string")
    def compute_steps(
        symbols: pa.Array, first: pa.Array, last: pa.Array, indices: pa.Array
    ) -> pa.Array:
        """Return each turn's space-separated edits, encoded as edit initial plus role initial."""
        get_edges = cache(partial(edit_paths.turn_edges, costs=costs))

        @cache
        def solve_segment(symbols: str, first: int, last: int) -> list[str]:
            path = edit_paths.find_min_cost_path(
                [*map(get_edges, symbols)], first, last, costs
            )
            edge_steps = [
                [*map(str.__add__, edge.letters.decode(), edge.roles)] for edge in path
            ]
            last_turn_steps = sum(edge_steps[len(symbols) - 1 :], [])
            return [*map(" ".join, [*edge_steps[: len(symbols) - 1], last_turn_steps])]

        rows = zip(*(column.to_pylist() for column in (symbols, first, last, indices)))
        return pa.array(
            [solve_segment(*segment)[index] for *segment, index in rows], pa.string()
        )

    ordered_window = Window.partitionBy("key", "segment").orderBy("place")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    symbols = F.array_join(F.collect_list("symbol").over(full_window), "")
    edit = F.substring("step", 1, 1)
    new_role = F.substring("step", 2, 1)
    is_input = edit != "I"
    retains_defect = edit.isin("K", "R") & F.col("fault").isNotNull()
    edit_cost = F.when(edit == "R", costs.rerole).when(edit == "D", costs.delete)
    edit_cost = edit_cost.when(edit == "I", costs.insert).otherwise(0)
    role = (
        F.when(edit == "K", F.col("role"))
        .when(new_role == "u", "user")
        .when(new_role == "a", "assistant")
    )
    return (
        turns.withColumns(
            {"symbols": symbols, "no": F.row_number().over(ordered_window) - 1}
        )
        .withColumn("steps", compute_steps("symbols", "first", "last", "no"))
        .select("*", F.posexplode_outer(F.split("steps", " ")).alias("step_no", "step"))
        .select(
            "key.conv_id",
            # A turn has at most four edits: its own, one insert before it and two closing inserts.
            (4 * F.col("place") + F.col("step_no")).alias("position"),
            edit.alias("edit"),
            (edit_cost + costs.truncated * retains_defect.cast("long")).alias("cost"),
            F.when(is_input, F.col("turn")).alias("turn"),
            F.when(is_input, F.col("role")).alias("old_role"),
            F.when(is_input, F.col("fault")).alias("fault"),
            role.alias("role"),
            F.when(is_input, F.col("text")).otherwise("").alias("text"),
        )
    )
