"""Repair chat transcripts so that they alternate between user and assistant, after at most one system turn.

Each text is reduced to a hash and a fault code up front, and is joined back only when the repaired turns are read.
Conversations are split into segments of bounded length. `repair_agenda` finds the minimum-cost repair of a segment for
each pair of grammar states, then merges adjacent segments in the same way until one remains. This distributes very
long conversations across all tasks, and the result does not depend on how they are split.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import groupby, islice
from operator import add, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from snagmine.functions.arrays import let, collect_sorted_list, prefix_scan
from snagmine.llm import repair_agenda as agenda
from snagmine.llm.frames import clean_text
from snagmine.llm.repair_agenda import (
    DELETE,
    INSERT,
    KEEP,
    REROLE,
    SEGMENT_END,
    EditCosts,
    EditOption,
)
from snagmine.llm.tasks import map_column_batches
from snagmine.operators.lookup import lookup_join
from snagmine.operators.numbering import number_rows
from snagmine.scratch import materialize

DEFAULT_COSTS = EditCosts()
# Rows per segment, and segments per merge. This affects only how work is distributed.
FAN_IN = 256
# Rows with the same turn and role are sorted by this many leading characters, then by the hash of the full text.
SORT_PREFIX_LENGTH = 48
DIGESTS_PER_BATCH = 10_000

WHITESPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
ROLE_NAMES = {agenda.USER: "user", agenda.ASSISTANT: "assistant"}
FAULT_NAMES = {
    agenda.BLANK: "blank",
    agenda.DUPLICATE: "duplicate",
    agenda.TRUNCATED: "truncated",
}
# Matches each row in a ``shape`` (a role code and a fault code per row) with a valid role transition to the next row.
VALID_TRANSITION_PATTERN = "[sa].(?=u)|u.(?=a)"
OPTIONS_SCHEMA = (
    "options array<struct<entry: string, exit: string, cost: bigint, script: string>>"
)


@dataclass(frozen=True)
class RepairResult:
    """The repaired turns, with a per-conversation summary of faults and edits.

    `summary` is ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)``. ``gaps`` counts the missing
    turn numbers between the minimum and maximum turn, and is null on 64-bit overflow. ``illegal`` counts invalid role
    transitions between adjacent rows, and ``audit`` lists the one-letter code of each edit in order.

    `turns` is ``(conv_id, position, turn, role, text, edit)`` for the repaired rows, with zero-based positions.
    Inserted rows have a null turn and empty text.
    """

    summary: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = DEFAULT_COSTS, *, fan_in: int = FAN_IN
) -> RepairResult:
    """Find the minimum-cost edits that make each conversation in ``(conv_id, turn, role, text)`` well formed.

    An edit keeps a row, changes its role, deletes it, or inserts an empty row. Cost ties are broken by the sort order
    of the audit string. Only a row's first fault counts, in this order: blank, duplicate (same role and text as an
    earlier row), truncated (no sentence-ending punctuation). Blank and duplicate rows are always deleted.

    Rows are sorted by turn (nulls first), then by role and text. Roles are identified by their first letter, and null
    or unknown roles must be replaced. Null text counts as blank, and long texts are compared in full by SHA-256. Rows
    with a null id form one conversation, extra columns are ignored, and empty input yields two empty DataFrames.
    """
    if min(costs) < 0 or costs.insert == 0 or fan_in < 2:
        raise ValueError(
            "Needs costs that are not negative, a positive one for inserting, and a fan_in of at least 2"
        )
    annotated = _annotate_turns(turns)
    sort_keys = ["conv", "turn", "role", "opening", "digest", "origin"]
    metadata = annotated.drop("text").withColumn("origin", F.spark_partition_id())
    numbered = number_rows(metadata, sort_keys, "place", data_type="bigint")
    bounds = materialize(_conversation_bounds(numbered))
    segments = _build_segments(numbered, bounds, fan_in)
    repairs = _merge_segments(
        _with_segment_options(segments, costs), costs, fan_in
    ).join(bounds, "conv")
    return RepairResult(
        _summarize_repairs(repairs), _apply_edit_scripts(repairs, numbered, annotated)
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Return ``(conv_id, sha256)``, hashing the newline-joined ``role:text`` lines in `RepairResult.turns`.

    SHA-256 is sequential, so each conversation is streamed through a single task, one batch in memory at a time.
    """
    lines = turns.select(
        "conv_id",
        "position",
        F.concat_ws(":", "role", "text").cast("binary").alias("line"),
    )
    schema = lines.select("conv_id", F.lit("").alias("sha256")).schema
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist())
        )
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(conv_rows)[1])
            for _, line in conv_rows:
                digest.update(b"\n" + line)
            yield conv_id, digest.hexdigest()

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while columns := [*map(list, zip(*islice(digests, DIGESTS_PER_BATCH)))]:
            yield pa.record_batch(columns, schema=arrow_schema)

    return (
        lines.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(iter_digest_batches, schema)
    )


def _annotate_turns(turns: DataFrame) -> DataFrame:
    """Add a non-null ``conv`` key, a sort prefix, a ``digest`` of role and text, and the text's ``fault`` code."""
    cleaned = turns.select(
        F.struct("conv_id").alias("conv"), "turn", clean_text("role"), clean_text()
    )
    suffix = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    fault = (
        F.when(suffix == "", agenda.BLANK)
        .when(suffix.isin(*SENTENCE_ENDS), agenda.SOUND)
        .otherwise(agenda.TRUNCATED)
    )
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    return cleaned.withColumns(
        {
            "opening": F.left("text", F.lit(SORT_PREFIX_LENGTH)),
            "digest": digest,
            "fault": fault,
        }
    )


def _conversation_bounds(numbered: DataFrame) -> DataFrame:
    turn_span = F.max("turn").cast("decimal(20)") - F.min("turn") + 1
    return numbered.groupBy("conv").agg(
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        F.zeroifnull(turn_span - F.count_distinct("turn"))
        .try_cast("bigint")
        .alias("gaps"),
    )


def _build_segments(numbered: DataFrame, bounds: DataFrame, fan_in: int) -> DataFrame:
    """Return ``(conv, part, shape, is_first, is_last)`` per segment. ``part`` starts at 0 in each conversation."""
    counts = numbered.groupBy("conv", "digest").agg(
        F.min("place").alias("first_seen"), F.count("*").alias("count")
    )
    duplicates = materialize(counts.where(F.col("count") > 1))
    rows = lookup_join(
        numbered.select("conv", "digest", "place", "role", "fault"),
        duplicates,
        ["conv", "digest"],
        "left",
    )

    initial = F.left("role", F.lit(1))
    role_code = F.when(initial.isin(agenda.SYSTEM, *ROLE_NAMES), initial).otherwise(
        agenda.NO_ROLE
    )
    is_duplicate = (F.col("place") > F.col("first_seen")) & (
        F.col("fault") != agenda.BLANK
    )
    row_code = F.concat(
        role_code, F.when(is_duplicate, agenda.DUPLICATE).otherwise(F.col("fault"))
    )
    block, first_block, last_block = (
        _int_div(name, fan_in) for name in ("place", "first_place", "last_place")
    )
    shape = F.array_join(collect_sorted_list(row_code, F.col("place")), "").alias(
        "shape"
    )
    shapes = materialize(rows.groupBy("conv", block.alias("block")).agg(shape))
    return lookup_join(shapes, bounds, "conv").select(
        "conv",
        (F.col("block") - first_block).alias("part"),
        "shape",
        (F.col("block") == first_block).alias("is_first"),
        (F.col("block") == last_block).alias("is_last"),
    )


def _int_div(col_name: str, divisor: int) -> Column:
    return F.call_function("div", F.col(col_name), F.lit(divisor))


def _with_segment_options(segments: DataFrame, costs: EditCosts) -> DataFrame:
    def repair_batch(problems: pa.Array) -> list:
        # Cache the repairs, since most conversations are short and share a few shapes.
        repair = cache(partial(agenda.repair_segment, costs=costs))
        return [[repair(**problem) for problem in problems.flatten().to_pylist()]]

    # Shapes are small but expensive to process, so set the partition count explicitly instead of by data size.
    partitioned = segments.repartition(
        int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "conv",
        "part",
    )
    solver_input = partitioned.withColumn(
        "problem", F.array(F.struct("shape", "is_first", "is_last"))
    )
    return map_column_batches(solver_input, "problem", repair_batch, OPTIONS_SCHEMA)


def _merge_segments(segments: DataFrame, costs: EditCosts, fan_in: int) -> DataFrame:
    """Tree-reduce segments, `fan_in` at a time, to one ``(conv, shape, cost, script)`` row per conversation."""

    def merge_batch(groups: pa.Array) -> list:
        def merge_group(group: list[dict]) -> list[EditOption]:
            options = [
                [EditOption(**option) for option in segment["options"]]
                for segment in group
            ]
            return agenda.merge_segment_options(options, group[0]["is_first"], costs)

        return [[*map(merge_group, groups.to_pylist())]]

    is_complete = F.col("is_first") & F.col("is_last")
    part = F.col("part")
    results = []
    while True:
        segments = materialize(segments)
        results.append(
            segments.where(is_complete)
            .select("conv", "shape", F.inline("options"))
            .drop("entry", "exit")
        )
        if segments.where(~is_complete).isEmpty():
            return reduce(DataFrame.union, results)
        groups = segments.where(~is_complete).groupBy(
            "conv", _int_div("part", fan_in).alias("group")
        )
        grouped = groups.agg(
            F.array_join(collect_sorted_list(F.col("shape"), part), "").alias("shape"),
            *(F.bool_or(name).alias(name) for name in ("is_first", "is_last")),
            collect_sorted_list(F.struct("is_first", "options"), part).alias(
                "stretches"
            ),
        )
        segments = map_column_batches(
            grouped.withColumnRenamed("group", "part"),
            "stretches",
            merge_batch,
            OPTIONS_SCHEMA,
        )


def _summarize_repairs(repairs: DataFrame) -> DataFrame:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count("shape", F.lit(pattern)).cast("bigint")

    return repairs.select(
        "conv.conv_id",
        "gaps",
        *(count_matches(fault).alias(name) for fault, name in FAULT_NAMES.items()),
        (
            F.col("last_place")
            - F.col("first_place")
            - count_matches(VALID_TRANSITION_PATTERN)
        ).alias("illegal"),
        "cost",
        F.regexp_replace("script", "[^A-Z]", "").alias("audit"),
    )


def _split_edit_scripts(scripts: DataFrame, pattern: str) -> DataFrame:
    """Explode ``(conv, script, place, position)`` to one row per `pattern` match, with its input and output offsets."""

    def offsets(chunks: Column, base_col: str, edit_codes: str) -> Column:
        sizes = F.transform(
            chunks, lambda script: F.regexp_count(script, F.lit(f"[{edit_codes}]"))
        )
        return F.zip_with(
            prefix_scan(sizes, add),
            sizes,
            lambda end, size: F.col(base_col) + end - size,
        ).alias(base_col)

    def zip_with_offsets(chunks: Column) -> Column:
        reads = KEEP + REROLE + DELETE
        writes = KEEP + REROLE + INSERT
        return F.arrays_zip(
            chunks.alias("script"),
            offsets(chunks, "place", reads),
            offsets(chunks, "position", writes),
        )

    return scripts.select(
        "conv",
        F.inline(
            let(F.regexp_extract_all("script", F.lit(pattern), 0), zip_with_offsets)
        ),
    )


def _apply_edit_scripts(
    repairs: DataFrame, numbered: DataFrame, turns: DataFrame
) -> DataFrame:
    scripts = repairs.withColumns(
        {"place": F.col("first_place"), "position": F.lit(0).cast("bigint")}
    )
    segment_scripts = _split_edit_scripts(scripts, f"[^{SEGMENT_END}]+").repartition(
        "place"
    )
    edit = F.left("script", F.lit(1))
    edits = _split_edit_scripts(segment_scripts, "..").where(edit != DELETE)

    # Inserted rows have no source row. Key them by ``place`` in both joins to avoid skew from null join keys.
    sources = numbered.select("place", F.lit(False).alias("is_new"), "turn", "digest")
    joined = edits.withColumn("is_new", edit == INSERT).join(
        sources, ["place", "is_new"], "left"
    )
    digest = F.coalesce("digest", F.col("place").cast("string").cast("binary"))
    source_key = F.struct("conv", "turn", digest.alias("digest"))
    texts = turns.select(
        F.struct("conv", "turn", "digest").alias("source"), "role", "text"
    ).dropDuplicates(["source"])
    new_role = F.coalesce(
        *(
            F.when(F.col("script").endswith(initial), name)
            for initial, name in ROLE_NAMES.items()
        )
    )
    return (
        joined.withColumn("source", source_key)
        .join(texts, "source", "left")
        .select(
            "conv.conv_id",
            "position",
            "turn",
            F.when(edit == KEEP, F.col("role")).otherwise(new_role).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
            edit.alias("edit"),
        )
    )
