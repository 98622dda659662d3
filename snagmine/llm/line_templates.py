"""Remove boilerplate lines, including those with variable fields, by mining templates with a parse tree.

Each line is routed to a leaf of a fixed-depth tree by its token count and leading tokens, with tokens that contain a
digit masked as wildcards. Within a leaf, a field is also masked as variable if its support (the number of distinct
lines sharing it) is lower than that of most of the line's other fields. Lines whose template recurs in enough texts
are dropped.

Three long lines that match on most fields are enough evidence of a template. Lines with less overlap, such as
``Posted by <name>``, only qualify as a *form*: the variable fields take many values, and the pattern matches far more
lines than most other leaves with the same prefix contain. This excludes prose with a common prefix, which varies in
length or ends with sentence punctuation.

Templates are derived from counts, so they are independent of line order and partitioning.
Tokens are compared by 32-bit hash within the same leaf and position; lines and texts are compared by 64-bit hash.
"""

import re
from array import array
from collections.abc import Callable
from functools import partial, reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmine.functions.arrays import let, collect_sorted_list
from snagmine.llm.frames import (
    run_phase,
    repartition_if_small,
    nest_input_columns,
    text_key,
    restore_input_columns,
)
from snagmine.llm.tasks import map_column_batches, binary_array_to_numpy, local_indices
from snagmine.operators.lookup import lookup_join
from snagmine.operators.numbering import top_per_group
from snagmine.scratch import materialize

# The lowest bit of a line's last field flags the line as likely content: a sentence or a list item.
CONTENT_FLAG = 1
SENTENCE_END = re.compile(rb"[.!?][\"')]?\Z")
LIST_MARKERS = frozenset(marker.encode() for marker in "- * + • – > # ## ###".split())
WILDCARD = crc32(b"<*>") & ~CONTENT_FLAG
FIELD_BYTES = 4
DIGIT = re.compile(rb"[0-9]")
# Numbers are not masked in lines with fewer words than this, because they are the content, as in a table row.
MIN_WORDS_BESIDE_NUMBERS = 2
# A match on fewer fields than this could easily be a coincidence.
MIN_SHARED_FIELDS = 4
# A form needs at least FORM_EXCESS times as many variants as the USUAL_RANK-th largest leaf with the same prefix.
FORM_EXCESS, USUAL_RANK = 4, 5
# Tasks process whole leaves in groups of up to about GROUP_TOKENS tokens, or smaller groups if tasks would be idle.
# Leaves larger than a group are counted with a distributed aggregation.
GROUP_TOKENS, LEAST_GROUP_TOKENS = 250_000, 20_000
PATTERN_SCHEMA = "variant bigint, is_form boolean, pattern binary"

PatternProposer = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch
]


def drop_recurring_lines(
    documents: DataFrame,
    *,
    min_documents: int = 3,
    leading_tokens: int = 2,
    min_shared: float = 0.7,
    min_values: int = 10,
    keep_first: bool = False,
    count_column: str | None = "n_dropped",
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Remove lines matching recurring templates from ``text`` and record the number removed in `count_column`.

    A template is recurring if it appears in at least `min_documents` distinct texts. Duplicate texts and rows count
    once and get the same result; repeats within a text are not counted. A line is generalized to a template if other
    lines in its leaf share at least the fraction `min_shared` of its fields, or if half of its words match a form with
    at least `min_values` variants. With `keep_first`, a template's lines are kept in the text with the smallest id.

    Texts are split on LF and lines are tokenized on ASCII whitespace, without truncation. Blank lines and null texts
    are preserved, and a text with all lines removed becomes empty. All rows and columns are preserved, except that
    `count_column` overwrites a column of the same name. Empty input gives empty output.
    """

    def find_recurring_lines() -> DataFrame:
        lines = materialize(parse_lines(documents, leading_tokens))
        patterns = mine_patterns(
            lines,
            partial(_propose_patterns, min_shared=min_shared, min_values=min_values),
            group_tokens,
        )
        templates = _assign_templates(
            patterns,
            _select_form_templates(patterns, lines, leading_tokens, min_values),
        )
        labeled = lookup_join(
            lines.drop("fields", "leaf", "n_fields"), templates, "variant", "left"
        )
        labeled = materialize(
            labeled.withColumn("template", F.coalesce("template", "variant")).drop(
                "variant"
            )
        )
        template_texts = labeled.groupBy("template", "text_key").agg(
            F.min("doc_id").alias("doc_id")
        )
        first_text_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key"))[
            "text_key"
        ]
        template_counts = template_texts.groupBy("template").agg(
            F.count("*").alias("n_texts"), first_text_key.alias("first_text")
        )
        lines_to_drop = lookup_join(
            labeled,
            materialize(template_counts.filter(F.col("n_texts") >= min_documents)),
            "template",
        )
        if keep_first:
            lines_to_drop = lines_to_drop.filter(
                F.col("text_key") != F.col("first_text")
            )
        return lines_to_drop.groupBy("doc_id", "text_key").agg(
            F.collect_set("line").alias("dropped")
        )

    recurring_lines = run_phase(
        documents.sparkSession, find_recurring_lines
    ).withColumnRenamed("doc_id", "holder")
    nested_docs = nest_input_columns(documents)
    join_condition = F.col("row.doc_id").eqNullSafe(F.col("holder")) & (
        F.xxhash64("row.text") == F.col("text_key")
    )
    remaining_lines = let(
        F.split("row.text", "\n"), lambda lines: _drop_lines_at(lines, F.col("dropped"))
    )
    output_columns = {
        "text": F.when(F.isnull("dropped"), F.col("row.text")).otherwise(
            F.array_join(remaining_lines, "\n")
        ),
        count_column: F.coalesce(F.array_size("dropped"), F.lit(0)),
    }
    return restore_input_columns(
        nested_docs.join(recurring_lines, join_condition, "left"), output_columns
    )


def parse_lines(documents: DataFrame, leading_tokens: int) -> DataFrame:
    """Return one row per non-blank line with its position, hashed ``fields``, ``variant`` hash and ``leaf`` key."""

    def parse_batch(batch: pa.Array) -> list:
        return [
            [
                [_hash_fields(line) for line in text.split(b"\n")]
                for text in batch.to_pylist()
            ]
        ]

    texts = documents.filter(F.col("text").isNotNull()).select(
        "doc_id", text_key(), F.col("text").cast("binary")
    )
    parsed = map_column_batches(
        repartition_if_small(texts), "text", parse_batch, "lines array<binary>"
    )
    lines = parsed.select(
        "doc_id", "text_key", F.posexplode("lines").alias("line", "fields")
    )
    return lines.filter(F.length("fields") > 0).withColumns(
        {
            "n_fields": (F.length("fields") / FIELD_BYTES).cast("int"),
            "leaf": F.xxhash64(
                F.length("fields"), _prefix_fields("fields", leading_tokens)
            ),
            "variant": F.xxhash64("fields"),
        }
    )


def mine_patterns(
    lines: DataFrame, propose: PatternProposer, group_tokens: int
) -> DataFrame:
    """Compute per-field support for the materialized `lines` and apply `propose` to get `PATTERN_SCHEMA` rows."""
    n_tokens = lines.agg(F.sum("n_fields")).first()[0] or 0
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_tokens = min(
        group_tokens, max(n_tokens // (4 * n_partitions), LEAST_GROUP_TOKENS)
    )
    n_groups = 1 + n_tokens // group_tokens
    leaf_sizes = lines.groupBy("leaf").agg(F.sum("n_fields").alias("n_tokens"))
    skewed_leaves = materialize(
        leaf_sizes.filter(F.col("n_tokens") > group_tokens).select("leaf")
    )
    variants = lines.filter(F.col("n_fields") > 1).select("leaf", "variant", "fields")

    unskewed = lookup_join(variants, skewed_leaves, "leaf", "left_anti").withColumn(
        "group", F.pmod("leaf", n_groups).cast("int")
    )
    grouped = unskewed.repartitionById(min(n_groups, n_partitions), "group").groupBy(
        "group"
    )
    pattern_dfs = [
        grouped.applyInArrow(
            lambda leaves: _mine_leaf_patterns(leaves, propose), PATTERN_SCHEMA
        )
    ]
    if not skewed_leaves.isEmpty():
        support_df = _with_support(
            lookup_join(variants, skewed_leaves, "leaf", "left_semi")
        )
        mine_batches = partial(
            map, partial(_mine_patterns_from_support, propose=propose)
        )
        pattern_dfs.append(support_df.mapInArrow(mine_batches, PATTERN_SCHEMA))
    return reduce(DataFrame.union, map(materialize, pattern_dfs))


def _prefix_fields(fields: str, leading_tokens: int) -> Column:
    """Return the leading fields used to route a line to its leaf, always excluding the last field."""
    return F.substring(
        fields,
        1,
        F.least(F.lit(FIELD_BYTES * leading_tokens), F.length(fields) - FIELD_BYTES),
    )


def _select_form_templates(
    patterns: DataFrame, lines: DataFrame, leading_tokens: int, min_values: int
) -> DataFrame:
    """Return the ``template`` ids of forms with enough variants, both in total and relative to same-prefix leaves."""
    form_counts = (
        patterns.filter("is_form")
        .groupBy(
            _template_id(), _prefix_fields("pattern", leading_tokens).alias("lead")
        )
        .count()
    )
    frequent_forms = materialize(form_counts.filter(F.col("count") >= min_values))
    depths = range(min(leading_tokens, 1), leading_tokens + 1)
    prefixes = F.array_distinct(
        F.array(*(_prefix_fields("fields", depth) for depth in depths))
    )
    line_prefixes = lines.select(
        "n_fields", "variant", F.explode(prefixes).alias("lead")
    )
    matching_lines = lookup_join(
        line_prefixes,
        materialize(frequent_forms.select("lead").distinct()),
        "lead",
        "left_semi",
    )
    leaf_sizes = matching_lines.groupBy("lead", "n_fields").agg(
        F.count_distinct("variant").alias("usual")
    )
    baselines = top_per_group(
        leaf_sizes, ["lead"], [F.desc("usual")], USUAL_RANK, "rank"
    ).filter(F.col("rank") == USUAL_RANK)
    with_baseline = frequent_forms.join(baselines, "lead", "left")
    return materialize(
        with_baseline.filter(
            F.col("count") >= FORM_EXCESS * F.zeroifnull("usual")
        ).select("template")
    )


def _template_id() -> Column:
    return F.xxhash64("pattern").alias("template")


def _assign_templates(patterns: DataFrame, forms: DataFrame) -> DataFrame:
    """Return ``(variant, template)`` for lines with variable fields, preferring forms over other patterns."""
    candidates = patterns.select("variant", "is_form", _template_id())
    valid = candidates.filter(~F.col("is_form")).unionByName(
        lookup_join(candidates.filter("is_form"), forms, "template", "left_semi")
    )
    return materialize(
        valid.groupBy("variant").agg(F.max_by("template", "is_form").alias("template"))
    )


def _drop_lines_at(lines: Column, indices: Column) -> Column:
    return F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), indices),
        lambda i: lines[i],
    )


def _hash_fields(line: bytes) -> bytes:
    tokens = line.split()
    hashes = array("I", map(crc32, tokens))
    if tokens:
        is_content = tokens[0] in LIST_MARKERS or SENTENCE_END.search(tokens[-1][-2:])
        hashes[-1] = (
            hashes[-1] | CONTENT_FLAG if is_content else hashes[-1] & ~CONTENT_FLAG
        )
    if DIGIT.search(line):
        masked = array(
            "I",
            (
                WILDCARD if DIGIT.search(token) else token_hash
                for token, token_hash in zip(tokens, hashes)
            ),
        )
        if len(masked) - masked.count(WILDCARD) >= MIN_WORDS_BESIDE_NUMBERS:
            return masked.tobytes()
    return hashes.tobytes()


def _with_support(variants: DataFrame) -> DataFrame:
    """Deduplicate variants and add ``support``: for each field, the number of variants in the leaf that share it.

    The aggregation is distributed, so no task has to hold an entire leaf.
    """

    def split_fields(fields: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(fields), F.lit(FIELD_BYTES))
        return F.transform(
            starts, lambda start: F.substring(fields, start, FIELD_BYTES)
        )

    exploded_fields = F.posexplode(let(F.col("fields"), split_fields))
    deduped = materialize(variants.distinct())
    field_rows = deduped.select(
        "leaf", "variant", exploded_fields.alias("place", "field")
    )
    join_keys = ["leaf", "place", "field"]
    field_counts = materialize(
        field_rows.groupBy(*join_keys).count().filter(F.col("count") > 1)
    )
    support = collect_sorted_list(F.coalesce("count", F.lit(1)), F.col("place")).alias(
        "support"
    )
    with_counts = lookup_join(
        field_rows, field_counts, join_keys, "left", frequencies=field_counts
    )
    return with_counts.groupBy("variant").agg(support).join(deduped, "variant")


def _mine_patterns_from_support(
    variants: pa.RecordBatch, propose: PatternProposer
) -> pa.RecordBatch:
    fields, offsets = binary_array_to_numpy(variants["fields"])
    support = variants["support"].flatten().to_numpy()
    return propose(
        variants["variant"].to_numpy(),
        fields.view("u4"),
        offsets // FIELD_BYTES,
        support,
    )


def _mine_leaf_patterns(lines: pa.Table, propose: PatternProposer) -> pa.Table:
    """Mine patterns from complete leaves in memory, computing the same support as `_with_support`."""
    _, unique_idx = np.unique(lines["variant"].to_numpy(), return_index=True)
    _, leaf_ids, leaf_sizes = np.unique(
        lines["leaf"].to_numpy()[unique_idx], return_inverse=True, return_counts=True
    )
    in_shared_leaf = leaf_sizes[leaf_ids] > 1
    variants = lines.take(unique_idx[in_shared_leaf])
    leaf_ids = leaf_ids[in_shared_leaf]
    fields, offsets = binary_array_to_numpy(variants["fields"].combine_chunks())
    fields = fields.view("u4")
    offsets = offsets // FIELD_BYTES

    # Use the field offsets of any one variant per leaf as unique (leaf, position) ids.
    leaf_offsets = np.zeros(len(leaf_sizes), np.int64)
    leaf_offsets[leaf_ids] = offsets[:-1]
    position_ids = np.repeat(leaf_offsets[leaf_ids], np.diff(offsets)) + local_indices(
        np.diff(offsets)
    )
    _, key_idx, key_counts = np.unique(
        position_ids << 32 | fields, return_inverse=True, return_counts=True
    )
    return pa.table(
        propose(variants["variant"].to_numpy(), fields, offsets, key_counts[key_idx])
    )


def _propose_patterns(
    variants: np.ndarray,
    fields: np.ndarray,
    offsets: np.ndarray,
    support: np.ndarray,
    *,
    min_shared: float,
    min_values: int,
) -> pa.RecordBatch:
    """Generate candidate patterns by masking fields with less support than the line's top `min_shared` fraction.

    Candidate forms use the top half of the line's words instead, and are skipped if that would mask the last field of
    a content line.
    """

    def count_per_line(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(mask))[offsets])

    min_fields = np.maximum(
        np.ceil(min_shared * np.diff(offsets) - 1e-9).astype(np.int64),
        MIN_SHARED_FIELDS,
    )
    is_word = fields != WILDCARD
    rules = {
        False: (support, min_fields, 2),
        True: (support * is_word, (count_per_line(is_word) + 1) // 2, min_values),
    }
    rows, form_flags, patterns = [], [], []
    for is_form, (field_support, n_required, min_support) in rules.items():
        for row in np.flatnonzero(
            count_per_line(field_support >= min_support) >= n_required
        ):
            line_slice = slice(offsets[row], offsets[row + 1])
            is_variable = (
                field_support[line_slice]
                < np.sort(field_support[line_slice])[-n_required[row]]
            )
            if is_variable.any() and not (
                is_form and is_variable[-1] and fields[line_slice][-1] & CONTENT_FLAG
            ):
                rows.append(row)
                form_flags.append(is_form)
                patterns.append(
                    np.where(
                        is_variable, np.uint32(WILDCARD), fields[line_slice]
                    ).tobytes()
                )
    columns = [
        variants[rows],
        pa.array(form_flags, pa.bool_()),
        pa.array(patterns, pa.binary()),
    ]
    return pa.record_batch(columns, names=["variant", "is_form", "pattern"])
