"""Mine closed frequent phrases of any length and match them to the templates that contain them.

A phrase is *closed* if every longer phrase containing it occurs in fewer bugs. Extending phrases one term at a time
would take one pass per term of a pasted stack trace, and one row per substring. Instead, each start position of a
frequent phrase is probed at geometrically increasing lengths, and the span between two probes is refined only if
the bugs diverge within it. A phrase that is always preceded by the same term is pruned with all its extensions,
since none of them is closed. The number of passes and of rows per position is therefore logarithmic in text length.

Terms and phrases are compared by 64-bit hash, and identical texts are deduplicated.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmine.operators.lookup import lookup_join
from snagmine.scratch import materialize

MIN_TERMS, MIN_BUGS = 3, 5
# Number of sub-spans that each pass splits a span into.
FAN_OUT = 8
# Contexts for counting a phrase's bugs: no context, the previous term, the next term, the next span.
ALONE, BEFORE, AFTER, ONWARD = range(4)

# A span begins `base` terms after `start`, where the prefix phrase `stem` ends, and is probed every `step` terms.
_STRETCH = ("start", "stem", "base", "step")


def closed_phrases(
    corpus: DataFrame, min_terms: int = MIN_TERMS, min_bugs: int = MIN_BUGS
) -> DataFrame:
    """Return ``(terms, n_bugs)`` for each closed phrase of at least `min_terms` terms in at least `min_bugs` bugs.

    Repeats within a bug count once, and bugs with identical ``terms`` are counted separately.
    """
    if min_terms < 1 or min_bugs < 1:
        raise ValueError("min_terms and min_bugs must be positive")
    deduplicated = (
        corpus.filter(F.size("terms") >= min_terms)
        .groupBy("terms")
        .agg(F.count("*").alias("n"))
    )
    hashes = F.transform("terms", lambda term: F.xxhash64(term))
    texts = materialize(
        deduplicated.withColumns(
            {"text": F.monotonically_increasing_id(), "hashes": hashes}
        )
    )

    spans = _initial_spans(texts, min_terms, min_bugs)
    closed_per_pass = []
    while True:
        probes = materialize(_probe_spans(spans, texts))
        phrases = materialize(
            _count_in_contexts(probes).filter(
                (F.col("n_bugs") >= min_bugs) & F.col("varies_before")
            )
        )
        closed_per_pass.append(
            phrases.filter(F.col("n_bugs") > F.greatest("n_before", "n_after"))
        )
        branching = phrases.filter(
            (F.col("step") > 1)
            & F.col("varies_onward")
            & (F.col("n_after") >= min_bugs)
        )
        if branching.isEmpty():
            break
        spans = _refine_spans(
            lookup_join(probes, branching.select("phrase"), "phrase", "left_semi")
        )

    closed = lookup_join(
        reduce(DataFrame.union, closed_per_pass), texts.select("text", "terms"), "text"
    )
    return closed.select(
        F.slice("terms", F.col("start") + 1, F.col("length")).alias("terms"), "n_bugs"
    )


def with_containing_template(
    phrases: DataFrame, templates: DataFrame, min_terms: int = MIN_TERMS
) -> DataFrame:
    """Match each phrase to the first cleaned template that contains it in full.

    Returns ``(key_words, n_terms, n_bugs, template_id)``, with a null ``template_id`` if there is no match.
    Every phrase must have at least `min_terms` terms.
    """
    positions = templates.select(
        "template_id", F.col("terms").alias("held"), F.posexplode("terms")
    )
    ngrams = materialize(
        positions.drop("col").withColumn(
            "opening", F.slice("held", F.col("pos") + 1, min_terms)
        )
    )
    candidates = lookup_join(
        phrases.withColumn("opening", F.slice("terms", 1, min_terms)),
        ngrams,
        "opening",
        "left",
    )
    matching_id = F.when(
        F.slice("held", F.col("pos") + 1, F.size("terms")) == F.col("terms"),
        F.col("template_id"),
    )
    with_template = candidates.groupBy("terms", "n_bugs").agg(
        F.min(matching_id).alias("template_id")
    )
    key_words = F.array_join("terms", " ").alias("key_words")
    return with_template.select(
        key_words, F.size("terms").alias("n_terms"), "n_bugs", "template_id"
    )


def _terms_after(offset: Column | int, length: Column | int) -> Column:
    return F.slice("hashes", F.col("start") + offset + 1, length)


def _initial_spans(texts: DataFrame, min_terms: int, min_bugs: int) -> DataFrame:
    """Build spans to the end of the text from each position whose minimum-length phrase is frequent."""
    positions = texts.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.size("hashes") - min_terms))
    )
    n_remaining = F.size("hashes") - F.col("start") - (min_terms - 1)
    prefix_hash = F.xxhash64(_terms_after(0, min_terms))
    prefixes = positions.select(
        "text", "n", "start", prefix_hash.alias("stem"), n_remaining.alias("room")
    )
    frequent = materialize(
        prefixes.groupBy("stem")
        .agg(F.sum("n").alias("count"))
        .filter(F.col("count") >= min_bugs)
    )
    candidates = lookup_join(
        prefixes, frequent, "stem", "left_semi", frequencies=frequent
    )
    return _multiscale_spans(
        candidates.withColumn("base", F.lit(min_terms - 1)), F.col("room")
    )


def _multiscale_spans(df: DataFrame, n_terms: Column) -> DataFrame:
    """Cover the `n_terms` terms after each position with spans whose step sizes are powers of `FAN_OUT`."""
    spans = df.withColumn(
        "scale",
        F.explode(
            F.sequence(F.lit(0), F.log(float(FAN_OUT), n_terms + 0.5).cast("int"))
        ),
    )
    return spans.withColumn("step", F.pow(F.lit(FAN_OUT), "scale").cast("int"))


def _probe_spans(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per probed occurrence of a ``phrase``, with its left and right context."""
    spans_by_text = (
        spans.groupBy("text")
        .agg(F.collect_list(F.struct(*_STRETCH)).alias("stretches"))
        .join(texts, "text")
    )
    start, base, step, length = map(F.col, ("start", "base", "step", "length"))
    probes = (
        spans_by_text.select("text", "n", "hashes", F.inline("stretches"))
        .withColumn(
            "length",
            F.explode(F.sequence(base + step, base + step * (FAN_OUT - 1), step)),
        )
        .filter(start + length <= F.size("hashes"))
    )
    probe_columns = {
        "phrase": F.xxhash64("stem", _terms_after(base, length - base)),
        "before": F.get("hashes", start - 1),
        "after": F.get("hashes", start + length),
        "onward": F.xxhash64(_terms_after(length, step)),
        "goes_on": start + length + step <= F.size("hashes"),
    }
    return probes.withColumns(probe_columns).drop("hashes", "stem", "base")


def _count_in_contexts(probes: DataFrame) -> DataFrame:
    """Aggregate probes into one row per phrase.

    Each row has one position of the phrase, its bug count, the highest bug count of a one-term extension on each
    side, and whether its contexts vary. A null context marks a text boundary and never counts as shared.
    """
    contexts = F.array(
        F.lit(0), "before", "after", F.when(F.col("goes_on"), F.col("onward"))
    )
    phrase_keys = ["phrase", "length", "step"]
    position_aggs = [
        F.min("text").alias("text"),
        F.min_by("start", "text").alias("start"),
    ]
    per_context = (
        probes.select("*", F.posexplode(contexts).alias("side", "context"))
        .groupBy(*phrase_keys, "side", "context", "text", "n")
        .agg(F.min("start").alias("start"))
        .groupBy(*phrase_keys, "side", "context")
        .agg(F.sum("n").alias("n"), *position_aggs)
    )

    def max_bug_count(side: int) -> Column:
        return F.max(
            F.when(
                (F.col("side") == side) & F.isnotnull("context"), F.col("n")
            ).otherwise(0)
        )

    def context_varies(side: int) -> Column:
        return (F.count_if(F.col("side") == side) > 1) | (max_bug_count(side) == 0)

    return per_context.groupBy(*phrase_keys).agg(
        *position_aggs,
        max_bug_count(ALONE).alias("n_bugs"),
        max_bug_count(BEFORE).alias("n_before"),
        max_bug_count(AFTER).alias("n_after"),
        context_varies(BEFORE).alias("varies_before"),
        context_varies(ONWARD).alias("varies_onward"),
    )


def _refine_spans(probes: DataFrame) -> DataFrame:
    """Build finer spans up to each next probe, deduplicating repeats within a text (e.g. recursive stack frames)."""
    distinct = probes.groupBy(
        "text", "phrase", "length", "step", "before", "onward"
    ).agg(F.min("start").alias("start"))
    return _multiscale_spans(
        distinct.withColumnsRenamed({"phrase": "stem", "length": "base"}),
        F.col("step") - 1,
    )
