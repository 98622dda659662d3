"""Match bugs against templates of known problems.

A template is a line of the form ``<required> [key words] <optional>``. Bugs are paired with templates only by
joining on shared terms, and all subsequent steps are grouped by bug.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snagmine.functions.arrays import count_vector, sum_of_squares, term_counts
from snagmine.functions.geometry import TIE_TOLERANCE
from snagmine.operators.corpus import clean_texts
from snagmine.operators.lookup import lookup_join

# Placeholders that refer to a bug attribute. All other placeholders represent free text.
PLACEHOLDER_ATTRIBUTES = ("product", "component", "op_sys", "version")


def clean_templates(templates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``terms``, cleaned the same way as bug text. Placeholders are stripped as markup."""
    return clean_texts(templates, F.col("template_text"), dictionary, ["template_id"])


def template_matches(
    documents: DataFrame, templates: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return `keys`, ``template_id``, ``dot``, ``joint_norm`` and ``cosine`` for each pair that shares a term.

    Documents and templates are compared as term-count vectors. ``joint_norm`` is the L2 norm of their concatenation.
    """
    entries = F.inline(count_vector(F.col("terms")))
    shared_terms = lookup_join(
        documents.select(*keys, entries),
        templates.select(
            "template_id", entries.alias("term", "template_tf", "template_norm2")
        ),
        "term",
    )
    dots = shared_terms.groupBy(*keys, "template_id", "norm2", "template_norm2").agg(
        F.sum(F.col("tf") * F.col("template_tf")).alias("dot")
    )
    norm2 = F.col("norm2").cast("double")
    template_norm2 = F.col("template_norm2")
    cosine = F.col("dot") / F.sqrt(norm2 * template_norm2)
    return dots.select(
        *keys,
        "template_id",
        "dot",
        F.sqrt(norm2 + template_norm2).alias("joint_norm"),
        cosine.alias("cosine")
    )


def best_templates(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """Replace ``terms`` with the most similar ``template_id`` and its ``cosine``, both null if there is no match.

    The remaining columns must form a unique, non-null key. Ties are broken by the lowest template id.
    """
    keys = documents.drop("terms").columns
    best_matches = (
        template_matches(documents, templates, keys)
        .withColumn("best", F.max("cosine").over(Window.partitionBy(*keys)))
        .filter(F.col("cosine") >= F.col("best") - TIE_TOLERANCE)
        .groupBy(*keys)
        .agg(
            F.min("template_id").alias("template_id"),
            F.min_by("cosine", "template_id").alias("cosine"),
        )
    )
    return documents.select(*keys).join(best_matches, keys, "left")


def template_coverage(corpus: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each template's term count, matched bug count, best-match count (including ties) and maximum cosine."""
    max_cosine_per_bug = F.max("cosine").over(Window.partitionBy("id"))
    match_stats = (
        template_matches(corpus, templates)
        .withColumn("is_best", F.col("cosine") >= max_cosine_per_bug - TIE_TOLERANCE)
        .groupBy("template_id")
        .agg(
            F.count("*").alias("n_matched"),
            F.count_if("is_best").alias("n_best"),
            F.max("cosine").alias("cosine"),
        )
    )
    template_sizes = templates.select("template_id", F.size("terms").alias("n_terms"))
    return template_sizes.join(match_stats, "template_id", "left").fillna(
        0, ["n_matched", "n_best"]
    )


def _explode_ngrams(length: int) -> Column:
    """Explode ``terms`` into the position and text of each n-gram of the given `length`."""
    terms = F.col("terms")
    start_terms = F.slice(terms, 1, F.greatest(F.size(terms) - length + 1, F.lit(0)))
    return F.posexplode(
        F.transform(
            start_terms,
            lambda _, pos: F.concat_ws(
                " ", *(F.get(terms, pos + i) for i in range(length))
            ),
        )
    )


def longest_common_runs(
    corpus: DataFrame, templates: DataFrame, min_length: int = 2
) -> DataFrame:
    """Find the longest common run of at least `min_length` consecutive terms for each bug-template pair.

    Bugs and templates are joined on n-grams of `min_length` terms. Matches with the same relative offset and
    consecutive positions form one run. Ties are broken by the earliest position in the bug, then in the template.
    """
    matches = lookup_join(
        corpus.select("id", _explode_ngrams(min_length).alias("bug_pos", "phrase")),
        templates.select(
            "template_id", _explode_ngrams(min_length).alias("template_pos", "phrase")
        ),
        "phrase",
    ).withColumn("offset", F.col("bug_pos") - F.col("template_pos"))
    pair_window = Window.partitionBy("id", "template_id").orderBy("offset", "bug_pos")
    runs = (
        matches.withColumn("run", F.col("bug_pos") - F.row_number().over(pair_window))
        .groupBy("id", "template_id", "offset", "run")
        .agg(
            (F.count("*") + min_length - 1).cast("int").alias("run_length"),
            F.min("bug_pos").alias("bug_pos"),
            F.min("template_pos").alias("template_pos"),
        )
    )
    longest_runs = (
        runs.groupBy("id", "template_id")
        .agg(
            F.min(
                F.struct(-F.col("run_length"), "bug_pos", "template_pos", "run_length")
            ).alias("run")
        )
        .select(
            "id", "template_id", "run.run_length", "run.bug_pos", "run.template_pos"
        )
    )
    run_terms = F.slice("terms", F.col("template_pos") + 1, F.col("run_length"))
    return lookup_join(
        longest_runs, templates.select("template_id", "terms"), "template_id"
    ).select(*longest_runs.columns, run_terms.alias("run_terms"))


def _attribute_value(placeholder: Column) -> Column:
    """Return the bug attribute named by `placeholder`, or null if it is not an attribute or the value is empty."""
    cases = (
        F.when(placeholder == attribute, F.col(attribute))
        for attribute in PLACEHOLDER_ATTRIBUTES
    )
    return F.nullif(F.coalesce(*cases), F.lit(""))


def _is_filled(placeholder: Column, has_free_text: Column) -> Column:
    """Return 1 if the bug has a value for `placeholder`, otherwise 0."""
    has_value = F.when(
        placeholder.isin(*PLACEHOLDER_ATTRIBUTES),
        _attribute_value(placeholder).isNotNull(),
    )
    return has_value.otherwise((placeholder != "") & has_free_text).cast("int")


def aligned_similarity(corpus: DataFrame, templates: DataFrame) -> DataFrame:
    """Align each bug with every template that shares a term with it, and score their similarity from 0 to 1.

    The template's key words are aligned with the bug on their longest common run. The bug terms in the aligned
    range are its ``key_terms``, starting at ``key_start``. An attribute placeholder is filled with the bug's value,
    so `corpus` must include the attribute columns. Any other placeholder represents the terms before or after the
    key terms; that free text is not copied into each pair.

    ``similarity`` is the cosine similarity of term counts, with each placeholder counted as one term. Long
    reports are therefore not penalised for their length. A missing required part lowers the score, while a
    missing optional part does not.
    """
    parsed = templates.select(
        "template_id",
        F.col("terms").alias("key_words"),
        F.lower(F.regexp_extract("template_text", r"\A\s*<([^<>\s]+)>", 1)).alias(
            "required"
        ),
        F.lower(F.regexp_extract("template_text", r"\s<([^<>\s]+)>\s*\z", 1)).alias(
            "optional"
        ),
    )
    anchors = longest_common_runs(corpus, templates, min_length=1)
    pairs = lookup_join(anchors, parsed, "template_id").join(
        corpus.select("id", "terms", *PLACEHOLDER_ATTRIBUTES), "id"
    )

    offset = F.col("bug_pos") - F.col("template_pos")
    start = F.greatest(offset, F.lit(0))
    end = offset + F.size("key_words")
    aligned = pairs.withColumns(
        {
            "key_start": start,
            "key_terms": F.slice("terms", start + 1, end - start),
            "required_value": _attribute_value(F.col("required")),
            "optional_value": _attribute_value(F.col("optional")),
        }
    )

    bug_norm2, template_norm2, sum_norm2 = (
        sum_of_squares(term_counts(terms)["tf"])
        for terms in (
            F.col("key_terms"),
            F.col("key_words"),
            F.concat("key_terms", "key_words"),
        )
    )
    with_norms = aligned.withColumns(
        {
            "bug_norm2": bug_norm2,
            "template_norm2": template_norm2,
            "sum_norm2": sum_norm2,
        }
    )
    dot = (F.col("sum_norm2") - F.col("bug_norm2") - F.col("template_norm2")) / 2
    has_optional = _is_filled(F.col("optional"), end < F.size("terms"))
    n_filled = _is_filled(F.col("required"), start > 0) + has_optional
    n_expected = (F.col("required") != "").cast("int") + has_optional
    similarity = (dot + n_filled) / F.sqrt(
        (F.col("bug_norm2") + n_filled) * (F.col("template_norm2") + n_expected)
    )
    alignment_cols = (
        "run_length",
        "key_start",
        "key_terms",
        "required_value",
        "optional_value",
    )
    return with_norms.select(
        "id", "template_id", *alignment_cols, similarity.alias("similarity")
    )
