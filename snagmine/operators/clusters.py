"""Cluster summaries for bugs that have been assigned a ``cluster_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmine.functions.arrays import collect_sorted_list
from snagmine.operators.numbering import top_per_group

# Member lists are pre-aggregated in blocks of 2^20 consecutive ids.
ID_BLOCK_BITS = 20


def with_cluster_size(assignments: DataFrame) -> DataFrame:
    """Add the cluster size ``n_bugs``. Sizes are one row per cluster, so they are broadcast to avoid shuffling bugs."""
    sizes = assignments.groupBy("cluster_id").agg(F.count("*").alias("n_bugs"))
    return assignments.join(F.broadcast(sizes), "cluster_id")


def cluster_report(assignments: DataFrame) -> DataFrame:
    """Return ``(id, cluster_id, x, y, n_bugs)`` for the members of clusters with more than one bug."""
    return (
        with_cluster_size(assignments)
        .filter(F.col("n_bugs") > 1)
        .select("id", "cluster_id", "x", "y", "n_bugs")
    )


def member_blocks(assignments: DataFrame, block_bits: int = ID_BLOCK_BITS) -> DataFrame:
    """Return ``(cluster_id, block, ids)`` with each cluster's sorted ids in arrays of at most 2^`block_bits`."""
    block = F.shiftright("id", block_bits).alias("block")
    return assignments.groupBy("cluster_id", block).agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )


def cluster_members(assignments: DataFrame) -> DataFrame:
    """Return ``(cluster_id, ids, n_bugs)`` with all of a cluster's ids in one ascending array.

    Ids are collected and sorted per block, so the final aggregation only concatenates the blocks. A row
    cannot exceed 2 GB, so use `member_blocks` for clusters of more than about 250 million bugs.
    """
    ids = F.flatten(collect_sorted_list(F.col("ids"), F.col("block")))
    members = member_blocks(assignments).groupBy("cluster_id").agg(ids.alias("ids"))
    return members.withColumn("n_bugs", F.size("ids").cast("bigint"))


def cluster_profiles(
    assignments: DataFrame, frequent_terms: DataFrame, n_terms: int = 10
) -> DataFrame:
    """Return each cluster's size, most common ``product``, top ``terms`` by document frequency and mean ``triage``.

    The corpus-wide `frequent_terms` are excluded because they do not distinguish between clusters.
    """
    per_product = assignments.groupBy("cluster_id", "product").agg(
        F.count("*").alias("n"), F.sum("triage").alias("triage")
    )
    product_sort_key = F.when(
        F.col("product").isNotNull(), F.struct(-F.col("n"), "product")
    )
    summaries = per_product.groupBy("cluster_id").agg(
        F.sum("n").alias("n_bugs"),
        F.min(product_sort_key)["product"].alias("top_product"),
        (F.sum("triage") / F.sum("n")).alias("mean_triage"),
    )
    doc_frequencies = (
        assignments.select(
            "cluster_id", F.explode(F.array_distinct("terms")).alias("term")
        )
        .groupBy("cluster_id", "term")
        .count()
        .join(frequent_terms, "term", "left_anti")
    )
    top_terms = (
        top_per_group(
            doc_frequencies, ["cluster_id"], [F.desc("count"), "term"], n_terms, "rank"
        )
        .groupBy("cluster_id")
        .agg(collect_sorted_list(F.col("term"), F.col("rank")).alias("top_terms"))
    )
    return summaries.join(top_terms, "cluster_id", "left").select(
        "cluster_id",
        "n_bugs",
        "top_product",
        F.coalesce("top_terms", F.array()).alias("top_terms"),
        "mean_triage",
    )


def suggested_cluster_count(bugs: DataFrame) -> DataFrame:
    """Suggest one cluster per problem area, defined as a distinct ``(product, component)`` pair."""
    areas = (
        bugs.dropna(subset=["product", "component"])
        .groupBy("product", "component")
        .count()
    )
    n_products = F.count_distinct("product")
    return areas.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_bugs"),
        n_products.alias("n_products"),
        F.try_divide(F.count("*"), n_products).alias("mean_areas"),
        F.count("*").alias("suggested_k"),
    )
