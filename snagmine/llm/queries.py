"""Corpus queries that run each operator with production settings, given a session and a table directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.llm import (
    bpe,
    graph_search,
    html_text,
    language,
    line_templates,
    packing,
    pii,
    pivot_search,
    simhash,
)
from snagmine.llm.decontamination import measure_contamination
from snagmine.llm.phrase_index import build_phrase_index
from snagmine.llm.quality import score_quality
from snagmine.sources.tables import get_table_path

N_NEIGHBOURS = 20
# Vectors whose id is a multiple of this stride are used as search queries.
QUERY_STRIDE = 20
QUANTIZATION_SCALE = 64
SEPARATOR_ID = 1
N_FOLDS, HELD_OUT_FOLD = 4, 2


def read_corpus_table(
    spark: SparkSession, tables_dir: str, table_name: str
) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings``, ``pages``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(get_table_path(tables_dir, table_name))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, tables_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    tokenizer = bpe.ByteBpe.load()
    encoded = bpe.encode_documents(
        read_corpus_table(spark, tables_dir, "documents"), tokenizer
    )
    return bpe.decode_documents(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` fold (one of four) from training."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    predictions = language.identify_languages(
        documents, language.fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def approximate_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search a graph index for the approximate top 20 neighbours, by inner product, of every 20th vector."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings")
    return graph_search.search_graph_index(
        graph_search.build_graph_index(vectors),
        _sample_query_vectors(vectors),
        N_NEIGHBOURS,
    )


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the exact top 20 neighbours of every 20th vector, by inner product of the quantized vectors."""
    vectors = pivot_search.quantize(
        read_corpus_table(spark, tables_dir, "embeddings"), QUANTIZATION_SCALE
    )
    return pivot_search.exact_top_k(
        vectors, _sample_query_vectors(vectors), N_NEIGHBOURS
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return pack_with_checksums(read_corpus_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's PII entity counts by kind, entity span digest, sanitised spans and sanitised text."""

    def filter_spans(kind_predicate: Callable[[Column], Column]) -> Column:
        return F.filter("spans", lambda span: kind_predicate(span["kind"]))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii.sanitise(
        read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(F.lit(kind).eqNullSafe))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in pii.ENTITY_KINDS
        ),
        F.sha2(
            format_spans(filter_spans(lambda kind: kind.isin(*pii.ENTITY_KINDS))), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def texts_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines matching recurring templates from each document and count the removed lines."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    return line_templates.drop_recurring_lines(documents.select("doc_id", "text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability of being good, the text and site contributions, and a keep flag."""
    return quality_by_source(
        read_corpus_table(spark, tables_dir, "documents"), tables_dir
    ).drop("text_key")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each web page's main text, using weights learned from declared articles and training pages."""
    pages = read_corpus_table(spark, tables_dir, "pages")
    texts = html_text.extract_main_text(pages, html_text.fit_crawl_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, with a digest of the matched item ids."""
    index = build_phrase_index(read_corpus_table(spark, tables_dir, "documents"))
    return measure_contamination(
        index, read_corpus_table(spark, tables_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def quality_by_source(documents: DataFrame, tables_dir: str) -> DataFrame:
    """Score documents that have no URL, using ``source`` as the host and ``lang`` as the path."""
    labels = read_corpus_table(documents.sparkSession, tables_dir, "labels")
    return score_quality(documents, labels, host=F.col("source"), path=F.col("lang"))


def pack_with_checksums(documents: DataFrame, *payload: str) -> DataFrame:
    """Return the packed pieces with a checksum of their token ids, plus ``ids`` if listed in `payload`."""
    payload_cols = [F.crc32("ids").alias("ids_crc32"), *payload]
    pieces = packing.pack_documents(
        documents, bpe.ByteBpe.load(), separator_id=SEPARATOR_ID, payload=payload_cols
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        *payload,
    )


def _sample_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0).select(
        F.col("vec_id").alias("query_id"), "embedding"
    )
