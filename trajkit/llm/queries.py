"""Queries that run each corpus operator with its production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    floor,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    try_add,
    try_multiply,
    zeroifnull,
    zip_with,
)

from trajkit.llm.embedding_dedup import group_similar_embeddings
from trajkit.llm.fill_in_middle import fill_in_middle, restore_original_text
from trajkit.llm.licences import LicenceRules, scan_licences
from trajkit.llm.packing import pack_pieces
from trajkit.llm.pitman_yor import pitman_yor_scores
from trajkit.llm.sentence_pieces import SentencePieceFunctions
from trajkit.llm.simhash import cluster_by_simhash
from trajkit.llm.substrings import remove_repeated_passages
from trajkit.llm.suffix_dedup import remove_repeated_bytes
from trajkit.llm.token_ids import tokenize_and_chunk
from trajkit.llm.top_k import MTreeIndex, quantise_vector
from trajkit.llm.toxicity import SeverityModel, score_toxicity
from trajkit.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from trajkit.llm.vectors import is_finite
from trajkit.llm.whitening import Spread, Whitening
from trajkit.operators.relational import with_columns_evaluated_once

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)
LICENCE_PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a severity model with grades from 0 (clean) up to the maximum of ``labels.toxic`` (at least 1)."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").cast("int").alias("grade")
    )
    max_grade = labels.select(greatest(F.max("grade"), lit(1))).first()[0]
    return SeverityModel.fit(
        read_table(spark, data_dir, "documents"), labels, max_grade
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and whether it is rejected as toxic."""
    return score_toxicity(
        read_table(spark, data_dir, "documents"), train_severity_model(spark, data_dir)
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum ID in its near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by integer inner product for each vector whose ID is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise_vector("embedding").alias("vector")
    )
    queries = vectors.filter(col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return MTreeIndex.build(vectors).search(queries, k=5, skip_own=True)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a model trained on about 80% of the corpus."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 1
    return pitman_yor_scores(read_table(spark, data_dir, "documents"), held_out)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on its own URL or those of its aliases."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of each document's remaining words."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=50
    )
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def pattern_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences; return each piece's position and a checksum of its token IDs."""
    pieces = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"),
        PACKING_TOKENIZER,
        max_tokens=2048,
        end_id=0,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=2048
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token IDs and the decoded text."""
    tokenizer = SentencePieceFunctions(spark, PIECE_MODEL)
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_columns_evaluated_once(texts, ids=tokenizer.encode("text")).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the base licence phrases in each document, and label it from those matches and the known notices."""
    scanned = scan_licences(
        read_table(spark, data_dir, "documents"), LicenceRules(phrases=LICENCE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        array_join(array_sort(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, its cluster, and whether it is kept."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def fill_in_middle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's infilling format and split points, with digests of the transformed and restored text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fill_in_middle(docs, percent=90, spm_percent=20, seed=1).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_original_text(col("text"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def _exact_deviation(vectors: DataFrame, count: int) -> Column:
    """Return ``count**2`` times the squared distance of integer vector ``x`` from the mean; null on 64-bit overflow."""
    dimension_sums = vectors.select(posexplode("x")).groupBy("pos").agg(F.sum("col"))
    sums = lit([total for _, total in sorted(dimension_sums.collect())]).cast(
        "array<long>"
    )
    diffs = zip_with("x", sums, lambda value, total: count * zeroifnull(value) - total)
    return aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's first 32 whitened coordinates, after quantising it and shifting it far from the origin."""
    quantised = transform(
        "embedding", lambda value: floor(64 * value.cast("double")) + 1_000_000
    )
    finite_embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    vectors = finite_embeddings.select("vec_id", quantised.alias("x"))
    model = Whitening.fit(vectors, "x", max_components=32)
    count = model.spread.count
    error = Spread.of(vectors, model.whitened("x")).identity_error()
    whitened = with_columns_evaluated_once(
        vectors,
        deviation=_exact_deviation(vectors, count),
        coordinates=model.whitened("x"),
    )
    return whitened.select("vec_id", "deviation", posexplode("coordinates")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(error).alias("identity_error"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier; return byte counts and a digest of each document's remaining bytes."""
    deduped = remove_repeated_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), length=100
    )
    n_spans = size("removed_spans").cast("long").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
