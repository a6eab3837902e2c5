"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py <tables> <out>``.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
directory of input tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from trajkit.llm.packing import pack_pieces, build_packed_sequences
from trajkit.llm.queries import PACKING_TOKENIZER, read_table, train_severity_model
from trajkit.llm.simhash import drop_near_duplicates
from trajkit.llm.steps import settle
from trajkit.llm.substrings import remove_repeated_passages
from trajkit.llm.token_ids import tokenize_and_chunk
from trajkit.llm.toxicity import drop_toxic
from trajkit.sources.scratch import clear_scratch, release_materialized
from trajkit.sources.tables import save_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents. Ties are kept.

    Null, empty and very long texts are scored in full like any other, and duplicate rows get the same result. Other
    columns pass through regardless of their names. Empty input yields empty output.
    """
    return drop_toxic(docs, train_severity_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of near-duplicates. Null and empty texts form one group.

    Very long texts are compared in full, and duplicate rows are reduced to one. Other columns pass through regardless
    of their names. Empty input yields empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and update ``n_chars``.

    A document is dropped only if all its words are removed; one that had no words to begin with is kept. Very long
    texts are searched in full, and duplicate rows count as one document. Other columns pass through regardless of
    their names. Empty input yields empty output.
    """
    cleaned_df = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("doc")), window=50
    )
    updated_doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = col("n_removed") == 0
    filtered_df = cleaned_df.filter(is_unchanged | (col("text") != ""))
    return filtered_df.select(
        when(is_unchanged, col("doc")).otherwise(updated_doc).alias("doc")
    ).select("doc.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids and its position in a 2048-token sequence.

    A null text yields only the end-of-sequence id. Very long texts are split into multiple chunks, and duplicate rows
    are each packed. Other columns are ignored regardless of their names. Empty input yields empty output.
    """
    chunks_df = tokenize_and_chunk(docs, PACKING_TOKENIZER, max_tokens=2048, end_id=0)
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")), capacity=2048
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", near_duplicates),
    ("substring_dedup", repeated_passages),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    materialized_dfs = []
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
        release_materialized(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, tokenise and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="where the table of training sequences goes")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        print(
            save_table(
                build_packed_sequences(run(spark, args.tables)), args.out
            ).count(),
            "sequences",
        )
    finally:
        clear_scratch()


if __name__ == "__main__":
    main()
