"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. All stages
except the last preserve their input columns. See ``meterfold.llm.documents`` and each stage's
operator for the handling of null and empty texts, long texts, ties, duplicate rows, rows without
an id, extra columns and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterfold.errors import MeterfoldError
from meterfold.llm import queries
from meterfold.llm.exact_dedup import drop_exact_duplicates
from meterfold.llm.packing import pack_pieces
from meterfold.llm.simhash import drop_near_duplicates
from meterfold.llm.substring_dedup import remove_repeated_passages
from meterfold.llm.toxicity import drop_toxic
from meterfold.session import build_session
from meterfold.sources.outputs import drafting
from meterfold.sources.paths import StoragePath
from meterfold.sources.scratch import create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the corpus labels. No-op without labels."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, treating null and empty alike; keep one row with the largest id."""
    return drop_exact_duplicates(docs, queries.KEEP_STRATEGY)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages, recompute ``n_chars`` and drop documents that lose every word.

    A document with nothing removed is unchanged, even if its text is null or empty.
    """
    # Nest the input columns in a struct so the operator's output columns cannot overwrite them.
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduped_df = remove_repeated_passages(nested_df, queries.SUBSTRING_DEDUP_CONFIG)
    columns = {name: F.col("row").getField(name) for name in docs.columns} | {
        "text": F.col("text")
    }
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        updated_n_chars = F.when(
            F.col("n_removed") > 0, F.length("text").cast(n_chars_type)
        )
        columns["n_chars"] = updated_n_chars.otherwise(columns["n_chars"])
    return deduped_df.filter("n_removed = 0 OR n_removed < n_words").select(
        *(column.alias(name) for name, column in columns.items())
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ``ids`` into sequences; an empty text yields only the end token."""
    return pack_pieces(queries.document_pieces(docs), queries.SEQUENCE_TOKENS).select(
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
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeats),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result to shared storage.

    After a stage is written, its scratch tables and the previous result are deleted, so at most
    two results are stored at a time. The final result is kept until the application ends.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = scratch_dir.new_temporary_child(name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.mode("append").parquet(str(stage_dir.path))
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet(str(stage_dir.path))
        previous_dir = stage_dir
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but checkpoint each result under ``output`` in a directory named for its stage.

    Checkpoints are written atomically, and a rerun resumes after the latest one. Fails if
    ``output`` was initialized from a different corpus directory.
    """
    output_dir = StoragePath(spark, output)
    corpus_path = str(StoragePath(spark, sf_dir))
    corpus_marker = output_dir / "_corpus"
    if not corpus_marker.exists():
        corpus_marker.write_text(corpus_path)
    if (recorded_corpus_path := corpus_marker.read_text()) != corpus_path:
        raise MeterfoldError(f"{output} holds results for {recorded_corpus_path}")

    docs = queries.read_table(spark, sf_dir, "documents")
    num_completed = 0
    for stage_number, (name, _) in enumerate(STAGES, start=1):
        if (output_dir / name).exists():
            docs = spark.read.parquet(str(output_dir / name))
            num_completed = stage_number
    for name, stage in STAGES[num_completed:]:
        with scratch_scope(spark), drafting(
            spark, str(output_dir / name)
        ) as staging_dir:
            stage(spark, docs, sf_dir).write.parquet(staging_dir)
        docs = spark.read.parquet(str(output_dir / name))
    return docs


def main() -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, not as submitted"
    )
    args = parser.parse_args()
    run_with_checkpoints(build_session(args.local_cores), args.corpus, args.output)


if __name__ == "__main__":
    main()
