"""Queries that run each operator with its production settings on a full corpus table.

Each query takes a session and a directory that stores tables as ``<name>.parquet``. Results cover
every row, with digests replacing long texts and token ids, so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterfold.llm.byte_bpe import ByteLevelBpe, resolve_tokenizer_path
from meterfold.llm.documents import or_empty
from meterfold.llm.exact_dedup import mark_exact_duplicates
from meterfold.llm.html_extraction import extract_main_text
from meterfold.llm.merge_dropout import PieceModel
from meterfold.llm.packing import tokenize_and_split, pack_pieces
from meterfold.llm.simhash import mark_near_duplicates
from meterfold.llm.substring_dedup import SubstringDedupConfig, remove_repeated_passages
from meterfold.llm.token_counts import count_section_tokens
from meterfold.llm.toxicity import ToxicityModel, train_toxicity

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
KEEP_STRATEGY = "largest"
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SUBSTRING_DEDUP_CONFIG = SubstringDedupConfig(window_words=20)
TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
MERGE_DROPOUT = 0.1
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Independent reference implementations of two queries, in DuckDB SQL.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 20 AS whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word,
           whole AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory.

    Spark's default Arrow batch size suits short rows. Batches of text reach tens of megabytes, with
    several copies held off-heap, so the limit is lowered unless the session has already set it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "8000000")
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% of documents held out for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(
    spark: SparkSession, documents: DataFrame, corpus_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the held-out set."""
    return train_toxicity(
        documents, read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    )


def document_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence and add an ``ids_crc32`` checksum."""
    tokenizer = ByteLevelBpe(resolve_tokenizer_path(BYTE_TOKENIZER))
    pieces = tokenize_and_split(documents, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Mark exact duplicates, selecting the newest document (largest id) in each group to keep."""
    documents = _texts(spark, corpus_dir).withColumn(
        "text_sha256", F.sha2(or_empty("text"), 256)
    )
    return mark_exact_duplicates(documents, KEEP_STRATEGY).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_pieces(
        document_pieces(_texts(spark, corpus_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words in each document that duplicate earlier text, and hash the remaining words."""
    normalized_text = F.trim(F.regexp_replace(or_empty("text"), r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(
        _texts(spark, corpus_dir), SUBSTRING_DEDUP_CONFIG
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def paragraph_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return total and per-paragraph token counts for each document."""
    tokenizer = ByteLevelBpe(resolve_tokenizer_path(BYTE_TOKENIZER))
    return count_section_tokens(_texts(spark, corpus_dir), tokenizer).drop("text")


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest document id in its component."""
    marked = mark_near_duplicates(
        _texts(spark, corpus_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    documents = _texts(spark, corpus_dir)
    score = toxicity_model(spark, documents, corpus_dir).score("text")
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def dropout_segmentations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Sample one SentencePiece segmentation per document and report whether it round-trips."""
    model = PieceModel(resolve_tokenizer_path(PIECE_MODEL))
    encoded = _texts(spark, corpus_dir).withColumn(
        "ids", model.encode("text", "doc_id", MERGE_DROPOUT)
    )
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_pieces"),
        (model.decode("ids") == or_empty("text")).alias("lossless"),
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, corpus_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents").select("doc_id", "text")
