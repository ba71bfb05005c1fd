"""Jobs that run each operator with production settings over its full input table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, sha2

from tillhouse.llm import simhash, toxicity
from tillhouse.llm.byte_bpe import ByteBpe
from tillhouse.llm.chat import format_chats
from tillhouse.llm.decontamination import with_contamination
from tillhouse.llm.examples import MAX_EXAMPLES, sample_labelled_documents
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.frames import store, sanitize_text
from tillhouse.llm.jaccard import find_near_duplicate_groups
from tillhouse.llm.licenses import with_licenses
from tillhouse.llm.packing import SEQUENCE_LENGTH, write_packed
from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.pieces import with_piece_ids
from tillhouse.llm.quality import QualityModel, fit_quality, with_quality
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.tables import table_path
from tillhouse.workspace import Workspace

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def tokenizer_path(file_name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise LookupError(
            f"Give the path of a vocabulary, or set TOKENIZER_DIR to the folder that holds {file_name}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, the third of the corpus reserved for testing classifiers."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _load_training_sample(
    spark: SparkSession, data_dir: str, label: str, max_examples: int
) -> DataFrame:
    labels = read_corpus(spark, data_dir, "labels").where(~is_held_out())
    return sample_labelled_documents(
        read_corpus(spark, data_dir, "documents"),
        labels,
        label,
        max_examples=max_examples,
    )


def train_quality_model(
    spark: SparkSession, data_dir: str, *, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train a quality model on the ratings in ``data_dir``, excluding the holdout set."""
    return fit_quality(_load_training_sample(spark, data_dir, "quality", max_examples))


def train_toxicity_model(
    spark: SparkSession, data_dir: str, *, max_examples: int = MAX_EXAMPLES
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    return toxicity.fit_toxicity(
        _load_training_sample(spark, data_dir, "toxic", max_examples)
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as training text with a loss mask, and flag those whose turns are out of order."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))


def grade_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    min_grade: int = 1,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Predict every document's expected quality grade, and flag those likely to reach ``min_grade``."""
    model = train_quality_model(spark, data_dir, max_examples=max_examples)
    graded = with_quality(
        read_corpus(spark, data_dir, "documents"), model, min_grade=min_grade
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "selected")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return with_contamination(docs, read_corpus(spark, data_dir, "benchmark")).drop(
        "text"
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def fingerprint_documents(
    spark: SparkSession, data_dir: str, *, radius: int = simhash.RADIUS
) -> DataFrame:
    """Compute every document's SimHash fingerprint, and group those within a Hamming distance of ``radius``."""
    docs = read_corpus(spark, data_dir, "documents")
    fingerprints = store(
        docs.select("doc_id", simhash.fingerprint("text").alias("fingerprint"))
    )
    return simhash.with_neighbours(fingerprints, radius=radius)


def compare_revisions(revisions: DataFrame) -> DataFrame:
    """Compute each document's SimHash similarity to its edited version and, as a baseline, to another document.

    ``revisions`` has the columns ``doc_id``, ``text``, ``edited_text`` and ``next_id`` (the other document's id).
    The result also includes each document's neighbours, as in ``fingerprint_documents``.

    Returns one row per input row. Null texts are treated as empty, and the id join is null-safe. If several rows
    match ``next_id``, the smallest fingerprint is used; if none match, ``near_next`` is null.
    """
    fingerprints = store(
        revisions.select(
            "doc_id",
            length(sanitize_text("text")).cast("bigint").alias("n_chars"),
            sha2(sanitize_text("edited_text"), 256).alias("edited_sha256"),
            simhash.fingerprint("text").alias("fingerprint"),
            simhash.fingerprint("edited_text").alias("edited_fingerprint"),
            "next_id",
        )
    )
    next_fingerprints = fingerprints.groupBy(col("doc_id").alias("next_id")).agg(
        F.min("fingerprint").alias("next_fingerprint")
    )
    compared = lookup_join(
        fingerprints, next_fingerprints, ["next_id"], null_safe=True
    ).withColumns(
        {
            "near_edited": simhash.hamming_similarity(
                col("fingerprint"), col("edited_fingerprint")
            ),
            "near_next": simhash.hamming_similarity(
                col("fingerprint"), col("next_fingerprint")
            ),
        }
    )
    return simhash.with_neighbours(store(compared.drop("next_id", "next_fingerprint")))


def pack_token_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    vocabulary: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Write all documents as packed sequences of token ids to a new directory under ``output``, and read them back."""
    tokenizer = ByteBpe.load(vocabulary or tokenizer_path(BYTE_BPE_FILE))
    output_dir = Workspace(spark, output).new_path("packed")
    return write_packed(
        read_corpus(spark, data_dir, "documents"),
        tokenizer,
        output_dir,
        sequence_length=sequence_length,
    )


def encode_documents(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode back to the original text."""
    model = PieceModel.load(vocabulary or tokenizer_path(PIECE_MODEL_FILE))
    return with_piece_ids(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), model
    ).drop("text")


def score_toxicity(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = toxicity.THRESHOLD,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Score every document for toxicity, and classify it as toxic if the score is at least ``threshold``."""
    model = train_toxicity_model(spark, data_dir, max_examples=max_examples)
    return toxicity.with_toxicity(
        read_corpus(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        "n_hits",
        "n_misspelled",
        "n_quoted",
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with its licenses. ``base_labels`` holds the labels from exact phrase matches."""
    return with_licenses(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        col("phrase_labels").alias("base_labels"),
        "labels",
        "score",
    )


def group_near_copies(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Return every document's near-duplicate group and link count, using five-word shingles."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), threshold=threshold
    )


JOBS = (
    extract_pages,
    grade_documents,
    score_toxicity,
    scan_licenses,
    fingerprint_documents,
    group_near_copies,
    find_benchmark_leaks,
    format_conversations,
    encode_documents,
    pack_token_ids,
)
