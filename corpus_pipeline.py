"""Convert raw documents to token ids: filter by quality and toxicity, deduplicate, decontaminate and tokenize.

Each stage consumes the output of the previous one. All but the last preserve the input columns, regardless of
their names, and empty input produces empty output. Every stage processes the full text. The two classifiers are
trained on the labels in ``sf_dir``; without labels, they classify no text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import jobs
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.pieces import with_piece_ids
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.workspace import Workspace


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose probability of being rated good is at least 0.5. Drop null texts and those without words."""
    return drop_low_quality(docs, jobs.train_quality_model(spark, sf_dir))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is 0.7 or more. Null and empty texts are kept."""
    return drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a single row with the lowest id in each near-duplicate cluster. Texts without words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, jobs.read_corpus(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text``, replacing it with ``piece_ids``, ``n_pieces`` and ``round_trip``. A null text has no ids."""
    return with_piece_ids(
        docs, PieceModel.load(jobs.tokenizer_path(jobs.PIECE_MODEL_FILE))
    ).drop("text")


STAGES = [
    ("quality", select_by_quality),
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the output of the final stage.

    Each stage's result is written as Parquet to a new directory under ``output`` (by default, the shared checkpoint
    directory) and read back as the input of the next stage.
    """
    workspace = Workspace(spark, output)
    docs = jobs.read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_path = workspace.new_path(name)
        stage_df.write.parquet(stage_path)
        docs = spark.read.schema(stage_df.schema).parquet(stage_path)
    return docs
