"""Preprocessing pipeline that converts raw documents to token ids for language model training.

Each stage takes the previous stage's output and the directory containing the other input tables. All stages
except the last preserve their input columns, regardless of name. Every stage processes texts of any length
without truncation and returns an empty result for empty input. Handling of null, empty or duplicate rows is
defined by each stage's underlying operator.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from strandwise.llm import bpe, jobs
from strandwise.llm.decontamination import drop_contaminated
from strandwise.llm.line_dedup import drop_repeated_lines
from strandwise.llm.simhash import drop_near_duplicates
from strandwise.llm.toxicity import drop_toxic, fit_toxicity_model
from strandwise.sources.digests import value_digest
from strandwise.sources.files import FileSystem
from strandwise.sources.workspace import output_folder, scratch_scope

TABLES = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a neural classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(
        docs, fit_toxicity_model(jobs.training_sample(spark, sf_dir, "toxic"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines seen in an earlier document, keeping all rows and updating ``n_chars`` for modified texts."""
    deduped_df = drop_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(col("n_dropped") > 0, length).otherwise(col("original.n_chars")),
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash cluster (three-word shingles, linked at Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, jobs.load(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, ``n_tokens`` and whether the ids decode to its text (``round_trip``)."""
    hashed_df = docs.select(
        "doc_id", "text", expr("sha2(coalesce(text, ''), 256) AS digest")
    )
    encoded_df = bpe.encode(
        hashed_df,
        jobs.load_vocabulary(),
        ["token_ids", "n_tokens", "decoded"],
        ["doc_id", "digest"],
    )
    return encoded_df.selectExpr(
        "doc_id", "token_ids", "n_tokens", "sha2(decoded, 256) = digest AS round_trip"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, checkpointing each stage as Parquet under ``output``.

    A stage's temporary tables are removed and its output is moved to the final path only once the write
    completes, so an interrupted run resumes after the last completed stage. Raises ``ValueError`` if ``output``
    was created from different input tables.
    """
    docs = jobs.load(spark, sf_dir, "documents")
    output = output_folder(spark, output, "corpus")
    fs = FileSystem(spark, output)
    _validate_or_record_inputs(
        fs,
        output,
        [
            sf_dir,
            *[
                FileSystem(spark, sf_dir).usage(f"{sf_dir}/{name}.parquet")
                for name in TABLES
            ],
        ],
    )
    for name, stage in STAGES:
        if not fs.exists(f"{output}/{name}"):
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(
                    staging_path := f"{output}/_drafts/{uuid.uuid4().hex}"
                )
            fs.publish(staging_path, f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def _validate_or_record_inputs(fs: FileSystem, output: str, inputs: list) -> None:
    if not fs.exists(f"{output}/_inputs"):
        fs.publish_text(f"{output}/_inputs", value_digest(inputs), f"{output}/_drafts")
    elif fs.read_text(f"{output}/_inputs") != value_digest(inputs):
        raise ValueError(f"{output} was begun from tables of another path or size")
