"""From raw documents to packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory. All stages except the last preserve
the input columns. Null and empty texts, duplicate rows and empty tables are handled as documented by each stage's
operator.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.exact_dedup import drop_exact_copies
from starmill.llm.minhash import drop_near_duplicates
from starmill.llm.packing import pack_documents
from starmill.llm.quality import drop_low_quality, fit_quality
from starmill.llm.queries import PACKING_TOKENIZER, read_table, read_training_labels
from starmill.llm.secret_scan import fit_secret_forest, redact_secrets
from starmill.llm.stages import run_stages
from starmill.llm.starter_findings import generate_synthetic_findings
from starmill.llm.tables import store
from starmill.llm.vocabulary import get_tokenizer_path
from starmill.session import build_session
from starmill.storage.scratch import working_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a compression classifier trained on the corpus labels."""
    return drop_low_quality(
        docs, fit_quality(docs, read_training_labels(spark, sf_dir))
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id per connected component."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from each document and recompute ``n_chars``."""
    redacted = redact_secrets(
        docs, fit_secret_forest(generate_synthetic_findings(spark)), path="source"
    )
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, packing related text into 1,024-token sequences."""
    return pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER), window=1024)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run the pipeline and return the packed chunks, materializing each stage's output to shared storage.

    If ``location`` is set, outputs are persisted there and an interrupted run resumes after its last completed stage.
    """
    if location:
        return run_stages(spark, STAGES, sf_dir, location)
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with working_folder(spark, "pipeline") as work_dir:
        for stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir), work_dir).rows
        return store(final_stage(spark, docs, sf_dir)).rows


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("location", help="where each stage's result is kept")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmill").setLevel(logging.INFO)
    run(build_session(), args.corpus, args.location)


if __name__ == "__main__":
    main()
