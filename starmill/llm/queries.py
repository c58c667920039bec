"""Queries that run the operators with production settings on the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.embeddings import mark_near_duplicate_vectors
from starmill.llm.exact_dedup import mark_exact_copies
from starmill.llm.examples import is_held_out
from starmill.llm.minhash import mark_near_duplicates
from starmill.llm.packing import pack_documents
from starmill.llm.piece_model import PieceModel
from starmill.llm.pieces import encode_pieces
from starmill.llm.quality import fit_quality, score_quality
from starmill.llm.secret_scan import fit_secret_forest, scan_secrets
from starmill.llm.starter_findings import generate_synthetic_findings
from starmill.llm.substrings import remove_duplicate_spans
from starmill.llm.tables import text_bytes
from starmill.llm.toxicity import SEED_WORDS, fit_toxicity, score_toxicity
from starmill.llm.urls import index_url_rules, apply_url_rules
from starmill.llm.vocabulary import get_tokenizer_path
from starmill.operators.frames import create_local_df

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges (cosine similarity >= 0.95) and connected component, whose smallest id is kept."""
    return mark_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class, and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag, overall probability and per-category probabilities."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs,
        fit_toxicity(
            docs, read_training_labels(spark, data_dir), seed_words=SEED_WORDS
        ),
    )
    category_cols = (
        f"toxicity.{category} AS {category}_score" for category in SEED_WORDS
    )
    scores = scored.selectExpr(
        "doc_id",
        "toxicity.toxic > 0.5 AS toxic",
        "toxicity.toxic AS score",
        *category_cols,
    )
    return scores.withColumn("held_out", is_held_out())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(PACKING_TOKENIZER),
        window=1024,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each group as kept."""
    docs = read_table(spark, data_dir, "documents")
    marked = mark_exact_copies(
        docs.select("doc_id", "text", F.sha2(text_bytes(), 256).alias("text_sha256"))
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its exact text."""
    model = PieceModel.load(get_tokenizer_path(PIECE_MODEL))
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), model
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate secrets, classified by the random forest, and its redacted text."""
    docs = read_table(spark, data_dir, "documents")
    scanned = scan_secrets(
        docs, fit_secret_forest(generate_synthetic_findings(spark)), path="source"
    )
    n_secrets = (
        "bigint(size(filter(findings, finding -> finding.is_secret))) AS n_secrets"
    )
    return scanned.selectExpr(
        "doc_id",
        "bigint(size(findings)) AS n_candidates",
        n_secrets,
        "findings",
        "text",
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (85% five-word shingle similarity), whose smallest id is kept."""
    return mark_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85, shingle_words=5
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the crawl policy allows each page, and the matching rule. Unmatched pages are allowed."""
    rules = create_local_df(
        spark, URL_RULES, {"host": "string", "path": "string", "verdict": "string"}
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, index_url_rules(rules)).drop("url")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier spans of 20+ words and return word counts and a digest of each remaining text."""
    cleaned = remove_duplicate_spans(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    single_spaced = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )
