"""Queries that run each operator on a full table in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession

from sightline.llm.batches import set_default_arrow_batch_size
from sightline.llm.language_id import fit_language_model
from sightline.llm.line_dedup import drop_boilerplate
from sightline.llm.mixing import cycling_weights, mix_sources
from sightline.llm.packing import pack
from sightline.llm.prefix_trie import build_trie
from sightline.llm.quality import evaluate_quality
from sightline.llm.resampling import resample
from sightline.llm.simhash import find_near_duplicate_groups
from sightline.llm.substring_dedup import remove_repeated_substrings
from sightline.llm.token_counts import compute_length_profile, with_token_counts
from sightline.llm.toxicity import ToxicityModel, fit_toxicity
from sightline.llm.vector_search import quantize_embeddings, search_top_k
from sightline.sources.tables import table_path

# Hold out 20% of the documents from training for model evaluation.
HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, true)"
SOURCE_WEIGHTS = (1, 2, 3)
# Columns of a packed sequence in the training index. Each sequence holds one chunk, so its offset is always 0.
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "crc32(ids) AS ids_crc32",
    "doc_tokens",
    "sequence_id",
    "0L AS offset",
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the ``docs`` that appear in the ``labels`` table, excluding the holdout set."""
    labels = docs.sparkSession.read.parquet(table_path(data_dir, "labels"))
    return fit_toxicity(docs, labels.filter(f"NOT {HELD_OUT}"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with the most indicative terms and nearest labelled examples as evidence."""
    set_default_arrow_batch_size(spark)
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored = train_toxicity_model(docs, data_dir).score(docs)
    return scored.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "terms",
        "evidence",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from its text."""
    docs = read_documents(spark, data_dir)
    predictions = fit_language_model(docs.filter(f"NOT {HELD_OUT}")).predict(
        docs.select("doc_id", "text")
    )
    return predictions.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "lang_pred", "score"
    )


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, along with the tokens retained under a context limit of that length."""
    return compute_length_profile(
        with_token_counts(read_documents(spark, data_dir).select("text"))
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 1% of a source's pages from that source's documents."""
    return drop_boilerplate(
        read_documents(spark, data_dir).select("doc_id", "source", "text")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicated substrings of at least 200 bytes, with a digest of the remaining text."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flag whether it and its source pass the quality filters."""
    return evaluate_quality(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the training sequences of up to 2048 tokens, each with a checksum of its token ids."""
    return pack(read_documents(spark, data_dir)).selectExpr(
        *PIECE_COLUMNS, "bucket", "batch_no"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words used per document in a corpus-sized mixture, with source weights cycling through 1, 2, 3."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return mix_sources(docs, cycling_weights(SOURCE_WEIGHTS)).usage()


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to the ``benchmark`` table and sample 25% of those meeting the minimum length."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return resample(
        docs, spark.read.parquet(table_path(data_dir, "benchmark"))
    ).scores()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th id in ``embeddings``, excluding self-matches."""
    vectors = quantize_embeddings(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )
    return search_top_k(vectors, vectors.filter("vec_id % 100 = 0"))


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``conversations`` table as a trie with one node per distinct prefix of turns."""
    return build_trie(
        spark.read.parquet(table_path(data_dir, "conversations"))
    ).with_texts()


ALL = (
    toxicity_scores,
    document_languages,
    token_length_profile,
    without_boilerplate,
    repeated_passages,
    quality_verdicts,
    near_duplicates,
    packed_sequences,
    source_mix,
    importance_sample,
    nearest_vectors,
    shared_prefixes,
)
