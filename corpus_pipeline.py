"""Convert raw documents into packed training sequences: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage takes a session, the previous stage's output, and the data directory. All but the last preserve
the input columns, regardless of their names. Every stage processes texts of any length without
truncation, and returns an empty table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from sightline.llm.batches import set_default_arrow_batch_size
from sightline.llm.line_dedup import drop_boilerplate
from sightline.llm.mixing import cycling_weights, mix_sources
from sightline.llm.packing import pack
from sightline.llm.queries import (
    PIECE_COLUMNS,
    SOURCE_WEIGHTS,
    read_documents,
    train_toxicity_model,
)
from sightline.llm.rows import stored
from sightline.llm.simhash import drop_near_duplicates
from sightline.session import session_builder
from sightline.settings import partitions


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a vote of their nearest labelled neighbours.

    Null and empty texts are kept. Classification depends only on the text, so duplicate rows get the same result.
    """
    set_default_arrow_batch_size(spark)
    return train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many pages of a source, and update ``n_chars``.

    Every row counts as a page and is kept, even if it is a duplicate or ends up empty. Null texts remain null,
    and null sources are treated as a single source.
    """
    return _restore_with_updated_text(drop_boilerplate(_nest_passthrough_columns(docs)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the document with the smallest id.

    Null ids sort last, and ties on id are broken by a hash. Texts with no words, including null texts,
    form a single group.
    """
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights and sort the rows into mix order, which packing preserves.

    A document is emitted each time it is sampled, with its original id. A source's last sample is truncated at
    its target. Null sources are treated as a single source, and duplicate rows as separate documents. Texts with
    no words are never sampled.
    """
    sampled_df = mix_sources(
        _nest_passthrough_columns(docs), cycling_weights(SOURCE_WEIGHTS)
    ).documents()
    return _restore_with_updated_text(
        sampled_df.repartitionByRange(
            partitions(docs), "mix_start"
        ).sortWithinPartitions("mix_start")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences of token ids.

    Duplicate rows are packed separately. A null or empty text yields one sequence containing only the end token.
    """
    set_default_arrow_batch_size(spark)
    return pack(docs).selectExpr(*PIECE_COLUMNS, "bucket", "batch_no", "ids")


def _nest_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select an operator's input columns, and nest the rest in a struct so its output cannot overwrite them."""
    return docs.select(
        "doc_id",
        "source",
        "text",
        struct("*").withField("text", lit("")).alias("document"),
    )


def _restore_with_updated_text(transformed_df: DataFrame) -> DataFrame:
    """Flatten the struct from ``_nest_passthrough_columns``, using the operator's output ``text`` and its length."""
    document = col("document").withField("text", col("text"))
    if "n_chars" in transformed_df.schema["document"].dataType.names:
        document = document.withField(
            "n_chars", coalesce(length("text").cast("BIGINT"), "document.n_chars")
        )
    return transformed_df.select(document.alias("document")).select("document.*")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results in the shared directory."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, last_stage) = STAGES
    for _, stage in upstream_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline and write the sequences as Parquet, partitioned by length bucket."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="new folder for the sequences")
    options = parser.parse_args()
    spark = session_builder("sightline corpus pipeline").getOrCreate()
    run(spark, options.data_dir).write.partitionBy("bucket").parquet(options.out_dir)


if __name__ == "__main__":
    main()
