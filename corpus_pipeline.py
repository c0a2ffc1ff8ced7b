"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes the previous stage's output and the directory of corpus tables. Both filters are trained
on the labelled documents in that directory, so they behave consistently on any subset.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from ablens.llm import decontamination, jaccard, language, pieces, toxicity
from ablens.llm.frames import ensure_parallelism, materialize
from ablens.llm.queries import PIECE_MODEL, THRESHOLD, read_table, tokenizer_file
from ablens.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold, including those with null or empty text."""
    model = toxicity.train_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        toxicity.score_toxicity(docs, model)
        .filter(col("toxicity") < THRESHOLD)
        .select(DOCUMENT_COLUMNS)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in any of the corpus languages. Drop null text, text without letters and gibberish."""
    model = language.train_text_model(read_table(spark, sf_dir, "documents"))
    predictions = language.identify_language(
        docs, model, col("text"), address=col("source")
    )
    return predictions.filter(language.is_in_languages(model.languages[:-1])).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates. Also deduplicate by id and drop null ids."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, min_percent=80).select(
        DOCUMENT_COLUMNS
    )


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Documents with null text are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark, window_words=10).select(
        DOCUMENT_COLUMNS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id, lang, source, token_ids, n_tokens``. Null text has no tokens."""
    token_ids = pieces.encode_pieces(
        coalesce("text", lit("")), tokenizer_file(PIECE_MODEL)
    )
    encoded = docs.select("doc_id", "lang", "source", token_ids.alias("token_ids"))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = ensure_parallelism(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder of the corpus tables")
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
