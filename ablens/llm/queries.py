"""Queries that run the operators on a directory of corpus tables, using the production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

import os
from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    crc32,
    equal_null,
    floor,
    greatest,
    lit,
    log2,
    octet_length,
    sha2,
    zeroifnull,
)

from ablens.llm import (
    decontamination,
    extraction,
    jaccard,
    language,
    pieces,
    quality,
    search,
    sharding,
    token_store,
    toxicity,
)
from ablens.llm.frames import ensure_parallelism, limit_arrow_batch_size, materialize
from ablens.llm.training import in_fold
from ablens.plans.scratch import resolve_output_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
RECORD_OVERHEAD_BYTES = 16

# Decision threshold: scores at or above this value are classified as positive.
THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``. Also applies ``limit_arrow_batch_size`` to the whole session."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sql_definition(query: Callable[..., DataFrame]) -> str:
    """Load the reference DuckDB SQL used to validate a query that has an exact result."""
    return (resources.files("ablens.llm") / "sql" / f"{query.__name__}.sql").read_text(
        encoding="utf-8"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard.similarity_classes(
        read_table(spark, data_dir, "documents"), shingle_words=5, min_percent=80
    )


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to 40 size-balanced shards and return their assignments. Null text counts as 0 bytes."""
    size = zeroifnull(octet_length("text")).cast("long") + RECORD_OVERHEAD_BYTES
    assigned_df = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), 40, size, group=col("text")
    )
    return sharding.write_shards(
        assigned_df, resolve_output_dir(spark, output, "shards")
    ).select(
        "doc_id",
        size.alias("size"),
        zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with 20% of the labels held out, then score every document."""
    length = greatest(coalesce("n_chars", F.length("text")), lit(1))
    docs = read_table(spark, data_dir, "documents").withColumn(
        "size_class", floor(log2(length))
    )
    held_out = in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = quality.train_quality_model(docs, labels, metadata=["size_class"])
    return _predictions(quality.score_quality(docs, model, "score"), held_out)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantized inner product, excluding self-matches."""
    vector = search.quantize(col("embedding"), 64).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return search.top_k_search(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document with SentencePiece and check whether the ids decode to the original text."""
    tokenized = pieces.encode_and_decode(
        col("text"), tokenizer_file(PIECE_MODEL, tokenizer_dir)
    )
    docs = ensure_parallelism(read_table(spark, data_dir, "documents")).withColumn(
        "coded", tokenized
    )
    return docs.select(
        "doc_id",
        "coded.token_ids",
        array_size("coded.token_ids").cast("long").alias("n_tokens"),
        equal_null("coded.decoded", "text").alias("round_trip"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 25% of the labels held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predictions(
        toxicity.score_toxicity(ensure_parallelism(docs), model, "score"), held_out
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to a compressed store, then read back each document's offset, token count and checksum."""
    path = resolve_output_dir(spark, output, "token-store")
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"),
        path,
        tokenizer_path,
        end_id=1,
        by_word=True,
    )
    return token_store.read_token_store(spark, path, packed=True).selectExpr(
        "doc_id",
        "start",
        "octet_length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and of each page's main text.

    Each output row has either a ``doc_id`` or a ``page_id``. The text model is trained on the documents'
    ``lang`` column with 20% held out. Pages use their markup and URL as additional signals, while
    documents use only their source.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    pages = extraction.extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id",
        "text",
        col("url").alias("address"),
        language.markup_language(col("html")).alias("declared"),
    )
    corpus_df = docs.select("doc_id", "text", col("source").alias("address"))
    corpus_df = corpus_df.unionByName(
        materialize(pages, "page-texts"), allowMissingColumns=True
    )
    model = language.train_text_model(docs.filter(~held_out))
    predictions_df = language.identify_language(
        corpus_df, model, col("text"), col("address"), col("declared")
    )
    is_unseen = coalesce(held_out, lit(True))
    return predictions_df.select(
        "doc_id", "page_id", is_unseen.alias("held_out"), "language", "confidence"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    contamination_df = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        window_words=10,
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "content_path",
    )


def _predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
