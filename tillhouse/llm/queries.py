"""Predefined queries that apply each text operator to a full dataset.

The dataset directory contains the Parquet tables ``documents``, ``labels`` and ``embeddings``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, lit, sha2, size, unhex

from tillhouse.dataset import table_path
from tillhouse.llm.bpe import BytePairCodec, round_trip_documents
from tillhouse.llm.frames import materialize_rows, utf8_bytes, word_count
from tillhouse.llm.language import identify_languages, train_language_identifier
from tillhouse.llm.mixing import mix_sources, cyclic_weights
from tillhouse.llm.near_duplicates import MinHash, find_near_duplicate_groups
from tillhouse.llm.passages import find_repeated_passages
from tillhouse.llm.search import quantize_vector, top_inner_products
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.token_store import TokenStore, write_token_store
from tillhouse.llm.tokenizing import PackingTokenizer, resolve_tokenizer_path
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tillhouse.workspace import generate_workspace_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's bytes covered by repeated 200-byte substrings, and hash the remainder."""
    annotated = find_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text"), 200
    )
    num_removed = expr(
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return annotated.select(
        "doc_id",
        (length("kept_bytes") + num_removed).alias("n_bytes"),
        num_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all texts to a token store, then read each back through the index and checksum it."""
    tokenizer = PackingTokenizer(resolve_tokenizer_path(WORD_TOKENIZER), end_id=2)
    docs = read_documents(spark, data_dir)
    store = write_token_store(docs, generate_workspace_path(spark, "tokens"), tokenizer)
    stored_docs = TokenStore.open(store.folder).read(spark)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 50th vector's top 5 neighbours by inner product, after quantizing to 1/256."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    is_query = col("vec_id") % 50 == 0
    return top_inner_products(
        embeddings, quantize_vector("embedding", 256), is_query, k=5
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 80% of their four-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), MinHash(shingle_words=4)
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    doc_stats = read_documents(spark, data_dir).select(
        "doc_id",
        (length(utf8_bytes()).cast("long") + 1).alias("size"),
        crc32(utf8_bytes()).alias("text_crc32"),
        unhex(sha2(utf8_bytes(), 256)).alias("digest"),
    )
    return assign_shards(
        materialize_rows(doc_stats), col("digest"), col("size"), shards=8
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, capped at 3 copies."""
    sizes = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    mixed = mix_sources(
        materialize_rows(sizes), cyclic_weights(SOURCE_WEIGHTS), col("size")
    )
    return mixed.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return round_trip_documents(
        docs, BytePairCodec(resolve_tokenizer_path(BYTE_TOKENIZER))
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language, excluding the 25% ``held_out`` split from training."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", _in_fold(2, 4).alias("held_out")
    )
    identifier = train_language_identifier(docs.filter("NOT held_out"))
    return identify_languages(docs, identifier).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's toxicity, training without the labels of the 20% ``held_out`` split."""
    is_held_out = _in_fold(0, 5)
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )
