"""Build a deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output and the dataset directory.
Its result is materialized in the shared workspace before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tillhouse.llm.bpe import BytePairCodec, round_trip_documents
from tillhouse.llm.frames import pack_rows, materialize_rows, word_count
from tillhouse.llm.language import identify_languages, train_language_identifier
from tillhouse.llm.mixing import mix_sources, replicate_rows, cyclic_weights
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.queries import BYTE_TOKENIZER, SOURCE_WEIGHTS, read_documents
from tillhouse.llm.tokenizing import resolve_tokenizer_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no corpus language, and fill null ``lang`` with the prediction."""
    predictions = identify_languages(
        pack_rows(docs, "text"), train_language_identifier(docs)
    )
    row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return predictions.filter("NOT rejected").select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose 5-word shingles have a Jaccard similarity of at least 0.8."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicate passages of at least 200 bytes or over 50 words."""
    deduplicated = remove_repeated_passages(docs, min_words=51)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count."""
    packed = pack_rows(docs, "doc_id", "source")
    mixed = mix_sources(packed, cyclic_weights(SOURCE_WEIGHTS), word_count("row.text"))
    return replicate_rows(mixed).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its BPE token IDs, and flag whether the round trip is lossless."""
    encoded = round_trip_documents(
        docs, BytePairCodec(resolve_tokenizer_path(BYTE_TOKENIZER))
    )
    is_lossless = col("decoded") == coalesce("text", lit(""))
    return encoded.withColumn("lossless", is_lossless).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the dataset's documents."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_rows(stage(spark, docs, sf_dir))
    return docs
