"""Command-line interface for the text operators. Each command reads Parquet and writes a new directory."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length

from tillhouse.llm.bpe import BytePairCodec, decode_documents, encode_documents
from tillhouse.llm.fingerprints import with_fingerprints
from tillhouse.llm.frames import utf8_bytes, word_count
from tillhouse.llm.language import identify_languages, train_language_identifier
from tillhouse.llm.mixing import mix_sources, named_weights, replicate_rows
from tillhouse.llm.near_duplicates import MinHash, drop_near_duplicates
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.search import quantize_vector, top_inner_products
from tillhouse.llm.sharding import assign_shards, write_shards
from tillhouse.llm.token_store import write_token_store
from tillhouse.llm.tokenizing import PackingTokenizer
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tillhouse.session import build_session

_ARGUMENTS = {
    "--input": {"required": True, "help": "Parquet table to read"},
    "--output": {"required": True, "help": "new folder to write"},
    "--training": {"help": "documents with a lang to learn from; default: the input"},
    "--labels": {"required": True, "help": "Parquet table of doc_id and toxic"},
    "--terms": {
        "nargs": "*",
        "default": [],
        "help": "known abusive terms; a stem ends in *",
    },
    "--shingle-words": {"type": int, "default": MinHash.shingle_words},
    "--threshold": {"type": float, "default": MinHash.threshold},
    "--min-length": {"type": int, "default": 200, "help": "in bytes"},
    "--weights": {
        "type": json.loads,
        "required": True,
        "help": '{"web": 3, "books": 1}',
    },
    "--share": {
        "type": float,
        "default": 1.0,
        "help": "words of the mix per word of the input",
    },
    "--max-copies": {"type": int, "default": 3},
    "--shards": {"type": int, "required": True},
    "--together": {
        "required": True,
        "help": "SQL for what rows of a group share, as md5(text)",
    },
    "--tokenizer": {"required": True, "help": "JSON file of the tokenizers library"},
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the id that ends each document",
    },
    "--queries": {
        "required": True,
        "help": "SQL condition for the rows to search from",
    },
    "--k": {"type": int, "default": 10},
    "--scale": {"type": int, "default": 256, "help": "steps per unit of a component"},
}


def languages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's predicted language and flag those that match no known language."""
    training_df = (
        docs.sparkSession.read.parquet(args.training) if args.training else docs
    )
    return identify_languages(docs, train_language_identifier(training_df))


def toxicity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's toxicity score and the terms that contributed to it."""
    labels_df = docs.sparkSession.read.parquet(args.labels)
    return score_toxicity(
        docs, train_toxicity_model(docs, labels_df, known_terms=args.terms)
    )


def near_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs, MinHash(args.shingle_words, args.threshold))


def cut_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove passages that occur more than once."""
    return remove_repeated_passages(docs, args.min_length)


def fingerprint(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's fingerprint and anchors."""
    return with_fingerprints(docs)


def mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Upsample or downsample documents so that word counts per source match the weights."""
    limits = {"share": args.share, "max_copies": args.max_copies}
    return replicate_rows(
        mix_sources(docs, named_weights(args.weights), word_count(), **limits)
    )


def shard(docs: DataFrame, args: Namespace) -> None:
    """Write shards balanced by byte size, keeping each group in one shard."""
    sharded_df = assign_shards(
        docs, expr(args.together), length(utf8_bytes()) + 1, args.shards
    )
    write_shards(sharded_df, args.output)


def encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's byte-level BPE token ids."""
    return encode_documents(docs, BytePairCodec(args.tokenizer))


def decode(rows: DataFrame, args: Namespace) -> DataFrame:
    """Decode byte-level BPE token ids back into text."""
    return decode_documents(rows, BytePairCodec(args.tokenizer))


def store_tokens(docs: DataFrame, args: Namespace) -> None:
    """Write raw token shards with an index by document id."""
    write_token_store(docs, args.output, PackingTokenizer(args.tokenizer, args.end_id))


def search(rows: DataFrame, args: Namespace) -> DataFrame:
    """Find the top-k embeddings by inner product for each query row."""
    vector = quantize_vector("embedding", args.scale)
    return top_inner_products(rows, vector, expr(args.queries), args.k)


_COMMANDS = {
    languages: ("--training",),
    toxicity: ("--labels", "--terms"),
    near_dedup: ("--shingle-words", "--threshold"),
    cut_passages: ("--min-length",),
    fingerprint: (),
    mix: ("--weights", "--share", "--max-copies"),
    shard: ("--shards", "--together"),
    encode: ("--tokenizer",),
    decode: ("--tokenizer",),
    store_tokens: ("--tokenizer", "--end-id"),
    search: ("--queries", "--k", "--scale"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(
        prog="tillhouse.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in ("--input", "--output", *options):
            subparser.add_argument(option, **_ARGUMENTS[option])
    args = parser.parse_args(argv)
    spark = spark or build_session(f"tillhouse {args.command}")
    result_df = args.run(spark.read.parquet(args.input), args)
    if result_df is not None:
        result_df.write.parquet(args.output)
