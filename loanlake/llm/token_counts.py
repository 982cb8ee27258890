"""Token counts through a cache keyed by content and tokenizer digests."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.tables import new_folder, read_table, tokenizer_file
from loanlake.session import path_exists

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"


def file_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def load_counter(path: str):
    """A function from texts to token counts for a tokenizers .json or sentencepiece .model file."""
    if path.endswith(".model"):
        import sentencepiece
        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode(texts)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """`docs` with content (the text's digest) and n_tokens; existing columns of those names are replaced.

    A null text counts as empty.  Texts whose digest is in the cache under this
    tokenizer's digest are not encoded; of the others each distinct text is
    encoded once and appended.  Texts are otherwise compared unchanged, as any
    other normalisation could change a count.  Keep `cache_path` between runs to
    encode only new texts.
    """
    spark = docs.sparkSession
    version = file_digest(tokenizer_path)
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.drop("n_tokens").withColumn("content", F.sha2(text.cast("binary"), 256))
    texts = keyed.select("content", text.alias("text"))

    def cache() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
        return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    if path_exists(spark, cache_path):
        texts = texts.join(cache(), "content", "left_anti")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = load_counter(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                yield pd.DataFrame({"content": part["content"], "tokenizer": version,
                                    "n_tokens": count(part["text"].tolist())})

    texts.dropDuplicates(["content"]).mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    return keyed.join(cache(), "content", "left")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 1,024-token context."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = count_tokens(sized, tokenizer_file("byte_bpe_50k.json"), new_folder(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))
