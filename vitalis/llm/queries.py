"""The operators over the ``documents`` table, each ``function(spark, folder) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm.byte_bpe import encode_texts
from vitalis.llm.decontamination import contaminated
from vitalis.llm.fill_in_middle import fill_in_middle, restored
from vitalis.llm.language import identify_languages, learn_languages
from vitalis.llm.line_templates import drop_recurring_lines
from vitalis.llm.near_duplicates import near_duplicates
from vitalis.llm.quality import judge_quality
from vitalis.llm.repeated_bytes import remove_repeated_bytes
from vitalis.llm.sharding import shard_rows
from vitalis.llm.token_counts import count_section_tokens
from vitalis.llm.token_files import read_token_files, write_token_files
from vitalis.llm.vector_codes import compress_vectors
from vitalis.session import new_output_path

SHARDS = 24
END_ID = 1


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicates of every document, over two-word shingles at 80 percent."""
    return near_duplicates(documents(spark, folder), shingle=2, percent=80)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a quarter of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from documents that are not held out."""
    docs = documents(spark, folder)
    model = learn_languages(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base figures, distances and verdict of every document."""
    figures = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge_quality(documents(spark, folder)).select(*figures, "base_failed", "kept", "character_distance", "word_distance")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's encoding and of its decoded bytes."""
    encoded = encode_texts(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, as parts of the document's encoding."""
    return count_section_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and its coverage."""
    return contaminated(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's place and checksum."""
    path = new_output_path(spark, "token-files")
    write_token_files(documents(spark, folder), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return read_token_files(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle with even row counts."""
    text = F.coalesce("text", F.lit(""))
    digests = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    dealt = shard_rows(digests, ["doc_id", "text_crc32"], SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and squared error of every usable embedding, with the error of all embeddings of its label."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    coded, codebooks = compress_vectors(embeddings, keep=["label"])
    components = ",".join(map(str, codebooks.ravel().tolist()))
    digits = F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0"))
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id",
        F.array_join(digits, "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digest of every document's fill-in-the-middle text, and of the document rebuilt from it."""
    rebuilt = F.pandas_udf(lambda output, form: output.combine(form, restored), "string")
    return fill_in_middle(documents(spark, folder)).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(rebuilt("output", "form").cast("binary"), 256).alias("restored_sha256"),
    )


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because a string of 200 bytes stands elsewhere too, and a digest of the rest."""
    cut = remove_repeated_bytes(documents(spark, folder))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
