"""From raw documents to token ids, in stages that are each stored before the next one reads them.

Every stage is a function ``(spark, docs, folder) -> DataFrame`` over what the
stage before it kept. All but the last return the columns of ``documents``.
Any column may be NULL, rows may repeat, and an empty table stays empty.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm.byte_bpe import encode_texts
from vitalis.llm.decontamination import contaminated
from vitalis.llm.language import UNDETERMINED, identify_languages, learn_languages
from vitalis.llm.line_templates import drop_recurring_lines
from vitalis.llm.near_duplicates import near_duplicates
from vitalis.llm.queries import held_out, tokenizer_file
from vitalis.session import intermediate_tables


#: Phrases per letter above which a text is in none of the learned languages. Texts kept
#: from learning needed 0.5 at most, random letters 0.66 or more.
STRANGE = 0.6


def with_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a key of their id and text, in the order of the ids, and the name of its column.

    Ids may be NULL (these come last) or repeat. Only rows that agree in both have the same key.
    """
    name = "row_key"
    while name in docs.columns:
        name += "_"
    half = F.lit(Decimal(2**62))
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).cast("decimal(19,0)")
    text = F.shiftrightunsigned(F.xxhash64("text"), 2).cast("decimal(19,0)")
    return docs.withColumn(name, (doc_id * half + text).cast("decimal(38,0)")), name


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the learned languages, or have no letter.

    Without a labelled text to learn from, all documents stay.
    """
    model = learn_languages(docs.where(~held_out()))
    if not model.languages:
        return docs
    rows = docs.select(F.struct("*").alias("row"), "text")
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("phrases_per_letter") <= STRANGE)
    return identify_languages(rows, model, id_col="row").where(known).select("row.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that recur across documents, and bring the character counts up to date.

    Every document stays, if need be with an empty text.
    """
    keyed, key = with_keys(docs)
    cleaned = drop_recurring_lines(keyed, id_col=key)
    changed = F.when(F.col("n_dropped_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", changed).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose five-word shingles agree to 80 percent.

    Of rows that repeat an id and text one stays. Texts without words are no one's duplicates.
    """
    keyed, key = with_keys(docs)
    kept = near_duplicates(keyed, id_col=key).where("kept").select(key)
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item; NULL and empty texts hold none."""
    keyed, key = with_keys(docs)
    leaks = contaminated(keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col=key)
    return keyed.join(leaks.select(key), key, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left; a NULL or empty text has none."""
    encoded = encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256")


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate lines", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``; the encoded documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        with intermediate_tables(spark) as keep:
            docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
