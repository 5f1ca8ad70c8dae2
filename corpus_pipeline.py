"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, works on everything its
predecessor kept and returns the columns of ``documents``; the last returns the
token pieces of the finished texts and their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import language, packing, passages, pii, simhash
from jobtide.llm.queries import prepare, table, tokenizer
from jobtide.llm.store import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters, or with no language more likely than all others together.

    Without any labels to learn from, only the former are dropped and ``lang`` stays as it is.
    """
    prepare(spark)
    trees = language.train(docs)
    if trees is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    judge = language.language_of(spark, trees)
    judged = docs.select(F.struct(*docs.columns).alias("doc"), judge("text").alias("found"))
    known = (F.col("found.lang_pred") != language.UNKNOWN) & (F.col("found.score") > 0.5)
    return judged.filter(known).select(*[F.col("found.lang_pred").alias(c) if c == "lang" else F.col("doc")[c].alias(c)
                                         for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates; null texts and texts without words form one group."""
    prepare(spark)
    found = simhash.near_duplicates(docs, shingle=3, max_bits=3)
    return docs.join(found.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; null and empty texts stay as they are."""
    prepare(spark)
    return passages.remove_passages(docs, passages.repeated_passages(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers by their kind; null and empty texts stay as they are."""
    prepare(spark)
    return pii.mask_personal_data(docs, pii.train_tagger(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences of 2048 tokens; a null or empty text is one closing token."""
    prepare(spark)
    return packing.pack(packing.token_pieces(docs, tokenizer("word_bpe_49k.json"), 2048), 2048)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each stage's result is written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
