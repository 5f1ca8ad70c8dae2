"""The text operators applied to a folder of stored tables (``<data_dir>/<table>.parquet``).

Every function takes ``(spark, data_dir)`` and returns the result for the
whole table. Tokenizer files are read from the folder in the environment
variable ``TOKENIZER_DIR``, on the machine that plans the query.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.llm import (bpe, centroids, language, neighbours, packing, passages, pii, shards, simhash, urls, weighted,
                         whitening)
from jobtide.llm.store import text_batches
from jobtide.session import configure

#: Whose pages to take: everything under these hosts and paths.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def prepare(spark: SparkSession) -> None:
    """Session settings for tables of long texts: fewer of them in a batch than of plain rows."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens, with its ids' checksum."""
    digest = ("ids_crc32", "long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
    pieces = packing.token_pieces(table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"), 2048, digest)
    return packing.pack(pieces, 2048)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that stand in an earlier document too, and where they are kept."""
    return passages.repeated_passages(table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's token ids, and of the text they decode to."""
    tokenizer_json = tokenizer("byte_bpe_50k.json")

    def run(batches):
        coder = bpe.codec(tokenizer_json)
        for batch, texts in text_batches(batches, keep=hash(tokenizer_json)):
            rows = []
            for text in texts:
                ids, decoded, size = hashlib.sha256(), hashlib.sha256(), 0

                def encoded():
                    nonlocal size
                    for chunk in coder.encode(text):
                        ids.update(chunk)
                        size += len(chunk) // 4
                        yield chunk

                for part in coder.decode(encoded()):
                    decoded.update(part.encode())
                rows.append((size, ids.hexdigest(), decoded.hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return table(spark, data_dir, "documents").select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of e-mail and IP addresses, card and phone numbers in every document."""
    docs = table(spark, data_dir, "documents")
    found = pii.find_personal_data(docs, pii.train_tagger(docs))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(table(spark, data_dir, "pages"), rules)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    trees = language.train(docs.filter(~held_out))
    return language.identify(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return weighted.compare_edits(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of 40 centroids for every vector, with the cost of its cluster and of all, and the centroid's checksum."""
    members, clusters = centroids.cluster_vectors(table(spark, data_dir, "embeddings"))
    listed = F.array_join(F.col("centroid").cast("array<string>"), ",")
    marked = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"),
                             F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
                             F.sha2(listed, 256).alias("centroid_sha256"))
    return members.join(F.broadcast(marked), "cluster").select("vec_id", *[c for c in members.columns if c != "vec_id"],
                                                               "cluster_inertia", "inertia", "centroid_sha256")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 40 shards of nearly equal bytes."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    found = shards.shard_documents(table(spark, data_dir, "documents"), carried={"text_crc32": checksum})
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "tokens")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every vector; ``deviation`` is null where it exceeds a long."""
    found = whitening.whiten(table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
