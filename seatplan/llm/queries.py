"""Jobs over the text tables: ``documents`` (doc_id, text, lang, source), ``pages``, ``benchmark`` and ``labels``.

Each function takes a session and the folder of the tables, reads them whole
and returns one digest row for each document, page or finding.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatplan.llm.collocations import find_collocations
from seatplan.llm.decontamination import find_leaks, index_blocks
from seatplan.llm.html_text import extract_text
from seatplan.llm.language_model import fit_language_model, score_texts
from seatplan.llm.licenses import scan_licenses
from seatplan.llm.mixing import mix_sources, word_count
from seatplan.llm.personal_data import STRICT, find_personal_data, spans_as_text
from seatplan.llm.quality import STATISTICS, judge_quality
from seatplan.llm.rows import number_rows
from seatplan.llm.sharding import shard_rows
from seatplan.llm.token_files import read_token_files, write_token_files
from seatplan.llm.toxicity import MAX_LABELLED, ToxicityModel, fit_toxicity, score_toxicity
from seatplan.session import work_dir
from seatplan.sources.tables import read_table

SHARDS = 24
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0
WEIGHTS = (5.0, 2.0, 1.0)
TOXIC_FROM = 0.7
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def fold(id: str, folds: int) -> Column:
    """The fold of a document, from 0 to folds-1, by the CRC-32 of its id as text."""
    return F.coalesce(F.pmod(F.crc32(F.col(id).cast("string")), F.lit(folds)), F.lit(0))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over 24 shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    sharded = shard_rows(digests, SHARDS)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """License notices in documents, with their spans and how much of each notice they cover."""
    return scan_licenses(read_table(spark, tables, "documents"), ["doc_id"])


def source_weights(documents: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, repeating over the sources in the order of their code points, NULL last."""
    ranked, _ = number_rows(documents.select("source").distinct(), "rank", [F.asc_nulls_last("source")])
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("rank") % len(WEIGHTS)).cast("int") + 1)
    return ranked.select("source", weight.alias("weight"))


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix takes that holds 150% of all words, at most two epochs of any source."""
    documents = read_table(spark, tables, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix_sources(documents, source_weights(documents), "size", share=MIX_SHARE, max_epochs=MAX_EPOCHS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats")


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, whole or in part, with the spans."""
    return find_leaks(read_table(spark, tables, "documents"), index_blocks(read_table(spark, tables, "benchmark")), ["doc_id"])


def extract_page_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text").withColumn("n_chars", F.char_length("text").cast("bigint"))


def toxicity_model(spark: SparkSession, tables: str) -> ToxicityModel:
    """The model of the labelled documents, but for the third of them that is held out."""
    labels = read_table(spark, tables, "labels").select("doc_id", "toxic").where(fold("doc_id", 3) != 1)
    labels = labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # The sample is drawn from the labels: it is bounded, so each task can have it.
    share = min(1.0, MAX_LABELLED / max(1, labels.count()))
    sample = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share)))
    return fit_toxicity(read_table(spark, tables, "documents").select("doc_id", "text").join(sample, "doc_id"))


def score_documents_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, toxicity_model(spark, tables), score="score")
    predicted = F.when(F.col("score") >= TOXIC_FROM, 1).otherwise(0)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", predicted.alias("predicted"))


def score_documents_language(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under a language model of six sevenths of them."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    model = fit_language_model(documents.where(fold("doc_id", 7) != 2))
    return score_texts(documents, model, ["doc_id"]).select(
        "doc_id",
        (fold("doc_id", 7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def find_documents_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = find_personal_data(read_table(spark, tables, "documents"), ["doc_id"])
    of_kind = lambda i: F.size(F.filter("base", lambda x: x["kind"] == i)).cast("bigint")
    return found.select(
        "doc_id",
        *[of_kind(i).alias(f"n_{kind}") for i, kind in enumerate(STRICT)],
        F.sha2(spans_as_text(F.col("base")), 256).alias("base_sha256"),
        spans_as_text(F.col("spans")).alias("spans"),
    )


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the quality rules."""
    judged = judge_quality(read_table(spark, tables, "documents"), ["doc_id"])
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept", "distance")


def find_document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return find_collocations(read_table(spark, tables, "documents"))


def write_document_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of every document to files, read them back, and return where each document lies and a checksum.

    ``tokenizers`` is the folder of the tokenizer's file, by default the
    environment variable ``TOKENIZER_DIR``. The files go to a new folder under
    the work folder.
    """
    path = f"{work_dir(spark)}/tokens-{uuid.uuid4().hex}"
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    write_token_files(read_table(spark, tables, "documents"), path, tokenizer, END_OF_DOCUMENT)
    n_tokens = F.floor(F.octet_length("ids") / 4).cast("bigint")
    return read_token_files(spark, path).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
