"""The text operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrec.llm.common import durable, read_corpus
from playrec.llm.decontamination import find_leaks
from playrec.llm.html_text import extract_text
from playrec.llm.jaccard_join import link_documents
from playrec.llm.language_id import fit_crf, label_documents
from playrec.llm.packing import pack_documents
from playrec.llm.personal_data import SEEDS, find_identifiers
from playrec.llm.quality_rules import add_measures, base_failed, fit_rules
from playrec.llm.sharding import assign_shards, link_equal_texts
from playrec.llm.token_codec import describe_token_files, write_token_files
from playrec.session import work_path


def _fold(folds: int) -> str:
    """SQL for a document's fold, which never depends on its text."""
    return f"crc32(cast(doc_id as string)) % {folds}"


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return link_documents(read_corpus(spark, data_dir, "documents"), size=3, percent=90)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, also with other numbers, names or units."""
    return find_leaks(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files, read them back and describe their contents."""
    folder = work_path(spark, "token_ids")
    write_token_files(read_corpus(spark, data_dir, "documents"), folder)
    return describe_token_files(spark, folder)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_corpus(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, with equal texts side by side."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    facts = durable(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.md5("text").alias("digest"),
        )
    )
    links = link_equal_texts(facts, text_col="digest")
    placed = assign_shards(facts.drop("digest"), links)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen one fold in five."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_crf(docs.where(f"{_fold(5)} <> 0"))
    labelled = label_documents(docs.select("doc_id", "text"), model).drop("text")
    return labelled.withColumn("held_out", F.expr(f"{_fold(5)} = 0"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether the rules together find it good."""
    measured = durable(add_measures(read_corpus(spark, data_dir, "documents").select("doc_id", "text")).drop("text"))
    model = fit_rules(measured)
    return measured.withColumns(
        {"base_failed": base_failed(), "quality": model.posterior(), "kept": model.kept()}
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: how much of each kind fixed patterns find, and where all of it stands."""
    found = find_identifiers(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    places = lambda entries: F.array_join(
        F.transform(entries, lambda e: F.concat_ws(":", e["kind"], e["start"].cast("string"), e["end"].cast("string"))), ","
    )
    seeds = F.filter("identifiers", lambda e: e["seed"])
    kinds = F.transform(seeds, lambda e: e["kind"])
    return found.select(
        "doc_id",
        *[
            (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in SEEDS
        ],
        F.sha2(places(seeds), 256).alias("base_sha256"),
        places(F.col("identifiers")).alias("spans"),
    )
