"""From raw documents to packed training sequences, one stage after the other.

Every stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept. All but
the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrec.llm.common import broadcast_if_small, durable, read_corpus
from playrec.llm.decontamination import find_leaks
from playrec.llm.jaccard_join import link_documents
from playrec.llm.language_id import UNKNOWN, fit_crf, label_documents
from playrec.llm.packing import pack_documents
from playrec.llm.quality_rules import add_measures, fit_rules
from playrec.session import configure, work_path

#: The least share of a document that must be in its main language.
LANGUAGE_SHARE = 0.5


def _fold_columns(docs: DataFrame) -> DataFrame:
    """The text, and all other columns as one, so that operators may add columns of any name."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others"))


def _unfold_columns(docs: DataFrame, names: list[str]) -> DataFrame:
    return docs.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in names])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language accounts for.

    Null texts go too; repeated rows are judged alike. Without any labelled document nothing can be judged, and all stay.
    """
    model = fit_crf(docs)
    if not model.languages:
        return docs
    labelled = label_documents(_fold_columns(docs), model)
    known = labelled.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LANGUAGE_SHARE))
    return _unfold_columns(known, docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules together find bad; null texts count as empty and go too."""
    model = fit_rules(durable(add_measures(docs.select("text")).drop("text")))
    return _unfold_columns(add_measures(_fold_columns(docs)).where(model.kept()), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of every group of near-duplicates."""
    groups = link_documents(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(broadcast_if_small(durable(copies)), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = find_leaks(docs, read_corpus(spark, data_dir, "benchmark"))
    found = broadcast_if_small(durable(leaks.select("doc_id").distinct()))
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing what each one returns."""
    configure(spark)
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
