"""From raw documents to training data, in five stages.

Every stage takes the documents that the one before kept and writes what it
keeps itself as a table, so a run that broke off can be looked into, and no
stage computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.llm.language_id import LEAST_SCORE, UNDETERMINED, fit_language_model, identify_languages
from weekpulse.llm.mixing import corpus_levels, corpus_weight, mix
from weekpulse.llm.pieces import PieceModel, encode_pieces, model_path
from weekpulse.llm.shingle_join import near_duplicates
from weekpulse.llm.toxicity import fit_toxicity_model, score_toxicity
from weekpulse.sources.tables import read_table
from weekpulse.sources.zones import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that are more likely toxic than not."""
    machine = fit_toxicity_model(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, machine).where("score < 0.5").select(*docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents without a recognisable language; the others get the language of their text, whatever their label said."""
    found = identify_languages(docs, fit_language_model(docs))
    known = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
    return known.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates(docs)
    dropped = stored(groups.where(F.col("class_id") != F.col("doc_id")).select("doc_id"), "duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Weigh forms, languages and sources; a document that is read several times has as many rows."""
    mixed = mix(docs, corpus_levels(), corpus_weight)
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn the texts into subword ids."""
    return encode_pieces(docs.select("doc_id", "lang", "source", "text"), PieceModel.load(model_path())).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("subwords", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
