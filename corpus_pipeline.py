"""Turn the documents of a data folder into token ids for training, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the
data folder. All but the last return the columns of ``documents``. Each takes NULL
and empty texts, missing and repeated ids, and tables without rows: an empty table
gives an empty result in every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubsat.llm.common import documents, with_row_key, with_stored_order
from hubsat.llm.line_dedup import drop_common_lines
from hubsat.llm.mixture import in_training_order, mix_sources
from hubsat.llm.quality_rules import judge_quality
from hubsat.llm.sentencepiece_codec import encode_texts
from hubsat.llm.simhash import simhash_groups
from hubsat.sources.sinks import stored

#: Tells rows apart inside a stage, also where ids are missing or repeated.
ROW = "\u0001row"


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the word counts and the line labels both accept."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge_quality(docs, labels).where("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that ten of them or more share."""
    return drop_common_lines(docs, min_documents=10).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: the smallest id's, or any if none has an id."""
    rows = with_row_key(docs, ROW)
    groups = simhash_groups(rows, words=3, bits=3, key=ROW)
    return rows.join(groups.where(F.col(ROW) == F.col("component_id")).select(ROW), ROW, "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, each as often as the mix of sources takes it."""
    rows = with_row_key(docs, ROW)
    return in_training_order(rows, mix_sources(rows, row=ROW), key=ROW).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in training order, with the model in the folder that TOKENIZER_DIR names.

    ``position`` counts the rows of the mix from 0, in the order in which it was written.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    placed = with_stored_order(docs, "position").orderBy("position")  # before encoding, as a sort reads its input twice
    return encode_texts(placed, model, keep=["position", "doc_id", "lang", "source"])


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mixture", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; what each keeps is stored for the next."""
    docs = documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, folder)
        if number < len(STAGES):
            docs = stored(docs, f"stage-{number}")
    return docs
