"""A training corpus from raw documents: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, works on all that the one before
kept, and is written to the shared work folder before the next one starts. All
but the last return the columns of the documents table. Rows without a
``doc_id`` can't be told apart and leave with the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.llm import language, mixing, passages, simhash
from cellwright.llm.pieces import Pieces, encode, model_path
from cellwright.llm.tables import stored, table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach.

    Those without a letter, or whose language is likelier another than the one
    found, go. A document's own label plays no part.
    """
    docs = docs.where("doc_id is not null")
    found = language.predict(docs, language.train(docs))
    rejected = found.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < 0.5)).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; of repeated ids, one row."""
    groups = simhash.near_duplicates(docs, shingle=3, max_bits=3)
    kept = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 or more words that recur out of the texts; every document keeps its row."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    found = passages.remove_repeated_passages(docs, width=35, keep_space=True, carry=others)
    columns = {"doc_id": F.col("doc_id"), "text": F.col("kept"), **{name: F.col(f"carried_{name}") for name in others}}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("kept").cast("long")
    return found.select(*(columns[name].alias(name) for name in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by the weights 3, 1, 2 to 150% of all words; a document drawn twice has two rows."""
    return mixing.mixed_documents(docs, weights=(3, 1, 2), share=1.5, repeats=2)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text into its best segmentation."""
    found = encode(docs, Pieces(model_path()), n_best=1)
    return found.select("doc_id", F.size(F.col("segmentations")[0]["ids"]).alias("n_pieces"), F.col("segmentations")[0]["ids"].alias("ids"))


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", remove_repeated_passages),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
