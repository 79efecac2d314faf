"""Named jobs over the text, page and embedding tables: ``job(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.llm import (
    digests, html_text, language, mixing, passages, simhash, source_divergence, top_scores, toxicity, vector_codes, vector_graph,
)
from cellwright.llm.pieces import Pieces, encode, model_path
from cellwright.llm.tables import stored, table
from cellwright.plans.joins import broadcast_if_small


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints differ in at most 3 bits."""
    return simhash.near_duplicates(table(spark, root, "documents"), shingle=3, max_bits=3)


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 35 or more words that recur in any document; report counts and a digest of what is left."""
    found = passages.remove_repeated_passages(table(spark, root, "documents"), width=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "removed")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents' sources by the weights 3, 1, 2 to 150% of their words, each at most twice."""
    found = mixing.mix(table(spark, root, "documents"), weights=(3, 1, 2), share=1.5, repeats=2)
    return found.select("doc_id", "size", "source_size", "target", "taken", F.size("pieces").alias("n_pieces"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; fold 2 of 4 is held out of the training rows."""
    docs = table(spark, root, "documents")
    held_out = language.fold("doc_id", 4) == 2
    model = language.train(docs.where(~held_out))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's toxicity and mark the offending words; fold 1 of 3 is held out of the training rows."""
    docs = table(spark, root, "documents")
    held_out = language.fold("doc_id", 3) == 1
    labels = table(spark, root, "labels").where(~held_out).select("doc_id", "toxic")
    # Labels grow with the documents, so they are joined by a shuffle at every size.
    model = toxicity.train(docs.select("doc_id", "text").join(labels.hint("merge"), "doc_id"))
    found = toxicity.score(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def documents_in_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every whole text into its two best segmentations; digest what decoding the best one gives back."""
    pieces = Pieces(model_path(tokenizers))
    found = encode(table(spark, root, "documents"), pieces, n_best=2, decode=True)
    best = F.col("segmentations")[0]
    return found.select(
        "doc_id",
        F.size(best["ids"]).alias("n_pieces"),
        best["score"].alias("score"),
        F.try_element_at("segmentations", F.lit(2))["score"].alias("second_score"),
        best["ids"].alias("ids"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of every page, without markup and the host's boilerplate."""
    found = html_text.main_text(table(spark, root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def best_vector_matches(spark: SparkSession, root: str) -> DataFrame:
    """Match every 50th vector with the 5 others of the highest integer inner product."""
    return top_scores.top_k(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.95 or more."""
    return vector_graph.near_duplicate_vectors(table(spark, root, "embeddings"), least=0.95)


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Code every embedding by 8 parts with 16 entries each, and add up the errors of equal labels."""
    codes = stored(vector_codes.vector_codes(table(spark, root, "embeddings"), keep=["label"]), "vector-codes")
    sums = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    found = codes.join(broadcast_if_small(sums), F.col("label").eqNullSafe(F.col("of")))
    return found.select("vec_id", "code", "error", "label_error", F.col("codebook").alias("codebooks_sha256"))


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """Rank the other sources of each source's language by word use, and the 50 terms that mark the source most."""
    return source_divergence.source_divergence(table(spark, root, "documents"), least=30, top=50)


def fingerprint_survival(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document, and compare it with itself after its last third was replaced and with the next one."""
    return digests.edit_survival(table(spark, root, "documents"))
