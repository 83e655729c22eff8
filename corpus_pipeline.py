"""From raw documents to training sequences: filter, de-duplicate, decontaminate, redact, pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane.llm import decontamination, packing, secrets, similarity, toxicity
from wattlane.session import cut_lineage, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected severity is below the toxic grade. The model is fitted on labelled documents."""
    model = toxicity.fit_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.with_severity(docs, model).where(F.col("severity") < toxicity.TOXIC_FROM).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of similar documents: that with the smallest id, or any one where none has an id.

    Rows are told apart by a number of their own, as ids may be repeated or missing.
    """
    rows = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = similarity.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    ranked = groups.withColumnRenamed("doc_id", "_row").join(rows.select("_row", "doc_id"), "_row")
    kept = ranked.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_first"))
    return rows.join(kept.select("_first._row"), "_row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    models = secrets.fit_character_models(secrets.labelled_strings(docs))
    found = secrets.find_secrets(docs, models).withColumn("text", secrets.redact(F.col("text"), F.col("secrets")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its sequence and its place there."""
    return packing.pack_pieces(packing.tokenize_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("benchmark items", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is stored and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
