"""Clean and mix a corpus: documents in, training documents out.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before
kept. ``run`` writes every stage's result as Parquet and reads it again, so a lost
executor or a restart never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.llm.decontamination import decontaminate
from playstar.llm.language import UNKNOWN, fit_languages, identify_languages
from playstar.llm.queries import table, toxicity_model
from playstar.llm.similar_documents import similar_documents
from playstar.llm.source_mix import mix_sources, with_size
from playstar.llm.toxicity import score_toxicity
from playstar.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents whose toxicity is 0.5 or more."""
    return score_toxicity(docs, toxicity_model(spark, data_dir)).where("toxicity < 0.5").select(*docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents without a letter and those in none of the languages that ``lang`` names in the corpus.

    Where ``lang`` names no language, all documents with a letter stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("fit") >= 0)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its runs of five words: that with the smallest id.

    Ids may repeat or be missing. Of rows with one id, that with the smallest text
    hash stays, and of identical rows one. A row without an id stays only if its
    group has none with an id. Rows without words have no copies and all stay.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("hash"), "_row")
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", order.alias("first")), "_row")
    kept = members.groupBy("component_id").agg(F.min("first").alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that hold a benchmark passage."""
    return decontaminate(docs, table(spark, data_dir, "benchmark", "item_id", "text"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights; ``copy`` numbers the repeats."""
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", "text")
    taken = mix_sources(with_size(whole).drop("text")).where("copies > 0")
    return taken.select("doc.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
