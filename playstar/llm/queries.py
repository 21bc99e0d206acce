"""The operators applied to whole tables of a data folder; each function takes ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.llm.decontamination import contaminated
from playstar.llm.language import fit_languages, identify_languages
from playstar.llm.licenses import build_index, scan_licences
from playstar.llm.quality import STATISTICS, judge_quality, text_statistics
from playstar.llm.similar_documents import similar_documents
from playstar.llm.source_mix import mix_sources, with_size
from playstar.llm.token_counts import count_tokens, read_scores
from playstar.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from playstar.llm.url_filter import judge_urls
from playstar.llm.vantage_trees import nearest_rows
from playstar.llm.vector_codes import encode_vectors
from playstar.llm.web_archive import capture_index, write_archives
from playstar.session import fresh_dir, stored

BLOCKED = ("net/", "example.com/de/")
#: Labelled documents that the toxicity classifier learns from, at most.
LABELS = 20_000
ALLOWED = ("example.net/en/", "org/fr/")


def table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def _remainder(divisor: int):
    """Deals documents into folds by the CRC-32 of their id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their runs of four words."""
    return similar_documents(table(spark, data_dir, "documents", "doc_id", "text"), words=4, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage and how much of it they hold."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    return contaminated(docs, table(spark, data_dir, "benchmark", "item_id", "text"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    sized = with_size(table(spark, data_dir, "documents", "doc_id", "source", "text")).drop("text")
    mix = mix_sources(stored(sized, "document-sizes"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether quality rules keep it."""
    docs = table(spark, data_dir, "documents", "doc_id", "text", "lang", "source")
    judged = judge_quality(text_statistics(docs).drop("text"))
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept", "distance")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether block and allow rules admit each page's URL."""
    judged = judge_urls(table(spark, data_dir, "pages", "page_id", "url"), BLOCKED, ALLOWED)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document; the vocabulary lies in the folder that TOKENIZER_DIR names."""
    scores = read_scores(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return count_tokens(table(spark, data_dir, "documents", "doc_id", "text"), scores).select("doc_id", "n_tokens")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or whose notice it carries."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    return scan_licences(docs, build_index(docs)).drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, then list every capture that the archives hold."""
    path = fresh_dir(spark, "archives")
    write_archives(table(spark, data_dir, "pages", "page_id", "url", "html"), path)
    captures = capture_index(spark.read.format("binaryFile").load(path))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Learnt from labelled documents; every fifth one by the CRC-32 of its id is held out."""
    labels = table(spark, data_dir, "labels", "doc_id", "toxic").where("toxic is not null").where(_remainder(5) != 0)
    # At most 20,000 pairs of numbers go to each executor, so no text is moved to find its label.
    sample = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(LABELS))
    return fit_toxicity(table(spark, data_dir, "documents", "doc_id", "text").join(sample, "doc_id"), rows=LABELS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document."""
    scored = score_toxicity(table(spark, data_dir, "documents", "doc_id", "text"), toxicity_model(spark, data_dir))
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out")
    return scored.select(
        "doc_id", held_out, F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a third of them by the CRC-32 of their ids is held out from learning."""
    docs = table(spark, data_dir, "documents", "doc_id", "text", "lang")
    found = identify_languages(docs.drop("lang"), fit_languages(docs.where(_remainder(3) != 1)))
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out")
    return found.select("doc_id", held_out, "lang_pred", "score", "languages")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of the embeddings, what they lose of each vector and of each label, and a digest of the codebooks."""
    coded, books = encode_vectors(table(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))
    lost = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(lost, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 rows with the largest inner product for every twentieth embedding by id."""
    return nearest_rows(table(spark, data_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 20 == 0)
