"""The package's named queries: ``(spark, folder) -> DataFrame`` over the tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import decontamination, exact_dedup, html_text, lm_scoring, mixing, near_duplicates, personal_data, quality, quality_rules, repeated_text, toxicity
from postlens.llm.labelled import in_fold
from postlens.sources.tables import read_table

TOXIC_FROM, GOOD_FROM = 0.7, 0.3
#: Labelled documents whose identifiers may be sent to every task.
BROADCAST_LABELS = 5_000_000


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels; ``held_out`` marks the other third."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold("doc_id", 3, 1)
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts; the largest ``doc_id`` of a group stays."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"), keep_largest=True)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels; ``held_out`` marks the last fifth."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold("doc_id", 5, 0)
    model = quality.train_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by weight 5, 2, 1 takes from every document."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose three-word shingles agree to nine tenths."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, percent=90)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten-word windows of benchmark items, and how many of their words these cover."""
    hits = decontamination.benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return hits.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        decontamination.items_digest(F.col("items")).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_text.extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of personal identifiers in every document, and all spans as ``kind:start:end``."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [of_kind(kind) for kind in personal_data.KINDS[:4]]
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer each document is to the documents labelled as good than to all of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    # While the identifiers are few enough for every task, whole texts need not be shuffled to mark them.
    good = F.broadcast(good) if good.count() <= BROADCAST_LABELS else good
    return lm_scoring.cross_entropy_difference(docs.join(good, "doc_id", "left"), F.col("good"))


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when every string of 200 bytes that occurs twice goes, and a digest of the rest."""
    cleaned = repeated_text.remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Countable faults of every document, and whether rules learnt from the labelled ones keep it."""
    return quality_rules.judge_texts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
