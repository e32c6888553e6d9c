"""Training-data jobs over a folder of tables, one function per report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import conversation_repair, decontamination, line_dedup, main_text, near_dedup, quality_model, quality_rules, secret_scan, source_mix, surrogates, token_files, toxicity
from tallyspark.session import stored, table


def quality_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality, learned from labelled documents."""
    scored = quality_model.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learned by weak supervision."""
    scored = toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the quality rules keep it."""
    measured = stored(quality_rules.measured_documents(table(spark, folder, "documents")), "quality_measures")
    cutoffs = quality_rules.calibrate(measured, table(spark, folder, "labels"))
    m = F.col("m")
    counts = [m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return measured.select("doc_id", *counts, quality_rules.base_failed(m).alias("base_failed"), quality_rules.passes(m, F.col("lang"), cutoffs).alias("kept"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document under 80% similarity of two-word shingles, and whether it is the group's first."""
    found = near_dedup.near_duplicates(table(spark, folder, "documents"), width=2)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length in characters."""
    return main_text.extracted(table(spark, folder, "pages").select("page_id", "url", "html")).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def texts_with_surrogates(spark: SparkSession, folder: str, key: str = "tallyspark") -> DataFrame:
    """Each document with its personal data replaced. Pass a secret ``key`` for data that leave the house."""
    return surrogates.with_surrogates(table(spark, folder, "documents").select("doc_id", "text"), key)


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document after dropping the lines that ten or more documents share: line counts and a hash of the rest."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_frequent_lines(docs, line_dedup.build_index(docs))
    return cleaned.select("doc_id", "cleaned.n_lines", "cleaned.n_dropped", F.sha2(F.col("cleaned.text"), 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    report = decontamination.overlap_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.concat_ws(",", "near_items").alias("near_items"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with weighted sources takes of each document."""
    mixed = source_mix.mix(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of each document's token ids, read back from the written record files."""
    return token_files.tokenized(table(spark, folder, "documents"))


def repaired_conversations(rows: DataFrame) -> DataFrame:
    """Faults of each conversation in ``rows``, the cheapest edits that mend it, and a hash of the result."""
    found = stored(conversation_repair.judged(rows), "conversation_edits")
    hashes = conversation_repair.checksums(conversation_repair.repaired(rows, found)).withColumnRenamed("conv_id", "id")
    joined = found.join(hashes, F.col("conv_id").eqNullSafe(F.col("id")), "left")
    return joined.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in each document, by kind, start and end."""
    found = secret_scan.with_secrets(table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(number, ("assign", "access", "hex")), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
