"""Queries over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.llm import (
    decontamination,
    divergence,
    fill_in_middle,
    language,
    licences,
    mixing,
    quality,
    repeated_lines,
    secret_scan,
    simhash,
    topk,
    toxicity,
    warc,
)
from textsignal.session import run_dir
from textsignal.sources.tables import read_table


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents")
    groups = simhash.near_duplicate_groups(docs, shingle=4, max_distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _held_out(folds: int, fold: int) -> Column:
    """True for the documents kept out of learning, by a checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def _scored(docs: DataFrame, held_out: Column, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the documents is kept out of learning."""
    docs = read_table(spark, folder, "documents")
    held_out = _held_out(4, 2)
    model = toxicity.fit_toxicity(docs.where(~held_out), read_table(spark, folder, "labels"))
    return _scored(docs, held_out, model.score(F.col("text")), threshold=0.3)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the documents is kept out of learning."""
    docs = read_table(spark, folder, "documents")
    held_out = _held_out(3, 1)
    model = quality.fit_quality(docs.where(~held_out), read_table(spark, folder, "labels"))
    return _scored(docs, held_out, model.score(F.col("text")), threshold=0.5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is kept out of learning."""
    docs = read_table(spark, folder, "documents")
    held_out = _held_out(3, 1)
    model = language.fit_language(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document shares with benchmark items in runs of ten, and the items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    matched = decontamination.benchmark_matches(docs, read_table(spark, folder, "benchmark"))
    return matched.select(
        "doc_id",
        "benchmark.n_words",
        "benchmark.n_hit",
        F.size("benchmark.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark.items", ","), 256).alias("items_sha256"),
        (F.col("benchmark.n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2 and 1 in turn, takes from every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, weights=(5.0, 2.0, 1.0))
    return mixed.select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.size") * F.col("mix.repeats")).alias("taken"),
    )


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ratios = secret_scan.fit_randomness(secret_scan.labelled_tokens(docs))
    found = secret_scan.find_secrets(docs, ratios)

    def of_kind(kind: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"] == kind)

    by_rule = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select(
        "doc_id",
        *[
            F.size(of_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in ("assign", "access", "hex", secret_scan.RANDOM)
        ],
        F.sha2(_joined(by_rule), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, each payload once, and list the records read back."""
    pages = read_table(spark, folder, "pages")
    prefix = "urn:page:"
    path = run_dir(spark, "page_archives")
    warc.register_warc(spark)
    records = warc.as_records(pages, "page_id", "url", F.col("html"), prefix)
    records.write.format("warc").mode("append").save(path)
    stored = spark.read.format("warc").load(path)

    def page_of(record: str) -> Column:
        return F.replace(F.col(record), F.lit(prefix)).try_cast("long")

    return stored.select(
        page_of("record_id").alias("page_id"),
        F.coalesce(F.length("payload"), F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page_of("refers_to").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors, by whole-number inner product, of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), topk.quantised(F.col("embedding"), 1024).alias("weights")
    )
    found = topk.exact_top_k(vectors, F.col("id") % 100 == 0, k=10)
    return found.withColumnRenamed("id", "vec_id")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that a document, or a line of it, consists of."""
    docs = read_table(spark, folder, "documents")
    return licences.find_licences(docs, licences.known_licences(spark))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, and how many go because a later document has them too."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeated_lines.drop_repeated_lines(docs).select(
        "doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256")
    )


def middle_last_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged so that its middle comes last, and the text rebuilt from that."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    restored = fill_in_middle.original_text(F.col("fim.text"), F.col("fim.form"))
    return fill_in_middle.fill_in_middle(docs).select(
        "doc_id",
        "fim.n",
        "fim.form",
        "fim.prefix_chars",
        "fim.middle_chars",
        F.sha2("fim.text", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each source."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))
