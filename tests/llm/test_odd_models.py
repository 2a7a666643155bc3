"""Languages, licences and archives of unusual input."""

import time

from pyspark.sql import functions as F

from textsignal.llm import language, licences, queries, warc
from textsignal.session import run_dir


def test_language_of_few_short_words_leaves_others_alone(spark):
    # Made-up texts; the second language has one short text, and a name that columns could clash with.
    english = "the waterfalls and mountains near the river are wonderful places for walking"
    german = "die Wasserfälle und Berge am Fluss sind wunderbare Orte zum Wandern"
    rows = [(i, t, l) for i, (t, l) in enumerate([(english, "en"), (german, "de")] * 20)] + [(99, "ab cd", "hash")]
    model = language.fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["waterfalls", "mountains", "Wasserfall und Berg", "cd ab", "mountainous", "123", None]
    asked = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = asked.select("i", model.predict(F.col("text")).alias("p")).orderBy("i").collect()
    assert [r.p.lang for r in found] == ["en", "en", "de", "hash", "en", "und", "und"]
    assert all(r.p.score is not None and 0 <= r.p.score <= 1 for r in found)


def test_registered_language_query(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    scored = queries.document_languages(spark, folder).join(docs, "doc_id").collect()
    assert len(scored) == docs.count()
    assert all(0 <= r.score <= 1 for r in scored)
    held_out = [r for r in scored if r.held_out and r.lang is not None]
    assert sum(r.lang == r.lang_pred for r in held_out) / len(held_out) > 0.95


def test_canonical_form_takes_linear_time(spark):
    texts = spark.createDataFrame([("-\n" * 500_000,), ("(c) 2031 Someone\n" * 50_000,)], "text string")
    start = time.monotonic()
    assert [r[0] for r in texts.select(licences.canonical(F.col("text"))).collect()] == ["", ""]
    assert time.monotonic() - start < 20


def test_archives_without_pages_and_plain_files(spark, tmp_path):
    warc.register_warc(spark)
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    records = warc.as_records(empty, "page_id", "url", F.col("html"), "urn:page:")
    path = run_dir(spark, "no_pages")
    records.write.format("warc").mode("append").save(path)
    assert spark.read.format("warc").load(path).collect() == []

    body = b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nhello"
    record = (
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\n"
        b"Content-Type: application/http; msgtype=response\r\nContent-Length: %d\r\n\r\n" % len(body)
    )
    (tmp_path / "one.warc").write_bytes((record + body + b"\r\n\r\n") * 2)
    found = spark.read.format("warc").load(f"file://{tmp_path}").collect()
    assert [(r.record_id, bytes(r.payload), r.payload_bytes) for r in found] == [("urn:a", b"hello", 5)] * 2


def test_registered_archive_query(spark, data_root):
    folder = f"{data_root}/sf0.001"
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = {r.page_id: r for r in queries.page_archives(spark, folder).collect()}
    assert {i: r.payload_bytes for i, r in found.items()} == {i: len(body) for i, body in pages.items()}
    newest = {body: max(i for i, other in pages.items() if other == body) for body in pages.values() if len(body) >= 1000}
    assert {i: r.refers_to for i, r in found.items()} == {
        i: newest[body] if newest.get(body, i) != i else None for i, body in pages.items()
    }
