"""Jobs of ``(spark, tables_dir)`` that run the corpus operators over whole stored tables and digest their results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespark.llm import (decontaminate, exact_dedup, jaccard_join, licenses, likelihood, neighbours, packing, phrases, resampling,
                            secret_scan, suffix_dedup, toxicity, warc)
from venuespark.session import work_path
from venuespark.sources.tables import read_table


def _digest(parts) -> F.Column:
    return F.sha2(F.array_join(parts, ","), 256)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document that stays for its text and how many share it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = exact_dedup.mark_copies(docs)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items, and of which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = decontaminate.mark_contaminated(docs, read_table(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                         F.size("items").cast("long").alias("n_items"), _digest("items").alias("items_sha256"),
                         "contaminated")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, where phrases name a license and which licenses its notices grant."""
    marked = licenses.mark_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("licenses", lambda x: x["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")
    return marked.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                         F.array_min(F.transform(base, lambda x: x["start"])).cast("long").alias("first_word"),
                         F.array_max(F.transform(base, lambda x: x["start"])).cast("long").alias("last_word"),
                         labels(base).alias("base_labels"), labels(F.col("licenses")).alias("labels"), "score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the secrets found in its text, scanned into a new ledger."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = secret_scan.scan_versions(docs, work_path(spark, "secret-ledger"))
    kinds = [r.kind for r in secret_scan.RULES[:3]]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    text = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return marked.select("doc_id", *[count(k).alias(f"n_{k}") for k in kinds], _digest(text(base)).alias("base_sha256"),
                         F.array_join(text(F.col("secrets")), ",").alias("spans"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in pieces of at most 1024 tokens, with its place in the packed sequences."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer))


HELD_OUT = "pmod(crc32(cast(cast(doc_id as string) as binary)), 5) = 0"


def toxicity_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> toxicity.Model:
    """A classifier for ``docs`` from the stored labels, without those of the held-out fifth."""
    labels = read_table(spark, tables_dir, "labels").where(f"not ({HELD_OUT})")
    return toxicity.train(docs, labels.select("doc_id", F.col("toxic").alias("label")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how likely its text is toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, tables_dir, docs))
    return scored.select("doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive record tells it, after writing all pages to archives and reading these back."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    raw, folder = work_path(spark, "warc-raw"), work_path(spark, "warc")
    warc.write_archives(pages, raw)
    records = warc.read_records(warc.normalise(spark, raw, folder), folder)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(.*)>$", 1).try_cast("long")
    response = F.col("record_type") == "response"
    return records.select(
        number(F.col("record_id")).alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", number(F.col("refers_to")).alias("refers_to"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its group of texts with four-word shingles at least 85 percent alike."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return jaccard_join.mark_groups(docs, width=4, percent=85).select("doc_id", "n_shingles", "component_id")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how well its words are predicted from both sides, in all and for each word."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = likelihood.score(docs, *likelihood.train(docs))
    return scored.select("doc_id", "n_words", "log_likelihood",
                         F.try_divide("log_likelihood", "n_words").alias("mean_log_likelihood"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, what is left without passages of 200 bytes that occur anywhere else."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r[1] - r[0])
    return suffix_dedup.remove_repeats(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the five nearest others by cosine."""
    found = neighbours.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much its words resemble those of the benchmark, and its place in a draw of a tenth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    drawn = resampling.resample(docs, read_table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words go together most."""
    found = phrases.top_phrases(phrases.mine_phrases(read_table(spark, tables_dir, "documents").select("lang", "text")))
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
