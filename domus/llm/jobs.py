"""Jobs over a folder of Parquet tables (`documents`, `pages`, `benchmark`), one for each operator of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domus.llm import infilling, language
from domus.llm.boilerplate import drop_site_lines, visible_text
from domus.llm.contamination import find_leaks
from domus.llm.licenses import find_licenses
from domus.llm.near_duplicates import near_duplicates
from domus.llm.packing import pack, token_count
from domus.llm.quality import judge, learn_references
from domus.llm.repeats import cut_repeats
from domus.llm.secrets import find_secrets
from domus.session import materialize
from domus.sources.tables import read_table


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model that never saw a quarter of them, the held-out ones."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    model = language.fit(documents.where(~F.col("held_out")))
    return language.identify(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page without the lines that its host repeats on many pages."""
    pages = read_table(spark, folder, "pages").select(
        "page_id", F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit("")).alias("host"),
        visible_text("html").alias("text"))
    # Lines are counted, then dropped: the text is taken out of the HTML once for both.
    return drop_site_lines(materialize(pages, "page-text"), "host")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold questions of the benchmark, also re-parameterised ones."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """A place in a training sequence for every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", token_count("text").alias("tokens"))
    return pack(documents, "doc_id", "tokens")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of all documents."""
    return find_licenses(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts by kind, a digest of those with a form of their own, and all spans."""

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    own_form = ("assign", "access", "hex")
    found = found.withColumn("base", F.filter("secrets", lambda s: s["kind"].isin(*own_form)))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in own_form],
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies, by four-word shingles; the first of each group is kept."""
    groups = near_duplicates(read_table(spark, folder, "documents"), size=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have."""
    return cut_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def infilled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for learning to fill in middles: its form, lengths, and digests of the output and of the text read back from it."""
    outputs = infilling.rearrange(read_table(spark, folder, "documents"))
    # Both hold the same texts in the same order.
    both = infilling.digests(outputs).zip(infilling.digests(infilling.restore(outputs)))
    return both.map(lambda pair: (*pair[0][0], pair[0][1], pair[1][1])).toDF(
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")


def readable_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules find in every document, and which documents they keep."""
    documents = read_table(spark, folder, "documents")
    return judge(documents.select("doc_id", "text"), learn_references(documents)).drop("text")
