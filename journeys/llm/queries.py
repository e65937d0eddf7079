"""The corpus operators applied to the tables of a folder.

Each job takes ``(spark, folder)`` and returns a lazy DataFrame over whole tables.
Tokenizer files are looked up in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from journeys.llm import byte_bpe, exact_duplicates, html_text, language, licenses, packing, pseudonyms, repeated_text, repetition, resampling, top_k, url_rules
from journeys.llm.common import read
from journeys.llm.near_duplicates import near_duplicate_groups

URL_RULES = (
    url_rules.Rule("allow", "com", "/"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> bytes:
    """The secret in ``PSEUDONYM_KEY``; without one, a new secret that links values within one run only."""
    return os.environ["PSEUDONYM_KEY"].encode()[:64] if "PSEUDONYM_KEY" in os.environ else secrets.token_bytes(32)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read(spark, folder, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal values replaced, and where they were."""
    found = pseudonyms.pseudonymise(F.col("text"), pseudonym_key()).alias("found")
    return read(spark, folder, "documents").select("doc_id", found).select("doc_id", "found.*")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text that they decode to."""
    found = byte_bpe.round_trip(F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken")).alias("found")
    return read(spark, folder, "documents").select("doc_id", found).select("doc_id", "found.*")


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of those with the same text stays."""
    marked = exact_duplicates.mark_duplicates(read(spark, folder, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents consist of or name in a line of their own."""
    return licenses.find_licenses(read(spark, folder, "documents"), licenses.known_licenses(spark))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    pages = read(spark, folder, "pages")
    return pages.select("page_id", url_rules.judge(spark, F.col("url"), URL_RULES).alias("found")).select("page_id", "found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    found = language.identify(docs.drop("lang"), language.fit(docs.where("NOT held_out")))
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    finite = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = read(spark, folder, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return top_k.top_k(vectors.where("vec_id % 100 = 0"), vectors)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts; all are returned with their scores."""
    return resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the one that repeats most often, and digests of all runs and of the text without them.

    Of runs that repeat equally often, the first counts, then that of the smaller period.
    """
    rows = docs.select("doc_id", repetition.repeated_runs(F.col("text")).alias("found")).select("doc_id", "found.*")

    def order(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.signum(F.when(more != 0, more).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])).cast("int")

    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = F.get(F.array_sort("runs", order), 0)
    return rows.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        top.alias("top"),
    ).select(
        "doc_id",
        "n_runs",
        "top.*",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )


def removal_digests(cut: DataFrame) -> DataFrame:
    """Sizes of texts and of what was removed from them, and a digest of what is left."""
    removed = F.reduce("removed", F.lit(0).cast("bigint"), lambda n, span: n + span["length"])
    return cut.select(
        "doc_id",
        (F.length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurred before, and a digest of the rest."""
    return removal_digests(repeated_text.remove_repeated_text(read(spark, folder, "documents")))
