"""Licence scans by canonical digest.

Two copies of a licence differ in case, punctuation, line breaks, spelling and the
copyright line. A canonical form without these differences has the same digest for all
copies, so finding a known licence is a hash join. Everything runs on built-in
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from journeys.llm.license_texts import LICENSES, NAMES, NOTICES, whole_texts

#: Known texts are broadcast, so there may be no more than this.
MOST_KNOWN = 100_000
#: Lines that name a copyright holder, and the reservation that may follow.
COPYRIGHT = r"(?m)^[^\p{L}\n]*(?:\(c\)|©|copyright\b(?=.*(?:\(c\)|©|\d{4}))).*$|\ball rights reserved\b"
#: Pattern of a spelling in lower case, and the equivalent used for it.
SPELLINGS = (
    (r"\b(sub)?licen[cs](e[des]?|ees?|ing|or)\b", "$1licens$2"),
    (r"\b(authori|organi|recogni|utili|capitali|initiali|seriali|finali)s(e[ds]?|ing|ations?|er)\b", "$1z$2"),
    (r"\b(favo|hono|labo|behavio|colo)ur", "$1r"),
    (r"\bcopyright (?:owner|holder)s?\b", "copyright holder"),
    (r"\bnon ?infringement\b", "noninfringement"),
    (r"\bsub license", "sublicense"),
    (r"\bwhil(?:e|st)\b", "while"),
    (r"\bfulfil\b", "fulfill"),
)


def canonical(text: Column) -> Column:
    """The text in lower case without copyright lines, with one spelling, its words separated by single spaces."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT, " ")
    text = F.regexp_replace(F.regexp_replace(text, r"https?://", ""), r"[^\p{L}\p{N}]+", " ")
    for pattern, spelling in SPELLINGS:
        text = F.regexp_replace(text, pattern, spelling)
    return F.trim(text)


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license_id, text) of the licences and notices that the library knows."""
    notices = [(name[0], notice.format(n)) for name in NAMES for n in name[1:] for notice in NOTICES]
    return spark.createDataFrame([*LICENSES, *whole_texts(), *notices], "license_id string, text string")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """What is known of each document's text as a whole, and which of its lines are known notices.

    Reads ``doc_id`` and ``text`` and returns (doc_id, line, license_id, digest),
    where ``line`` is NULL for the whole text and else counts from 1. Each
    document has one row for its whole text, with a NULL ``license_id`` if that is
    no known licence, and one for every line that is known. Texts that are NULL or
    have no words match nothing. Repeated rows are each reported.

    ``known`` has (license_id, text). Of equal texts with different ids, the smallest
    id counts.
    """
    known = known.select("license_id", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    known = known.where(F.col("digest") != F.sha2(F.lit(""), 256)).groupBy("digest").agg(F.min("license_id").alias("license_id"))
    if (size := known.count()) > MOST_KNOWN:
        raise ValueError(f"{size} known texts are too many to broadcast; {MOST_KNOWN} are allowed")
    text = F.coalesce("text", F.lit(""))
    parts = docs.select("doc_id", F.posexplode(F.concat(F.array(text), F.split(text, r"\R"))).alias("line", "part"))
    line = F.nullif("line", F.lit(0)).alias("line")
    parts = parts.select("doc_id", line, F.sha2(canonical(F.col("part")), 256).alias("digest"))
    found = parts.join(F.broadcast(known), "digest", "left")
    return found.where("line IS NULL OR license_id IS NOT NULL").select("doc_id", "line", "license_id", "digest")
