"""From raw documents to packed training sequences.

Each stage takes what the one before has kept. ``run`` applies all of them,
writing each result to the shared checkpoint folder and reading it back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeys.llm import exact_duplicates, language, near_duplicates, packing, pseudonyms
from journeys.llm.common import read, whole_row
from journeys.llm.queries import pseudonym_key, tokenizer_file
from journeys.sources.sinks import shared_checkpoint_dir

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: So much of the texts goes to a Python worker at a time. Spark's usual 10,000 rows can be far more,
#: and are held several times over: by the executor, on the way and by the worker.
BATCH_BYTES = "2m"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Sets the session's batches to ``BATCH_BYTES`` unless it has a size of its own.

    The setting stays, as a stage's rows are computed after it has returned.
    """

    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, None) or BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return limited


@in_small_batches
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language, which are those without a letter.

    The model learns from the labels that the documents have. What it doesn't know is kept
    all the same, as a text in a rare script is still a text.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language.identify(docs, model).where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


@in_small_batches
def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_duplicates.drop_duplicates(docs)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


@in_small_batches
def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal values in the texts by pseudonyms of the same format."""
    rows = docs.select(whole_row(), pseudonyms.pseudonymise(F.col("text"), pseudonym_key()).alias("found"))
    return rows.select(F.col("row").withField("text", F.col("found.text")).alias("row")).select("row.*")


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places all documents in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", identify_language),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces and leaves the session's settings as they were."""
    docs = read(spark, sf_dir, "documents")
    folder = f"{shared_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    own_batches = spark.conf.get(BATCH_SETTING, None)
    try:
        for number, (_, stage) in enumerate(STAGES):
            path = f"{folder}/{number}"
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        if own_batches is None:
            spark.conf.unset(BATCH_SETTING)
    return docs
