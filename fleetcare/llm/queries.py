"""The corpus jobs: each applies one operator to the documents table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetcare.llm import content_sort, decontaminate, language, licenses, mixing, repeats, sharding, token_store, word_bpe
from fleetcare.llm import near_copies as near
from fleetcare.llm.common import benchmark, documents
from fleetcare.session import work_dir


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when the sources are mixed to their target weights."""
    return mixing.mixed_words(documents(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return content_sort.exact_groups(documents(spark, folder))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and digest what they hold."""
    store = token_store.new_store(work_dir(spark, "tokens"))
    token_store.write_tokens(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), store)
    return token_store.token_digests(spark, store)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and its place in it; shards are near equal in bytes."""
    return sharding.shard(documents(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or grants."""
    return licenses.license_scan(documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents, with their place and number of edits."""
    return decontaminate.leaks(documents(spark, folder), benchmark(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document."""
    return language.identify(documents(spark, folder)).select("doc_id", "held_out", "lang_pred", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among the documents, and the one of each that stays."""
    return near.near_copies(documents(spark, folder))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the long strings that occur more than once."""
    return repeats.without_repeats(documents(spark, folder)).drop("kept_text")


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with a tokenizer that works word by word, decode the ids again, and digest both."""
    return word_bpe.round_trip_digests(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
