"""From raw documents to packed training sequences, one stored stage after the other."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway import storage
from spillway.llm.decontamination import find_contaminated
from spillway.llm.language_id import UNKNOWN, identify_language, learn_languages
from spillway.llm.ngram_join import join_similar
from spillway.llm.queries import token_weights, topic
from spillway.llm.source_mixing import calibrate, sample
from spillway.llm.token_packing import pack_tokens

#: Least posterior probability of a document's language.
LEAST_SURE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that have no letter or no clear language; all of them if none is labelled with one."""
    model = learn_languages(docs)
    if not model.languages:
        return docs
    found = identify_language(docs, model, carry=True)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SURE)).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and all documents without id.

    A row that is repeated as a whole stays once; different texts under one id all stay.
    """
    found = join_similar(docs).groupBy("doc_id").agg(F.max(F.expr("component_id <> doc_id")).alias("copy"), F.count("*").alias("n"))
    found = found.where("copy OR n > 1").checkpoint()
    single = docs.join(found, "doc_id", "left_anti")
    repeated = docs.join(found.where("NOT copy"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.union(repeated).select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, known by id and text, as ids can be null or shared."""
    row = F.xxhash64("doc_id", "text")
    found = find_contaminated(docs.select(row.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select(F.col("doc_id").alias("_found")).distinct(), row == F.col("_found"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose tokens meet the target shares of source, language and topic."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", "lang", topic().alias("topic"), token_weights().alias("n_tokens"))
    categories = ["source", "lang", "topic"]
    return sample(rows, calibrate(rows, categories, "n_tokens"), categories).where("sampled").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents left, in rows of 2,048."""
    return pack_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), end_id=50256, length=2048)


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_items),
    ("source mixing", mix_sources),
    ("token packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each but the last is stored and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = storage.work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
