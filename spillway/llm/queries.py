"""Each operator over the tables of a data folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm.decontamination import find_contaminated
from spillway.llm.language_id import identify_language, learn_languages
from spillway.llm.line_dedup import remove_repeated_lines
from spillway.llm.lm_scoring import score_documents
from spillway.llm.ngram_join import join_similar
from spillway.llm.quality_classifier import learn_quality, measure_texts, score_quality
from spillway.llm.quality_rules import judge_quality
from spillway.llm.source_mixing import calibrate, sample
from spillway.llm.substring_dedup import remove_repeated_passages
from spillway.llm.token_alignment import align_tokenizers
from spillway.llm.token_counts import count_tokens
from spillway.llm.token_packing import pack_tokens


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document left when passages of 35 words that occur elsewhere are removed."""
    found = remove_repeated_passages(_table(spark, folder, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 2,048."""
    return count_tokens(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), limit=2048)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    return judge_quality(_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines of three-line runs that an earlier document holds."""
    return remove_repeated_lines(_table(spark, folder, "documents"))


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 % or more."""
    return join_similar(_table(spark, folder, "documents"), shingle=5, percent=80)


def _fold(parts: int) -> Column:
    """A document's part out of ``parts``, by its id alone; documents without id are in none."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    found = identify_language(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in rows of 2,048."""
    return pack_tokens(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), end_id=50256, length=2048)


#: What a text is about as far as its form tells; the first pattern that it holds names its topic.
TOPICS = {"legal": r"[Ll]icen[sc]e|[Cc]opyright", "tables": r" \| ", "contacts": r"\w@\w"}


def topic() -> Column:
    """A topic for the column ``text``."""
    named = F.lit("prose")
    for name, pattern in reversed(TOPICS.items()):
        named = F.when(F.col("text").rlike(pattern), name).otherwise(named)
    return named


def token_weights() -> Column:
    """Words of the column ``text``, as a measure of its tokens."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^ \x09-\x0D]+")), F.lit(0)).cast("long")


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance in a mix that evens out sources, languages and topics."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "lang", topic().alias("topic"), token_weights().alias("n_tokens")).checkpoint()
    categories = ["source", "lang", "topic"]
    return sample(docs, calibrate(docs, categories, "n_tokens"), categories)


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item or a paraphrase of one."""
    return find_contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under language models that learn from nine tenths of them."""
    held_out = F.coalesce(_fold(10) == 0, F.lit(False))
    found = score_documents(_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is of good quality, learned from four fifths of the rated documents."""
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    measured = measure_texts(_table(spark, folder, "documents")).checkpoint()
    rated = measured.where(~held_out).join(_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")), "doc_id")
    found = score_quality(measured, learn_quality(rated))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut each document, and how usual its pairs of tokens are."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return align_tokenizers(_table(spark, folder, "documents"), *files)
