"""Runnable jobs over a folder of corpus tables, one for each operator.

Each takes ``(spark, base_dir)``, applies its operator to whole tables (``pages``, ``documents``,
``benchmark``, ``labels``, ``conversations`` and ``embeddings``, as Parquet) and returns a digest of the result:
one row for each page, document, conversation or mined pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.llm.chat import conversation_digests, format_conversations
from quizlake.llm.decontamination import find_benchmark_passages
from quizlake.llm.hard_negatives import mine_hard_negatives
from quizlake.llm.html_blocks import extract_main_text
from quizlake.llm.language_model import score_texts
from quizlake.llm.mixing import deal_copies, plan_mix
from quizlake.llm.periodic_runs import find_periodic_runs, run_digests
from quizlake.llm.quality import judge_quality
from quizlake.llm.run_index import remove_repeated_passages
from quizlake.llm.secret_scan import KINDS, RANDOM, find_secrets, span_list
from quizlake.llm.setsketch import near_duplicate_groups
from quizlake.llm.token_files import default_tokenizer, read_token_files, write_token_files
from quizlake.llm.toxicity import labelled_sample, score_toxicity, train_toxicity
from quizlake.plans.storage import new_run_dir, saved


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """Number of the fold that a document belongs to, from a checksum of its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out fold."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    learned = table(spark, base_dir, "labels").where(fold("doc_id", 3) != 1)
    model = train_toxicity(labelled_sample(documents, learned))
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the written mix holds, with the target of its source."""
    mix = plan_mix(table(spark, base_dir, "documents").select("doc_id", "text", "source"))
    dealt = deal_copies(mix.placed, int(spark.conf.get("spark.sql.shuffle.partitions")))
    mixed = saved(dealt.select("doc_id", "text", "source", "shard", "place"), new_run_dir(spark, "mixed_sources"))
    same = ["doc_id", "source", F.xxhash64("text").alias("content")]
    given = mix.documents.select(*same, "size", "source_size", "target", F.lit(1).alias("given"), F.lit(0).alias("copies"))
    counted = given.unionByName(mixed.select(*same, F.lit(0).alias("given"), F.lit(1).alias("copies")), allowMissingColumns=True)
    totals = counted.groupBy("doc_id", "source", "content").agg(
        *[F.max(name).alias(name) for name in ("size", "source_size", "target")], *[F.sum(name).alias(name) for name in ("given", "copies")])
    # Equal rows share their copies, so that the words add up to those of the mix.
    rows = totals.withColumn("number", F.explode(F.sequence(F.lit(1).cast("long"), "given")))
    taken = F.expr("size * (copies div given + if(number <= copies % given, 1, 0))")
    return rows.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of a benchmark item, and which items."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(documents, table(spark, base_dir, "benchmark"))
    names = F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, distances from the language's reference, and verdict for every document."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    return judge_quality(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "char_distance", "word_distance")


def chat_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation formatted with its loss mask, and read back from the formatted text."""
    conversations = table(spark, base_dir, "conversations").select("conv_id", "turn", "role", "text")
    return conversation_digests(format_conversations(conversations))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document tokenized into sequence files, and read back from them."""
    documents = table(spark, base_dir, "documents")
    return read_token_files(write_token_files(documents, new_run_dir(spark, "token_files"), default_tokenizer()))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and which of them stays."""
    groups = near_duplicate_groups(table(spark, base_dir, "documents"), size=4)
    return groups.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a word model of nine tenths of them."""
    scores = score_texts(table(spark, base_dir, "documents"), fold("doc_id", 10) != 0)
    held_out = F.coalesce(fold("doc_id", 10) == 0, F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages that documents before it hold."""
    return remove_repeated_passages(table(spark, base_dir, "documents")).drop("kept")


def main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page, with its length in characters."""
    pages = extract_main_text(table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, looked up among all vectors."""
    return mine_hard_negatives(table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts and checksum of the known forms, and all spans."""
    found = find_secrets(table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")
    known = found.withColumn("known", F.filter("secrets", lambda span: span["kind"] != RANDOM))
    counts = [F.size(F.filter("known", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return known.select("doc_id", *counts, F.sha2(span_list(F.col("known")), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))


def periodic_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stretches of every document that repeat themselves, and what is left with one period of each."""
    return run_digests(find_periodic_runs(table(spark, base_dir, "documents").select("doc_id", "text")))
