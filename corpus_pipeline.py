"""Turns a table of documents into token files for training a language model.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before it
kept, and the folder of the corpus tables; its result is written as Parquet and read again, so a
lost executor never costs more than the step at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.llm.decontamination import WINDOW, find_benchmark_passages
from quizlake.llm.jobs import table
from quizlake.llm.mixing import mix_sources
from quizlake.llm.setsketch import drop_near_duplicates
from quizlake.llm.token_files import default_tokenizer, read_token_files, write_token_files
from quizlake.llm.toxicity import labelled_sample, score_toxicity, train_toxicity
from quizlake.plans.storage import new_run_dir, saved

#: Documents with this toxicity score or a higher one are dropped.
TOXIC = 0.5
#: Columns that carry the order of the mix to the token files.
MIX_ORDER = ("mix_shard", "mix_place")


#: Columns that the stages read; all others travel in one struct, so that no name can clash.
READ = ("doc_id", "text", "lang", "source")


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that no stage reads in the struct ``others``."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in READ]
    nothing = [F.lit(None).cast("int").alias("none")]
    return docs.select(*[name for name in docs.columns if name in READ], F.struct(*(others or nothing)).alias("others"))


def unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that were there before :func:`packed`."""
    return docs.select(*[F.col(name) if name in READ else F.col("others").getField(name).alias(name) for name in columns])


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; it learns from the labelled ones."""
    model = train_toxicity(labelled_sample(docs, table(spark, sf_dir, "labels")))
    return unpacked(score_toxicity(packed(docs), model).where(f"score < {TOXIC}"), docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose sets of five-word shingles are at least 0.8 similar."""
    return unpacked(drop_near_duplicates(packed(docs)), docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten-word passage of a benchmark item; shorter items are no evidence."""
    found = find_benchmark_passages(packed(docs), table(spark, sf_dir, "benchmark"), least_words=WINDOW)
    return unpacked(found.where("n_hit = 0"), docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents dropped or repeated so that the sources have their target weights, in mixed order."""
    return mix_sources(docs, MIX_ORDER)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files in the order of the mix and returns what they hold of each document."""
    return read_token_files(write_token_files(docs, new_run_dir(spark, "corpus_tokens"), default_tokenizer(), order=MIX_ORDER))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("mixing", mixed),
    ("token files", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir`` and returns the result of the last."""
    docs, folder = table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, sf_dir), f"{folder}/stage{number}")
    return docs
