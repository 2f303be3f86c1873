"""Build a training mix from raw documents: language ID, toxicity, deduplication, decontamination and source mixing.

Each stage takes the Spark session, the previous stage's output and the data directory. The four filter stages
preserve the input schema. The final stage returns the passages of the training mix.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from kerbline.functions.columns import named
from kerbline.llm.decontamination import drop_contaminated
from kerbline.llm.jaccard_join import drop_near_duplicates
from kerbline.llm.jobs import classify_toxicity, plan_training_mix
from kerbline.llm.language_id import identify_languages, train_dictionaries
from kerbline.llm.mixing import materialize_mix
from kerbline.llm.steps import checkpoint_table
from kerbline.llm.tables import read_corpus_table
from kerbline.sources.scratch import release


def _nest_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct of all columns, so that classifier output cannot overwrite input columns."""
    return docs.select("text", struct(*map(named, docs.columns)).alias("row"))


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous."""
    return (
        identify_languages(_nest_rows(docs), train_dictionaries(docs))
        .filter(~col("rejected"))
        .select("row.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents in ``sf_dir``."""
    training_df, labels_df = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return (
        classify_toxicity(_nest_rows(docs), training_df, labels_df)
        .filter(~col("toxic"))
        .select("row.*")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, returning one row per sampled passage with ``n_chars`` recomputed."""
    return materialize_mix(docs, plan_training_mix(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared checkpoint folder as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = checkpoint_table(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
