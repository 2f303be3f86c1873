"""Corpus jobs. Each runs one operator with production parameters on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit

from kerbline.llm.bloom_lm import score_documents, train_bloom_model
from kerbline.llm.chat_format import format_conversations
from kerbline.llm.decontamination import contamination_report
from kerbline.llm.jaccard_join import cluster_near_duplicates
from kerbline.llm.language_id import identify_languages, train_dictionaries
from kerbline.llm.mixing import cyclic_weights, plan_mix
from kerbline.llm.order_minhash import with_fingerprints
from kerbline.llm.segmentation import learn_lexicon
from kerbline.llm.tables import read_corpus_table
from kerbline.llm.token_counts import count_tokens, tokenizer_path
from kerbline.llm.toxicity import score_categories, train_chain
from kerbline.llm.unigrams import count_vocabulary, unigram_scores
from kerbline.llm.url_filter import (
    SEED_WORDS,
    classify_urls,
    train_url_model,
    strip_html_tags,
)
from kerbline.llm.url_rules import ALLOW, BLOCK, RULE_SCHEMA
from kerbline.sources.tables import create_small_df

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MIX_EPOCHS = 2

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

TOXICITY_THRESHOLD = 0.5


def held_out(num_folds: int) -> Column:
    """Flag documents in the holdout fold, the one fold out of ``num_folds`` that is excluded from training."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(0)
        .alias("held_out")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using compression dictionaries trained on 80% of the documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, train_dictionaries(documents.filter(~held_out(5)))
    )
    return predictions.select("doc_id", held_out(5), "lang_pred", "score", "rejected")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the model's context window."""
    documents = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(documents, tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training text, with the assistant's message spans as the loss mask."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the Bloom filter model and an exact unigram model.

    Both are trained on 90% of the documents, so the holdout set shows how well they generalise. Texts with the same
    id all get the minimum of their Bloom filter model scores.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    train_df = documents.filter(~held_out(10))
    vocabulary = count_vocabulary(train_df)
    scores = score_documents(documents, train_bloom_model(train_df, vocabulary))
    scores = scores.groupBy(col("doc_id").alias("scored_id")).agg(
        F.min("score").alias("score")
    )
    joined = unigram_scores(documents, vocabulary).join(
        scores, col("doc_id").eqNullSafe(col("scored_id"))
    )
    train_tokens = lit(vocabulary.tokens).cast("bigint").alias("train_tokens")
    return joined.select(
        "doc_id",
        held_out(10),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def plan_training_mix(documents: DataFrame) -> DataFrame:
    """Plan a training mix of 1.5 times the corpus word count, using each document for at most two epochs."""
    return plan_mix(
        documents, cyclic_weights(documents, SOURCE_WEIGHTS), MIX_SHARE, MIX_EPOCHS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix takes from each document, with its source's size and target."""
    plan = plan_training_mix(read_corpus_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Order MinHash fingerprint."""
    return with_fingerprints(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for some word substitutions."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(documents, benchmark)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rules, falling back to a model whose lexicon is learned from the page text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    lexicon = learn_lexicon(
        pages.select(strip_html_tags("html").alias("text")), SEED_WORDS
    )
    urls = pages.select("page_id", "url")
    return classify_urls(
        urls,
        train_url_model(urls, lexicon),
        create_small_df(spark, URL_RULES, RULE_SCHEMA),
    ).drop("url")


def classify_toxicity(
    documents: DataFrame, train_df: DataFrame, labels: DataFrame
) -> DataFrame:
    """Add a ``toxic`` flag and category probabilities, using a classifier chain trained on ``train_df``.

    The chain first predicts whether a text is junk (labelled as low quality), and then whether it is toxic.
    """
    categories = labels.select("doc_id", (col("quality") == 0).alias("junk"), "toxic")
    scored = score_categories(
        documents, train_chain(train_df, categories, ["junk", "toxic"])
    )
    return scored.withColumn("toxic", col("toxic_probability") > TOXICITY_THRESHOLD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and its probability for each category in the classifier chain."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    predictions = classify_toxicity(documents, documents, labels)
    return predictions.select(
        "doc_id", "toxic", "toxic_probability", "junk_probability"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (five-word shingles, Jaccard threshold 0.75)."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
