"""URL classification based on the words in the host and path.

Hostnames concatenate words, so they are segmented first. A multinomial naive Bayes model then scores the host and
path tokens, which lets it block hosts that are not yet on any blocklist. Explicit rules override the model.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    tanh,
    when,
    zeroifnull,
)

from kerbline.functions.columns import ColumnOrName
from kerbline.llm.segmentation import LETTER_RUN, segment
from kerbline.llm.steps import checkpoint_table
from kerbline.llm.text import words
from kerbline.llm.url_rules import ALLOW, BLOCK, parse_host_and_path, match_url_rules
from kerbline.llm.word_tables import sum_word_values
from kerbline.operators.skew import join_skewed
from kerbline.sources.scratch import release

# Words typical of gambling, pharmaceutical spam, adult, piracy, loan and advertising sites.
SEED_WORDS = (
    *("casino", "poker", "bets", "betting", "jackpot", "roulette"),
    *("pills", "viagra", "cialis"),
    *("porn", "xxx", "escorts"),
    *("warez", "keygen", "torrents"),
    *("payday", "ads", "adserver", "popunder"),
)

_URL_KEY = ["host", "path"]


@dataclass(frozen=True)
class UrlModel:
    """A broadcast lexicon, a checkpointed ``(word, occurrences, log_ratio)`` table and the prior log odds of blocking."""

    lexicon: Broadcast
    weights: DataFrame
    prior: float


def strip_html_tags(html: ColumnOrName) -> Column:
    """Replace HTML tags with spaces. This approximates the page text well enough for word counts."""
    return regexp_replace(html, "<[^<>]*+>", " ")


def _tokenize_urls(urls: DataFrame, lexicon: Broadcast) -> DataFrame:
    """Add a ``text`` column containing the segmented ``host`` words and the ``path`` words, separated by spaces."""

    @arrow_udf("string")
    def segment_hosts(hosts: pa.Array) -> pa.Array:
        encoded = hosts.dictionary_encode()
        segmented = [
            " ".join(
                word for part in host.split() for word in segment(part, lexicon.value)
            )
            for host in encoded.dictionary.to_pylist()
        ]
        return pa.array(segmented, pa.string()).take(encoded.indices)

    host, path = (
        array_join(regexp_extract_all(lower(part), lit(LETTER_RUN), 0), " ")
        for part in _URL_KEY
    )
    return urls.withColumn("text", concat_ws(" ", segment_hosts(host), path))


def train_url_model(
    urls: DataFrame,
    lexicon: Mapping[str, float],
    seed_words: Sequence[str] = SEED_WORDS,
) -> UrlModel:
    """Train a naive Bayes model on the distinct ``(host, path)`` pairs in the ``url`` column.

    Labels come from the boolean ``blocked`` column. If it is null or missing, a URL is labelled as blocked when it
    contains a seed word, and the model generalises to words that co-occur with the seeds. Conflicting labels
    resolve to blocked. A model trained on empty input allows every URL.
    """
    broadcast_lexicon = urls.sparkSession.sparkContext.broadcast(dict(lexicon))
    explicit_label = col("blocked") if "blocked" in urls.columns else lit(None)
    distinct_urls = urls.withColumns(parse_host_and_path("url")).groupBy(*_URL_KEY)
    distinct_urls = _tokenize_urls(
        distinct_urls.agg(F.max(explicit_label.try_cast("boolean")).alias("given")),
        broadcast_lexicon,
    )
    has_seed = arrays_overlap(
        words("text"), lit(list(seed_words)).cast("array<string>")
    )
    examples = checkpoint_table(
        distinct_urls.select(
            coalesce("given", has_seed).alias("blocked"), words("text").alias("words")
        )
    )

    class_counts = count_if("blocked").alias(BLOCK), count_if(~col("blocked")).alias(
        ALLOW
    )
    counts = checkpoint_table(
        examples.select("blocked", explode("words").alias("word"))
        .groupBy("word")
        .agg(*class_counts)
    )
    num_blocked, num_allowed = examples.agg(*class_counts).first()
    release(examples)
    # Smooth with two pseudocounts per word, split in proportion to each class's token total, so the two distributions'
    # normalising constants cancel. Add-one smoothing would make every rare word look like evidence for the minority class.
    totals = counts.agg(
        *(zeroifnull(F.sum(name)) + 1 for name in (BLOCK, ALLOW))
    ).first()
    block_score, allow_score = (
        log1p(col(name) / (2 * total / sum(totals)))
        for name, total in zip((BLOCK, ALLOW), totals)
    )
    occurrences = col(BLOCK) + col(ALLOW)
    weights = counts.select(
        "word",
        occurrences.alias("occurrences"),
        (block_score - allow_score).alias("log_ratio"),
    )
    return UrlModel(
        broadcast_lexicon, weights, math.log((num_blocked + 1) / (num_allowed + 1))
    )


def classify_urls(pages: DataFrame, model: UrlModel, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` (if any), ``verdict`` and the model's ``block_probability``.

    A matching rule determines the verdict. Otherwise it is ``block`` if the probability exceeds 0.5, and ``allow`` if
    not. Out-of-vocabulary words are ignored. A null or malformed URL has an empty host and path, so its score is the
    prior. URLs are never truncated, and each distinct ``(host, path)`` is scored once. Preserves all rows, including
    duplicates, and overwrites existing columns with the same names.
    """
    parsed = pages.withColumns(parse_host_and_path("url"))
    distinct_urls = checkpoint_table(parsed.select(*_URL_KEY).distinct())
    join_key = concat(*_URL_KEY).alias("doc_id")
    tokenized = _tokenize_urls(distinct_urls, model.lexicon).select(join_key, "text")
    scores = sum_word_values(tokenized, model.weights, ["log_ratio"])
    rule_matches = match_url_rules(distinct_urls, rules).select(
        join_key, "rule", "rule_verdict"
    )
    scored_urls = checkpoint_table(
        scores.select("doc_id", "log_ratio").join(rule_matches, "doc_id", "left")
    )
    release(distinct_urls)

    log_odds = col("_judged.log_ratio") + model.prior
    output_columns = {
        "rule": col("_judged.rule"),
        "verdict": coalesce(
            "_judged.rule_verdict", when(log_odds > 0, BLOCK).otherwise(ALLOW)
        ),
        "block_probability": (1 + tanh(log_odds / 2)) / 2,
    }
    keyed_pages = parsed.withColumn("_address", join_key).drop("_judged")
    scored_urls = scored_urls.select(
        col("doc_id").alias("_address"), struct("*").alias("_judged")
    )
    return (
        join_skewed(keyed_pages, scored_urls, ["_address"])
        .withColumns(output_columns)
        .drop("_address", "_judged")
    )
