"""Segment names written without spaces, such as ``cheapflights``, into words using a unigram language model."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, length, lit, lower, regexp_extract_all

from kerbline.llm.steps import select_most_frequent, checkpoint_table
from kerbline.sources.scratch import release

LETTER_RUN = r"[\p{L}\p{M}]+"

# These limits bound the size of the broadcast lexicon.
LEXICON_WORDS = 200_000
MAX_WORD_LETTERS = 24

# Costs are negative log10 probabilities. Out-of-vocabulary words incur a fixed penalty plus a per-letter cost.
UNKNOWN_WORD_COST = 4.0
UNKNOWN_LETTER_COST = math.log10(26)

# Maximum cost of a caller-supplied seed word, so it counts as fairly common even if it is rare in the corpus.
SEED_WORD_COST = 3.5


def learn_lexicon(
    texts: DataFrame, seed_words: Sequence[str] = (), size: int = LEXICON_WORDS
) -> dict[str, float]:
    """Return word costs for up to ``size`` of the most frequent words in the ``text`` column, plus ``seed_words``."""
    words = texts.select(
        explode(regexp_extract_all(lower("text"), lit(LETTER_RUN), 0)).alias("word")
    )
    counts = checkpoint_table(
        words.filter(length("word") <= MAX_WORD_LETTERS).groupBy("word").count()
    )
    top_words = select_most_frequent(counts, "count", size).toArrow().to_pydict()
    release(counts)
    total = sum(top_words["count"])
    costs = {
        word: math.log10(total / count)
        for word, count in zip(top_words["word"], top_words["count"])
    }
    return costs | {
        word: min(costs.get(word, math.inf), SEED_WORD_COST) for word in seed_words
    }


def segment(name: str, lexicon: Mapping[str, float]) -> list[str]:
    """Return the most likely word segmentation of ``name``, using the Viterbi algorithm in linear time."""
    costs, backpointers = [0.0], [0]
    best_unknown = (math.inf, 0)
    for end in range(1, len(name) + 1):
        # The lowest-cost unknown word ending here either starts at this letter or extends the previous best one.
        cost, start = min(best_unknown, (costs[-1] + UNKNOWN_WORD_COST, end - 1))
        best = best_unknown = (cost + UNKNOWN_LETTER_COST, start)
        for start in range(max(0, end - MAX_WORD_LETTERS), end):
            if (cost := lexicon.get(name[start:end])) is not None:
                best = min(best, (costs[start] + cost, start))
        costs.append(best[0])
        backpointers.append(best[1])
    words, end = [], len(name)
    while end:
        words.append(name[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]
