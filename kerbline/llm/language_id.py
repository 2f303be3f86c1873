"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from its most frequent words. A text is compressed once
with each dictionary and assigned the language that gives the smallest output. If the margin over the second-best
language is too small, the text is either multilingual or in an unknown language, and the prediction is rejected.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from kerbline.functions.columns import lookup
from kerbline.llm.text import normalized_words
from kerbline.operators.sampling import SEED, seeded_fraction

UNDETERMINED = "und"

# Limits the broadcast size. A column with higher cardinality than this is not a language column.
MAX_LANGUAGES = 500

# Compress in chunks. Otherwise a long text would act as its own dictionary and the margins would shrink towards zero.
PIECE_BYTES = 512

# The compressor skips matching in the last bytes and stores tiny inputs uncompressed. Zero padding avoids both.
_TAIL_PADDING = bytes(48)

_ASCII_NON_ALPHA_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def train_dictionaries(
    train_df: DataFrame, sample_documents: int = 2000, dictionary_bytes: int = 128_000
) -> dict[str, bytes]:
    """Train one dictionary per ``lang`` value from the ``text`` column, ordered by descending language frequency.

    Words are counted in a deterministic sample of about ``sample_documents`` distinct full texts per language. Rows
    with a null language or text contribute no words, and empty input gives no dictionaries.
    """
    texts = train_df.select("lang", "text").filter(isnotnull("lang"))
    lang_counts = texts.groupBy("lang").agg(
        count("*").alias("rows"), approx_count_distinct(xxhash64("text"))
    )
    languages = lang_counts.orderBy(desc("rows"), "lang").take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not languages:
        return {}
    sample_fraction = lookup(
        "lang",
        {lang: sample_documents / num_distinct for lang, _, num_distinct in languages},
    )
    word_counts = (
        texts.filter(seeded_fraction(["text"], SEED, "dictionary") < sample_fraction)
        .distinct()
        .select("lang", explode(array_distinct(normalized_words("text"))).alias("word"))
        .filter(octet_length("word") <= PIECE_BYTES)
        .groupBy("lang", "word")
        .count()
    )
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    # Put the most frequent words last, where back-references to them are shortest.
    entries = sort_array(collect_list(struct("distance", "word")), asc=False)
    contents = dict(
        word_counts.withColumn(
            "distance", F.sum(octet_length("word") + 1).over(frequency_window)
        )
        .filter(col("distance") <= dictionary_bytes)
        .groupBy("lang")
        .agg(array_join(entries["word"], " "))
        .collect()
    )
    return {
        lang: f" {contents[lang]} ".encode() + _TAIL_PADDING
        for lang, *_ in languages
        if lang in contents
    }


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    window_log = (len(content) + 2 * PIECE_BYTES).bit_length()
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=4,
        search_log=3,
        window_log=window_log,
        hash_log=window_log,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(
    text: str, compressors: Sequence[zstandard.ZstdCompressor], overhead: int
) -> list[int]:
    """Return the text's compressed size in bytes for each dictionary, ignoring case, digits and punctuation."""
    normalized = b" %b " % b" ".join(
        text.lower().encode().translate(_ASCII_NON_ALPHA_TO_SPACE).split()
    )
    chunks = [
        normalized[i : i + PIECE_BYTES] + _TAIL_PADDING
        for i in range(0, len(normalized), PIECE_BYTES)
    ]
    return [
        max(1, sum(map(len, map(c.compress, chunks))) - overhead * len(chunks))
        for c in compressors
    ]


def identify_languages(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns, based on the full ``text`` without truncation.

    The score is the relative reduction in compressed size of the best language over the second best, or 1 if there
    is only one language. Scores below ``min_margin`` are rejected, and ties go to the earlier dictionary. Texts that
    are null or have no letters get ``und`` with score 0 and are rejected, as are all texts when there are no
    dictionaries. All rows are kept, including duplicates, there is no shuffle, and existing columns with the output
    names are overwritten.
    """
    bc_dicts = documents.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @arrow_udf("language string, margin double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = list(bc_dicts.value)
        compressors = [_build_compressor(data) for data in bc_dicts.value.values()]
        overhead = len(_build_compressor(_TAIL_PADDING).compress(_TAIL_PADDING))

        def classify(text: str | None) -> tuple[str | None, float]:
            if not (languages and text and any(map(str.isalpha, text))):
                return None, 0.0
            sizes = _compressed_sizes(text, compressors, overhead)
            best, second_best = sorted([*sizes, float("inf")])[:2]
            return languages[sizes.index(best)], 1 - best / second_best

        result_type = pa.struct({"language": pa.string(), "margin": pa.float64()})
        for texts in batches:
            yield pa.array([classify(text.as_py()) for text in texts], result_type)

    prediction = predict_language("text")
    return documents.withColumns(
        {
            "lang_pred": coalesce(prediction["language"], lit(UNDETERMINED)),
            "score": prediction["margin"],
            "rejected": prediction["language"].isNull()
            | (prediction["margin"] < min_margin),
        }
    )
