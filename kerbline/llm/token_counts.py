"""Count tokens per document without materializing the documents' token ids.

A subword tokenizer never merges adjacent words, so a text's token count is the sum over its pre-tokens: its words,
including any whitespace the tokenizer encodes. Each distinct pre-token in the corpus is therefore tokenized once,
and the counts are joined to per-document pre-token frequencies. The counts are exact because the tokenizer itself
handles normalization, special tokens and further splitting on digits and punctuation, all of which happen within a
single pre-token.
"""

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from kerbline.errors import MissingInputError
from kerbline.llm.pre_tokens import TokenizerFile
from kerbline.llm.steps import checkpoint_table
from kerbline.llm.word_tables import count_words, sum_word_values


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"Missing input: set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def _with_subword_counts(pre_tokens: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add a ``pieces`` column with the number of subword tokens in each ``word``."""
    tokenizer_broadcast = pre_tokens.sparkSession.sparkContext.broadcast(
        tuple(tokenizer)
    )

    @arrow_udf("bigint")
    def count_subwords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Disable tokenizer threading because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = TokenizerFile(*tokenizer_broadcast.value).encoder()
        for words in batches:
            yield pa.array([len(ids) for ids in encode(words.to_pylist())], pa.int64())

    return pre_tokens.withColumn("pieces", count_subwords("word"))


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` per row, using a ``tokenizers`` JSON or SentencePiece ``.model`` file.

    No BOS/EOS tokens are added and texts are never truncated. Null text is treated as empty and has no tokens.
    Duplicate rows, duplicate ids and null ids each produce their own row, other columns are ignored, and empty input
    returns an empty result. Raises ``ValueError`` if the tokenizer is found to merge across spaces.
    """
    tokenizer = TokenizerFile.read(tokenizer_file)
    splitter = tokenizer.splitter()
    subword_counts = checkpoint_table(
        _with_subword_counts(count_words(documents, splitter), tokenizer)
    )
    totals = sum_word_values(documents, subword_counts, ["pieces"], splitter)
    return totals.select(
        "doc_id", "n_bytes", col("pieces").cast("bigint").alias("n_tokens")
    )
