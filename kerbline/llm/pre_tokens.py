"""Load tokenizer files and split text into pre-tokens without changing its tokenization.

Subword tokenizers never merge a word with the following space, but they handle that space differently. Some drop all
whitespace, byte-level tokenizers attach it to the next word, and SentencePiece does the same but also prepends a
space to every text. Each type needs its own splitter, which is detected by encoding a probe text.
"""

import os
import re
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kerbline.errors import MissingInputError
from kerbline.llm.word_arrays import (
    Splitter,
    TokenizedTexts,
    to_tokenized_texts,
    split_words,
)

Encoder = Callable[[list[str]], list[list[int]]]

# Matches the end of a word. U+2581 is excluded because SentencePiece treats it as a space.
_WORD_END = "(?s)(?<=[^\\s▁])"

_PROBE_TEXT = " It's  one\ttest,\r\nof 2\x0bkinds\x0c. \n Of the   last  one "


def _split_on_pattern(pattern: str, texts: pa.Array) -> TokenizedTexts:
    split = re.compile(pattern).split
    return to_tokenized_texts(
        pa.array(
            [split(text) if text else [] for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )
    )


_SPLITTERS = (
    split_words,
    partial(_split_on_pattern, f"{_WORD_END}(?= )"),
    partial(_split_on_pattern, f"{_WORD_END} (?=.)"),
)


class TokenizerFile(NamedTuple):
    """An in-memory SentencePiece ``.model`` or ``tokenizers`` JSON file, so tasks do not need access to its path."""

    contents: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Load a tokenizer file, inferring its format from the extension."""
        if not os.path.isfile(path):
            raise MissingInputError(f"Missing input: no tokenizer file at {path}")
        return cls(Path(path).read_bytes(), path.endswith(".model"))

    def encoder(self) -> Encoder:
        """Return a function that encodes texts as token ids, without BOS/EOS tokens, truncation or padding."""
        if self.is_sentencepiece:
            return partial(
                SentencePieceProcessor(model_proto=self.contents).encode, num_threads=1
            )
        tokenizer = Tokenizer.from_buffer(self.contents)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def splitter(self) -> Splitter:
        """Return the first splitter that preserves the probe text's token ids, or raise ``ValueError``."""
        encode = self.encoder()
        (expected_ids,) = encode([_PROBE_TEXT])
        for split in _SPLITTERS:
            pre_tokens = split(pa.array([_PROBE_TEXT]))
            if (
                list(
                    chain(
                        *encode(pre_tokens.distinct.take(pre_tokens.codes).to_pylist())
                    )
                )
                == expected_ids
            ):
                return split
        raise ValueError(
            "This tokenizer merges across spaces, so its counts are not sums over pre-tokens"
        )
