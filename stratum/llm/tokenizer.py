"""Word tables over tokenizers of the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import os

from stratum.llm.pretokens import WordTable
from stratum.llm.worker import per_process


def tokenizer_json(path: str | None = None) -> str:
    """Content of a byte-level BPE tokenizer file, by default byte_bpe_50k.json in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def word_table(content: str) -> WordTable:
    """The process's table of words encoded by this tokenizer, without special tokens."""

    def build() -> WordTable:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content)
        tokenizer.encode_special_tokens = True

        def encode(words: list[str]) -> list[list[int]]:
            """Ids of each word; a few thousand at a time, as the library's results take far more memory than their ids."""
            parts = (words[at : at + 4096] for at in range(0, len(words), 4096))
            return [x.ids for part in parts for x in tokenizer.encode_batch_fast(part, add_special_tokens=False)]

        return WordTable(encode)

    return per_process(("tokenizer words", hashlib.sha1(content.encode()).digest()), build)
