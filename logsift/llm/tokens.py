"""Byte-level BPE token ids from a public vocabulary file."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

#: How the vocabulary splits text before merging.  The possessive forms accept
#: the same pieces as the published pattern and never backtrack.
SPLIT_PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")


def default_vocabulary() -> str:
    """The 50k byte-level BPE rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


#: Stands in texts for the end of a document and has the first id after the ranks.
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once in each Python process.

    ``encode_ordinary`` takes ``END_OF_TEXT`` as plain text; ``text_ids`` gives it its own id.
    """
    ranks = read_ranks(path)
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def text_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text as the vocabulary's own tokenizer gives them by default."""
    return encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else encoding.encode_ordinary(text)
