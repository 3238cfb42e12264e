"""Token ids of whole texts with a file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
#: How a byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer runs of white space exhaust the stack of the fast encoder.
LONG_BLANK = re.compile(r"\s{50000}")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """The tokenizer file as text (a few MB), to be sent along with the tasks.

    ``path`` defaults to the byte-level vocabulary in ``TOKENIZER_DIR``.
    """
    with open(path or tokenizer_path(TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def byte_of_letter() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, as letter -> byte.

    Printable bytes stand for themselves, the others follow from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Ids exactly as the ``tokenizers`` library gives them.

    A byte-level BPE file whose merges are numbered in order is encoded by
    ``tiktoken``, which gives the same ids four times as fast; any other file,
    and texts with enormous runs of white space, by the library itself.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        model, added = parts["model"], parts["added_tokens"]
        self.special = {t["content"]: t["id"] for t in added}
        letters = byte_of_letter()
        self.plain_merges = (
            model["type"] == "BPE" and parts["normalizer"] is None
            and parts["pre_tokenizer"] == {"type": "ByteLevel", "add_prefix_space": False,
                                           "trim_offsets": True, "use_regex": True}
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
            and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix",
                                               "end_of_word_suffix", "ignore_merges")))
        if self.plain_merges:
            merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")]
                      for m in model["merges"]]
            self.plain_merges = merged == sorted(merged)
        if self.plain_merges:
            #: The bytes of each id.
            self.pieces = {i: bytes(letters[c] for c in t) for t, i in model["vocab"].items()
                           if t not in self.special}
            self.fast = tiktoken.Encoding("file", pat_str=SPLIT, special_tokens=self.special,
                                          mergeable_ranks={b: i for i, b in self.pieces.items()})
            self.pieces |= {i: t.encode() for t, i in self.special.items()}

    def ids(self, text: str, special: bool = True) -> np.ndarray:
        """Ids of one text; with ``special`` false, the strings of special tokens are plain text."""
        if self.plain_merges and not (len(text) >= 50000 and LONG_BLANK.search(text)):
            return self.fast.encode_to_numpy(text, allowed_special="all" if special else set(),
                                             disallowed_special=())
        self.library.encode_special_tokens = not special
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, followed by the end id; a null text counts as empty."""
        return [np.append(self.ids(text or ""), np.uint32(END_ID)) for text in texts]


@lru_cache(maxsize=1)
def encoder(spec: str) -> Encoder:
    """One encoder per Python worker, kept between its tasks."""
    return Encoder(spec)
