"""Token ids of whole texts, cut into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from itertools import groupby

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from tarmac.llm.tables import Columns, map_rows

#: Marks the end of a word in the ranks; Latin text as matched below does not hold it.
WORD_END = "\x00"

#: Text of Latin-1 letters, digits, ASCII signs and white space.
_LATIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
#: The units that such vocabularies never join: English contractions, words, single digits, runs of signs.
_UNITS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
#: Python splits at these, the tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int) -> DataFrame:
    """Each text's token ids and ``end_id`` after them, cut where a piece would exceed ``max_tokens``.

    The tokenizer must be one that never joins text across white space.  Null texts
    count as empty and give the end id alone.  Returns doc_id, piece (from 0), start
    (the document's ids before it), length and ids, unsigned 32-bit little-endian.
    """
    schema = StructType(
        [
            StructField("doc_id", LongType()),
            StructField("piece", IntegerType()),
            StructField("start", LongType()),
            StructField("length", LongType()),
            StructField("ids", BinaryType()),
        ]
    )
    end = np.uint32(end_id).astype("<u4").tobytes()

    def build():
        tokenizer = WordTokenizer(tokenizer_file)

        def run(rows: Columns) -> Columns:
            out: Columns = {name: [] for name in schema.names}
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                ids = tokenizer.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at : at + 4 * max_tokens]
                    for name, value in zip(schema.names, (doc_id, piece, at // 4, len(part) // 4, part), strict=True):
                        out[name].append(value)
            return out

        return run

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), build, schema)


class WordTokenizer:
    """Token ids of texts under a lower-casing vocabulary with word ends.

    Text in Latin letters is encoded by the vocabulary read as ranks, which gives
    the same ids several times faster; words with any other character go through the
    tokenizer itself.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.ranks = tiktoken.Encoding(
            "words",
            pat_str=f"[^{WORD_END}]+{WORD_END}",
            mergeable_ranks=word_end_ranks(tokenizer_file),
            special_tokens={},
        )

    def encode(self, text: str) -> bytes:
        if _LATIN.fullmatch(text) and "<|" not in text:
            return self._latin_ids(text)
        if _SEPARATORS.search(text):
            return self._ids(text)
        runs = groupby(text.split(), lambda word: bool(_LATIN.fullmatch(word)) and "<|" not in word)
        return b"".join([(self._latin_ids if latin else self._ids)(" ".join(words)) for latin, words in runs])

    def _latin_ids(self, text: str) -> bytes:
        units = [*_UNITS.findall(text.lower()), ""]
        return np.array(self.ranks.encode_ordinary(WORD_END.join(units)), "<u4").tobytes()

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def word_end_ranks(tokenizer_file: str) -> dict[bytes, int]:
    """The ranks of a byte-level vocabulary with word ends, where WORD_END stands for the end of a word.

    Such vocabularies write each byte as a printable character: itself where it is
    one, else the next character from number 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    ranks = {}
    for token, rank in content["model"]["vocab"].items():
        if token not in special:
            start = token.removesuffix("</w>")
            end = WORD_END if start != token else ""
            ranks[bytes(byte_of[character] for character in start) + end.encode()] = rank
    return ranks
