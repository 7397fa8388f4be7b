"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode
from tokenizers import Tokenizer

from anaquel.llm.documents import row_key
from anaquel.llm.texts import TextFunction, map_texts

TOKEN_TYPE = np.dtype("<u4")
# Pre-tokenization pattern that a byte-level BPE tokenizer applies before merging bytes.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# On runs much longer than this, tiktoken takes quadratic time (words) or fails (whitespace).
_LONG_RUN = 1_000

Encoder = Callable[[str], np.ndarray]


def tokenize(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``piece``, ``start``, ``length`` and ``ids`` per token chunk.

    Each document is encoded in full and followed by ``eos_id``. Only documents longer than
    ``max_length`` are split: the first chunk holds the remainder and all others are full. ``ids``
    holds little-endian 32-bit integers, and ``key`` distinguishes documents with the same id.
    ``tokenizer_file`` uses the ``tokenizers`` library format and is read on the driver.

    A null or empty text produces only ``eos_id``. Duplicate rows and rows with a null id are
    tokenized too. Empty input returns an empty result. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    make_encoder = encoder_factory(tokenizer_json)
    chunk_type = pa.struct(
        [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    )

    def make_batch_encoder() -> TextFunction:
        encode = make_encoder()
        eos = np.array([eos_id], TOKEN_TYPE)

        def encode_chunks(text: str) -> list[tuple[int, int, bytes]]:
            ids = np.concatenate([encode(text), eos])
            ends = range((len(ids) - 1) % max_length + 1, len(ids) + 1, max_length)
            return [(a, b - a, ids[a:b].tobytes()) for a, b in zip([0, *ends], ends)]

        return lambda texts: pa.array(
            map(encode_chunks, texts.to_pylist()), pa.list_(chunk_type)
        )

    chunks = map_texts(
        make_batch_encoder, "array<struct<start: long, length: long, ids: binary>>"
    )
    return (
        docs.select("doc_id", row_key().alias("key"), chunks.alias("pieces"))
        .select("doc_id", "key", posexplode("pieces").alias("piece", "content"))
        .select("doc_id", "key", "piece", "content.*")
    )


def encoder_factory(tokenizer_json: str) -> Callable[[], Encoder]:
    """Return a factory that tasks call to build an encoder for a ``tokenizers`` JSON definition.

    Plain byte-level BPE uses tiktoken, which produces the same ids several times faster.
    """
    config = json.loads(tokenizer_json)
    if not _is_plain_byte_level_bpe(config):
        return lambda: _general_encoder(tokenizer_json)
    char_to_byte = _byte_level_alphabet()
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in special_ids
    }
    return lambda: _byte_level_encoder(ranks, special_ids, tokenizer_json)


def _general_encoder(tokenizer_json: str) -> Encoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_TYPE
    )


def _byte_level_encoder(
    ranks: dict[bytes, int], special_ids: dict[str, int], tokenizer_json: str
) -> Encoder:
    encoding = tiktoken.Encoding(
        "byte_level",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_ids,
    )
    get_fallback_encoder = cache(lambda: _general_encoder(tokenizer_json))

    def encode(text: str) -> np.ndarray:
        segments = (
            text[end - _LONG_RUN : end]
            for end in range(_LONG_RUN, len(text), _LONG_RUN)
        )
        if any(" " not in segment or segment.isspace() for segment in segments):
            return get_fallback_encoder()(text)
        return encoding.encode_to_numpy(text, allowed_special="all")

    return encode


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for byte-level BPE with only standard pre-tokenization and merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    options = [
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
        model["dropout"],
    ]
    options += [model["continuing_subword_prefix"], model["end_of_word_suffix"]]
    for token in config["added_tokens"]:
        options += [token["single_word"], token["lstrip"], token["rstrip"]]
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return not any(options) and merged_ids == list(range(256, 256 + len(merged_ids)))


def _byte_level_alphabet() -> dict[str, int]:
    """Map visible Latin-1 characters to their own bytes, and U+0100 onwards to the other bytes."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }
