"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Each row is processed independently and in full, without a shuffle, so duplicate rows, null ids and empty DataFrames
need no special handling.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from starmart.llm.arrays import RaggedArray, lengths_to_offsets
from starmart.llm.bpe_tables import PrefixEncoder
from starmart.llm.pieces import pretokenize
from starmart.llm.tasks import apply_text_udf, prepare

_SLICE_BYTES = 1 << 20


class ByteLevelBpe:
    """A byte-level BPE tokenizer built from a vocabulary, ordered merges, and added tokens that are matched first."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        added_tokens: Mapping[str, int],
    ):
        ranks = {bytes([byte]): byte for byte in range(256)}
        pairs = []
        for left, right in merges:
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} must make a new token from two earlier ones"
                )
            pairs.append((ranks[left], ranks[right]))
            ranks[left + right] = len(ranks)
        self._encoder = PrefixEncoder(pairs)
        self._ids = np.array([ids[token] for token in ranks], np.int32)
        self._added = dict(added_tokens)
        alternation = "|".join(
            map(regex.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added_pattern = regex.compile(f"({alternation or '(?!)'})")
        id_to_bytes = {i: token for token, i in ids.items()} | {
            i: text.encode() for text, i in added_tokens.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    @staticmethod
    @cache
    def from_file(path: str) -> ByteLevelBpe:
        """Load a ``tokenizer.json``, ignoring its truncation, padding and post-processing settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        alphabet = _byte_alphabet()
        ids = {
            bytes(map(alphabet.get, token)): token_id
            for token, token_id in config["model"]["vocab"].items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (bytes(map(alphabet.get, left)), bytes(map(alphabet.get, right)))
            for left, right in pairs
        ]
        return ByteLevelBpe(
            ids,
            merges,
            {token["content"]: token["id"] for token in config["added_tokens"]},
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Pieces are deduplicated across the batch, so each is encoded only once."""
        splits = [
            self._split(str(text.data, "utf-8", "replace"))
            for text in RaggedArray.from_bytes(texts)
        ]
        # Prepend the added tokens so that they become the first dictionary entries.
        pieces = pa.concat_arrays(
            [pa.array(list(self._added), pa.string()), *splits]
        ).dictionary_encode()
        tokens = self._encoder.encode(
            RaggedArray.from_bytes(pieces.dictionary[len(self._added) :])
        )
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], pa.list_(pa.int32())
        )
        id_lookup = pa.concat_arrays(
            [
                added_ids,
                pa.ListArray.from_arrays(tokens.offsets, self._ids[tokens.values]),
            ]
        )
        encoded = id_lookup.take(pieces.indices[len(self._added) :])
        return pa.ListArray.from_arrays(
            encoded.offsets.take(lengths_to_offsets(list(map(len, splits)))),
            encoded.values,
        )

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to a string."""
        ids = _ragged_ids(token_ids)
        unknown_id = len(self._spellings) - 1
        tokens = RaggedArray.from_bytes(
            self._spellings.take(np.minimum(ids.values, unknown_id))
        )
        texts = RaggedArray(tokens.values, tokens.offsets[ids.offsets])
        return pa.array(
            [str(text.data, "utf-8", "replace") for text in texts], pa.string()
        )

    def _split(self, text: str) -> pa.StringArray:
        first, *rest = self._added_pattern.split(text)
        pieces = pretokenize(first)
        for added_token, segment in zip(rest[::2], rest[1::2], strict=True):
            pieces += [added_token, *pretokenize(segment)]
        return pa.array(pieces, pa.string())


def encode(df: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Tokenize ``text`` into ``token_ids``, replacing any column of that name. Null or empty text gives an empty list.

    Special tokens are never inserted, but any that appear literally in the text are mapped to their ids. Overlapping
    matches of the same merge are resolved leftmost first. Invalid UTF-8 is read as U+FFFD.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    token_ids = apply_text_udf(
        df.sparkSession,
        lambda texts: tokenizer_bc.value.encode(texts),
        "array<int>",
        _SLICE_BYTES,
    )
    return df.withColumn("token_ids", token_ids)


def decode(df: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into ``decoded``, replacing any column of that name.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    prepare(df.sparkSession)
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return tokenizer_bc.value.decode(token_ids)

    return df.withColumn("decoded", arrow_udf(decode_batch, "string")("token_ids"))


def packed_ids() -> Column:
    """Pack the ``token_ids`` from ``encode`` as little-endian uint32, the layout that training jobs memory-map."""

    def pack_batch(token_ids: pa.Array) -> pa.Array:
        return pa.array([ids.tobytes() for ids in _ragged_ids(token_ids)], pa.binary())

    return arrow_udf(pack_batch, "binary")("token_ids")


def _ragged_ids(token_ids: pa.ListArray) -> RaggedArray:
    values = token_ids.flatten().fill_null(-1).to_numpy().astype("<u4")
    return RaggedArray.from_lengths(
        values, token_ids.value_lengths().fill_null(0).to_numpy()
    )


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used in ``tokenizer.json``.

    Printable Latin-1 characters other than space map to themselves. The other bytes are assigned in order from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, word marks or dropout"
        )
