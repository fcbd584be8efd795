"""Tokenize a corpus using a ``tokenizers`` vocabulary file.

Most words in a corpus are repeats. Byte-level BPE never merges across pre-tokenizer boundaries, so
texts are split at positions where the pre-tokenizer is guaranteed to split, and each distinct piece
is encoded once and cached. The token ids are identical to those from encoding each full text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from takerate.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    split_text_batches,
    unpack_binary,
)
from takerate.llm.columns import sanitize_text

ID_TYPE = np.dtype("<u4")
NARROW_ID_TYPE = np.dtype("<u2")
CHUNK_BYTES = 4 << 20
MAX_CACHED_PIECES = 750_000

SPACE = ord(" ")
IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
# In UTF-8, whitespace starts with a byte <= 0x20 or with one of these four lead bytes.
IS_NEVER_BLANK = np.array(
    [byte > SPACE and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
DEFAULT_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}


def tokenize(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, id_type: np.dtype = ID_TYPE
) -> DataFrame:
    """Replace ``text`` with ``ids``: its token ids followed by ``end_id``, packed as ``id_type``.

    No other special tokens are added, and null text is treated as empty. The tokenizer file is
    read on the driver and broadcast, so executors do not need a copy.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = CachingEncoder(tokenizer_broadcast.value)
        for batch in split_text_batches(batches, CHUNK_BYTES):
            ids, offsets = unpack_binary(encoder.encode(batch["text"]), ID_TYPE)
            terminated_ids = np.insert(ids, offsets[1:], end_id).astype(
                id_type, copy=False
            )
            packed_ids = pack_binary(terminated_ids, offsets + np.arange(len(offsets)))
            yield batch.drop_columns("text").append_column("ids", packed_ids)

    texts = docs.drop("ids").withColumn("text", sanitize_text())
    return texts.mapInArrow(
        encode_batches, texts.drop("text").schema.add("ids", "binary")
    )


def narrowest_id_type(tokenizer_path: str, end_id: int) -> np.dtype:
    """Return uint16 if ``end_id`` and every vocabulary id fit in it, otherwise uint32."""
    max_id = max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
    return NARROW_ID_TYPE if max_id <= np.iinfo(NARROW_ID_TYPE).max else ID_TYPE


def widen_ids(ids: Column, id_type: np.dtype) -> Column:
    """Convert packed ids from ``id_type`` to little-endian 32-bit integers."""

    def widen(packed_ids: pa.Array) -> pa.Array:
        values, offsets = unpack_binary(packed_ids, id_type)
        return pack_binary(values.astype(ID_TYPE), offsets)

    return ids if id_type == ID_TYPE else F.arrow_udf(widen, "binary")(ids)


class CachingEncoder:
    """Encodes arrays of texts, caching the token ids of each distinct piece."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._added_tokens = "|".join(map(re.escape, added_tokens))
        self._may_cut = (
            config["normalizer"] is None
            and DEFAULT_PRE_TOKENIZER.items() <= (config["pre_tokenizer"] or {}).items()
            and not any(" " in token for token in added_tokens)
        )
        # Byte-level tokens use one character per byte, so string length equals byte length.
        vocabulary = self._tokenizer.get_vocab()
        self._widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        if not self._may_cut:
            return self._whole(texts.to_pylist())
        if not self._added_tokens:
            return self._in_pieces(texts)
        has_added_token = pc.match_substring_regex(texts, self._added_tokens)
        if not has_added_token.true_count:
            return self._in_pieces(texts)
        fallback_ids = self._whole(texts.filter(has_added_token).to_pylist())
        plain_ids = self._in_pieces(pc.if_else(has_added_token, "", texts))
        return pc.replace_with_mask(plain_ids, has_added_token, fallback_ids)

    def _whole(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
        return pack_binary(
            ids, lengths_to_offsets([len(id_list) for id_list in id_lists])
        )

    def _in_pieces(self, texts: pa.Array) -> pa.Array:
        """Split texts into pieces and encode them through the cache.

        Splits fall between an ASCII alphanumeric and a following non-alphanumeric ASCII character,
        and before a word's leading space.
        """
        data, offsets = unpack_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_alphanumeric = IS_ALPHANUMERIC.take(data)
        is_boundary[1:-1] = (
            is_alphanumeric[:-1] & ~is_alphanumeric[1:] & (data[1:] < 0x80)
        )
        is_boundary[:-2] |= (data[:-1] == SPACE) & IS_NEVER_BLANK.take(data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        pieces = pack_binary(data, boundaries).dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > MAX_CACHED_PIECES:
            self._known.clear()
        self._learn([piece for piece in distinct_pieces if piece not in self._known])
        encoded = pa.array(
            [self._known[piece] for piece in distinct_pieces], pa.large_binary()
        )
        ids, id_offsets = unpack_binary(encoded.take(pieces.indices), ID_TYPE)
        return pack_binary(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces and add them to the cache.

        A piece that starts with a word's leading space never merges with the preceding piece, so
        the two can safely be concatenated and encoded together.
        """
        run_starts = [
            i
            for i, piece in enumerate(pieces)
            if not (
                i and len(piece) > 1 and piece[0] == SPACE and IS_NEVER_BLANK[piece[1]]
            )
        ]
        runs = [
            b"".join(pieces[start:end]).decode()
            for start, end in pairwise([*run_starts, len(pieces)])
        ]
        ids, _ = unpack_binary(self._whole(runs), ID_TYPE)
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._widths[ids]),
            lengths_to_offsets(list(map(len, pieces))),
        )
        self._known.update(
            zip(pieces, pack_binary(ids, id_offsets).to_numpy(zero_copy_only=False))
        )
