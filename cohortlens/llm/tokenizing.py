"""Encode text as token ids for counting and packing, using a ``tokenizers`` JSON file."""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cohortlens.llm.buffers import lengths_to_offsets, to_utf8_buffers, slice_texts
from cohortlens.llm.token_memo import MEMO_SLICE_BYTES, TokenCache, to_id_lists
from cohortlens.runtime.arrow import broadcast_with_code

BYTE_BPE_FILE = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenizer regex, and the bytes that map to themselves in its alphabet.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_MAX_PLAIN_WORD_LENGTH = 256


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer so that executors do not need access to its file.

    Each Python worker deserialises it into one :class:`TextEncoder` and reuses that across tasks.
    """
    return broadcast_with_code(
        spark, _SerializedTokenizer(Path(path).read_text(encoding="utf-8"))
    )


class _SerializedTokenizer(str):
    def __reduce__(self):
        return TextEncoder, (str(self),)


class TextEncoder:
    """A batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)`` on full texts.

    Standard byte-level BPE never merges across a word's leading space. For these tokenizers, ids
    are cached per word, and eligible words use tiktoken as a fast path with the same merges.
    """

    def __init__(self, config_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = None
        if ranks := _byte_level_ranks(json.loads(config_json)):
            self._memo = TokenCache()
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.bincount(
                list(ranks.values()), list(map(len, ranks))
            ).astype(int)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.LargeListArray]]:
        """Yield the row slice and token id lists for each chunk. Null texts give empty lists."""
        for row_slice in slice_texts(
            texts, MEMO_SLICE_BYTES if self._memo else 1 << 20
        ):
            if self._memo is None:
                yield row_slice, self._encode_each(texts[row_slice])
                continue
            data, offsets = to_utf8_buffers(texts[row_slice])
            # Split only before spaces that unambiguously follow or precede a word.
            split_mask = data == 0x20
            before = data[:-2]
            after = data[2:] | 0x20
            split_mask[1:-1] &= (before > 0x20) & (before < 0x7F) | (after > 0x60) & (
                after < 0x7B
            )
            split_mask[-1:] = False
            yield row_slice, self._memo.encode(
                data, offsets, split_mask, self._encode_words
            )

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        strings = (
            texts.cast(pa.large_string()).fill_null("").to_numpy(zero_copy_only=False)
        )
        encodings = self._tokenizer.encode_batch_fast(
            strings.tolist(), add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        return to_id_lists(ids, lengths_to_offsets(list(map(len, id_lists))))

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        data, offsets = to_utf8_buffers(words)
        # These are the lead bytes of added tokens, Unicode spaces, and scripts Unicode still extends.
        needs_fallback = (data == ord("<")) | (data == 0xC2) | (data >= 0xD4)
        fast_mask = (data[offsets[:-1]] == 0x20) & (data[offsets[1:] - 1] > 0x20)
        fast_mask &= ~np.logical_or.reduceat(needs_fallback, offsets[:-1])
        fast_mask &= np.diff(offsets) <= _MAX_PLAIN_WORD_LENGTH

        fast_data, bounds = to_utf8_buffers(words.filter(fast_mask))
        ids = self._merger.encode_to_numpy(fast_data.tobytes().decode()).astype(
            np.int32
        )
        fast_ids = to_id_lists(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        )
        all_ids = pa.concat_arrays(
            [fast_ids, self._encode_each(words.filter(~fast_mask))]
        )
        return all_ids.take(
            np.where(
                fast_mask, fast_mask.cumsum(), len(fast_ids) + (~fast_mask).cumsum()
            )
            - 1
        )


def _byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if the tokenizer is unsupported.

    Only standard byte-level BPE with no extra options and with ids in merge order is supported.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in unsupported_options)
        or any(token["lstrip"] or token["rstrip"] for token in config["added_tokens"])
        or not all(
            re.fullmatch("<[^ ]+", token["content"]) for token in config["added_tokens"]
        )
    ):
        return None
    unprintable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    char_to_byte = {chr(b): b for b in _PRINTABLE_BYTES} | {
        chr(256 + i): b for i, b in enumerate(unprintable)
    }
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"].get(token) for token in (*char_to_byte, *merged)]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    decode_table = str.maketrans(char_to_byte)
    tokens = (
        token.translate(decode_table).encode("latin-1")
        for token in (*char_to_byte, *merged)
    )
    return dict(zip(tokens, ids, strict=True))
