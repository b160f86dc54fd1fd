"""Encode text to token ids using a tokenizer file, exactly matching the underlying library's output."""

import json
import os
import re
from collections.abc import Callable, Iterator
from importlib.metadata import version
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import SparkSession

ID_BYTES = 4

# Encodes each UTF-8 text as little-endian unsigned 32-bit ids.
Encode = Callable[[list[bytes]], list[bytes]]

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_ENCODE_BATCH_BYTES = 2 << 20
_WORD_CACHE_SIZE = 1_300_000
_SPACE = 1
_ALPHANUMERIC = 2
_PUNCTUATION = 4
_NOT_SPACE = 8
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class Tokenizer:
    """A tokenizers ``.json`` or sentencepiece ``.model`` file, read on the driver and broadcast to the executors.

    A relative ``file`` is resolved against ``folder``, which defaults to ``TOKENIZER_DIR``. No BOS or EOS tokens are
    added, truncation and padding are disabled, and special tokens in the text follow the library's behaviour.
    """

    def __init__(self, spark: SparkSession, file: str, folder: str | None = None):
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "")) / file
        if path.suffix not in _LIBRARIES:
            raise ValueError(
                f"a tokenizer file ends in {' or '.join(_LIBRARIES)}: {file}"
            )
        library = _LIBRARIES[path.suffix]
        definition = path.read_bytes()
        self.version: str = xxhash.xxh3_128_hexdigest(
            f"{library} {version(library)}\n".encode() + definition
        )
        self._shared = spark.sparkContext.broadcast(
            {"library": library, "definition": definition}
        )

    def encode(self, bodies: pa.Array) -> Iterator[bytes]:
        """Yield each binary text's ids as little-endian unsigned 32-bit integers. Invalid UTF-8 becomes U+FFFD."""
        # Workers reuse broadcast values across tasks, so cache the loaded encoder there.
        worker_state = self._shared.value
        if "encode" not in worker_state:
            load = (
                _load_sentencepiece
                if worker_state["library"] == "sentencepiece"
                else _load_tokenizers
            )
            worker_state["encode"] = load(worker_state["definition"])
        batch, n_bytes = [], 0
        for n_read, body in enumerate(map(pa.BinaryScalar.as_py, bodies), 1):
            batch.append(
                body if body.isascii() else body.decode(errors="replace").encode()
            )
            n_bytes += len(body)
            if n_bytes >= _ENCODE_BATCH_BYTES or n_read == len(bodies):
                yield from worker_state["encode"](batch)
                batch, n_bytes = [], 0


def pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _load_sentencepiece(definition: bytes) -> Encode:
    model = sentencepiece.SentencePieceProcessor(model_proto=definition)
    return lambda bodies: [pack_ids(model.encode(body.decode())) for body in bodies]


def _load_tokenizers(definition: bytes) -> Encode:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_buffer(definition)
    model.no_truncation()
    model.no_padding()

    def encode_batch(bodies: list[bytes]) -> list[bytes]:
        encodings = model.encode_batch_fast(
            [body.decode() for body in bodies], add_special_tokens=False
        )
        return [pack_ids(encoding.ids) for encoding in encodings]

    config = json.loads(definition)
    if _encodes_word_by_word(config):
        return _CachedWordEncoder(
            encode_batch,
            [token["content"].encode() for token in config["added_tokens"]],
        ).encode
    return encode_batch


def _encodes_word_by_word(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where a word's ids do not depend on its neighbours."""
    required = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    return (
        required.items() <= (config.get("pre_tokenizer") or {}).items()
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )


class _CachedWordEncoder:
    """Splits texts at guaranteed byte-level BPE boundaries and calls the library only for uncached words.

    Boundaries fall before the last character of a whitespace run, and between an ASCII alphanumeric and punctuation.
    """

    def __init__(self, encode_batch: Encode, special_tokens: list[bytes]):
        self._encode_all = encode_batch
        self._specials = [re.compile(re.escape(token)) for token in special_tokens]
        self._kinds = bytes(_classify_byte(bytes([byte])) for byte in range(256))
        self._ids: dict[bytes, bytes] = {}

    def encode(self, bodies: list[bytes]) -> list[bytes]:
        text = b"".join(bodies)
        doc_offsets = np.cumsum([0, *map(len, bodies)])
        word_offsets = self._word_offsets(text, doc_offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(text)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        encoded = pa.array(
            self._recall(words.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        _, id_offsets, ids = encoded.take(words.indices).buffers()
        id_offsets = np.frombuffer(id_offsets, np.int64)[
            np.searchsorted(word_offsets, doc_offsets)
        ]
        return [
            ids[start:stop].to_pybytes()
            for start, stop in pairwise(id_offsets.tolist())
        ]

    def _recall(self, words: np.ndarray) -> np.ndarray:
        if len(self._ids) > _WORD_CACHE_SIZE:
            self._ids.clear()
        ids = np.fromiter(map(self._ids.get, words), object, len(words))
        is_cache_miss = np.equal(ids, None)
        ids[is_cache_miss] = np.array(
            self._encode_all(words[is_cache_miss].tolist()), object
        )
        self._ids.update(zip(words[is_cache_miss], ids[is_cache_miss]))
        return ids

    def _word_offsets(self, text: bytes, doc_offsets: np.ndarray) -> np.ndarray:
        """Return the word start offsets, plus the final end offset, for texts concatenated at ``doc_offsets``."""
        byte_classes = np.frombuffer(
            b"\0" + text.translate(self._kinds) + b"\0\0", np.uint8
        )
        previous = byte_classes[:-2]
        current = byte_classes[1:-1]
        following = byte_classes[2:]
        is_boundary = (current == _SPACE) & (following >= _NOT_SPACE)
        is_boundary |= (previous == _ALPHANUMERIC | _NOT_SPACE) & (
            current == _PUNCTUATION | _NOT_SPACE
        )
        for special in (
            match for pattern in self._specials for match in pattern.finditer(text)
        ):
            is_boundary[max(special.start() - 1, 0) : special.end()] = False
        is_boundary[doc_offsets - 1] = False
        is_boundary[doc_offsets] = True
        return np.flatnonzero(is_boundary)


def _classify_byte(byte: bytes) -> int:
    if byte.isspace():
        return _SPACE
    if byte < b" " or byte in _UNICODE_SPACE_LEAD_BYTES:
        return 0
    return _NOT_SPACE | (
        _ALPHANUMERIC if byte.isalnum() else _PUNCTUATION if byte.isascii() else 0
    )
