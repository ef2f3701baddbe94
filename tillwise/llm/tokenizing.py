"""Tokenize documents into chunks of token ids that each fit into a training sequence."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_list, count, pmod, struct
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillwise.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    text_slices,
)
from tillwise.llm.frames import build_on_workers, row_key
from tillwise.llm.words import Words
from tillwise.operators.stored import repartition_for_compute, store

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 400_000
TEXT_BYTES_PER_STEP = 2 << 20
PIECES_PER_ROW = 4096
# Normalizers and pre-tokenizers known to process each whitespace-delimited word independently.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Fast path: Latin letters followed by optional punctuation. With the steps above, both groups can be normalized with
# a lookup table and passed directly to the tokenizer's model, which takes a third of the time of the full pipeline.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*]*)")


class CachingTokenizer:
    """Tokenizer wrapper with a bounded per-word cache, used only when the tokenizer ignores whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        fast_path_codepoints = (
            code for code in range(256) if PLAIN_WORD.fullmatch(f"a{chr(code)}")
        )
        self.spelling = {
            code: self._as_model_input(chr(code)) for code in fast_path_codepoints
        }
        self.by_word = _is_wordwise(json.loads(tokenizer_json))
        self.words = pa.array([], pa.string())
        self.ids = np.zeros(0, ID_TYPE)
        self.offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.by_word:
            return _flatten_token_ids(
                map(self._text_ids, texts.fill_null("").to_pylist())
            )
        words = Words.of(texts)
        dict_encoded = words.strings().dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        starts = self.offsets[cache_indices]
        word_indices = dict_encoded.indices.to_numpy()
        lengths = (self.offsets[cache_indices + 1] - starts)[word_indices]
        ids = self.ids[concat_ranges(starts[word_indices], lengths)]
        self.words, self.offsets = (
            self.words[:REMEMBERED_WORDS],
            self.offsets[: REMEMBERED_WORDS + 1],
        )
        self.ids = self.ids[: self.offsets[-1]]
        return ids, np.diff(lengths_to_offsets(lengths)[words.bounds])

    def _entries(self, vocab: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word in ``vocab``, tokenizing and caching any misses."""
        indices = np.full(len(vocab) + 1, -1)
        indices[pc.index_in(self.words, vocab).fill_null(len(vocab)).to_numpy()] = (
            np.arange(len(self.words))
        )
        misses = np.flatnonzero(indices[:-1] < 0)
        indices[misses] = len(self.words) + np.arange(len(misses))
        ids, lengths = _flatten_token_ids(
            self._word_ids(vocab.take(misses).to_numpy(zero_copy_only=False))
        )
        self.words = pa.concat_arrays([self.words, vocab.take(misses)])
        self.offsets = np.concatenate(
            [self.offsets[:-1], len(self.ids) + lengths_to_offsets(lengths)]
        )
        self.ids = np.concatenate([self.ids, ids])
        return indices[:-1]

    def _as_model_input(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _text_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _word_ids(self, words: Iterable[str]) -> Iterator[list[int]]:
        tokenize = self.tokenizer.model.tokenize
        for word in words:
            if match := PLAIN_WORD.fullmatch(word):
                yield [
                    token.id
                    for part in match.groups()
                    if part
                    for token in tokenize(part.translate(self.spelling))
                ]
            else:
                yield self._text_ids(word)


def tokenize_into_chunks(
    docs_df: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks of at most ``max_length`` tokens.

    The output schema is ``(doc_id, text_hash, start, length, doc_tokens, ids)``, where ``ids`` holds little-endian
    uint32 values. ``tokenizer_path`` points to a ``tokenizers`` JSON file on the machine that submits the job.

    A null or empty text produces only ``end_id``, and a very long text produces multiple chunks. Duplicate rows
    each produce their own chunks, extra columns are ignored, and empty input returns no rows.
    """
    if max_length < 1:
        raise ValueError(f"a piece has at least one token, got {max_length}")

    def split_into_chunks(
        batch: pa.RecordBatch, ids: np.ndarray, counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        chunk_counts = -(-counts // max_length)
        doc_idx = np.repeat(np.arange(len(counts)), chunk_counts)
        start = max_length * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        length = np.minimum(counts[doc_idx] - start, max_length)
        key = {name: batch[name].take(doc_idx) for name in ("doc_id", "text_hash")}
        yield pa.record_batch(
            key
            | dict(
                start=start,
                length=length,
                doc_tokens=counts[doc_idx],
                ids=_pack_token_ids(ids, length),
            )
        )

    doc_id_type = docs_df.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {doc_id_type}, text_hash long, start long, length long, doc_tokens long, ids binary"
    texts_df = docs_df.select(row_key().alias("key"), "text").select("key.*", "text")
    return _map_token_ids(texts_df, tokenizer_path, end_id, split_into_chunks, columns)


def with_token_ids(
    chunks_df: DataFrame, docs_df: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Add an ``ids`` column to materialized chunks by re-tokenizing their source documents.

    ``chunks_df`` must contain ``doc_id``, ``text_hash``, ``start`` and ``length``. Token ids take more space than
    the source text, so it is cheaper to plan without them and re-tokenize only where they are needed.
    """

    def slice_chunks(
        batch: pa.RecordBatch, ids: np.ndarray, counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        chunks = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        start = (
            lengths_to_offsets(counts)[
                batch["pieces"].value_parent_indices().to_numpy()
            ]
            + chunks["start"].to_numpy()
        )
        length = chunks["length"].to_numpy()
        for begin, end in pairwise(
            run_bounds(
                lengths_to_offsets(length)[:-1]
                * ID_TYPE.itemsize
                // TEXT_BYTES_PER_STEP
            )
        ):
            token_ids = ids[concat_ranges(start[begin:end], length[begin:end])]
            yield chunks[begin:end].append_column(
                "ids", _pack_token_ids(token_ids, length[begin:end])
            )

    keyed_df = chunks_df.drop("ids").select(
        struct("doc_id", "text_hash").alias("key"), struct("*").alias("piece")
    )
    salt_counts = store(
        keyed_df.groupBy("key").agg(ceil(count("*") / PIECES_PER_ROW).alias("lanes")),
        most=F.max("lanes"),
    )
    salted_groups = keyed_df.join(salt_counts.lookup, "key").groupBy(
        "key", pmod(F.hash("piece"), "lanes")
    )
    texts_df = docs_df.select(row_key().alias("key"), "text")
    if salt_counts.is_small:
        texts_df = texts_df.join(salt_counts.lookup, "key", "left_semi")
    joined_df = texts_df.dropDuplicates(["key"]).join(
        salted_groups.agg(collect_list("piece").alias("pieces")).hint("merge"), "key"
    )
    joined_df = (
        repartition_for_compute(joined_df)
        if (salt_counts.stats["most"] or 0) > 1
        else joined_df
    )
    columns = StructType([*chunks_df.drop("ids").schema]).add("ids", "binary")
    return _map_token_ids(
        joined_df.select("text", "pieces"),
        tokenizer_path,
        end_id,
        slice_chunks,
        columns,
    )


def _map_token_ids(
    texts_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    batch_fn: Callable[..., Iterator],
    columns: StructType | str,
) -> DataFrame:
    """Tokenize texts in small batches and apply ``batch_fn`` to each, using ``columns`` as the output schema.

    ``batch_fn`` receives the batch, its concatenated token ids and the token count of each row. Both the ids and
    the counts include the ``end_id`` appended to each text.
    """
    get_tokenizer = build_on_workers(
        texts_df.sparkSession,
        partial(CachingTokenizer, Path(tokenizer_path).read_text(encoding="utf-8")),
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            for row_slice in text_slices(batch["text"], TEXT_BYTES_PER_STEP):
                ids, counts = get_tokenizer().encode(batch["text"][row_slice])
                yield from batch_fn(
                    batch[row_slice],
                    np.insert(ids, np.cumsum(counts), end_id),
                    counts + 1,
                )

    return texts_df.mapInArrow(tokenize, columns)


def _is_wordwise(config: dict) -> bool:
    """Return whether the tokenizer config guarantees that per-word and full-text encoding give the same ids."""
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        all(
            step in WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and pre_tokenizer.get("pretokenizers") == WORDWISE_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(re.fullmatch(r"<\S+>", token["content"]) for token in added_tokens)
    )


def _pack_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * ID_TYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def _flatten_token_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = array("I"), []
    for id_list in id_lists:
        ids.fromlist(id_list)
        lengths.append(len(id_list))
    return np.array(ids, ID_TYPE), np.array(lengths, np.int64)
