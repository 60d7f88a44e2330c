"""Packing of tokenised documents into training sequences by vector best fit.

A sequence has room for tokens, for documents and for attention cost (the sum
of squared piece lengths).  Pieces are placed longest first, each into the
sequence with the best weighted fit among those with room in every respect.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.rows import by_size, stored, whole_groups
from ledgerscope.session import ship_package

PIECE_FIELDS = "doc_id long, piece int, start long, length long, ids_crc32 long, copy long"
PLACED_FIELDS = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
GROUP_PIECES = 50_000

# How byte-level BPE vocabularies of this kind cut a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Room(NamedTuple):
    """What one sequence can take; None means no limit of its own."""

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Callable[[str], list[int]]:
    """A function from text to ids for a tokenizer's JSON definition.

    Plain byte-level BPE runs in tiktoken, which gives the same ids several
    times faster; anything else runs in tokenizers itself, and so do texts that
    tiktoken refuses, such as those with very long white space.
    """

    @functools.cache
    def tokenizer():
        from tokenizers import Tokenizer

        return Tokenizer.from_str(definition)

    def encode(text: str) -> list[int]:
        return tokenizer().encode(text, add_special_tokens=False).ids

    parts = json.loads(definition)
    model, before = parts["model"], parts.get("pre_tokenizer") or {}
    plain = (
        model.get("type") == "BPE"
        and before.get("type") == "ByteLevel"
        and not before.get("add_prefix_space")
        and before.get("use_regex", True)
        and not parts.get("normalizer")
        and all(x["special"] for x in parts.get("added_tokens", []))
    )
    if plain:
        import tiktoken

        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {x["content"]: x["id"] for x in parts.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in token): number for token, number in model["vocab"].items() if token not in special}
        encoding = tiktoken.Encoding("plain", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)

        def encode_fast(text: str) -> list[int]:
            try:
                return encoding.encode(text, allowed_special="all")
            except ValueError:
                return encode(text)

        return encode_fast
    return encode


def _tokeniser(definition: str, size: int, end_id: int):
    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        for batch in by_size(batches, "text"):
            out = []
            for doc_id, copy, text in zip(*(batch[x].to_pylist() for x in ("doc_id", "copy", "text"))):
                ids = encode(text or "")
                ids.append(end_id)
                data = memoryview(np.array(ids, "<u4").tobytes())
                first = len(ids) % size or size
                bounds = [0, *range(min(first, len(ids)), len(ids) + 1, size)]
                out += [(doc_id, n, a, b - a, zlib.crc32(data[4 * a : 4 * b]), copy) for n, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            columns = zip(*out)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds)], [x.split()[0] for x in PIECE_FIELDS.split(", ")])

    return tokenise


def best_fit(lengths: np.ndarray, room: Room, weights: tuple[float, float, float] = (1.0, 0.01, 0.01), by: str = "norm") -> np.ndarray:
    """The sequence of each piece; ``lengths`` must not increase.

    ``by`` is "norm" for the sequence left with the smallest weighted residual,
    or "dot" for the one whose residual points most in the piece's direction.
    """
    count = len(lengths)
    limits = np.array([room.tokens, room.documents or count + 1, room.attention or room.tokens**2], float)
    needs = np.stack((lengths, np.ones(count), np.square(lengths.astype(float)))) / limits[:, None]
    left = np.ones((3, count + 1))
    scale = np.array(weights)
    chosen, used = np.zeros(count, np.int64), 0
    slack = 1e-12
    tokens_left = np.zeros(count + 1, np.int64)
    for k in range(count):
        fits = np.flatnonzero(tokens_left[:used] >= lengths[k])
        if len(fits):
            rest = left[:, fits] - needs[:, k : k + 1]
            able = (rest >= -slack).all(0)
            fits, rest = fits[able], rest[:, able]
        if len(fits):
            at = fits[np.argmin(scale @ np.square(rest)) if by == "norm" else np.argmax((scale * needs[:, k]) @ left[:, fits])]
        else:
            at, used = used, used + 1
            tokens_left[at] = room.tokens
        chosen[k] = at
        left[:, at] -= needs[:, k]
        tokens_left[at] -= lengths[k]
    return chosen


def _packer(room: Room, weights: tuple[float, float, float], by: str):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            # A fixed order, so that a task that runs again packs alike.
            keys = [table[x].fill_null(0).to_numpy() for x in ("copy", "piece", "doc_id")]
            lengths, part = table["length"].to_numpy(), table["part"].to_numpy()
            order = np.lexsort((*keys, -lengths, part))
            table, lengths, part = table.take(order), lengths[order], part[order]
            sequence = np.zeros(len(order), np.int64)
            for low in np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))):
                high = np.searchsorted(part, part[low], side="right")
                full = np.searchsorted(-lengths[low:high], -room.tokens, side="right")
                chosen = np.concatenate((np.arange(full), full + best_fit(lengths[low + full : high], room, weights, by)))
                sequence[low:high] = (part[low] << 32) + chosen
            along = np.argsort(sequence, kind="stable")
            ends = np.cumsum(lengths[along])
            new = np.concatenate(([True], sequence[along][1:] != sequence[along][:-1]))
            before = np.maximum.accumulate(np.where(new, ends - lengths[along], 0))
            offset = np.zeros(len(order), np.int64)
            offset[along] = ends - lengths[along] - before
            placed = table.drop_columns(["copy", "part"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
            yield from placed.to_batches()

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    room: Room = Room(),
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
    by: str = "norm",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents and place them in as few sequences as best fit finds.

    ``tokenizer`` is the path of a tokenizers JSON file, read once here.  A
    document is its ids and ``end_id``.  One longer than a sequence is cut into
    full pieces, after a first piece that may be shorter.  Returns per piece
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` in it.

    Null and empty texts are documents of ``end_id`` alone.  Every row counts
    as a document, also repeated ones and those without an id.  With a limit on
    attention cost, it must admit one full piece.
    """
    if room.attention is not None and room.attention < room.tokens**2:
        raise ValueError("the attention limit must admit one full sequence")
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.xxhash64(id_col, text_col).alias("copy"))
    pieces = stored(rows.mapInArrow(_tokeniser(Path(tokenizer).read_text(encoding="utf-8"), room.tokens, end_id), PIECE_FIELDS), "pieces")
    parts = max(1, -(-pieces.where(F.col("length") < room.tokens).count() // GROUP_PIECES))
    spread = pieces.withColumn("part", F.pmod(F.xxhash64("copy", "piece"), F.lit(parts)))
    return spread.repartition("part").sortWithinPartitions("part").mapInArrow(_packer(room, weights, by), PLACED_FIELDS)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens of a 50k byte-level vocabulary."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
