"""Token ids in training order, as binary shards of fixed-length sequences.

Texts are tokenised and laid end to end, each closed by an end token, and cut into
sequences of equal length.  A keyed Feistel permutation sends the number of every
sequence to its slot in the training order.  Slots are written in ranges: shard
``k`` holds the slots from ``k * shard_sequences`` on, in order, each taking the same
number of bytes.  A reader finds any slot by arithmetic and can stop and go on anywhere.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import stored
from shoplake.session import scratch_path

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 4096
ROUNDS = 4
# How the vocabulary's byte-pair merges expect a text to be split.  The second form is
# faster and splits alike where no two white space characters follow each other.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPLIT_SINGLE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_DOUBLE_SPACE = re.compile(r"\s\s")
_NO_TOKENS = np.empty(0, dtype=np.uint16)


def read_vocabulary(path: str) -> bytes:
    """A file of token ranks on the driver: a base64 token and its rank in each line."""
    with open(path, "rb") as file:
        return file.read()


def _encoder(vocabulary: bytes):
    """Token ids of a text, as ``uint16``; the first number above all ranks ends it."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    name = hashlib.md5(vocabulary).hexdigest()
    exact, single = (tiktoken.Encoding(f"{name}-{i}", pat_str=p, mergeable_ranks=ranks, special_tokens={})
                     for i, p in enumerate((_SPLIT, _SPLIT_SINGLE)))
    end = max(ranks.values()) + 1
    if end >= 1 << 16:
        raise ValueError("token ids must fit in 16 bits")

    def encode(text: str) -> np.ndarray:
        tokens = (exact if _DOUBLE_SPACE.search(text) else single).encode_to_numpy(text)
        return np.append(tokens.astype(np.uint16), np.uint16(end))

    return encode


def _counter(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the tokens of a partition.  ``check`` depends on all its tokens so far."""
        encode, inside, check = _encoder(shared.value), 0, 0
        for batch in batches:
            sizes, before, checks = [], [], []
            for text in (value.as_py() for value in batch.column("text")):  # one text at a time
                tokens = encode(text) if text else _NO_TOKENS
                check = zlib.crc32(tokens, check)
                sizes.append(len(tokens))
                before.append(inside)
                checks.append(check)
                inside += len(tokens)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(sizes, pa.int64()), pa.array(before, pa.int64()), pa.array(checks, pa.int64())],
                ["doc_id", "part", "n_tokens", "inside", "check"])

    return count


def _cutter(shared, parts, length: int, total: int, key: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut each text's tokens where sequences end and send the pieces to their slots."""
        encode, part, at, check, checks = _encoder(shared.value), None, 0, 0, 0
        for batch in batches:
            if part is None and len(batch):
                part = batch.column("part")[0].as_py()
                at = parts.value.get(part, (0, 0))[0]
            for i in range(0, len(batch), 256):
                sequences, offsets, pieces = [], [], []
                for text in batch.column("text").slice(i, 256).to_pylist():
                    tokens = encode(text) if text else _NO_TOKENS
                    check = zlib.crc32(tokens, check)
                    checks += check
                    done = 0
                    while done < len(tokens):
                        sequence, offset = divmod(at, length)
                        piece = tokens[done : done + length - offset]
                        sequences.append(sequence)
                        offsets.append(offset)
                        pieces.append(piece.tobytes())
                        done += len(piece)
                        at += len(piece)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(permute(np.array(sequences, dtype=np.int64), total, key)), pa.array(offsets, pa.int32()), pa.array(pieces, pa.binary())],
                    ["slot", "offset", "tokens"])
        if part is not None and parts.value.get(part, (0, 0))[1] != checks:
            raise ValueError("the documents came in another order when read again; write them to a table first")

    return cut


def permute(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to ``total`` - 1.  Feistel rounds permute the smallest
    even number of bits that holds ``total``; a result out of range goes through the
    rounds again until it is in range."""
    half = max((max(total - 1, 1).bit_length() + 1) // 2, 1)
    mask = np.uint64((1 << half) - 1)

    def rounds(x):
        left, right = x >> np.uint64(half), x & mask
        for i in range(ROUNDS):
            mixed = (right + np.uint64((key * 1_000_003 + i) % (1 << 63))) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return left << np.uint64(half) | right

    out = rounds(np.asarray(numbers).astype(np.uint64))
    while (outside := out >= total).any():
        out[outside] = rounds(out[outside])
    return out.astype(np.int64)


def _placer(total: int, key: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = permute(batch.column("sequence").to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots), *batch.columns[1:]], ["slot", *batch.schema.names[1:]])

    return place


def _joiner(length: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces come sorted by slot and offset; put each slot's together."""
        shard = slot = None
        held: list[bytes] = []
        end = np.iinfo(np.uint16).max

        def record():
            tokens = np.frombuffer(b"".join(held), dtype=np.uint16)
            return np.pad(tokens, (0, length - len(tokens)), constant_values=end).tobytes()

        for batch in batches:
            done: list[tuple] = []
            for next_shard, next_slot, piece in zip(*(batch.column(c).to_pylist() for c in ("shard", "slot", "tokens"))):
                if next_slot != slot:
                    if held:
                        done.append((shard, record()))
                    shard, slot, held = next_shard, next_slot, []
                held.append(piece)
            yield _records(done)
        if held:
            yield _records([(shard, record())])

    return join


def _records(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())],
                                      ["shard", "record"])


def write_token_shards(docs: DataFrame, vocabulary: bytes, folder: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
                       shard_sequences: int = SHARD_SEQUENCES, key: int = 1) -> tuple[str, DataFrame]:
    """Write the shards to a new ``folder`` (by default one in the shared checkpoint
    folder) and return its path and, for every row of ``docs``, ``doc_id``,
    ``n_tokens`` (the end token included) and ``first``, the place of its first token in
    the corpus, from which sequence and slot follow.

    ``shard=k/`` holds one file.  Each record is ``sequence_tokens`` little-endian 16-bit
    ids and a line feed; ids 65535 fill up the last sequence.  Null and empty texts have
    no tokens and a null ``first``.  Repeated rows are written once each.

    Documents are laid in the order in which ``docs`` gives them.  They are read twice,
    to count and to write, so that texts need no shuffle.  A table of files gives the
    same order both times; if ``docs`` does not, the second reading fails."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.spark_partition_id().alias("part"))
    counted = stored(rows.mapInArrow(_counter(shared), f"doc_id {id_type}, part int, n_tokens bigint, inside bigint, check bigint"), "token-counts")

    sizes = counted.groupBy("part").agg(F.sum("n_tokens").alias("tokens"), F.sum("check").alias("checks"))
    earlier = Window.partitionBy().orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = sizes.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"), "tokens", "checks").collect()
    total = -(-sum(r["tokens"] for r in starts) // sequence_tokens)
    parts = spark.sparkContext.broadcast({r["part"]: (r["start"], r["checks"]) for r in starts})
    first = F.when(F.col("n_tokens") > 0, F.col("start") + F.col("inside")).alias("first")
    places = spark.createDataFrame([(r["part"], r["start"]) for r in starts], "part int, start bigint")
    laid = counted.join(F.broadcast(places), "part").select("doc_id", "n_tokens", first)

    slots = rows.mapInArrow(_cutter(shared, parts, sequence_tokens, total, key), "slot bigint, offset int, tokens binary").withColumn(
        "shard", F.expr(f"int(slot div {shard_sequences})"))
    shards = max(-(-total // shard_sequences), 1)
    records = slots.repartitionById(shards, "shard").sortWithinPartitions("shard", "slot", "offset").select(
        "shard", "slot", "tokens").mapInArrow(_joiner(sequence_tokens), "shard int, record binary")
    folder = folder or scratch_path(spark, "token-shards")
    # The text writer puts a string's bytes down as they are, followed by the line feed.
    records.select("shard", F.col("record").cast("string").alias("value")).write.partitionBy("shard").text(folder)
    return folder, laid


def read_slots(spark: SparkSession, folder: str, first: int, count: int, sequence_tokens: int = SEQUENCE_TOKENS,
               shard_sequences: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """The sequences of slots ``first`` to ``first + count - 1`` in order, a shard at a time."""
    stride = 2 * sequence_tokens + 1
    for shard in range(first // shard_sequences, -(-(first + count) // shard_sequences)):
        start = max(first - shard * shard_sequences, 0) * stride
        end = min(first + count - shard * shard_sequences, shard_sequences) * stride
        found = spark.read.format("binaryFile").load(f"{folder}/shard={shard}").select(
            F.substring("content", start + 1, end - start)).first()
        for i in range(0, len(found[0]), stride):
            yield np.frombuffer(found[0][i : i + stride - 1], dtype=np.uint16)


def token_report(docs: DataFrame, vocabulary: bytes, key: int = 1) -> DataFrame:
    """Write the shards and return, for every row, ``doc_id``, ``n_tokens`` and the
    ``sequence``, ``slot``, ``shard`` and ``byte_offset`` in which its text begins."""
    _, laid = write_token_shards(docs, vocabulary, key=key)
    tokens = laid.agg(F.sum("n_tokens")).first()[0] or 0
    total = -(-tokens // SEQUENCE_TOKENS)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    begun = laid.withColumn("sequence", F.expr(f"first div {SEQUENCE_TOKENS}"))
    placed = begun.filter("first is not null").select("sequence", "doc_id", "n_tokens", F.col("sequence").alias("number"), "first").mapInArrow(
        _placer(total, key), f"slot bigint, doc_id {id_type}, n_tokens bigint, sequence bigint, first bigint")
    record = 2 * SEQUENCE_TOKENS + 1
    placed = placed.select("doc_id", "n_tokens", "sequence", "slot", F.expr(f"int(slot div {SHARD_SEQUENCES})").alias("shard"), (
        F.col("slot") % SHARD_SEQUENCES * record + F.col("first") % SEQUENCE_TOKENS * 2).alias("byte_offset"))
    return placed.unionByName(begun.filter("first is null").select("doc_id", "n_tokens"), allowMissingColumns=True)
