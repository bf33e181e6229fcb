"""Store a corpus's token ids in compressed binary files that support random access to individual tokens.

The ids form one stream in ascending ``doc_id`` order, split into *shards* at document boundaries. The file layout is

    MAGIC, the number of sections and their sizes in bytes (64-bit each), then the sections, each padded to 8 bytes:
    document ids, document offsets, the shard's distinct ids by descending frequency, and the encoded token sections.

Numbers are little-endian. Each token is stored as an index into the distinct ids using :mod:`addressable_codes`, so
frequent tokens get short codes. :class:`TokenShard` reads a file in place, for example through ``numpy.memmap``.

Texts are range-partitioned by id in a single shuffle, then tokenized and encoded in the same task. Files are written
with Spark's text writer, which leaves the bytes unchanged and adds a line feed and its file extension. Unlike opening a
file inside a task, this works on every file system, and failed or retried attempts leave no orphaned files.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, xxhash64

from riskloom.llm.addressable_codes import AddressableCodes
from riskloom.llm.arrays import counts_to_offsets, to_binary
from riskloom.llm.columns import select_id_and_text
from riskloom.llm.tokenizing import TOKEN_ID_DTYPE, TokenEncoder
from riskloom.llm.words import limit_arrow_batch_size, split_batches
from riskloom.operators.lookup import FEW_ROWS, Lookup
from riskloom.operators.running import running_totals
from riskloom.sources import files
from riskloom.sources.scratch import store

MAGIC = b"DACTOK01"
DEFAULT_SHARD_TOKENS = 2**23
DECODE_TOKENS = 2**17
_SHARDS, _MANIFEST = "shards", "manifest.parquet"
_MANIFEST_SCHEMA = "shard long, shard_start long, tokens long"
_POSITIONS_PER_PAGE = 2**22


@dataclass(frozen=True)
class TokenShard:
    """A single shard file. Document k starts at ``offsets[k]``; documents with null ids precede all ``doc_ids``."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    distinct_ids: np.ndarray
    codes: AddressableCodes

    @classmethod
    def of(
        cls, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> "TokenShard":
        counts = np.bincount(ids)
        by_frequency = np.argsort(-counts, kind="stable").astype(TOKEN_ID_DTYPE)
        codes = AddressableCodes.encode(
            np.argsort(by_frequency).astype(TOKEN_ID_DTYPE)[ids]
        )
        return cls(
            doc_ids.astype("<i8"),
            offsets.astype("<i8"),
            by_frequency[: np.count_nonzero(counts)],
            codes,
        )

    @classmethod
    def from_buffer(cls, buffer) -> "TokenShard":
        """Create a zero-copy view of a shard file's bytes, reading only the header."""
        data = np.frombuffer(buffer, "u1")
        if data[:8].tobytes() != MAGIC:
            raise ValueError("This is not a token shard")
        header_size = 16 + 8 * int(data[8:16].view("<i8")[0])
        sizes = data[16:header_size].view("<i8")
        starts = header_size + counts_to_offsets(sizes + -sizes % 8)
        if starts[-1] > len(data):
            raise ValueError(
                f"The token shard is cut off after {len(data)} of {starts[-1]} bytes"
            )
        doc_ids, offsets, distinct_ids, *codes = (
            data[start : start + size] for start, size in zip(starts, sizes)
        )
        views = (
            doc_ids.view("<i8"),
            offsets.view("<i8"),
            distinct_ids.view(TOKEN_ID_DTYPE),
        )
        return cls(*views, AddressableCodes.from_sections(codes))

    def to_bytes(self) -> bytes:
        sections = [
            self.doc_ids,
            self.offsets,
            self.distinct_ids,
            *self.codes.sections(),
        ]
        header = np.array(
            [len(sections), *(section.nbytes for section in sections)], "<i8"
        )
        return b"".join(
            [
                MAGIC,
                *(
                    part.tobytes() + bytes(-part.nbytes % 8)
                    for part in (header, *sections)
                ),
            ]
        )

    def __len__(self) -> int:
        return int(self.offsets[-1])

    def tokens_at(self, positions) -> np.ndarray:
        """Return the token ids at the given zero-based positions in the shard, each in constant time."""
        positions = np.asarray(positions, np.int64)
        if positions.size and not 0 <= positions.min() <= positions.max() < len(self):
            raise IndexError(f"The shard has the places 0 to {len(self) - 1}")
        return self.distinct_ids[self.codes.at(positions)]

    def tokens_between(self, start: int, end: int) -> np.ndarray:
        if not 0 <= start <= end <= len(self):
            raise IndexError(f"The shard has the places 0 to {len(self) - 1}")
        return self.distinct_ids[self.codes.between(start, end)]


@dataclass(frozen=True)
class TokenFiles:
    """A folder of shards and their manifest, which is written last and serves as the commit marker."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        encoder: TokenEncoder,
        end_id: int,
        shard_tokens: int = DEFAULT_SHARD_TOKENS,
    ) -> "TokenFiles":
        """Write each row's token ids, followed by ``end_id``, to a new folder.

        A null or empty text produces only the end id. A shard ends with the document that fills it to ``shard_tokens``,
        so documents never span files. Rows with a null id come first. Duplicate ids and duplicate rows are all
        written, ordered by a hash of their text. Other columns are ignored, and empty input produces no shards.
        """
        if not 1 <= shard_tokens <= 2**28:
            raise ValueError(
                f"A shard must hold 1 to {2**28} tokens, not {shard_tokens}"
            )
        spark = docs.sparkSession
        sort_keys = [col("doc_id"), xxhash64("text")]
        limit_arrow_batch_size(spark)
        # Each worker deserializes a broadcast once, so an encoder stored in it keeps its word cache across tasks.
        encoder_cache = spark.sparkContext.broadcast({})
        encode = partial(
            _encode_shards,
            encoder=encoder,
            kept=encoder_cache,
            end_id=end_id,
            shard_tokens=shard_tokens,
        )
        sorted_docs = (
            select_id_and_text(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        shards = sorted_docs.mapInArrow(encode, "tokens long, content binary")
        numbered_shards = shards.selectExpr(
            "monotonically_increasing_id() AS shard", "tokens", "string(content)"
        )
        numbered_shards.write.partitionBy("shard", "tokens").text(
            f"{folder}/{_SHARDS}", compression="none"
        )

        token_files = cls(spark, folder)
        totals = running_totals(
            token_files._files().select("shard", "tokens"), [], ["shard"], ["tokens"]
        )
        manifest = totals.selectExpr(
            "shard", "tokens_running - tokens AS shard_start", "tokens"
        )
        manifest.write.parquet(f"{folder}/{_MANIFEST}")
        return token_files

    def manifest(self) -> DataFrame:
        """Return each file's ``shard`` number, token count (``tokens``) and offset in the stream (``shard_start``)."""
        if not files.is_committed(self.spark, f"{self.folder}/{_MANIFEST}"):
            raise FileNotFoundError(
                f"{self.folder} holds no complete set of token files"
            )
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/{_MANIFEST}"
        )

    def documents(self) -> DataFrame:
        """Read every document with its ``start`` in the stream, ``n_tokens``, and ``ids`` as 32-bit integers."""
        shard_starts = Lookup.of_few(self.manifest().drop("tokens"), ["shard"])
        limit_arrow_batch_size(self.spark)
        decoded = self._files().mapInArrow(
            _decode_shards, "shard long, doc_id long, offset long, ids binary"
        )
        return shard_starts.join(decoded, "inner").selectExpr(
            "doc_id",
            "shard_start + offset AS start",
            "octet_length(ids) DIV 4 AS n_tokens",
            "ids",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct stream ``position``, dropping null and out-of-range positions.

        Shards that contain no requested position are pruned, unless more than ``FEW_ROWS`` shards are needed.
        """
        first, last = (
            f"({bound}) DIV {_POSITIONS_PER_PAGE}"
            for bound in ("shard_start", "shard_start + tokens - 1")
        )
        shard_pages = self.manifest().selectExpr(
            f"explode(sequence({first}, {last})) AS page", "struct(*) AS file"
        )
        page_lookup = Lookup.of_few(
            shard_pages.groupBy("page").agg(collect_list("file").alias("files")),
            ["page"],
        )
        requested = positions.selectExpr(
            "bigint(position) AS position",
            f"position DIV {_POSITIONS_PER_PAGE} AS page",
        )
        containing_shard = "filter(files, file -> position - file.shard_start BETWEEN 0 AND file.tokens - 1)"
        matched = page_lookup.join(requested.distinct(), "inner").selectExpr(
            "position", f"inline({containing_shard})"
        )
        shard_positions = store(
            matched.groupBy("shard", "shard_start").agg(
                collect_list("position").alias("all")
            ),
            "positions",
        )

        shards = self._files()
        shard_ids = [
            row.shard for row in shard_positions.select("shard").take(FEW_ROWS + 1)
        ]
        if len(shard_ids) <= FEW_ROWS:
            shards = shards.filter(col("shard").isin(shard_ids))
        limit_arrow_batch_size(self.spark)
        return shards.join(shard_positions, "shard").mapInArrow(
            _lookup_tokens, "position long, token_id long"
        )

    def _files(self) -> DataFrame:
        """Load the shards. ``shard`` and ``tokens`` are partition columns, so selecting only those opens no files."""
        df = self.spark.read.format("binaryFile").load(f"{self.folder}/{_SHARDS}")
        partition_exprs = [
            f"bigint({name if name in df.columns else 'NULL'}) AS {name}"
            for name in ("shard", "tokens")
        ]
        return df.selectExpr(*partition_exprs, "content")


def _encode_shards(
    batches: Iterable[pa.RecordBatch],
    encoder: TokenEncoder,
    kept: Broadcast,
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    encoder = kept.value.setdefault("encoder", encoder)
    chunks = []
    remaining = shard_tokens
    for batch in split_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)), len(batch)
            )
            chunk_offsets = offsets[start : end + 1]
            doc_ids = np.array(batch["doc_id"][start:end].drop_null())
            chunks.append(
                (
                    doc_ids,
                    ids[chunk_offsets[0] : chunk_offsets[-1]],
                    np.diff(chunk_offsets),
                )
            )
            start = end
            remaining = remaining - (chunk_offsets[-1] - chunk_offsets[0])
            if remaining <= 0:
                yield _flush_shard(chunks)
                remaining = shard_tokens
    if chunks:
        yield _flush_shard(chunks)


def _flush_shard(chunks: list[tuple]) -> pa.RecordBatch:
    """Serialize the buffered documents as one shard and clear ``chunks``."""
    doc_ids, ids, sizes = map(np.concatenate, zip(*chunks))
    chunks.clear()
    content = TokenShard.of(doc_ids, ids, counts_to_offsets(sizes)).to_bytes()
    return pa.record_batch({"tokens": [len(ids)], "content": [content]})


def _decode_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_id, content in zip(batch["shard"].to_pylist(), batch["content"]):
            shard = TokenShard.from_buffer(content.as_buffer())
            offsets = shard.offsets
            n_docs = len(shard.offsets) - 1
            doc_ids = pa.concat_arrays(
                [
                    pa.nulls(n_docs - len(shard.doc_ids), pa.int64()),
                    pa.array(shard.doc_ids),
                ]
            )
            boundaries = [
                *np.flatnonzero(
                    np.diff(offsets[:-1] // DECODE_TOKENS, prepend=-1)
                ).tolist(),
                n_docs,
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                chunk_offsets = offsets[start : end + 1]
                yield pa.record_batch(
                    {
                        "shard": np.full(end - start, shard_id),
                        "doc_id": doc_ids[start:end],
                        "offset": chunk_offsets[:-1],
                        "ids": to_binary(
                            shard.tokens_between(chunk_offsets[0], chunk_offsets[-1]),
                            chunk_offsets - chunk_offsets[0],
                        ),
                    }
                )


def _lookup_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_start, positions, content in zip(
            batch["shard_start"].to_pylist(), batch["all"], batch["content"]
        ):
            ids = TokenShard.from_buffer(content.as_buffer()).tokens_at(
                positions.values.to_numpy() - shard_start
            )
            yield pa.record_batch(
                {"position": positions.values, "token_id": ids.astype(np.int64)}
            )
