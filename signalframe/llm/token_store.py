"""Raw token-id files with a minimal perfect hash index for access by document key.

A store is a folder with these files, all numbers little-endian:

- ``SHARD.ids``: the token ids of a range of documents in ascending key order, with no metadata, so
  a trainer can memory-map it. ``SHARD.keys`` lists the document keys as 64-bit integers.
- ``PART.index``: for the keys in this index partition, the byte size of a serialized perfect hash
  function, the function itself, and one ``INDEX_ENTRY_DTYPE`` record per slot.
- ``manifest.json``: the id type and the names of shards and index partitions. It is written last.

A lookup reads one hash function, one index entry and one byte range of a shard, regardless of store
size. Each task attempt writes to a unique file name and the manifest lists only the attempts that
Spark accepted, so a lost executor leaves orphaned files but never corrupts the store.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from signalframe.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)
from signalframe.llm.documents import doc_id, valid_utf8_text
from signalframe.llm.perfect_hash import PerfectHash
from signalframe.llm.shuffles import repartition_by_group, compute_group_count, saved
from signalframe.llm.tasks import map_batches, cache_per_worker, slice_batches
from signalframe.llm.tokenizing import DocumentTokenizer, Encoder
from signalframe.session import get_shuffle_partitions
from signalframe.sources.folders import SharedPath

MANIFEST_FILE = "manifest.json"
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("offset", "<i8"), ("length", "<i4"), ("shard", "<i4")]
)
HEADER_BYTES = 8

KEYS_PER_PART = 500_000
KEYS_PER_READ = 100_000
IDS_PER_READ = 1_000_000

_LOCATIONS_SCHEMA = "doc_id bigint, offset bigint, length int, shard int"


class Shard(NamedTuple):
    name: str
    start: int


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store. Empty shards and index partitions are ``None``."""

    folder: str
    id_type: str
    shards: list[Shard | None]
    parts: list[str | None]

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open the store at ``folder``, an absolute path or a URI that Arrow supports."""
        with _open_input(folder, MANIFEST_FILE) as file:
            manifest = json.loads(file.read())
        shards = [shard and Shard(*shard) for shard in manifest["shards"]]
        return cls(folder, manifest["id_type"], shards, manifest["parts"])

    def get(self, key: int) -> np.ndarray | None:
        """Return a document's token ids, or ``None`` if not found. Does not require Spark."""
        keys = np.array([key], np.int64)
        _, entries = self._locate(int(_fingerprints(keys)[0]) % len(self.parts), keys)
        if not len(entries):
            return None
        return self._read_ids(
            *(int(entries[name][0]) for name in ("shard", "offset", "length"))
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        get_store = cache_per_worker(spark, lambda: self)

        def read_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard_ids = chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            )
            for shard in filter(
                None, (get_store().shards[shard_id] for shard_id in shard_ids)
            ):
                with _open_input(get_store().folder, f"{shard.name}.keys") as file:
                    while data := file.read(8 * KEYS_PER_READ):
                        yield pa.record_batch({"doc_id": np.frombuffer(data, "<i8")})

        return spark.range(len(self.shards)).mapInArrow(read_keys, "doc_id bigint")

    def fetch(self, doc_ids: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for each stored document in ``doc_ids``.

        ``start`` is the global token offset: the total token count of all documents with a smaller
        key. Requested keys are deduplicated; null and unknown keys produce no row.
        """
        spark = doc_ids.sparkSession
        get_store = cache_per_worker(spark, lambda: self)

        def lookup_locations(group_key: tuple, keys: pa.Table) -> pa.Table:
            found_keys, entries = get_store()._locate(
                group_key[0].as_py(), keys["doc_id"].to_numpy()
            )
            return pa.table(
                {
                    "doc_id": found_keys,
                    **{name: entries[name] for name in INDEX_ENTRY_DTYPE.names[1:]},
                }
            )

        def read_documents(group_key: tuple, locations: pa.Table) -> pa.Table:
            shard_id = group_key[0].as_py()
            offsets = locations["offset"].to_numpy()
            lengths = locations["length"].to_numpy()
            min_offset = int(offsets.min())
            chunk = get_store()._read_ids(
                shard_id, min_offset, int((offsets + lengths).max()) - min_offset
            )
            ids = chunk[concat_ranges(offsets - min_offset, lengths)].astype(np.int32)
            columns = {"start": get_store().shards[shard_id].start + offsets}
            columns["ids"] = to_list_array(ids, lengths_to_offsets(lengths))
            return pa.table({"doc_id": locations["doc_id"], **columns})

        keys = _with_index_part(
            doc_ids.select(doc_id()).dropna().distinct(), len(self.parts)
        )
        return (
            repartition_by_group(keys, "part")
            .groupBy("part")
            .applyInArrow(lookup_locations, _LOCATIONS_SCHEMA)
            .withColumn("stretch", floor(col("offset") / IDS_PER_READ))
            .repartition(get_shuffle_partitions(spark), "shard", "stretch")
            .groupBy("shard", "stretch")
            .applyInArrow(read_documents, "doc_id bigint, start bigint, ids array<int>")
        )

    def _locate(self, part_id: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in an index partition and return the matching keys and their entries."""
        if self.parts[part_id] is None:
            return keys[:0], np.empty(0, INDEX_ENTRY_DTYPE)
        fingerprints = _fingerprints(keys)
        with _open_input(self.folder, f"{self.parts[part_id]}.index") as file:
            hash_size = int.from_bytes(file.read(HEADER_BYTES), "little")
            perfect_hash = PerfectHash.from_bytes(file.read(hash_size))
            slots = perfect_hash.slots(fingerprints.view(np.uint64)).clip(0)
            min_slot = int(slots.min())
            count = int(np.ptp(slots)) + 1
            file.seek(HEADER_BYTES + hash_size + min_slot * INDEX_ENTRY_DTYPE.itemsize)
            entries = np.frombuffer(
                file.read(count * INDEX_ENTRY_DTYPE.itemsize), INDEX_ENTRY_DTYPE
            )[slots - min_slot]
        is_stored = entries["fingerprint"] == fingerprints
        return keys[is_stored], entries[is_stored]

    def _read_ids(self, shard_id: int, offset: int, length: int) -> np.ndarray:
        item_size = np.dtype(self.id_type).itemsize
        with _open_input(self.folder, f"{self.shards[shard_id].name}.ids") as file:
            return np.frombuffer(
                file.read_at(length * item_size, offset * item_size),
                self.id_type,
                length,
            )


def write_token_store(
    docs: DataFrame, tokenizer: DocumentTokenizer, folder: str
) -> TokenStore:
    """Tokenize every document into a new store in ``folder``, which must be missing or empty.

    Null text is treated as empty and stores only the end token id. Rows with a null ``doc_id`` are
    dropped; duplicates of a ``doc_id`` keep the first text in binary order. Other columns are
    ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    output_path = SharedPath(spark, str(folder)).qualified()
    if output_path.exists() and output_path.names():
        raise FileExistsError(f"{output_path} is not empty")
    output_path.make_folder()
    folder, get_encoder = str(output_path), cache_per_worker(spark, tokenizer.start)

    sorted_docs = (
        docs.select(doc_id(), valid_utf8_text().alias("text"))
        .filter(col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    schema = f"{_LOCATIONS_SCHEMA}, name string"
    locations = saved(
        map_batches(
            sorted_docs,
            lambda batches: _write_shard(batches, get_encoder, folder),
            schema,
        )
    )
    shard_stats = (
        locations.groupBy("shard", "name").agg(F.sum("length"), F.count("*")).collect()
    )
    shards, start = {}, 0
    for shard_id, name, token_count, _ in sorted(shard_stats):
        shards[shard_id] = Shard(name, start)
        start += token_count

    part_count = compute_group_count(
        spark, sum(key_count for *_, key_count in shard_stats), KEYS_PER_PART
    )
    parts = dict(
        repartition_by_group(
            _with_index_part(locations.drop("name"), part_count), "part"
        )
        .groupBy("part")
        .applyInArrow(
            lambda table: _write_index_part(table, folder), "part int, name string"
        )
        .collect()
    )
    store = TokenStore(
        folder,
        tokenizer.id_type,
        [shards.get(shard_id) for shard_id in range(max(shards, default=-1) + 1)],
        [parts.get(part_id) for part_id in range(part_count)],
    )
    manifest = {
        name: value for name, value in asdict(store).items() if name != "folder"
    }
    (output_path / MANIFEST_FILE).create(json.dumps(manifest))
    return store


def _write_shard(
    batches: Iterator[pa.RecordBatch], get_encoder: Callable[[], Encoder], folder: str
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a sorted partition, write it as a shard and yield each document's location."""
    shard_id = TaskContext.get().partitionId()
    name = _unique_file_name("shard", shard_id)
    tokens_written = 0
    last_key = None
    with _open_output(folder, f"{name}.ids") as id_file, _open_output(
        folder, f"{name}.keys"
    ) as key_file:
        for batch in slice_batches(batches, "text"):
            keys = batch["doc_id"].to_numpy()
            is_new = is_run_start(keys) & (keys != last_key)
            ids, offsets = get_encoder()(batch["text"].filter(is_new))
            last_key, keys = keys[-1], keys[is_new]
            id_file.write(ids.tobytes())
            key_file.write(keys.astype("<i8").tobytes())
            yield pa.record_batch(
                {
                    "doc_id": keys,
                    "offset": tokens_written + offsets[:-1],
                    "length": np.diff(offsets).astype(np.int32),
                    "shard": np.full(len(keys), shard_id, np.int32),
                    "name": pa.repeat(name, len(keys)),
                }
            )
            tokens_written += len(ids)


def _write_index_part(locations: pa.Table, folder: str) -> pa.Table:
    fingerprints = _fingerprints(locations["doc_id"].to_numpy())
    perfect_hash = PerfectHash.build(fingerprints.view(np.uint64))
    slots = perfect_hash.slots(fingerprints.view(np.uint64))
    entries = np.empty(len(slots), INDEX_ENTRY_DTYPE)
    entries["fingerprint"][slots] = fingerprints
    for column in INDEX_ENTRY_DTYPE.names[1:]:
        entries[column][slots] = locations[column].to_numpy()
    name = _unique_file_name("keys", locations["part"][0].as_py())
    hash_bytes = perfect_hash.to_bytes()
    with _open_output(folder, f"{name}.index") as file:
        file.write(
            len(hash_bytes).to_bytes(HEADER_BYTES, "little")
            + hash_bytes
            + entries.tobytes()
        )
    return pa.table({"part": locations["part"][:1], "name": [name]})


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    """Compute collision-free fingerprints, so lookups never return a false positive."""
    return mix64(keys).view(np.int64)


def _with_index_part(df: DataFrame, part_count: int) -> DataFrame:
    def add_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part_ids = _fingerprints(batch["doc_id"].to_numpy()) % part_count
            yield batch.append_column("part", pa.array(part_ids, pa.int32()))

    return df.mapInArrow(add_part, f"{df.schema.toDDL()}, part int")


def _unique_file_name(prefix: str, index: int) -> str:
    return f"{prefix}-{index:06d}-{uuid.uuid4().hex[:12]}"


def _open_input(folder: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(folder)
    return fs.open_input_file(f"{path}/{name}")


def _open_output(folder: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(folder)
    return fs.open_output_stream(f"{path}/{name}")


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path. Spark's URIs are unescaped; Arrow needs percent-encoding."""
    return FileSystem.from_uri(
        folder if folder.startswith("/") else quote(folder, safe=":/@")
    )
