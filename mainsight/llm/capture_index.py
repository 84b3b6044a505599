"""A two-level index from URL keys to record locations in archive files.

CDXJ index lines are sorted and split into compressed blocks. Each task writes one part, along with
a sparse index (its `directory`) of the first key in each block. A lookup is routed to the parts
with an overlapping key range, searches their sparse indexes, and reads only the blocks it needs.
A task therefore holds at most one sparse index at a time, and captures of a hot URL are
distributed across parts like any others.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import batched, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit

from mainsight.llm.batches import BoundedCache, iter_rows
from mainsight.llm.expressions import bisect
from mainsight.llm.members import GzipMemberStore
from mainsight.sources.workspace import ship_package, snapshot

LINES_PER_BLOCK = 1000

_PARTS_SCHEMA = "first_key string, last_key string, blocks string, directory string, directory_bytes long"


def write_index(
    entries: DataFrame, index_dir: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Write an index of `key`, `timestamp` and `capture` (a struct) rows to a new directory."""
    ship_package(entries.sparkSession)
    store = GzipMemberStore(entries.sparkSession, index_dir)

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_ranges = []

        def iter_blocks() -> Iterator[bytes]:
            for lines in batched(
                (line for (line,) in iter_rows(batches)), lines_per_block
            ):
                key_ranges.append(
                    [line.partition(" ")[0] for line in (lines[0], lines[-1])]
                )
                yield "".join(f"{line}\n" for line in lines).encode()

        blocks_file, offsets = store.write(iter_blocks(), ".cdxj.gz")
        if key_ranges:
            block_index = [
                (key, a, b - a)
                for (key, _), (a, b) in zip(key_ranges, pairwise(offsets))
            ]
            index_file, (_, size) = store.write(
                [json.dumps(block_index).encode()], ".directory.gz"
            )
            part = (key_ranges[0][0], key_ranges[-1][1], blocks_file, index_file, size)
            yield pa.record_batch(
                [[value] for value in part], _PARTS_SCHEMA.split()[::2]
            )

    # Materialize first: range partitioning samples its input, which would compute the lines twice.
    lines = snapshot(
        entries.selectExpr("concat_ws(' ', key, timestamp, to_json(capture)) AS line")
    )
    sorted_lines = lines.repartitionByRange("line").sortWithinPartitions("line")
    sorted_lines.mapInArrow(write_part, _PARTS_SCHEMA).write.parquet(
        f"{index_dir}/parts"
    )


def search_index(
    spark: SparkSession, index_dir: str, ranges: DataFrame, schema: str
) -> DataFrame:
    """Return captures with a key between `low` and `high` inclusive, parsed using `schema`.

    Ranges are deduplicated. Only part metadata (one row per write task) is collected to the driver.
    """
    ship_package(spark)
    store = GzipMemberStore(spark, index_dir)
    parts = sorted(
        spark.read.schema(_PARTS_SCHEMA).parquet(f"{index_dir}/parts").collect()
    )
    first_keys, last_keys = (
        from_json(lit(json.dumps([part[name] for part in parts])), "array<string>")
        for name in ("first_key", "last_key")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_cache = BoundedCache(
            lambda p: json.loads(store.read(p.directory, 0, p.directory_bytes)), 1
        )
        block_cache = BoundedCache(
            lambda location: store.read(*location).decode().split("\n")[:-1], 4
        )

        def scan_range(part_id: int, low: str, high: str) -> Iterator[str]:
            block_index = index_cache[parts[part_id]]
            start = max(
                bisect_left(block_index, low, key=lambda block: block[0]) - 1, 0
            )
            end = bisect_right(block_index, high, key=lambda block: block[0])
            for _, offset, length in block_index[start:end]:
                lines = block_cache[parts[part_id].blocks, offset, length]
                # A space follows each key and "!" sorts right after it, so `high` is inclusive.
                for line in lines[
                    bisect_left(lines, low) : bisect_left(lines, f"{high}!")
                ]:
                    yield line.split(" ", 2)[2]

        for hits in batched(
            (hit for row in iter_rows(batches) for hit in scan_range(*row)), 10_000
        ):
            yield pa.record_batch([list(hits)], ["capture"])

    lookups = (
        ranges.select("low", "high")
        .distinct()
        .withColumn(
            "start", bisect(last_keys, lambda key: key < col("low"), len(parts))
        )
        .withColumn(
            "end", bisect(first_keys, lambda key: key <= col("high"), len(parts))
        )
        .selectExpr(
            "explode(if(start < end, sequence(start, end - 1), null)) AS part",
            "low",
            "high",
        )
    )
    sorted_lookups = lookups.hint("rebalance", "part").sortWithinPartitions(
        "part", "low"
    )
    captures = sorted_lookups.mapInArrow(search_partition, "capture string")
    return captures.select(inline(array(from_json("capture", schema))))
