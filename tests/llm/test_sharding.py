"""Tests for Hilbert sharding: the curve, row and byte balancing, stored rows and file pruning."""

import random
import zlib
from collections import Counter
from itertools import groupby, pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mainsight.llm import ordering, queries, sharding
from mainsight.llm.corpus import SCHEMAS
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, with_conflicting_columns

DIMENSIONS = ("lang", "source", "n_chars")


@pytest.fixture(scope="module")
def skewed(spark):
    """Build skewed documents where half of the rows have the same value in every dimension."""
    rng = random.Random(4)
    uniform_keys = [
        (rng.choice(["de", "en", None]), f"s{rng.randrange(9)}", n) for n in range(250)
    ]
    keys = uniform_keys + [("en", "hot", 5)] * 253
    rows = [(n, "é" * rng.randrange(200), *key) for n, key in enumerate(keys)]
    return make_df(spark, SCHEMAS["documents"], rows).checkpoint()


@pytest.mark.parametrize("n_axes, bits", [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, n_axes, bits):
    axis_names = "abcd"[:n_axes]
    grid_df = make_df(
        spark,
        ", ".join(f"{n} int" for n in axis_names),
        product(range(2**bits), repeat=n_axes),
    )
    indexed_df = sharding.with_hilbert_index(
        grid_df, {f"axis_{n}": col(n) for n in axis_names}, bits
    )
    points = collect_sorted_rows(indexed_df, "curve", *axis_names)

    assert [index for index, *_ in points] == list(range(2 ** (bits * n_axes)))
    assert all(
        sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1 for a, b in pairwise(points)
    )


def test_shards_are_balanced_hilbert_ranges_regardless_of_partitioning(
    skewed, tmp_path, plans
):
    with plans.recording() as all_plans:
        sharded_df = sharding.write_shards(
            skewed, str(tmp_path / "a"), DIMENSIONS, 8, file_bytes=3000
        )
    resharded_df = sharding.write_shards(
        skewed.repartition(5), str(tmp_path / "b"), DIMENSIONS, 8
    )
    rows = collect_sorted_rows(sharded_df, "shard", "slot", "curve", "doc_id")

    assert rows == collect_sorted_rows(resharded_df, "shard", "slot", "curve", "doc_id")
    assert [row[2] for row in rows] == sorted(row[2] for row in rows)
    for _, shard_rows in groupby(rows, lambda row: row[0]):
        assert [row[1] for row in shard_rows] in (list(range(62)), list(range(63)))
    assert not any(name in str(all_plans) for name in ("Python", "InArrow", "InPandas"))
    assert [plan.count("Exchange") for plan in all_plans if "row_number" in plan] == [1]


def test_byte_balanced_shards_are_within_one_document_of_mean_size(skewed, tmp_path):
    sharded_df = sharding.write_shards(
        skewed, str(tmp_path / "shards"), ["n_chars"], 5, "bytes"
    )
    sizes = [
        size
        for _, size in sharded_df.groupBy("shard")
        .agg(F.sum(sharding.text_size()))
        .collect()
    ]
    assert len(sizes) == 5 and all(abs(size - sum(sizes) / 5) <= 400 for size in sizes)


def test_range_filter_on_either_dimension_prunes_files(spark, tmp_path):
    rows = [
        (32 * x + y, "text", None, f"s{x:02}", y)
        for x, y in product(range(32), repeat=2)
    ]
    docs = make_df(spark, SCHEMAS["documents"], rows).checkpoint()
    path = str(tmp_path / "shards")
    sharding.write_shards(docs, path, ["source", "n_chars"], 16)

    for column, bounds in {"source": ("s08", "s15"), "n_chars": (24, 40)}.items():
        filtered_df = sharding.read_shards(spark, path, {column: bounds})
        assert collect_sorted_rows(filtered_df, *docs.columns) == collect_sorted_rows(
            docs.where(col(column).between(*bounds))
        )
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.selectedPartitions().totalNumberOfFiles() == 4


def test_edge_case_rows_are_stored_unchanged(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, None),
        *[(7, "copy", "en", "", -1)] * 3,
    ]
    docs = with_conflicting_columns(
        make_df(spark, SCHEMAS["documents"], rows), "curve", "shard", "axis_0"
    )
    sharded_df = sharding.write_shards(docs, str(tmp_path / "shards"), ["lang"], 4)
    preserved_cols = [
        f"`{name}`" for name in docs.drop("curve", "shard", "run").columns
    ]

    assert collect_sorted_rows(sharded_df, *preserved_cols) == collect_sorted_rows(
        docs, *preserved_cols
    )
    assert len(set(collect_sorted_rows(sharded_df, "shard", "slot"))) == len(rows)


def test_empty_input_writes_readable_empty_dataset(spark, tmp_path):
    path = str(tmp_path / "shards")
    assert (
        sharding.write_shards(documents(spark, []), path, ["lang"], 8).collect() == []
    )
    assert sharding.read_shards(spark, path, {"lang": ("a", "z")}).collect() == []


def test_run_size_grows_to_respect_max_runs(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_RUNS", 4)
    df = spark.range(99)
    runs = ordering.KeyOrder(df, col("id")).runs(size=1)
    result_df = df.withColumn("run", runs.number_of(col("id")))
    assert collect_sorted_rows(result_df) == [(i, i // 25) for i in range(99)]


def test_sample_corpus_round_trips_through_eight_equal_shards(samples, sample_texts):
    sharded_df = queries.hilbert_shards(samples.spark, samples.location)
    contents = ((doc_id, text.encode()) for doc_id, text in sample_texts.items())

    assert Counter(collect_sorted_rows(sharded_df, "shard")) == {
        (shard,): 125 for shard in range(8)
    }
    assert collect_sorted_rows(sharded_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    ]
