"""Near-duplicate clustering using MinHash LSH, b-bit estimates and exact Jaccard verification.

No step compares all pairs in a group. Millions of copies and close variants of one text cost one
comparison each; only more distant variants are compared with documents that share a rare shingle.

1. Deduplicate documents with identical shingle sets.
2. Pair the members of each LSH bucket with its leader, the member with the most collisions overall.
3. Drop candidate pairs whose b-bit estimate is too low, and verify the rest on full shingle sets.
4. A bucket is resolved if all its members are assigned to the same leader. In other buckets, two
   members may match each other without matching the leader. Prefix filtering (Xiao et al., 2008)
   finds every such candidate pair with different leaders, and those pairs are verified as well.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    first,
    size,
    sort_array,
    struct,
)

from mainsight.functions.columns import exprs
from mainsight.llm.components import find_connected_components
from mainsight.llm.minhash import MinHash
from mainsight.operators.joins import salted_join
from mainsight.sources.workspace import snapshot

_PAIR_KEYS = ["doc_id", "other_id"]


@dataclass(frozen=True)
class _IntermediateStore:
    """Materialises tables smaller than the corpus, capping the file count at its task count."""

    n_tasks: int

    def __call__(self, rows: DataFrame) -> DataFrame:
        return snapshot(rows.coalesce(self.n_tasks))


def near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    Two documents share an edge if their similarity is at or above the threshold. `component_id` is
    the minimum id in the connected component, and the document with that id is kept. A text with no
    words has no edges. Rows with the same id count as one document with the edges of all their
    texts. A row with a null id is never compared, has a null component and is kept. Other columns
    are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = snapshot(minhash.with_sketch(texts).drop("text"))
    n_tasks = max(
        len(sketches.inputFiles()), docs.sparkSession.sparkContext.defaultParallelism
    )
    store = _IntermediateStore(n_tasks)
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sketches = store(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("n_rows"),
            *(first(name).alias(name) for name in ("signature", "bands")),
        )
    )
    canonical_ids = distinct_sketches.where("n_rows > 1").selectExpr(
        "digest", "doc_id AS other_id"
    )
    exact_edges = salted_join(
        valid_sketches, canonical_ids, ["digest"], "doc_id", counts=distinct_sketches
    ).select(_PAIR_KEYS)
    roots = find_connected_components(
        _build_similarity_edges(texts, distinct_sketches, minhash, store).union(
            exact_edges
        ),
        n_tasks,
    )
    return sketches.join(
        _with_shuffle_hint(roots.toDF("doc_id", "root")), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `near_duplicates` marks as kept, with all their columns.

    Rows with the same id are deduplicated to the one whose text sorts first.
    """
    duplicate_ids = near_duplicates(docs, minhash).where("NOT kept").select("doc_id")
    keyed_docs = docs.where("doc_id IS NOT NULL").select(
        "doc_id", struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    ranked_docs = keyed_docs.join(
        _with_shuffle_hint(duplicate_ids), "doc_id", "left_anti"
    ).withColumn("number", row_number)
    return (
        ranked_docs.where("number = 1")
        .select("row.*")
        .union(docs.where("doc_id IS NULL"))
    )


def _build_similarity_edges(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash, store: _IntermediateStore
) -> DataFrame:
    """Build enough edges between distinct shingle sets to preserve the connected components."""
    members, buckets = _find_colliding_buckets(sketches, store)
    candidate_docs = texts.join(
        _with_shuffle_hint(members), "doc_id", "left_semi"
    ).distinct()
    # Coalesce before the Python step, or each partition would hold its buffers until the task ends.
    shingle_sets = snapshot(
        minhash.with_shingles(candidate_docs.coalesce(store.n_tasks)).drop("text")
    )
    leader_candidates = (
        salted_join(members, buckets, ["band"], "doc_id", counts=buckets)
        .where("doc_id != leader.doc_id")
        .where(
            minhash.estimate("signature", "leader.signature") >= minhash.least_estimate
        )
        .selectExpr("doc_id", "leader.doc_id AS other_id", "leader.rank")
    )
    leader_edges = store(
        _verify_pairs(leader_candidates, shingle_sets, minhash.percent, store)
    )
    unresolved_sets = store(
        shingle_sets.join(
            _with_shuffle_hint(_find_unresolved_docs(members, buckets, leader_edges)),
            "doc_id",
        )
    )
    prefix_candidates = _generate_candidate_pairs(
        unresolved_sets, minhash.percent, store
    )
    prefix_edges = _verify_pairs(
        prefix_candidates, unresolved_sets, minhash.percent, store
    )
    return leader_edges.select(_PAIR_KEYS).union(prefix_edges)


def _find_colliding_buckets(
    sketches: DataFrame, store: _IntermediateStore
) -> tuple[DataFrame, DataFrame]:
    """Return the members of multi-document LSH buckets, and each such bucket's size and leader.

    More collisions give a lower `rank`, so the original of many variants becomes the leader.
    """
    doc_bands = sketches.select("doc_id", explode("bands").alias("band"))
    bucket_sizes = store(
        doc_bands.groupBy("band").agg(count("*").alias("n_rows")).where("n_rows > 1")
    )
    members = store(
        salted_join(doc_bands, bucket_sizes, ["band"], "doc_id", counts=bucket_sizes)
        .withColumn("rank", -F.sum("n_rows").over(Window.partitionBy("doc_id")))
        .join(_with_shuffle_hint(sketches.select("doc_id", "signature")), "doc_id")
        .drop("n_rows")
    )
    leader = F.min(struct("rank", "doc_id", "signature")).alias("leader")
    return members, store(
        members.groupBy("band").agg(leader, count("*").alias("n_rows"))
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int, store: _IntermediateStore
) -> DataFrame:
    """Return the distinct pairs whose exact Jaccard similarity meets the threshold.

    The join on `other_id` is salted because a leader can be a hot key.
    """
    pairs = store(pairs.distinct())
    doc_shingles = shingle_sets.select("doc_id", "shingles")
    counts = pairs.groupBy("other_id").agg(count("*").alias("n_rows"))
    with_left_set = pairs.join(_with_shuffle_hint(doc_shingles), "doc_id")
    with_both_sets = salted_join(
        with_left_set,
        doc_shingles.toDF("other_id", "others"),
        ["other_id"],
        "doc_id",
        counts=counts,
    )
    intersection_size = "bigint(size(array_intersect(shingles, others)))"
    total_size = "(bigint(size(shingles)) + size(others))"
    return with_both_sets.where(
        f"{100 + percent} * {intersection_size} >= {percent} * {total_size}"
    ).select(pairs.columns)


def _find_unresolved_docs(
    members: DataFrame, buckets: DataFrame, leader_edges: DataFrame
) -> DataFrame:
    """Return documents in buckets with an unchecked pair, with their best leader as `follows`."""
    best_leaders = leader_edges.groupBy("doc_id").agg(
        expr("min((rank, other_id)).other_id AS follows")
    )
    assignments = members.join(
        _with_shuffle_hint(best_leaders), "doc_id", "left"
    ).selectExpr("doc_id", "band", "nvl(follows, doc_id) AS follows")
    is_unresolved = expr("count(*) > 2 AND min(follows) < max(follows) AS is_open")
    unresolved_buckets = assignments.groupBy("band").agg(is_unresolved).where("is_open")
    unresolved_members = salted_join(
        assignments, unresolved_buckets, ["band"], "doc_id", "left_semi", buckets
    )
    return unresolved_members.groupBy("doc_id").agg(F.min("follows").alias("follows"))


def _get_prefix_shingles(
    shingle_sets: DataFrame, percent: int, store: _IntermediateStore
) -> DataFrame:
    """Return each set's prefix: the shingles that could be its first match with a similar set.

    With shingles sorted by ascending document frequency, two sets can only overlap from their first
    common shingle onwards. That shingle must therefore be near the start, and its position limits
    the size of the other set (`reach`). Frequent passages sort last and generate no candidates.
    """
    doc_struct = expr(
        "struct(doc_id, follows, bigint(size(shingles)) AS size, hash(shingles))"
    )
    exploded_shingles = shingle_sets.withColumn("owner", doc_struct).select(
        "owner", explode("shingles").alias("shingle")
    )
    counts = exploded_shingles.groupBy("shingle").agg(count("*").alias("n_rows"))
    counts = store(counts.where("n_rows > 1"))
    sorted_shingles = array_distinct(
        sort_array(expr("collect_list((n_rows, shingle))")).shingle
    )
    return store(
        salted_join(exploded_shingles, counts, ["shingle"], "owner", counts=counts)
        .groupBy("owner")
        .agg(
            sorted_shingles.alias("shared"),
            size(sorted_shingles).cast("long").alias("n_shared"),
        )
        .selectExpr("owner.*", "n_shared", "posexplode(shared) AS (place, shingle)")
        .where(f"100 * (n_shared - place) >= {percent} * size")
        .withColumn(
            "reach", expr(f"{100 + percent} * (n_shared - place) div {percent} - size")
        )
        .select("shingle", "doc_id", "follows", "size", "reach")
    )


def _generate_candidate_pairs(
    shingle_sets: DataFrame, percent: int, store: _IntermediateStore
) -> DataFrame:
    """Return all potentially similar pairs with different leaders, with few false positives."""
    prefixes = _get_prefix_shingles(shingle_sets, percent, store)
    multi_leader_shingles = store(
        prefixes.groupBy("shingle", "follows")
        .agg(*exprs("count(*) AS n_rows", "min(size) AS least_size"))
        .groupBy("shingle")
        .agg(
            *exprs(
                "max((n_rows, follows)).follows AS most_follow",
                "min(least_size) AS least_size",
                "sum(n_rows) AS n_rows",
                "count(*) AS n_leaders",
            )
        )
        .where("n_leaders > 1")
    )
    candidates = salted_join(prefixes, multi_leader_shingles, ["shingle"], "doc_id")
    candidates = store(candidates.where("reach >= least_size"))
    # Exclude each shingle's largest leader group from the probes to avoid joining it with itself.
    probes = candidates.where("follows != most_follow").select(
        "shingle", struct("doc_id", "follows", "size", "reach").alias("other")
    )
    return (
        salted_join(
            candidates, probes, ["shingle"], "doc_id", counts=multi_leader_shingles
        )
        .where("size <= other.reach AND other.size <= reach")
        .where("follows = most_follow OR follows < other.follows")
        .selectExpr("doc_id", "other.doc_id AS other_id")
    )


def _with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join.

    Every table here grows with the corpus, so none should be auto-broadcast based on file size.
    """
    return df.hint("merge")
