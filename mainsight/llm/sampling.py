"""Bounded stratified sampling of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, xxhash64


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the document `text` and boolean `label` for at most `max_rows` rows of `labels`.

    Classes 0 and 1 each get up to half of the rows, so the minority class stays represented.
    Sampling is deterministic, based on a hash of `doc_id`. Label rows are deduplicated, and those
    with a null id, any other label value or no matching document are dropped.
    """
    valid_labels = labels.where(col(label_col).isin(0, 1) & isnotnull("doc_id"))
    valid_labels = valid_labels.select(
        "doc_id", (col(label_col) == 1).alias("label")
    ).distinct()
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    id_hash = xxhash64("doc_id")

    def sample_class(label: bool) -> DataFrame:
        # Prefilter to about twice the target size so that each task does not send a full top-k.
        is_candidate = id_hash / 2.0**64 + 0.5 <= (max_rows + 100) / class_counts.get(
            label, 1
        )
        return (
            valid_labels.where((col("label") == label) & is_candidate)
            .orderBy(id_hash)
            .limit(max_rows // 2)
        )

    sampled_labels = broadcast(sample_class(False).union(sample_class(True)))
    return docs.select("doc_id", "text").join(sampled_labels, "doc_id").drop("doc_id")
