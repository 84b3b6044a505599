"""Build training sequences from raw documents: filter, deduplicate and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory. The
quality and toxicity classifiers are trained on the labelled documents in that directory.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from mainsight.llm.corpus import Corpus
from mainsight.llm.near_duplicates import drop_near_duplicates
from mainsight.llm.packing import pack_documents
from mainsight.llm.quality import learn_quality_rules, with_quality
from mainsight.llm.queries import END_OF_DOCUMENT_ID, WORD_VOCABULARY
from mainsight.llm.toxicity import fit_toxicity, with_toxicity
from mainsight.llm.vocabulary import vocabulary_path
from mainsight.session import build_session
from mainsight.sources.journal import Journal
from mainsight.sources.store import Store


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep documents that pass all fixed and learned quality rules. Drop null and empty texts."""
    corpus = Corpus(spark, input_dir)
    rules = learn_quality_rules(corpus.documents, corpus.labels)
    return with_quality(_pack_rows_as_struct(docs), rules).where("kept").select("row.*")


def keep_non_toxic(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep documents classified as non-toxic. Null and empty texts count as non-toxic."""
    corpus = Corpus(spark, input_dir)
    model = fit_toxicity(corpus.documents, corpus.labels)
    return (
        with_toxicity(_pack_rows_as_struct(docs), model)
        .where("predicted = 0")
        .select("row.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% overlap of 5-word shingles)."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the segments with token ids."""
    return pack_documents(docs, vocabulary_path(WORD_VOCABULARY), END_OF_DOCUMENT_ID)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, each reading the previous stage's persisted output.

    Results are written to `output`, which defaults to a new directory under `spark.checkpoint.dir`.
    Rerunning with the same `output` resumes after the last completed stage.
    """
    store = Store(spark, output) if output else Store.scratch(spark)
    journal = Journal(spark, store.path("_stages"))
    if journal.latest().get("input", input_dir) != input_dir:
        raise ValueError(f"{output} holds the results of another input")
    docs = Corpus(spark, input_dir).documents
    for name, stage in STAGES:
        if not journal.position(name):
            store.write(name, stage(spark, docs, input_dir))
            journal.append(name, input=input_dir)
        docs = store.read(name)
    return docs


def _pack_rows_as_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct next to `text`, so added columns cannot overwrite input columns."""
    return docs.select(struct("*").alias("row"), "text")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder of the tables `documents` and `labels`")
    parser.add_argument("output", help="folder for each stage's result")
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output)
