"""Schemas and readers for the corpus input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


@dataclass(frozen=True)
class Corpus:
    """Reader for tables stored under `location` as `<name>.parquet` files or directories."""

    spark: SparkSession
    location: str

    def table(self, name: str) -> DataFrame:
        """Read a table using its schema from `SCHEMAS`."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.location}/{name}.parquet"
        )

    @property
    def documents(self) -> DataFrame:
        """Plain-text documents with their language and source."""
        return self.table("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of documents: `quality` is 1 if good, `toxic` is 1 if abusive."""
        return self.table("labels")

    @property
    def pages(self) -> DataFrame:
        """Raw crawled web pages."""
        return self.table("pages")
