"""Reader for a directory of Parquet extracts: feeds, landed files and tables from earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import TableSpec
from marketlake.sources import files

# Extract names for the master tables. All other extracts use their table name.
EXTRACT_NAMES = {
    "regions": "master_regions",
    "exchanges": "master_exchanges",
    "industries": "master_industries",
    "sicindustries": "master_sic_industries",
    "companies": "master_companies",
}


class Dataset:
    """Reads `<folder>/<name>.parquet` (a file or a directory) with the declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{EXTRACT_NAMES.get(spec.name, spec.name)}.parquet"

    def has(self, spec: TableSpec) -> bool:
        return files.exists(self.spark, self.path(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.ddl).parquet(self.path(spec))

    def stream(
        self, spec: TableSpec, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the extract as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(spec.ddl)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # By default, Spark ignores files more than a week older than the latest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        path = self.path(spec)
        if files.is_file(self.spark, path):
            # The file stream source accepts a directory or a glob, but not a single file path.
            folder, _, name = path.rpartition("/")
            path = f"{folder}/{{{name}}}"
        return reader.parquet(path)
