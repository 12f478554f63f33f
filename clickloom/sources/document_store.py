"""A store of JSON documents that shows a delivery as a whole or not at all.

Each task writes its documents to a new file.  Only when all tasks have succeeded does the store's list of files change,
in one step, to those of the new delivery.  Files of failed or repeated tasks are never on the list, and a delivery that
is made again takes the place of the one before.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

LIST = "current.json"


def _open(path: str):
    """File system and root of a store, for local paths and URIs."""
    import pyarrow.fs as pafs
    local = path.removeprefix("file:") if path.startswith(("file:", "/")) else None
    return pafs.FileSystem.from_uri("file:///" + local.lstrip("/") if local else path)


@dataclass
class Written(WriterCommitMessage):
    """The file of one task and its number of documents."""

    file: str
    documents: int


class DocumentWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path, self.delivery = path, uuid.uuid4().hex
        fs, root = _open(path)
        fs.create_dir(f"{root}/{self.delivery}", recursive=True)

    def write(self, rows: Iterator[Row]) -> Written:
        fs, root = _open(self.path)
        folder = f"{root}/{self.delivery}"
        name, n = f"{uuid.uuid4().hex}.jsonl", 0
        try:
            with fs.open_output_stream(f"{folder}/{name}") as out:
                for row in rows:
                    out.write(row[0].encode() + b"\n")
                    n += 1
        except BaseException:
            with suppress(FileNotFoundError):
                fs.delete_file(f"{folder}/{name}")
            raise
        return Written(f"{self.delivery}/{name}", n)

    def commit(self, messages: list[Written | None]) -> None:
        fs, root = _open(self.path)
        done = [m for m in messages if m]
        content = {"files": [m.file for m in done if m.documents], "documents": sum(m.documents for m in done)}
        fs.create_dir(root, recursive=True)
        with fs.open_output_stream(f"{root}/{self.delivery}.json") as out:
            out.write(json.dumps(content).encode())
        fs.move(f"{root}/{self.delivery}.json", f"{root}/{LIST}")

    def abort(self, messages: list[Written | None]) -> None:
        # Tasks that are still running lose their folder too, so none leaves a file behind.
        fs, root = _open(self.path)
        fs.delete_dir(f"{root}/{self.delivery}")


class DocumentStore(DataSource):
    """Write-only data source ``document_store``; its rows are single JSON texts."""

    @classmethod
    def name(cls) -> str:
        return "document_store"

    def schema(self) -> str:
        return "document string"

    def writer(self, schema, overwrite: bool) -> DocumentWriter:
        return DocumentWriter(self.options["path"])


def deliver(documents: DataFrame, path: str) -> None:
    """Replace the content of the store at ``path`` with ``documents``, one column of JSON texts."""
    documents.sparkSession.dataSource.register(DocumentStore)
    documents.toDF("document").write.format("document_store").option("path", path).mode("append").save()


def delivered(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the last complete delivery, as ``document``."""
    files = json.loads(spark.read.text(f"{path}/{LIST}").first()[0])["files"]
    if not files:
        return spark.createDataFrame([], "document string")
    return spark.read.text([f"{path}/{x}" for x in files]).toDF("document")
