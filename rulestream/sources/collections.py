"""A document store of JSON collections that a stream fills batch by batch.

``CollectionStore`` is a Spark data source (``format("collections")``). Each row names its
``collection`` and holds one JSON ``document``. Tasks write their documents to files of
their own; when all tasks of a batch are done, one commit file that lists them makes the
batch visible in all collections at once. A batch that is run again after its commit
leaves the first commit as it is, so no document is stored twice.

The path can be a folder that all executors share or any store that pyarrow reaches.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, WriterCommitMessage


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path``, which Spark may write as ``file:/folder``, and the path in it."""
    return fs.FileSystem.from_uri(path.replace("file:/", "/", 1) if path.startswith("file:/") else path)


class CollectionWriter(DataSourceStreamWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
        store, root = _open(self.path)
        name, files, out = uuid.uuid4().hex, {}, {}
        try:
            for row in iterator:
                kind = row["collection"]
                if kind not in out:
                    files[kind] = f"documents/collection={kind}/{name}.json"
                    store.create_dir(f"{root}/documents/collection={kind}")
                    out[kind] = store.open_output_stream(f"{root}/{files[kind]}", compression=None)
                out[kind].write(row["document"].encode() + b"\n")
        finally:
            for stream in out.values():
                stream.close()
        return _Written(list(files.values()))

    def commit(self, messages: list[WriterCommitMessage | None], batchId: int) -> None:
        store, root = _open(self.path)
        files = [f for m in messages if m for f in m.files]
        target = f"{root}/commits/{batchId}.json"
        if store.get_file_info(target).type != fs.FileType.NotFound:
            self.abort(messages, batchId)  # this batch is stored already
            return
        draft = f"{root}/drafts/{uuid.uuid4().hex}.json"
        for folder in ("commits", "drafts"):
            store.create_dir(f"{root}/{folder}")
        with store.open_output_stream(draft, compression=None) as out:
            out.write(json.dumps(files).encode())
        store.move(draft, target)

    def abort(self, messages: list[WriterCommitMessage | None], batchId: int) -> None:
        """Remove the files that the tasks of this attempt wrote."""
        store, root = _open(self.path)
        for message in messages:
            for file in message.files if message else []:
                store.delete_file(f"{root}/{file}")


class CollectionStore(DataSource):
    @classmethod
    def name(cls) -> str:
        return "collections"

    def streamWriter(self, schema: T.StructType, overwrite: bool) -> DataSourceStreamWriter:
        return CollectionWriter(self.options["path"])


def read_collections(spark: SparkSession, path: str, schema: str, collections: list[str] | None = None) -> DataFrame:
    """The committed documents with their ``collection``; ``schema`` lists the fields to read."""
    store, root = _open(path)
    listed = store.get_file_info(fs.FileSelector(f"{root}/commits", allow_not_found=True))
    files = []
    for commit in listed:
        with store.open_input_stream(commit.path, compression=None) as source:
            files += json.loads(source.read())
    files = [f for f in files if collections is None or f.split("/")[1].removeprefix("collection=") in collections]
    if not files:
        return spark.createDataFrame([], f"{schema}, collection string")
    reader = spark.read.schema(f"{schema}, collection string").option("basePath", f"{path}/documents")
    return reader.option("mode", "FAILFAST").json([f"{path}/{f}" for f in files])


def as_document(*columns: str) -> F.Column:
    """These columns as one JSON text; nulls are left out and NaN is kept as text."""
    return F.to_json(F.struct(*columns))
