"""A Spark data source that writes each row (``path``, ``data``) as a file of its own.

Tasks write beside the target folder.  When all have succeeded, the commit moves their
files into it; when one fails for good, the abort removes what this write has staged.  So
readers of the folder never see half of a write.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from tessera import filesystem as files

NAME = "object_files"
SCHEMA = "path string, data binary"


@dataclass
class Written(WriterCommitMessage):
    files: int


class ObjectFileWriter(DataSourceArrowWriter):
    def __init__(self, target: str):
        self.target = target.rstrip("/")
        self.stage = f"{self.target}.writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        count = 0
        for batch in iterator:
            for path, data in zip(batch["path"].to_pylist(), batch["data"], strict=True):
                files.write_file(f"{self.stage}/{path}", data.as_buffer())
                count += 1
        return Written(count)

    def commit(self, messages: list[Written | None]) -> None:
        if any(m and m.files for m in messages):
            files.merge(self.stage, self.target)

    def abort(self, messages: list[Written | None]) -> None:
        files.remove_folder(self.stage)


class ObjectFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return NAME

    def schema(self) -> str:
        return SCHEMA

    def writer(self, schema: StructType, overwrite: bool) -> ObjectFileWriter:
        return ObjectFileWriter(self.options["path"])


def write_files(rows: DataFrame, folder: str) -> None:
    """Write every row's ``data`` to its ``path`` below ``folder``, all or none; files of the same name are replaced."""
    rows.sparkSession.dataSource.register(ObjectFiles)
    rows.select("path", "data").write.format(NAME).mode("append").save(folder)
