"""Parallel scans of remote services as Spark data sources.

Both sources take a *transport*: the import path (``module:function``) of a
function that does the network call.  Production code passes an HTTP or
database client wrapper; tests pass a function that reads landed files.
Each input partition makes its own calls, so reads run in parallel and a
retried task simply repeats its calls (they must be read-only).

* ``board_api``: one partition per board id; ``transport(board_id,
  options) -> str`` returns the response body of one fetch.
* ``document_collection``: one partition per key range; inside it, pages
  of ``page_size`` documents are requested in key order, each starting
  strictly after the last key of the previous page, until a short page:
  every document is read exactly once.
  ``transport(start_after, end_at, limit, options) -> list[(doc_id,
  update_time, body)]`` returns up to ``limit`` documents with
  ``start_after < doc_id <= end_at`` (either bound may be None), by key.
"""

from __future__ import annotations

import datetime as dt
import importlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


def _load(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


class _BoardPartition(InputPartition):
    def __init__(self, board_id: int):
        self.board_id = board_id


class _BoardReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = dict(options)

    def partitions(self):
        return [_BoardPartition(int(b)) for b in self.options["boards"].split(",") if b.strip()]

    def read(self, partition: _BoardPartition) -> Iterator[tuple]:
        transport = _load(self.options["transport"])
        fetched_at = dt.datetime.now(dt.timezone.utc)
        body = transport(partition.board_id, self.options)
        yield (partition.board_id, fetched_at, body)


class BoardApiSource(DataSource):
    """Fetch provider boards: ``spark.read.format("board_api").option("boards", "1,2")``."""

    @classmethod
    def name(cls) -> str:
        return "board_api"

    def schema(self) -> str:
        return "board_id long, fetched_at timestamp, body string"

    def reader(self, schema) -> DataSourceReader:
        return _BoardReader(self.options)


class _RangePartition(InputPartition):
    def __init__(self, start_after: str | None, end_at: str | None):
        self.start_after = start_after
        self.end_at = end_at


class _CollectionReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = dict(options)

    def partitions(self):
        bounds = [b for b in self.options.get("boundaries", "").split(",") if b]
        edges = [None, *sorted(bounds), None]
        return [_RangePartition(edges[i], edges[i + 1]) for i in range(len(edges) - 1)]

    def read(self, partition: _RangePartition) -> Iterator[tuple]:
        transport = _load(self.options["transport"])
        page_size = int(self.options.get("page_size", "50000"))
        cursor = partition.start_after
        while True:
            page = transport(cursor, partition.end_at, page_size, self.options)
            yield from page
            if len(page) < page_size:
                break
            cursor = page[-1][0]


class DocumentCollectionSource(DataSource):
    """Read a document collection by key ranges, paging inside each range."""

    @classmethod
    def name(cls) -> str:
        return "document_collection"

    def schema(self) -> str:
        return "doc_id string, update_time timestamp, body string"

    def reader(self, schema) -> DataSourceReader:
        return _CollectionReader(self.options)


def register(spark: SparkSession) -> None:
    """Register both data sources with the session."""
    spark.dataSource.register(BoardApiSource)
    spark.dataSource.register(DocumentCollectionSource)


def read_boards(spark: SparkSession, boards: list[int], transport: str, **options: str) -> DataFrame:
    """Fetch the given boards in parallel, one partition per board.

    The rows are like landed ``board_responses``.  Materialise them before use
    in several places, since every action fetches anew.
    """
    register(spark)
    fetched = (spark.read.format("board_api").option("boards", ",".join(map(str, boards)))
               .option("transport", transport).options(**options).load())
    return fetched.select(F.xxhash64("board_id", "fetched_at").alias("fetch_id"), "*")


def read_collection(spark: SparkSession, transport: str, boundaries: list[str] = (),
                    page_size: int = 50_000, **options: str) -> DataFrame:
    """Read a document collection in parallel key ranges, paging inside each."""
    register(spark)
    return (spark.read.format("document_collection").option("transport", transport)
            .option("boundaries", ",".join(boundaries)).option("page_size", str(page_size))
            .options(**options).load())
