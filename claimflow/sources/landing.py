"""Land the answers of a remote service once, so that everything after reads stored rows.

A request is a row; its key names the answer for good.  Answers are appended
to a table before anything reads them, and a key that is in the table is
never requested again, neither by a second reader nor by a later run.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.session import checkpointed, path_exists

log = logging.getLogger(__name__)

TRIES = 3
# Requests that one task makes, one after another.
REQUESTS_PER_TASK = 16


def has_boards(answer: str | None) -> bool:
    """Whether an answer is a JSON object whose ``data`` object has a non-empty ``boards`` list."""
    try:
        boards = json.loads(answer)["data"]["boards"]
    except (TypeError, ValueError, KeyError, IndexError):
        return False
    return isinstance(boards, list) and bool(boards)


def land_answers(requests: DataFrame, fetch: Callable[[dict, int], str], target: str, key: str = "fetch_id",
                 accepted: Callable[[str | None], bool] = has_boards, tries: int = TRIES) -> DataFrame:
    """Fetch an answer for every row of ``requests`` that has none yet, and append it to ``target``.

    ``fetch(request, number_of_the_try)`` returns a text; it is called until
    the text is ``accepted``, at most ``tries`` times.  An error or a text that
    is not accepted ends one try, never the job.  Returns the requests with
    ``tries`` and ``body``, the accepted text or null.  Requests that failed are
    logged, not stored, so the next run makes them again.
    """
    spark = requests.sparkSession
    own = requests.schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own)
    schema = f"{fields}, tries int, body string"

    def answer(request: dict) -> tuple[int, str | None]:
        for number in range(1, tries + 1):
            try:
                text = fetch(request, number)
            except Exception:  # a lost connection costs this try only
                continue
            if accepted(text):
                return number, text
        return tries, None

    def land(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [answer(request) for request in batch.to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array([n for n, _ in found], pa.int32()),
                                   pa.array([text for _, text in found], pa.string())],
                                  names=[*batch.schema.names, "tries", "body"])

    known = path_exists(spark, f"{target}/_SUCCESS")
    open_requests = requests
    if known:
        open_requests = requests.join(spark.read.schema(schema).parquet(target).select(key), key, "left_anti").select(*own.names)
    open_requests = checkpointed(open_requests)
    tasks = max(1, -(-open_requests.count() // REQUESTS_PER_TASK))
    fetched = checkpointed(open_requests.repartition(tasks, key).mapInArrow(land, schema))
    fetched.where("body IS NOT NULL").write.mode("append").parquet(target)
    failed = fetched.where("body IS NULL")
    log.info("%d answers landed in %s, %d requests failed", fetched.count() - failed.count(), target, failed.count())
    landed = spark.read.schema(schema).parquet(target).join(requests.select(key), key, "left_semi")
    return landed.select(*own.names, "tries", "body").unionByName(failed)
