"""Numbered requests to a lookup service, each asked for once.

Ids are cut into requests that are numbered over the whole job.  The task that gets a
response writes it to a file named by the request's number before it goes on.  A task
that is repeated, or a job that is started again on the same folder, finds the file
and does not ask again.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.ranking import with_place

RESPONSE = "kind string, call int, ids array<string>, body string"


def numbered_requests(ids: DataFrame, size: int = 50) -> DataFrame:
    """(call, ids): the different ids of the column ``id`` in requests of ``size``, numbered from 1; the last one has the rest."""
    placed = with_place(ids.select("id").where("id is not null and id != ''").distinct(), ["id"])
    return (placed.groupBy(F.ceil(F.col("place") / size).cast("int").alias("call"))
            .agg(F.array_sort(F.collect_list("id")).alias("ids")))


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop path, and the path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def ask_once(requests: DataFrame, kind: str, ask: Callable[[str, list[str]], str], folder: str, calls_per_pause: int = 0,
             pause_s: float = 5.0, wait: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send every request to ``ask(kind, ids)``, land the raw responses in ``folder`` and return them: kind, call, ids, body.

    With ``calls_per_pause`` the service is given ``pause_s`` seconds of rest after so many
    calls.  That is a limit on the job as a whole, so one task then makes all the
    calls, in order, and holds one request at a time.  Without it all tasks ask at once.
    ``folder`` must be open to all executors.  A response is lost only if its task
    dies between getting it and writing it; then its request is sent again.
    """
    target = f"{folder.rstrip('/')}/{kind}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = _open(target)
        files.create_dir(base, recursive=True)
        made = 0
        for batch in batches:
            for call, ids in zip(batch["call"].tolist(), batch["ids"]):
                path = f"{base}/{call:09d}.json"
                if files.get_file_info(path).type != fs.FileType.NotFound:
                    continue
                if calls_per_pause and made and made % calls_per_pause == 0:
                    wait(pause_s)
                row = {"kind": kind, "call": call, "ids": list(ids), "body": ask(kind, list(ids))}
                made += 1
                draft = f"{base}/_{uuid.uuid4().hex}"  # names with an underscore are no data to Spark
                with files.open_output_stream(draft) as out:
                    out.write(json.dumps(row).encode())
                files.move(draft, path)
            yield pd.DataFrame({"calls": [len(batch)]})

    spread = requests.repartition(1).sortWithinPartitions("call") if calls_per_pause else requests
    spread.mapInPandas(run, "calls long").agg(F.sum("calls")).collect()
    spark = requests.sparkSession
    files, base = _open(target)
    if files.get_file_info(base).type == fs.FileType.NotFound:
        return spark.createDataFrame([], RESPONSE)
    return spark.read.schema(RESPONSE).json(target)
