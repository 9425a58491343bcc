"""Polling an endpoint per key: as a batch enrichment of a key table, and
once per round of a stream of rounds, where each round is one offset.

Fetches run on executors inside ``mapInPandas`` tasks.  The transport is
injected: a callable ``fetch(key, round) -> (status, body)``.  A failed
fetch becomes a row with its error text; it never fails other keys.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceStreamReader,
                                    InputPartition)

from quayside.session import task_count

Fetch = Callable[[str, int], tuple]
RESULT_FIELDS = "status int, body string, error string"


def _fetch_rows(keys: pd.Series, fetch: Fetch, round_no: int) -> pd.DataFrame:
    status, body, error = [], [], []
    for key in keys:
        try:
            s, b = fetch(key, round_no)
            status.append(None if s is None else int(s))
            body.append(b)
            error.append(None)
        except Exception as exc:  # a failed key becomes an error row
            status.append(None)
            body.append(None)
            error.append(str(exc) or type(exc).__name__)
    return pd.DataFrame({"status": pd.array(status, dtype="Int32"),
                         "body": body, "error": error})


def fetch_per_key(keys: DataFrame, key_col: str, fetch: Fetch, keep: Sequence[str] = (),
                  round_no: int = 0, partitions: int | None = None) -> DataFrame:
    """One fetch per key row, run on executors; returns ``keep`` columns,
    ``key`` and status, body and error.  ``partitions`` sets how many
    tasks (and so concurrent transports) share the keys; by default as many
    as read the key table, but at least one for each of the cluster's cores.
    Each task fetches a range of neighbouring keys in order, so a transport can
    keep what these share, however many tasks there are."""
    cols = [*keep, key_col]
    fields = [f for f in keys.schema.fields if f.name in cols]
    schema = ", ".join(f"`{f.name if f.name != key_col else 'key'}` {f.dataType.simpleString()}"
                       for f in fields) + ", " + RESULT_FIELDS

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            got = _fetch_rows(pdf[key_col], fetch, round_no)
            out = pdf[cols].rename(columns={key_col: "key"}).reset_index(drop=True)
            yield pd.concat([out, got], axis=1)

    src = keys.select(*cols)
    # The row id lets many rows with one key be shared out, too.
    src = src.repartitionByRange(partitions or task_count(src), key_col, F.monotonically_increasing_id())
    return src.sortWithinPartitions(key_col).mapInPandas(run, schema)


class RoundPartition(InputPartition):
    """The rounds of one micro-batch, from ``first`` up to ``end``."""
    def __init__(self, first: int, end: int):
        self.first = first
        self.end = end


class RoundReader(DataSourceStreamReader):
    """Offsets are round numbers.  ``rounds`` sets how many there are (a fixed
    schedule); without it, a round opens every ``period_s`` seconds from
    ``start_epoch`` on."""

    def __init__(self, options: dict):
        self.rounds = options.get("rounds")
        self.start = float(options.get("start_epoch", "0"))
        self.period = float(options.get("period_s", "60"))

    def initialOffset(self) -> dict:
        return {"round": 0}

    def latestOffset(self) -> dict:
        if self.rounds is not None:
            return {"round": int(self.rounds)}
        return {"round": int((time.time() - self.start) // self.period) + 1}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        # Weather can't be fetched for a time that has passed: after a stop, the
        # rounds missed meanwhile are left out.  A fixed schedule has no clock.
        first = start["round"] if self.rounds is not None else max(start["round"], end["round"] - 1)
        return [RoundPartition(first, end["round"])]

    def read(self, partition: RoundPartition):
        for number in range(partition.first, partition.end):
            yield (number,)

    def commit(self, end: dict) -> None:
        return None


class RoundSource(DataSource):
    """``spark.readStream.format("poll_rounds")``: one row per open round,
    with the options rounds, or start_epoch and period_s.  What a round polls is
    up to the job that reads it."""

    @classmethod
    def name(cls) -> str:
        return "poll_rounds"

    def schema(self) -> str:
        return "round bigint"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return RoundReader(self.options)


def http_weather_fetch(base_url: str, api_key: str, units: str = "metric",
                       timeout_s: float = 10.0) -> Fetch:
    """Transport for a current-weather HTTP API taking ``q`` (the key text),
    ``appid`` and ``units``.  It returns the status and body of any
    response; only transport failures raise."""
    import urllib.error
    import urllib.parse
    import urllib.request

    def fetch(key: str, round_no: int) -> tuple:
        query = urllib.parse.urlencode({"q": key, "appid": api_key, "units": units})
        try:
            with urllib.request.urlopen(f"{base_url}?{query}", timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
    return fetch
