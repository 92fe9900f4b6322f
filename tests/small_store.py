"""Small stores of rows that are made up for one test."""

import datetime as dt
import json

from pyspark.sql.types import StructField, StructType

from shoplake.sources.schemas import ALL_TABLES
from shoplake.sources.tables import Store


def small_store(spark, requests, **tables):
    """A store of ``tables``, each a list of rows as dicts, and a log of ``(seq, actor_id, kind, payload)``."""
    log = [{"seq": seq, "ts": dt.datetime(2024, 1, 1, 0, seq or 0), "actor_id": actor, "kind": kind,
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload}
           for seq, actor, kind, payload in requests]

    def frame(name, rows):
        schema = StructType([StructField(f.name, f.dataType) for f in ALL_TABLES[name]])  # nullable, as files are read
        return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)

    return Store(spark, {name: frame(name, rows) for name, rows in {**tables, "command_log": log}.items()})
