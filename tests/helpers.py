"""Small frames with the input tables' declared schemas, for golden cases."""

import datetime as dt

from martpulse.sources.tables import SCHEMAS

EPOCH = dt.datetime(1970, 1, 1)


def epoch_ms(text: str) -> int:
    """'yyyy-mm-dd HH:MM:SS' in UTC as epoch milliseconds."""
    return int((dt.datetime.fromisoformat(text) - EPOCH).total_seconds() * 1000)


def utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
