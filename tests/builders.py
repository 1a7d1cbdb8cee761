"""Small in-memory data sets for tests."""

import datetime as dt
from decimal import Decimal

from tillsight.sources.tables import SCHEMAS, model_from_frames


def D(x):
    return None if x is None else Decimal(str(x))


def T(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def model(spark, **rows):
    """A bundle from row lists; tables not given are empty."""
    frames = {}
    for name, schema in SCHEMAS.items():
        data = rows.get(name, [])
        frames[name] = spark.createDataFrame(data, schema)
    return model_from_frames(frames)
