"""Reply bodies reach Python in batches of limited size."""

import datetime as dt

import pandas as pd

from strata.operators import ingest
from strata.schemas import PAYLOADS
from strata.sources.tables import Catalog


def test_large_bodies_come_in_small_batches(spark, tmp_path):
    body, at = bytearray(b"x" * 500_000), dt.datetime(2025, 1, 1)
    rows = [(i, "d", "u", at, 200, "text/csv", None, body) for i in range(40)]
    spark.createDataFrame(rows, PAYLOADS).coalesce(1).write.parquet(f"{tmp_path}/payloads.parquet")
    payloads = Catalog(spark, str(tmp_path)).payloads
    sizes = payloads.mapInPandas(lambda batches: (pd.DataFrame({"n": [b["body"].str.len().sum()]}) for b in batches), "n long")
    assert max(r.n for r in sizes.collect()) <= 5_000_000
    assert ingest.modified_descriptions(payloads, lambda body, _: body[:-1]).where("size = 499999").count() == 40
