"""Flow identity: a hash of a flow's keyword arguments and its bound inputs.

The identity text is Python's own JSON serialisation with sorted keys, the
default ``', '`` / ``': '`` separators and ASCII escaping, so two requests that
differ only in key order, spacing or escaping get the same hash.  Spark's JSON
writer cannot produce this text (it drops spaces, does not escape non-ASCII and
rewrites ``1.0`` as ``1``), so the text is built in an Arrow-batched pandas UDF
and hashed on the JVM with ``md5``.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _refuse(name: str) -> None:
    """NaN and the infinities are not JSON, though Python's parser takes them."""
    raise ValueError(f"{name} is not JSON")


def identity_text(kwargs_json: str | None, inputs_json: str | None) -> str | None:
    """The canonical identity text of one flow, or None when the kwargs are not JSON."""
    if kwargs_json is None:
        return None
    try:
        kwargs = json.loads(kwargs_json, parse_constant=_refuse)
    except ValueError:
        return None
    refs = json.loads(inputs_json) if inputs_json else {}
    bound = {}
    for alias, ref in (refs or {}).items():
        ref = ref or {}
        entry = {"id": ref.get("id")}
        if ref.get("version") is not None:
            entry["version"] = ref["version"]
        bound[alias] = entry
    if isinstance(kwargs, dict):
        body = dict(kwargs)
        body["input_data"] = bound
    elif isinstance(kwargs, list):
        body = {"sweep": kwargs, "input_data": bound}
    else:
        return None
    return json.dumps(body, sort_keys=True)


@pandas_udf(T.StringType())
def _identity_text_udf(kwargs: pd.Series, inputs: pd.Series) -> pd.Series:
    return pd.Series(
        [identity_text(k, i) for k, i in zip(kwargs, inputs)], dtype=object
    )


def inputs_json(input_map: Column) -> Column:
    """A map of alias → struct(id, version) as JSON text (NULL fields left out)."""
    return F.to_json(F.coalesce(input_map, F.create_map().cast("map<string,struct<id:string,version:int>>")))


def argument_hash(kwargs_json: Column, input_map: Column) -> Column:
    """Hex MD5 of the identity text; NULL when the kwargs are not JSON."""
    return F.md5(F.encode(_identity_text_udf(kwargs_json, inputs_json(input_map)), "UTF-8"))
