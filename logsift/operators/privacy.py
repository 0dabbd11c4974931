"""Requests that can be shared: pseudonyms for client addresses, no query strings."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import url_path


def pseudonymise_requests(requests: DataFrame, key: bytes) -> DataFrame:
    """``client, timestamp, method, path, status, bytes`` of every request.

    ``client`` is the keyed digest (HMAC-SHA-256) of the address as written.  It is
    computed in a function that carries the key, since a key inside an SQL
    expression would show in query plans and event logs.
    """
    @F.pandas_udf("string")
    def pseudonym(ips: pd.Series) -> pd.Series:
        return ips.map({ip: hmac.new(key, ip.encode("utf-8"), hashlib.sha256).hexdigest() for ip in ips.unique()})

    return requests.select(pseudonym("ip").alias("client"), "timestamp", "method", url_path("url").alias("path"), "status", "bytes")
