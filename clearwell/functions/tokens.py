"""Tokens that stand for a value and don't give it away."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_token(secret: bytes) -> Callable[[Column], Column]:
    """A column function: equal texts get equal tokens, NULL gets NULL.

    Tokens are HMAC-SHA256 in hexadecimal, so nobody without the secret can
    compute or check one.  The secret travels with the function's code and not as
    a literal, which would show in plans and event logs.
    """
    if not secret:
        raise ValueError("the secret is empty")

    @F.pandas_udf("string")
    def token(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.new(secret, v.encode(), hashlib.sha256).hexdigest() if isinstance(v, str) else None).astype(object)

    return token
