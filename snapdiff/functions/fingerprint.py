"""Row fingerprints: XXH3-64 (seed 0) of a payload's UTF-8 bytes as 16 lower-case
hex digits.  Spark has no XXH3 built-in, so this one step is an Arrow-batched
pandas UDF; everything feeding it stays JVM-side."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def _xxh3_hex(payload: pd.Series) -> pd.Series:
    import xxhash

    return payload.map(
        lambda p: None if p is None else xxhash.xxh3_64_hexdigest(p.encode("utf-8"))
    )


def xxh3_hex(payload: Column) -> Column:
    """16 lower-case hex digits of XXH3-64 over the UTF-8 bytes of payload."""
    return _xxh3_hex(payload)
