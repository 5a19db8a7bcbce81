"""Digests for detecting whether an input has changed since an output was built from it."""

import hashlib
import json
from typing import Any

from pyspark.sql import DataFrame

# A SQL aggregate over all columns that is independent of row order.
ROWS_DIGEST_SQL = "concat_ws(':', count(*), hex(bit_xor(xxhash64(*))), hex(sum(xxhash64(*) & 65535))) AS digest"


def table_digest(df: DataFrame) -> str:
    return df.selectExpr(ROWS_DIGEST_SQL).collect()[0].digest


def value_digest(value: Any) -> str:
    """Return the SHA-256 digest of a JSON-serializable value."""
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()
