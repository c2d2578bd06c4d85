"""Decimal node-id parsing for graph inputs and PageRank requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A node id: 1 to 19 ASCII digits (the value must also fit below 2^63).
NODE_ID_PATTERN = r"\A[0-9]{1,19}\z"
# A request item: an optionally signed decimal integer.
DECIMAL_PATTERN = r"\A-?[0-9]+\z"


def node_id(token: Column) -> Column:
    """BIGINT value of a node-id token, or NULL when it is not 1-19 digits below 2^63."""
    return F.when(token.rlike(NODE_ID_PATTERN), token.try_cast("bigint"))


def decimal_id(token: Column) -> Column:
    """BIGINT value of a decimal integer item, or NULL when it is not one."""
    return F.when(token.rlike(DECIMAL_PATTERN), token.try_cast("bigint"))
