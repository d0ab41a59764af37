"""Side-by-side review views: identifiers next to their tokens."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakspark.functions.tokens import token_expr


def audit_tokens(
    df: DataFrame, keep: Sequence[str], tokens: Mapping[str, tuple[str, str, str | None]]
) -> DataFrame:
    """``keep`` columns unchanged, then one token column per entry ``out -> (source, method, cast)``."""
    return df.select(
        *[F.col(c) for c in keep],
        *[token_expr(F.col(src), method, cast).alias(out) for out, (src, method, cast) in tokens.items()],
    )
