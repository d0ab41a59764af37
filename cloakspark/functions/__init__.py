"""Column expressions: identifier tokens and path helpers."""

from cloakspark.functions.tokens import (
    TOKEN_METHODS,
    murmur3_token,
    murmur3_token_or_null,
    poly31_token,
    token_expr,
)

__all__ = ["TOKEN_METHODS", "murmur3_token", "murmur3_token_or_null", "poly31_token", "token_expr"]
