"""De-identification of commerce data on Spark.

The package reads product catalogues, nested orders and browse events, replaces personal identifiers with
deterministic hash tokens or collision-free random surrogates, flattens line items, trims each dataset to an
approved set of columns and writes it back in its own format. Every operator is a ``DataFrame -> DataFrame``
function made of built-in Spark expressions, so Catalyst prunes columns, pushes filters and keeps the work in
whole-stage code generation.

The output is pseudonymous, not anonymous: unsalted 32-bit hash tokens can be reversed by hashing candidate
identifiers, different identifiers can collide, and columns such as ``url`` or ``ip`` pass through untouched.
"""

__version__ = "0.1.0"
