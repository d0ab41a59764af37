"""Table operators: each takes and returns a DataFrame and is made of built-in Spark expressions."""
