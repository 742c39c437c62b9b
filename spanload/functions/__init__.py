"""Column expressions shared by the operators."""

from spanload.functions.exact import (
    bucket_number,
    bucket_of,
    counter_problem,
    is_integer_text,
    utf8_bytes,
)

__all__ = ["bucket_number", "bucket_of", "counter_problem", "is_integer_text", "utf8_bytes"]
