"""Column expressions shared by the operators."""

from creditlens.functions.arithmetic import (
    clamp_to_float32,
    nan_to_null,
    ratio,
    ratio_or_zero,
)

__all__ = [
    "clamp_to_float32",
    "nan_to_null",
    "ratio",
    "ratio_or_zero",
]
