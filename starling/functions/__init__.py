"""Column expressions used across the jobs; all run JVM-side."""

from starling.functions.keys import java_string_hash
from starling.functions.text import (
    answer_check,
    rating_check,
    split_categories,
    trim_control,
)

__all__ = ["java_string_hash", "split_categories", "trim_control", "rating_check", "answer_check"]
