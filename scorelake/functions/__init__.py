"""Column expressions shared by every job: text cleaning, number reading,
label classes, missing tokens and calendar days. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from scorelake.functions.text import (
    clean_key, strip_spaces, strip_unicode, normalize_name, indicator_code,
    is_blank_text,
)
from scorelake.functions.numbers import parse_number
from scorelake.functions.labels import is_good, is_bad, label_class

__all__ = [
    "clean_key", "strip_spaces", "strip_unicode", "normalize_name",
    "indicator_code", "is_blank_text", "parse_number", "is_good", "is_bad",
    "label_class",
]
