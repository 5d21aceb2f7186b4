"""Column expressions shared by the jobs; all run inside the JVM."""

from murmuration.functions.text import (
    drop_trailing_cr, field, fields_without_trailing_empties,
    java_trim, parse_double, parse_int, parse_long, split_fields, tidy_text)
from murmuration.functions.geometry import all_finite
