"""Column expressions shared by the operators; all of them run inside the JVM."""

from playrec.functions.hashing import seeded_hash
from playrec.functions.text import (
    INT_TEXT,
    int32_field,
    is_int_text,
    strip_control_ends,
)

__all__ = ["INT_TEXT", "int32_field", "is_int_text", "seeded_hash", "strip_control_ends"]
