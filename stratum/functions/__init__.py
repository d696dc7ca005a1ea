"""Column expressions (JVM-side, inside whole-stage code generation)."""
from stratum.functions.records import record_json

__all__ = [
    "record_json",
]
