"""Column expressions: codecs, times, rounding and feature fields.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
