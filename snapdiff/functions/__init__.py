"""Column expressions shared by the operators (all JVM-side built-ins,
except the XXH3 fingerprint, which is an Arrow-batched pandas UDF)."""
