"""Column expressions shared by the operators: text parsing, change-event
fields and name normalisation.  All of them are built-in Spark expressions
except the Unicode normaliser, which is an Arrow-batched pandas UDF."""
