"""DataFrame-to-DataFrame operators.  Each takes column names as parameters
where it makes sense and defaults to the order schema."""
