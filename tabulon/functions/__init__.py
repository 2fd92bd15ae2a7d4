"""Column expressions shared by the operators: name quoting, numeric casts,
summary metrics, vector densification and distribution tails."""
