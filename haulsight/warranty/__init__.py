"""Analysis of dealer revenue, warranty claims and the associated vehicles."""
