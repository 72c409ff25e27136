"""Query plan helpers that stay distributed under skew: running totals, lookup joins, unpivoting, materialization."""
