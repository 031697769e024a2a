"""Schema-independent DataFrame operators.

Every transform takes and returns a DataFrame, runs no action and knows
nothing about salaries; column lists come from the caller.

clean      drop_missing, fill_numeric, fill_text, lowercase, trim_columns
validate   keep_allowed, keep_positive, keep_not_future (and their predicates)
reshape    recode, drop_columns, rename_columns, project
summarize  group_mean, group_stats, top_k, row_with_max, row_with_min, preview,
           exact_quantiles, top_distinct_per_group, rank_by_average
ranking    smaller_counts, percent_rank_within (skew-safe rank statistics)
gather     gather_rows (rows of a key in one task, most copies dropped on the way)
asof       latest_on_or_before (as-of join through daily validity rows)
kmeans1d   optimal_breaks, kmeans_bands (one-dimensional k-means within a proven bound)
effects    two_way_fit (additive two-way least squares)
"""
