"""DataFrame-to-DataFrame operators: cleaning, statistics, outliers, charts, features, models."""
