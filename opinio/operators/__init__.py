"""DataFrame -> DataFrame steps: text features, linear scoring, reports and data preparation."""
