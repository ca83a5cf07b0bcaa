"""Models that are trained on the rental platform's historical data and used to score its records."""
