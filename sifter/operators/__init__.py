"""DataFrame operators: cleaning, sampling, encoding, features, models, metrics, selection, upserts."""
