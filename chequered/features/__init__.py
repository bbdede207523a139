"""Point-in-time features per result: form, venue history, season-to-date stats and standings."""
