"""DataFrame-to-DataFrame transformations over offers, pages, models and requests."""
