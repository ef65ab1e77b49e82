"""DataFrame-to-DataFrame operators over registrations, series, models and requests."""
