"""DataFrame operators: event-time watermarks and windows, relational panels, audio, folds."""
