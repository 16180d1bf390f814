"""Column-level building blocks: JSON codecs, time parsing and formatting, text rendering, PCM audio."""
