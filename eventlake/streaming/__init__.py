"""The load as a Structured Streaming query over a landing folder."""
